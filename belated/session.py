"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "belated",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state.

    It is read from ``spark.checkpoint.dir``.  Only when that setting is unset
    on a local master (a laptop or tests) a fresh local folder is created and
    set; on a cluster a folder on one machine would be invisible to the other
    executors, so an unset setting is an error there.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext._jsc.sc().conf().get("spark.checkpoint.dir", "")
    if not conf:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        conf = tempfile.mkdtemp(prefix="belated-ckpt-")
        spark.conf.set("spark.checkpoint.dir", conf)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf)
    return conf.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def table_path(data_dir: str, name: str) -> str:
    """Path of a named parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _located(spark: SparkSession, path: str):
    """The file system of a path, whatever kind it is, and the path in it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return fs.exists(p)


def folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in a folder; none if it does not exist."""
    fs, p = _located(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()) if fs.exists(p) else []


def mark_done(spark: SparkSession, path: str) -> None:
    """An empty file _DONE that says that all of a folder is written; Spark's readers skip it."""
    fs, mark = _located(spark, f"{path}/_DONE")
    fs.create(mark, True).close()


_SHIPPED: set = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Python tasks (``applyInPandas``) unpickle functions from this package, so
    workers need it on their path.  The package is zipped once per Spark
    context into the shared folder, whatever its file system, and added with
    ``addPyFile``.  Safe to call from several threads at once.
    """
    with _SHIP_LOCK:
        _ship(spark)


def _ship(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    here = os.path.dirname(os.path.abspath(__file__))
    base = shared_dir(spark)
    with tempfile.TemporaryDirectory() as folder:
        package = os.path.join(folder, "belated.zip")
        with zipfile.ZipFile(package, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _, files in os.walk(here):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(root, f)
                        zf.write(full, os.path.relpath(full, os.path.dirname(here)))
        # The shared folder may be in any file system that Spark knows.
        path = sc._jvm.org.apache.hadoop.fs.Path
        target = path(f"{base}/package-{uuid.uuid4().hex[:8]}/belated.zip")
        target.getFileSystem(sc._jsc.hadoopConfiguration()).copyFromLocalFile(path(f"file://{package}"), target)
    sc.addPyFile(target.toString())
    _SHIPPED.add(key)
