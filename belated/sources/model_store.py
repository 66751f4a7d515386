"""Model parameters as a table: one row per tensor of a model version.

``(model STRING, version INT, tensor STRING, shape ARRAY<INT>, vals
ARRAY<DOUBLE>)``, values row-major.  Tables are written partitioned by model
and version with dynamic partition overwrite, so writing a version again
replaces it and never duplicates rows; reading one version prunes to its
partition.  A model is tens of thousands of numbers, so it is loaded to the
driver and shipped to tasks as a broadcast or literal, whatever the data size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_PARAMS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), False),
    T.StructField("version", T.IntegerType(), False),
    T.StructField("tensor", T.StringType(), False),
    T.StructField("shape", T.ArrayType(T.IntegerType()), False),
    T.StructField("vals", T.ArrayType(T.DoubleType()), False),
])

Tensors = dict[str, np.ndarray]


def read_model_params(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_PARAMS_SCHEMA).parquet(path)


def latest_version(params: DataFrame, model: str) -> int | None:
    row = params.where(F.col("model") == model).agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def load_model(params: DataFrame, model: str, version: int | None = None) -> Tensors:
    """Tensors of one model version (the latest by default), in tensor-name order."""
    if version is None:
        version = latest_version(params, model)
        if version is None:
            raise KeyError(f"model {model!r} not found")
    rows = (params.where((F.col("model") == model) & (F.col("version") == version))
            .dropDuplicates(["tensor"]).collect())
    if not rows:
        raise KeyError(f"model {model!r} version {version} not found")
    out = {}
    for r in sorted(rows, key=lambda r: r["tensor"]):
        out[r["tensor"]] = np.asarray(r["vals"], dtype=np.float64).reshape(tuple(r["shape"]))
    return out


def load_versions(params: DataFrame, model: str, versions: list[int]) -> dict[int, Tensors]:
    """Tensors of several versions of one model from one read of the table
    (each version's size is fixed by the model, not by the data)."""
    wanted = [int(v) for v in versions]
    rows = (params.where((F.col("model") == model) & F.col("version").isin(wanted))
            .dropDuplicates(["version", "tensor"]).collect())
    out: dict[int, Tensors] = {}
    for r in sorted(rows, key=lambda r: (r["version"], r["tensor"])):
        out.setdefault(int(r["version"]), {})[r["tensor"]] = \
            np.asarray(r["vals"], dtype=np.float64).reshape(tuple(r["shape"]))
    missing = [v for v in wanted if v not in out]
    if missing:
        raise KeyError(f"model {model!r} versions {missing} not found")
    return out


def model_rows(spark: SparkSession, model: str, version: int, tensors: Tensors) -> DataFrame:
    data = [(model, int(version), name, [int(s) for s in arr.shape], [float(v) for v in arr.ravel()])
            for name, arr in sorted(tensors.items())]
    return spark.createDataFrame(data, MODEL_PARAMS_SCHEMA)


def write_models(rows: DataFrame, path: str) -> None:
    """Write model rows partitioned by (model, version); rewriting a version replaces it."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model", "version").parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store written by :func:`write_models` back to the table form."""
    df = spark.read.parquet(path)
    return df.select(F.col("model").cast("string"), F.col("version").cast("int"),
                     "tensor", "shape", "vals")


def stored_versions(spark: SparkSession, path: str, model: str) -> list[int]:
    """Versions of ``model`` present in a store (empty if the store is absent)."""
    try:
        df = read_store(spark, path)
    except Exception:
        return []
    return sorted(int(r["version"]) for r in
                  df.where(F.col("model") == model).select("version").distinct().collect())


def copy_model(spark: SparkSession, params: DataFrame, model: str, new_model: str, store: str,
               version: int | None = None) -> DataFrame:
    """Copy a model's latest (or given) version to ``new_model`` version latest + 1,
    write it to ``store`` and read it back."""
    src_version = version if version is not None else latest_version(params, model)
    if src_version is None:
        raise KeyError(f"model {model!r} not found")
    new_version = src_version + 1
    rows = (params.where((F.col("model") == model) & (F.col("version") == src_version))
            .dropDuplicates(["tensor"])
            .select(F.lit(new_model).alias("model"), F.lit(new_version).cast("int").alias("version"),
                    "tensor", "shape", "vals"))
    write_models(rows, store)
    return (read_store(spark, store)
            .where((F.col("model") == new_model) & (F.col("version") == new_version)))
