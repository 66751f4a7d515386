"""Fitting and updating stored linear models, and the pretraining job.

Every fit is warm-started from a stored model, runs epochs of mini-batch
Adam through :mod:`belated.operators.training` and saves the parameters
after each epoch to a model store under a job folder, together with the
optimiser state, so a stopped job resumes from its last saved epoch.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belated.operators import datasets, metrics, samples
from belated.operators.features import fit_minmax, impute_features
from belated.operators.scoring import logit_columns
from belated.operators.symbols import DAY, emit
from belated.operators.training import TrainConfig, TrainState, check_heads, prepare_rows, run_block, written_packs
from belated.plans import tables
from belated.session import run_dir
from belated.sources.click_log import clean_clicks, read_click_log, valid_rows
from belated.sources.model_store import (load_model, load_versions, model_rows, read_store, stored_versions,
                                         write_models)
from belated.session import table_path


OPTIMIZER_SUFFIX = "@optimizer"
# Clicks of the days that most models are fitted on.
EARLY = f"click_ts < {datasets.SNAPSHOT}"


def _save_state(spark: SparkSession, store: str, model: str, version: int, state: TrainState) -> None:
    """One write per epoch: the model's tensors and, under ``model@optimizer``,
    its Adam moments and step count (needed to resume exactly)."""
    opt = {"adam/m": state.m, "adam/v": state.v, "adam/t": np.array([float(state.t)])}
    rows = model_rows(spark, model, version, state.tensors()).unionByName(
        model_rows(spark, model + OPTIMIZER_SUFFIX, version, opt))
    write_models(rows, f"{store}/models")


def _load_state(spark: SparkSession, store: str, model: str, version: int) -> TrainState:
    stored = read_store(spark, f"{store}/models")
    tensors = load_model(stored, model, version)
    opt = load_model(stored, model + OPTIMIZER_SUFFIX, version)
    state = TrainState.fresh(tensors)
    state.m, state.v, state.t = opt["adam/m"].copy(), opt["adam/v"].copy(), int(opt["adam/t"][0])
    return state


def fit_epochs(spark: SparkSession, train_rows: DataFrame, start, config: TrainConfig,
               store: str, model: str, epochs: int = 5, seed: int = 0, save_each: bool = True) -> TrainState:
    """Epochs of shuffled mini-batch training; saves ``model`` version e after epoch e.

    ``train_rows`` carry ``click_id``, optional ``emission``, ``slots``,
    ``cat_buckets`` and the loss inputs.  They are written once under
    ``store`` (cutting lineage) and read back for every epoch.  If the store
    already holds versions of ``model``, training resumes after the last.
    """
    init = start if isinstance(start, TrainState) else TrainState.fresh(start)
    if not isinstance(start, TrainState):
        check_heads(config.loss, start)
    rows_path = f"{store}/train_rows"
    done = stored_versions(spark, f"{store}/models", model + OPTIMIZER_SUFFIX)
    if not done or not _exists(spark, rows_path):
        prepared = prepare_rows(train_rows, "train", F.lit(0), [F.lit(0), F.lit(0), F.lit(0)], config)
        prepared.write.mode("overwrite").parquet(rows_path)
    base = spark.read.parquet(rows_path)
    state = _load_state(spark, store, model, done[-1]) if done else init
    first = (done[-1] + 1) if done else 1

    def shuffled(epoch: int) -> tuple:
        # Spark leaves constants out of a sort, so only the hash and, where two are equal, the row's key are compared.
        same = {"step": F.lit(epoch).cast("bigint"), "role": F.lit(1), "o2": F.lit(0).cast("bigint"), "o3": F.lit(0).cast("bigint")}
        rows = base.withColumns({**same, "o1": F.xxhash64(F.lit(seed * 1000 + epoch), "click_id", "emission")})
        return written_packs(spark, rows, f"{store}/epochs/epoch={epoch}-packed")

    # Few tasks walk an epoch, so the other cores shuffle the next one meanwhile.
    with ThreadPoolExecutor(max_workers=1) as ahead:
        coming = ahead.submit(shuffled, first) if first <= epochs else None
        for epoch in range(first, epochs + 1):
            packs, sizes = coming.result()
            coming = ahead.submit(shuffled, epoch + 1) if epoch < epochs else None
            state = run_block(spark, packs, state, config, f"{store}/epochs/epoch={epoch}", sizes).state
            if save_each or epoch == epochs:
                _save_state(spark, store, model, epoch, state)
    return state


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _fit_job(spark: SparkSession, data_dir: str, dataset_fn, target_map: dict, loss: str, start_model: str | None,
             out_model: str, start_version: int | None = None, only_last: bool = True, where=None,
             start=None, work: str | None = None, clicks: str | None = EARLY) -> DataFrame:
    """Fit ``out_model`` and return its last epoch (or all of them); the same ``work`` folder resumes a stopped fit.

    ``clicks`` says which log rows can be train rows of the dataset; None: all."""
    if start is None:
        start = load_model(tables.model_params(spark, data_dir), start_model, start_version)
    enc = tables.encoded_clicks(spark, data_dir, where=clicks)
    rows = dataset_fn(enc, keep=["slots", "cat_buckets"])
    rows = rows.where(F.col("split") == "train") if "split" in rows.columns else rows
    if where is not None:
        rows = rows.where(where)
    rows = rows.select("*", *[F.col(src).alias(dst) for dst, src in target_map.items()])
    store = work or run_dir(spark, f"fit-{out_model}")
    config = TrainConfig(loss=loss)
    fit_epochs(spark, rows, start, config, store, out_model)
    out = read_store(spark, f"{store}/models").where(F.col("model") == out_model)
    if only_last:
        out = out.where(F.col("version") == 5)
    return out


def fit_conversion_model_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Pretrain on dataset_baseline train rows (true labels), from pretrain
    version 1; versions 1-5 of fitted_pretrain, one per epoch."""
    return _fit_job(spark, data_dir, datasets.dataset_baseline, {}, "loss_cross_entropy", "pretrain",
                    "fitted_pretrain", start_version=1, only_last=False, work=work)


def fit_tn_dp_model_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Helper with (tn, dp) heads on dataset_tn_dp train rows."""
    return _fit_job(spark, data_dir, datasets.dataset_tn_dp, {}, "loss_tn_dp", "tn_dp_helper", "fitted_tn_dp", work=work,
                    clicks=None)


def fit_delay_model_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Helper predicting late conversion among converters."""
    return _fit_job(spark, data_dir, datasets.dataset_delay_given_conversion, {"label": "dp"},
                    "loss_delay_probability", "delay_helper", "fitted_delay", work=work,
                    clicks=f"{EARLY} AND conv_ts > 0")


def fit_exponential_delay_model_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Conversion logit and delay rate on dataset_survival train rows."""
    return _fit_job(spark, data_dir, datasets.dataset_survival, {}, "loss_exponential_delay",
                    "exponential_delay", "fitted_exponential_delay", work=work)


def fit_two_head_model_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """In-window and out-of-window heads on dataset_two_head train rows."""
    return _fit_job(spark, data_dir, datasets.dataset_two_head, {}, "loss_two_head_pretrain", "two_head",
                    "fitted_two_head", work=work)


def update_model(spark: SparkSession, samples_df: DataFrame, start: dict[str, np.ndarray], loss: str | None,
                 store: str, model: str, version: int, config: TrainConfig | None = None) -> DataFrame:
    """One warm-started pass over ``samples_df`` in time order
    (sample_ts, emission, click_id); writes ``model`` ``version``.  With no
    loss the written model equals the start model exactly."""
    config = config or TrainConfig(loss=loss)
    state = TrainState.fresh(start)
    if loss:
        check_heads(loss, start)
        rows = prepare_rows(samples_df, "train", F.lit(0), ["sample_ts", "emission", "click_id"], config)
        state = run_block(spark, rows, state, config, f"{store}/pass").state
        tensors = state.tensors()
    else:
        tensors = start
    write_models(model_rows(spark, model, version, tensors), f"{store}/models")
    return read_store(spark, f"{store}/models").where((F.col("model") == model) & (F.col("version") == version))


def update_model_job(spark: SparkSession, data_dir: str, loss: str | None = "loss_cross_entropy") -> DataFrame:
    """Start from pretrain (latest), one pass over the fake-negative samples of
    day 30 with cross-entropy; result model 'updated' version 1."""
    params = tables.model_params(spark, data_dir)
    start = load_model(params, "pretrain")
    sampled = [F.col(c).between(30 * DAY, 31 * DAY) for c in ("click_ts", "conv_ts")]
    enc = tables.encoded_clicks(spark, data_dir, where=sampled[0] | sampled[1])
    rows = samples.samples_fake_negative(enc, keep=["slots", "cat_buckets"])
    rows = rows.where((F.col("sample_ts") >= 30 * DAY) & (F.col("sample_ts") < 31 * DAY))
    return update_model(spark, rows, start, loss, run_dir(spark, "update"), "updated", 1)


def pretrain_job(spark: SparkSession, data_dir: str, epochs: int = 5, work: str | None = None) -> DataFrame:
    """Whole pretraining: clean the log (quarantine kept), scale on the train
    rows, encode, build dataset_baseline, fit 5 epochs from pretrain v1 and
    report each epoch's test ROC area and log loss.  The same ``work`` folder
    resumes a stopped job after its last saved epoch."""
    work = work or run_dir(spark, "pretrain")
    log = read_click_log(spark, table_path(data_dir, "click_log"))
    cleaned = clean_clicks(log)
    cleaned.quarantine.write.mode("overwrite").parquet(f"{work}/quarantine")
    in_train = (F.col("click_ts") >= 0) & (F.col("click_ts") < datasets.SNAPSHOT)
    fitted = fit_minmax(impute_features(valid_rows(log).where(in_train)))
    enc = tables.encoded_log(log, fitted)
    data = datasets.dataset_baseline(enc, keep=["slots", "cat_buckets"])
    data.write.mode("overwrite").partitionBy("split").parquet(f"{work}/encoded_samples")
    data = spark.read.parquet(f"{work}/encoded_samples")
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    start = load_model(tables.model_params(spark, data_dir), "pretrain", 1)
    fit_epochs(spark, train, start, TrainConfig(loss="loss_cross_entropy"), work, "fitted_pretrain", epochs)
    store = read_store(spark, f"{work}/models")
    models = load_versions(store, "fitted_pretrain", list(range(1, epochs + 1)))
    logits = {e: logit_columns(t)[0] for e, t in models.items()}
    per_epoch = emit(test, ["label"], [{"_keep": F.lit(True), "epoch": F.lit(e), "logit": x}
                                       for e, x in logits.items()])
    m = metrics.curve_metrics(per_epoch, ["epoch"], "logit", log_loss_of_logit=True)
    counts = data.groupBy().agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                F.count_if(F.col("split") == "test").alias("test_rows"))
    return (m.crossJoin(counts)
            .select(F.col("epoch").cast("int"), "train_rows", "test_rows", F.col("auc").alias("test_auc"),
                    F.col("log_loss").alias("test_log_loss")))


