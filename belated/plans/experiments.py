"""Experiments that run several fits and backtests to answer one question.

Each writes what it fits and scores under its ``work`` folder.  Called again
with the same folder, it goes on where it stopped: fits after their last saved
epoch, backtests after their last finished block of hours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belated.operators import datasets
from belated.operators.symbols import HOUR
from belated.operators.training import TrainConfig, laid_out
from belated.plans import tables
from belated.plans.backtest import (final_metrics, hourly_report, run_backtest, scorer_probability, shared_clicks,
                                    side_by_side, valid_presets)
from belated.plans.batch import AVAILABILITY_POLICIES
from belated.plans.training import fit_epochs
from belated.session import run_dir
from belated.sources.model_store import load_model

# Policies whose samples are those of another one with more columns.
SAME_SAMPLES = ["elapsed_flagged", "two_head"]
OBSERVATION_WINDOWS = [900, 1800, 3600]
EPOCHS = 5


def _preset(spark: SparkSession, data_dir: str, method: str) -> dict:
    return valid_presets(spark, data_dir, [method])[0].asDict()


def _together(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _saved(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _trained_on(spark: SparkSession, work: str) -> DataFrame:
    """The training rows that a backtest laid out under ``work``."""
    return laid_out(spark, work).where("role = 1")


def lookahead_backtest_job(spark: SparkSession, data_dir: str, work: str | None = None,
                           methods: list[str] | None = None, parallel: int = 4) -> DataFrame:
    """Each method backtested with its samples taken at their stamped time, and again only once their label is known.

    The difference shows how much looking ahead flatters a method."""
    work = work or run_dir(spark, "lookahead")
    policies = {f"samples_{p}" for p in AVAILABILITY_POLICIES + SAME_SAMPLES}
    presets = [p for p in valid_presets(spark, data_dir, methods) if p["policy"] in policies]

    shared_clicks(spark, data_dir, presets, work, known=True)

    def run(job: tuple) -> DataFrame:
        preset, by = job
        folder = f"{work}/{preset['method']}/{by}"
        scores = run_backtest(spark, data_dir, preset.asDict(), folder, train_by=by, shared=work)
        report = _saved(spark, hourly_report(scores, preset["scorer"]), f"{folder}/hourly")
        rows = _trained_on(spark, folder).agg(F.count("*").alias("train_rows"))
        return final_metrics(report).crossJoin(rows).select(
            F.lit(preset["method"]).alias("method"), "test_rows", "train_rows", "cum_auc", "cum_log_loss")

    stamped = side_by_side([(p, "sample_ts") for p in presets], run, parallel)
    known = side_by_side([(p, "available_ts") for p in presets], run, parallel)
    second = _together(known).drop("test_rows")
    for name in ("cum_auc", "cum_log_loss"):
        second = second.withColumnRenamed(name, f"known_{name}")
    return _together(stamped).join(second.withColumnRenamed("train_rows", "known_train_rows"), "method").select(
        "method", "test_rows", "train_rows", "known_train_rows", "cum_auc", "known_cum_auc", "cum_log_loss",
        "known_cum_log_loss")


def label_correction_ablation_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The label-corrected method with each weighting of positives and each estimate of fake negatives.

    ``bias`` is the mean predicted probability less the true conversion rate."""
    work = work or run_dir(spark, "ablation")
    preset = _preset(spark, data_dir, "label_corrected")
    losses = {("as_coded", "helper"): "loss_label_corrected", ("typed", "helper"): "loss_label_corrected_typed",
              ("as_coded", "model"): "loss_label_corrected_by_model",
              ("typed", "model"): "loss_label_corrected_typed_by_model"}
    shared_clicks(spark, data_dir, [preset], work)

    def run(choice: tuple) -> DataFrame:
        scores = run_backtest(spark, data_dir, {**preset, "loss": losses[choice]}, f"{work}/{'-'.join(choice)}",
                              shared=work)
        final = final_metrics(hourly_report(scores, preset["scorer"]))
        means = scores.agg(F.avg("label").alias("true_rate"),
                           F.avg(scorer_probability(preset["scorer"])).alias("mean_prob"))
        return final.crossJoin(means).select(
            F.lit(choice[0]).alias("positive_weights"), F.lit(choice[1]).alias("fake_negative_rule"), "test_rows",
            "true_rate", "mean_prob", (F.col("mean_prob") - F.col("true_rate")).alias("bias"), "cum_auc", "cum_pr_auc",
            "cum_log_loss")

    return _together(side_by_side(list(losses), run, len(losses)))


def _fit(spark: SparkSession, data_dir: str, model: str, rows: DataFrame, loss: str, store: str) -> dict:
    """Fit a stored model anew on the train rows and return its tensors; the store keeps each epoch as a version."""
    start = load_model(tables.model_params(spark, data_dir), model)
    state = fit_epochs(spark, rows.where(F.col("split") == "train"), start, TrainConfig(loss=loss), store, model, EPOCHS)
    return state.tensors()


def observation_window_sweep_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The label-corrected method with each candidate observation window, its helper fitted anew for each."""
    work = work or run_dir(spark, "windows")
    preset = _preset(spark, data_dir, "label_corrected")
    clicks = shared_clicks(spark, data_dir, None, work)

    def run(window: int) -> DataFrame:
        folder = f"{work}/window={window}"
        rows = datasets.dataset_tn_dp_censored(clicks, obs_window=window, keep=["slots", "cat_buckets"])
        helper = _fit(spark, data_dir, "tn_dp_helper", rows, "loss_tn_dp", f"{folder}/helper")
        scores = run_backtest(spark, data_dir, {**preset, "obs_window_hours": window / HOUR}, f"{folder}/backtest",
                              models={"tn_dp_helper": helper}, shared=work)
        counts = _trained_on(spark, f"{folder}/backtest").agg(
            F.count("*").alias("train_rows"), F.count_if(F.col("emission") == 2).alias("resent_rows"))
        return final_metrics(hourly_report(scores, preset["scorer"])).crossJoin(counts).select(
            F.lit(window).cast("bigint").alias("window_s"), "train_rows", "resent_rows", "test_rows", "cum_auc",
            "cum_pr_auc", "cum_log_loss")

    return _together(side_by_side(OBSERVATION_WINDOWS, run, len(OBSERVATION_WINDOWS)))


# How each stored model is fitted: its dataset, its loss and the target that the loss reads as the label.
FITS = {
    "pretrain": (datasets.dataset_baseline, "loss_cross_entropy", "label"),
    "pretrain_1d": (datasets.dataset_baseline_censored, "loss_cross_entropy", "label"),
    "tn_dp_helper": (datasets.dataset_tn_dp_censored, "loss_tn_dp", None),
    "delay_helper": (datasets.dataset_delay_given_conversion, "loss_delay_probability", "dp"),
    "exponential_delay": (datasets.dataset_survival, "loss_exponential_delay", None),
    "two_head": (datasets.dataset_two_head, "loss_two_head_pretrain", None),
}


def full_experiment_job(spark: SparkSession, data_dir: str, work: str | None = None,
                        methods: list[str] | None = None, parallel: int = 4) -> DataFrame:
    """Fit every model that the methods need on days 0-30, then backtest all methods over days 30-60.

    ``gap_closed`` is the share of the way from the untrained start model to
    training with true labels that a method covers, by ROC area."""
    work = work or run_dir(spark, "experiment")
    presets = valid_presets(spark, data_dir, methods)
    needed = sorted({m for p in presets for m in [p["start_model"], *p["helpers"]]})
    clicks = shared_clicks(spark, data_dir, None, work)

    def fit(model: str) -> dict:
        dataset, loss, target = FITS[model]
        rows = dataset(clicks, keep=["slots", "cat_buckets"])
        rows = rows.withColumn("label", F.col(target)) if target else rows
        return _fit(spark, data_dir, model, rows, loss, f"{work}/fits/{model}")

    models = dict(zip(needed, side_by_side(needed, fit, parallel)))

    def run(preset) -> DataFrame:
        folder = f"{work}/methods/{preset['method']}"
        scores = run_backtest(spark, data_dir, preset.asDict(), folder, models=models, shared=work)
        report = _saved(spark, hourly_report(scores, preset["scorer"]), f"{folder}/hourly")
        return final_metrics(report).withColumn("method", F.lit(preset["method"]))

    final = _saved(spark, _together(side_by_side(presets, run, parallel)), f"{work}/results")

    def area(method: str):
        return F.max(F.when(F.col("method") == method, F.col("cum_auc")))

    ends = final.agg(area("pretrain").alias("low"), area("oracle").alias("high"))
    return final.crossJoin(ends).select(
        "method", "test_rows", "cum_auc", "cum_pr_auc", "cum_log_loss",
        F.try_divide(F.col("cum_auc") - F.col("low"), F.col("high") - F.col("low")).alias("gap_closed"))
