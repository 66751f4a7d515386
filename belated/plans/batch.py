"""Batch jobs over the click log, the prediction log and stored models.

Each function takes ``(spark, data_dir)``, reads the tables it needs from the
data folder and returns its result as a DataFrame.  Parameters are the
defaults of the underlying operators unless a docstring says otherwise:
observation window C = 1 hour, attribution window W = 1 day, snapshot T =
day 30.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belated.functions.expr import sigmoid, softplus
from belated.operators import datasets, labels, losses, metrics, reports, samples, slicing
from belated.operators.features import bucketize, hash_bucket, impute_features, minmax_scale
from belated.operators.scoring import attach_importance_weights, score, score_two_head
from belated.operators.symbols import DAY, HOUR, Symbols, as_int, emit
from belated.plans import tables
from belated.session import run_dir, table_path
from belated.sources.click_log import clean_clicks, read_click_log
from belated.sources.model_store import copy_model, load_model
from belated.sources.prediction_log import clean_predictions, read_prediction_log, scored_rows
from belated.sources.sample_store import read_samples, write_samples

KEY = ["model"]


# --- sources -----------------------------------------------------------------

def read_click_log_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Typed, validated clicks: one row per click, clean conversion time.

    Writes the rows that convert before their click, with a reason, to
    ``work/quarantine``, and the counts of repeated and sentinel rows to
    ``work/counts`` (default: a new folder for the run)."""
    work = work or run_dir(spark, "read_click_log")
    cleaned = clean_clicks(read_click_log(spark, table_path(data_dir, "click_log")), all_columns=True)
    cleaned.quarantine.write.mode("overwrite").parquet(f"{work}/quarantine")
    cleaned.stats.write.mode("overwrite").parquet(f"{work}/counts")
    return cleaned.clicks


def read_prediction_log_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Logged scores without exact repeats and without scores of unknown clicks.

    The latter go to ``work/quarantine`` with a reason (default: a new folder
    for the run)."""
    work = work or run_dir(spark, "read_prediction_log")
    log = read_prediction_log(spark, table_path(data_dir, "prediction_log"))
    cleaned = clean_predictions(log, tables.clicks(spark, data_dir))
    cleaned.quarantine.write.mode("overwrite").parquet(f"{work}/quarantine")
    return cleaned.predictions


def sample_table_job(spark: SparkSession, data_dir: str, lo: int = 30, hi: int = 44) -> DataFrame:
    """Write fake-negative samples partitioned by sample day; read days lo..hi back."""
    path = run_dir(spark, "sample_table") + "/samples"
    rows = samples.samples_fake_negative(tables.clicks(spark, data_dir))
    write_samples(rows, path)
    return read_samples(spark, path, lo, hi)


def model_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy pretrain's latest version to pretrain_copy (version + 1) through a table."""
    store = run_dir(spark, "model_table") + "/models"
    return copy_model(spark, tables.model_params(spark, data_dir), "pretrain", "pretrain_copy", store)


# --- features ----------------------------------------------------------------

def impute_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers NULL/NaN -> -1, categories NULL -> ''."""
    return impute_features(tables.clicks(spark, data_dir)).drop("click_ts", "conv_ts")


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed numerics scaled by their min and max over all clean clicks."""
    return minmax_scale(impute_features(tables.clicks(spark, data_dir)), tables.scaling(spark, data_dir))


def bucketize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled numerics cut into their left-closed buckets."""
    return bucketize(minmax_scale_job(spark, data_dir))


def hash_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories mapped to MD5 hash buckets; missing ones to NULL."""
    return hash_bucket(tables.clicks(spark, data_dir))


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click: the 8 active one-hot slots and the 9 category buckets."""
    return tables.encoded_clicks(spark, data_dir, keep=["click_id"])


# --- labels ------------------------------------------------------------------

def attribute_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.attribute_labels(tables.clicks(spark, data_dir))


def slice_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """attribute_labels rows with sample time in hours [720, 744)."""
    clicks = tables.clicks(spark, data_dir, 720 * HOUR, 744 * HOUR)
    return labels.slice_time(labels.attribute_labels(clicks), 720, 744)


def snapshot_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.snapshot_labels(tables.clicks(spark, data_dir, 0, datasets.SNAPSHOT))


def mask_unattributed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.mask_unattributed(tables.clicks(spark, data_dir))


def converters_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.converters_only(tables.clicks(spark, data_dir))


def true_negative_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.true_negative_labels(tables.clicks(spark, data_dir))


def delayed_positive_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.delayed_positive_labels(tables.clicks(spark, data_dir))


def survival_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.survival_labels(tables.clicks(spark, data_dir))


# --- sample policies -----------------------------------------------------------

def _policy_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return samples.POLICIES[name](tables.clicks(spark, data_dir))
    job.__name__ = f"{name}_job"
    job.__doc__ = samples.POLICIES[name].__doc__
    return job


samples_window_only_job = _policy_job("samples_window_only")
samples_fake_negative_job = _policy_job("samples_fake_negative")
samples_elapsed_job = _policy_job("samples_elapsed")
samples_elapsed_flagged_job = _policy_job("samples_elapsed_flagged")
samples_elapsed_true_label_job = _policy_job("samples_elapsed_true_label")
samples_two_head_job = _policy_job("samples_two_head")
samples_duplicate_all_job = _policy_job("samples_duplicate_all")
samples_duplicate_at_conversion_job = _policy_job("samples_duplicate_at_conversion")
samples_duplicate_at_click_job = _policy_job("samples_duplicate_at_click")
samples_wait_and_confirm_job = _policy_job("samples_wait_and_confirm")
samples_move_delayed_job = _policy_job("samples_move_delayed")
samples_horizon_job = _policy_job("samples_horizon")


AVAILABILITY_POLICIES = ["window_only", "fake_negative", "elapsed", "elapsed_true_label", "duplicate_all",
                         "duplicate_at_click", "wait_and_confirm", "horizon"]


def sample_availability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy, when each sample could first have been used: once its time has come and its label is known.

    A backtest that trains on samples before that time looks ahead.  The clean
    clicks are written once, so that no task drops repeats for every policy."""
    path = run_dir(spark, "availability") + "/clicks"
    tables.clicks(spark, data_dir).select("click_id", "click_ts", "conv_ts").write.parquet(path)
    clicks = spark.read.parquet(path)
    out = None
    for policy in AVAILABILITY_POLICIES:
        rows = samples.POLICIES[f"samples_{policy}"](clicks, available=True).select(
            F.lit(policy).alias("policy"), "click_id", "emission", "sample_ts", "available_ts", "label")
        out = rows if out is None else out.unionByName(rows)
    return out


# --- datasets ------------------------------------------------------------------

def _dataset_job(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(tables.clicks(spark, data_dir))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


dataset_baseline_job = _dataset_job(datasets.dataset_baseline)
dataset_baseline_censored_job = _dataset_job(datasets.dataset_baseline_censored)
dataset_survival_job = _dataset_job(datasets.dataset_survival)
dataset_tn_dp_job = _dataset_job(datasets.dataset_tn_dp)
dataset_tn_dp_censored_job = _dataset_job(datasets.dataset_tn_dp_censored)
dataset_tn_dp_attributed_job = _dataset_job(datasets.dataset_tn_dp_attributed)
dataset_two_head_job = _dataset_job(datasets.dataset_two_head)
dataset_delay_given_conversion_job = _dataset_job(datasets.dataset_delay_given_conversion)
dataset_delay_attributed_job = _dataset_job(datasets.dataset_delay_attributed)
dataset_two_head_eval_job = _dataset_job(datasets.dataset_two_head_eval)


# --- slices --------------------------------------------------------------------

def tumbling_slices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fake-negative samples over all clicks with their one-hour slice."""
    return slicing.tumbling_slices(samples.samples_fake_negative(tables.clicks(spark, data_dir)))


def ordered_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """tumbling_slices rows ranked in time order and cut into batches of 1024."""
    ranked = slicing.ordered_batches(tumbling_slices_job(spark, data_dir))
    return ranked.select("click_id", "emission", "slice_id", "rank", "batch", "pos")


def seeded_shuffle_job(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """A seeded permutation of dataset_baseline's train rows."""
    train = datasets.dataset_baseline(tables.clicks(spark, data_dir)).where(F.col("split") == "train")
    return slicing.seeded_shuffle(train.select("click_id", "split"), ["click_id", "split"], seed)


def train_test_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed samples of hour h paired with true-labelled clicks of hour h + 1."""
    c = tables.clicks(spark, data_dir)
    return slicing.train_test_schedule(samples.samples_elapsed(c), c)


# --- losses over logged scores -------------------------------------------------------

def _loss_job(source, loss_fn, needed: list[str], **kw):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        rows = source(tables.clicks(spark, data_dir))
        scored = scored_rows(tables.predictions(spark, data_dir), rows, needed)
        return loss_fn(scored, KEY, **kw)
    return job


def _clicks_labelled(c: DataFrame) -> DataFrame:
    return tables.with_label(c).select("click_id", "label")


def _tn_dp_rows(c: DataFrame) -> DataFrame:
    s = Symbols(HOUR, None)
    return c.select("click_id", as_int(~s.conv).alias("tn"), as_int(s.late).alias("dp"),
                    as_int(s.conv).alias("pos"))


def _delay_rows(c: DataFrame) -> DataFrame:
    s = Symbols(HOUR, None)
    return c.where(s.conv).select("click_id", as_int(s.late).alias("label"))


loss_cross_entropy_job = _loss_job(_clicks_labelled, losses.loss_cross_entropy, ["logit"])
loss_fake_negative_weighted_job = _loss_job(samples.samples_fake_negative, losses.loss_fake_negative_weighted,
                                            ["logit"])
loss_fake_negative_corrected_job = _loss_job(samples.samples_fake_negative,
                                             losses.loss_fake_negative_corrected, ["logit"])
loss_elapsed_weighted_job = _loss_job(samples.samples_elapsed_flagged, losses.loss_elapsed_weighted,
                                      ["logit", "tn_logit", "dp_logit"])
loss_label_corrected_job = _loss_job(samples.samples_elapsed_flagged, losses.loss_label_corrected,
                                     ["logit", "tn_logit", "dp_logit"])
loss_duplicate_weighted_job = _loss_job(samples.samples_duplicate_all, losses.loss_duplicate_weighted,
                                        ["logit", "dp_logit"])
loss_duplicate_corrected_job = _loss_job(samples.samples_duplicate_all, losses.loss_duplicate_corrected,
                                         ["logit", "tn_logit", "dp_logit"])
loss_real_negative_weighted_job = _loss_job(samples.samples_wait_and_confirm,
                                            losses.loss_real_negative_weighted, ["logit", "dp_logit"])
loss_exponential_delay_job = _loss_job(labels.survival_labels, losses.loss_exponential_delay,
                                       ["logit", "rate_logit"])
loss_tn_dp_job = _loss_job(_tn_dp_rows, losses.loss_tn_dp, ["tn_logit", "dp_logit"])
loss_delay_probability_job = _loss_job(_delay_rows, losses.loss_cross_entropy, ["dp_logit"], x="dp_logit")
loss_two_head_pretrain_job = _loss_job(datasets.dataset_two_head_eval, losses.loss_two_head_pretrain,
                                       ["in_logit", "out_logit"])
loss_two_head_corrected_job = _loss_job(samples.samples_two_head, losses.loss_two_head_corrected,
                                        ["in_logit", "out_logit"])


# --- metrics over logged scores ------------------------------------------------------

def scored_clicks(spark: SparkSession, data_dir: str, needed: list[str]) -> DataFrame:
    """Logged scores joined to clean clicks with y = conv and the click time."""
    c = tables.with_label(tables.clicks(spark, data_dir)).select("click_id", "click_ts", "conv_ts", "label")
    return scored_rows(tables.predictions(spark, data_dir), c, needed)


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trapezoid ROC area of each model's logged logits."""
    m = metrics.curve_metrics(scored_clicks(spark, data_dir, ["logit"]), KEY, "logit")
    return m.select("model", "n", "positives", "auc")


def pr_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid PR area from (recall 0, precision 1) of each model's logits."""
    m = metrics.curve_metrics(scored_clicks(spark, data_dir, ["logit"]), KEY, "logit")
    return m.select("model", "n", "positives", "pr_auc")


def log_loss_from_logits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.log_loss_from_logits(scored_clicks(spark, data_dir, ["logit"]), KEY)


def log_loss_from_prob_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.log_loss_from_prob(scored_clicks(spark, data_dir, ["logit"]), KEY, sigmoid(F.col("logit")))


def log_loss_from_log_negative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.log_loss_from_log_negative(scored_clicks(spark, data_dir, ["logit"]), KEY,
                                              -softplus(F.col("logit")))


def calibrate_fake_negative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated score p / (1 - p + 1e-8) of every logged logit."""
    p = tables.predictions(spark, data_dir).where(F.col("logit").isNotNull())
    return p.select("click_id", "model", "score_ts",
                    metrics.calibrate_fake_negative(F.col("logit")).alias("score"))


def evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area, PR area, log loss and calibrated log loss per model, from one
    aggregate by (model, logit)."""
    rows = scored_clicks(spark, data_dir, ["logit"])
    curve = metrics.curve_metrics(rows, KEY, "logit", log_loss_of_logit=True)
    calibrated = metrics.log_loss_from_prob(rows, KEY, metrics.calibrate_fake_negative(F.col("logit"))) \
        .select("model", F.col("log_loss").alias("calibrated_log_loss"))
    return (curve.join(calibrated, "model")
            .select("model", "n", "positives", "auc", "pr_auc", "log_loss", "calibrated_log_loss"))


def evaluate_two_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of p_in + p_out, per-head ROC areas and clipped log loss of the sum."""
    rows = scored_clicks(spark, data_dir, ["in_logit", "out_logit"])
    s = Symbols(HOUR, None)
    p_in, p_out = sigmoid(F.col("in_logit")), sigmoid(F.col("out_logit"))
    p_sum = p_in + p_out
    y = F.col("label")
    t = F.lit(True)
    heads = emit(rows, ["model"], [
        {"_keep": t, "curve": F.lit("sum"), "score": p_sum, "y": y},
        {"_keep": t, "curve": F.lit("in_all"), "score": F.col("in_logit"), "y": y},
        {"_keep": t, "curve": F.lit("in"), "score": F.col("in_logit"), "y": as_int(s.early)},
        {"_keep": t, "curve": F.lit("out"), "score": F.col("out_logit"), "y": as_int(s.late)}])
    curves = metrics.curve_metrics(heads, ["model", "curve"], "score", label="y")

    def pick(curve: str, col: str):
        return F.max(F.when(F.col("curve") == curve, F.col(col)))

    wide = curves.groupBy("model").agg(
        pick("sum", "n").alias("n"), pick("sum", "positives").alias("positives"),
        pick("sum", "auc").alias("auc"), pick("sum", "pr_auc").alias("pr_auc"),
        pick("in_all", "auc").alias("auc_in_all"), pick("in", "auc").alias("auc_in"),
        pick("out", "auc").alias("auc_out"))
    ll = metrics.log_loss_from_prob(rows, KEY, p_sum).select("model", "log_loss")
    return wide.join(ll, "model").select("model", "n", "positives", "auc", "pr_auc", "auc_in_all",
                                         "auc_in", "auc_out", "log_loss")


def running_weighted_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metrics per model and their cumulative means weighted by rows."""
    rows = scored_clicks(spark, data_dir, ["logit"]).withColumn(
        "hour", F.floor(F.col("click_ts") / F.lit(HOUR)).cast("bigint"))
    hourly = metrics.curve_metrics(rows, ["model", "hour"], "logit", log_loss_of_logit=True)
    out = metrics.running_weighted_mean(hourly, ["model"], "hour", ["auc", "pr_auc", "log_loss"])
    return out.select("model", "hour", "n", "auc", "pr_auc", "log_loss", "cum_auc", "cum_pr_auc",
                      "cum_log_loss")


def conversion_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click day: clicks, conversions, early conversions and rate."""
    return reports.conversion_rate_by_day(tables.clicks(spark, data_dir)).select(
        "day", "clicks", "conversions", "early_conversions", "rate")


EXPERIMENT_BASELINE = "pretrain"


def experiment_readout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each served model against the baseline's scores of the same clicks.

    The gain in log loss comes with its standard error over the pairs; a model
    scores by the rule of its preset, and models without one are left out.
    Pairs meet by click id; aggregates are combined before they move."""
    c = tables.with_label(tables.clicks(spark, data_dir)).select("click_id", "label")
    scorers = tables.presets(spark, data_dir).select(F.col("method").alias("model"), "scorer").distinct()
    logged = tables.predictions(spark, data_dir).join(scorers, "model")
    one = F.col("logit")
    prob = (F.when(F.col("scorer") == "score", sigmoid(one))
            .when(F.col("scorer") == "calibrate_fake_negative", metrics.calibrate_fake_negative(one))
            .when(F.col("scorer") == "score_two_head", sigmoid(F.col("in_logit")) + sigmoid(F.col("out_logit"))))
    scored = logged.select("click_id", "model", prob.alias("prob")).where("prob IS NOT NULL").join(c, "click_id") \
        .withColumn("loss", metrics.log_loss_term_from_prob(F.col("label"), F.col("prob")))
    base = scored.where(F.col("model") == EXPERIMENT_BASELINE).select(
        "click_id", F.col("prob").alias("base_prob"), F.col("loss").alias("base_loss"))
    pairs = scored.where(F.col("model") != EXPERIMENT_BASELINE).join(base, "click_id")
    gain = F.col("base_loss") - F.col("loss")
    losses_ = pairs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("positives"),
        F.avg("loss").alias("log_loss"), F.avg("base_loss").alias("base_log_loss"),
        (F.stddev_samp(gain) / F.sqrt(F.count(F.lit(1)))).alias("gain_se"))
    both = emit(pairs, ["model", "label"], [
        {"_keep": F.lit(True), "side": F.lit("model"), "p": F.col("prob")},
        {"_keep": F.lit(True), "side": F.lit("base"), "p": F.col("base_prob")}])
    areas = metrics.curve_metrics(both, ["model", "side"], "p").groupBy("model").agg(
        F.max(F.when(F.col("side") == "model", F.col("auc"))).alias("auc"),
        F.max(F.when(F.col("side") == "base", F.col("auc"))).alias("base_auc"))
    return losses_.join(areas, "model").select(
        "model", "n", "positives", "log_loss", "base_log_loss",
        (F.col("base_log_loss") - F.col("log_loss")).alias("gain"), "gain_se", "auc", "base_auc")


# --- scoring with stored models ---------------------------------------------------------

def score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit and probability of every clean click under pretrain version 5."""
    tensors = load_model(tables.model_params(spark, data_dir), "pretrain", 5)
    return score(tables.encoded_clicks(spark, data_dir, keep=["click_id"]), tensors)


def score_two_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-window, out-of-window and summed probabilities under two_head version 5."""
    tensors = load_model(tables.model_params(spark, data_dir), "two_head", 5)
    return score_two_head(tables.encoded_clicks(spark, data_dir, keep=["click_id"]), tensors)


def attach_importance_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed samples with frozen t, q (tn_dp_helper) and p (pretrain) and the
    elapsed-weighted loss weights (a, b)."""
    params = tables.model_params(spark, data_dir)
    enc = tables.encoded_clicks(spark, data_dir, keep=["click_id", "click_ts", "conv_ts"])
    rows = samples.samples_elapsed_flagged(enc, keep=["slots", "cat_buckets"])
    return attach_importance_weights(rows, load_model(params, "pretrain", 5), load_model(params, "tn_dp_helper", 5))


# --- reports --------------------------------------------------------------------------------

def observed_rate_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and policy: seen positive rate against the true attributed rate."""
    return reports.observed_rate_gap(tables.clicks(spark, data_dir))


def window_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.window_coverage(tables.clicks(spark, data_dir))


def delay_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_quantiles(tables.clicks(spark, data_dir))


def conversion_nowcast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions to expect per advertiser and click day, from those known on day 30."""
    return reports.conversion_nowcast(tables.clicks(spark, data_dir, 0, 30 * DAY))


def delay_survival_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click day: share of eventual conversions seen after 1 h .. 30 days."""
    return reports.delay_survival_curve(tables.clicks(spark, data_dir))


def calibration_by_decile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and score decile: mean predicted probability against the
    observed conversion rate of the logged scores."""
    rows = scored_clicks(spark, data_dir, ["logit"])
    return reports.calibration_by_decile(rows, KEY).select("model", "bin", "n", "mean_prob", "observed_rate", "gap")


__all__ = [n for n in dir() if n.endswith("_job") and not n.startswith("_")]
