"""Exact ranking metrics and log losses per group.

``curve_metrics`` computes the exact trapezoid ROC area and PR area of every
group (for example every model) in a fixed number of distributed passes:

1. rows collapse to one row per distinct (group, score) with positive and
   negative counts - a map-side combined aggregate, so ties merge and a
   group holding a third of all rows costs one row per distinct score;
2. these rows are sorted by group and score into even ranges, one for each
   task, and written once;
3. running counts are taken inside each (group, range) only, and the counts
   of all higher ranges are added from a small per-range table.

No window spans more than a range, and the table of range totals has a few
rows for each task.  It carries no broadcast hint, so adaptive execution
broadcasts it only after measuring it.  The PR curve's previous point follows
from (TP - pos, FP - neg) of the same row, so no cross-range lag is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from belated.functions.expr import clip_prob, join_groups, neg_log_one_minus_sigmoid, neg_log_sigmoid, sigmoid
from belated.operators.slicing import in_ranges


def _score_counts(df: DataFrame, keys: list[str], score: str, label: str,
                  logit: str | None) -> DataFrame:
    """(keys, score) -> pos, neg and, for a logit score, the log-loss sum."""
    y = F.col(label).cast("long")
    aggs = [F.sum(y).alias("pos"), F.sum(F.lit(1) - y).alias("neg")]
    scored = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    grouped = scored.groupBy(*keys, F.col(score).alias("_s")).agg(*aggs)
    if logit is not None:
        x = F.col("_s")
        grouped = grouped.withColumn(
            "_ll", F.col("pos") * neg_log_sigmoid(x) + F.col("neg") * neg_log_one_minus_sigmoid(x))
    return grouped


def curve_metrics(df: DataFrame, keys: list[str], score: str, label: str = "label",
                  log_loss_of_logit: bool = False, ranges: int | None = None) -> DataFrame:
    """Per group: n, positives, auc (ROC), pr_auc and optionally log_loss.

    ``score`` is any ordered score; only its order matters and equal scores
    tie.  ``log_loss_of_logit`` adds the mean cross-entropy treating the score
    as a logit.  Areas are NULL for a group with one class only.
    ``ranges`` sets the number of ranges.
    """
    g = _score_counts(df, keys, score, label, "_s" if log_loss_of_logit else None)
    part = keys + ["_bucket"]
    gb = in_ranges(g, [*keys, "_s"], ranges)
    run = Window.partitionBy(*part).orderBy(F.col("_s").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = (gb.withColumn("_tp", F.sum("pos").over(run))
             .withColumn("_fp", F.sum("neg").over(run)))
    per_bucket = gb.groupBy(*part).agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = (per_bucket
               .withColumn("_tp0", F.coalesce(F.sum("_bp").over(above), F.lit(0)))
               .withColumn("_fp0", F.coalesce(F.sum("_bn").over(above), F.lit(0)))
               .withColumn("_P", F.sum("_bp").over(whole))
               .withColumn("_N", F.sum("_bn").over(whole))
               .select(*part, "_tp0", "_fp0", "_P", "_N"))
    joined = join_groups(local, offsets, part)
    tp = F.col("_tp0") + F.col("_tp")
    fp = F.col("_fp0") + F.col("_fp")
    pos, neg = F.col("pos"), F.col("neg")
    big_p, big_n = F.col("_P").cast("double"), F.col("_N").cast("double")
    roc_term = pos.cast("double") * (big_n - fp + F.lit(0.5) * neg)
    prec = tp / (tp + fp)
    tp_prev, fp_prev = tp - pos, fp - neg
    prec_prev = F.when(tp_prev + fp_prev == 0, F.lit(1.0)).otherwise(tp_prev / (tp_prev + fp_prev))
    pr_term = F.try_divide(pos.cast("double"), big_p) * (prec + prec_prev) / F.lit(2.0)
    aggs = [F.sum(pos + neg).alias("n"), F.sum(pos).alias("positives"),
            F.sum(roc_term).alias("_roc"), F.sum(pr_term).alias("_pr"),
            F.first("_P").alias("_P1"), F.first("_N").alias("_N1")]
    if log_loss_of_logit:
        aggs.append(F.sum("_ll").alias("_ll"))
    out = joined.groupBy(*keys).agg(*aggs)
    one_class = (F.col("_P1") == 0) | (F.col("_N1") == 0)
    cols = [*keys, F.col("n").cast("bigint").alias("n"), F.col("positives").cast("bigint").alias("positives"),
            F.when(one_class, F.lit(None).cast("double"))
             .otherwise(F.col("_roc") / (F.col("_P1").cast("double") * F.col("_N1").cast("double")))
             .alias("auc"),
            F.when(one_class, F.lit(None).cast("double")).otherwise(F.col("_pr")).alias("pr_auc")]
    if log_loss_of_logit:
        cols.append((F.col("_ll") / F.col("n")).alias("log_loss"))
    return out.select(*cols)


def log_loss_from_logits(df: DataFrame, keys: list[str], logit: str = "logit",
                         label: str = "label") -> DataFrame:
    """n and mean y L+ + (1 - y) L- per group, exact for logits of +-1000."""
    y = F.col(label).cast("double")
    x = F.col(logit)
    term = y * neg_log_sigmoid(x) + (F.lit(1.0) - y) * neg_log_one_minus_sigmoid(x)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(term).alias("log_loss"))


def log_loss_term_from_prob(y: Column, p: Column) -> Column:
    yd = y.cast("double")
    return -(yd * F.log(clip_prob(p)) + (F.lit(1.0) - yd) * F.log(clip_prob(F.lit(1.0) - p)))


def log_loss_from_prob(df: DataFrame, keys: list[str], prob: Column, label: str = "label") -> DataFrame:
    """Mean log loss with p and 1 - p each clipped to [1e-20, 1]."""
    term = log_loss_term_from_prob(F.col(label), prob)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(term).alias("log_loss"))


def log_loss_from_log_negative(df: DataFrame, keys: list[str], log_neg: Column,
                               label: str = "label") -> DataFrame:
    """Input s = ln P(y = 0): -mean((1 - y) s + y ln clip(1 - clip(exp s)))."""
    y = F.col(label).cast("double")
    term = (F.lit(1.0) - y) * log_neg + y * F.log(clip_prob(F.lit(1.0) - clip_prob(F.exp(log_neg))))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), (-F.avg(term)).alias("log_loss"))


def calibrate_fake_negative(logit: Column) -> Column:
    """p / (1 - p + 1e-8): undoes the fake-negative bias; exceeds 1 above p = 0.5."""
    p = sigmoid(logit)
    return p / (F.lit(1.0) - p + F.lit(1e-8))


def conversion_rate(df: DataFrame, keys: list[str], label: str = "label") -> DataFrame:
    """Count and share of positives per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("samples"),
                                 F.count_if(F.col(label) == 1).alias("positives")) \
        .withColumn("rate", F.col("positives") / F.col("samples"))


def running_weighted_mean(per_slice: DataFrame, group: list[str], order: str,
                          metrics: list[str], weight: str = "n") -> DataFrame:
    """Cumulative (not sliding) mean of each metric weighted by ``weight``.

    cum_m = sum(m * n) / (1e-8 + sum(n)) over this group's slices up to and
    including the current one, counting only slices where m is not NULL; NULL
    when there are none.  The window spans one group's slices (one row per
    slice), never the underlying rows.
    """
    w = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per_slice
    for m in metrics:
        n_ok = F.when(F.col(m).isNotNull(), F.col(weight)).cast("double")
        num = F.sum(F.col(m) * F.col(weight).cast("double")).over(w)
        den = F.sum(n_ok).over(w)
        out = out.withColumn(f"cum_{m}", F.when(den.isNull(), F.lit(None).cast("double"))
                             .otherwise(num / (F.lit(1e-8) + den)))
    return out
