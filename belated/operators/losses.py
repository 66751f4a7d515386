"""Loss aggregates over scored sample rows.

Most losses are ``mean(a * L+(x) + b * L-(x))`` where x is a logit,
L+ = -ln sigmoid(x), L- = -ln(1 - sigmoid(x)), and the weights (a, b) depend
on the sample's label and, for the corrected losses, on p = sigmoid(x) and on
frozen helper probabilities.  Weights are values only (no gradient flows
through them), so a trainer needs just (a, b) per row: the gradient in x is
(a + b) * p - a.

Each function takes scored rows (sample rows joined to logits) and grouping
keys and returns one row per group with ``n`` and the loss columns.  The
aggregation is a plain ``groupBy().agg()``, partially aggregated on the map
side, so a group holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belated.functions.expr import (cross_entropy_logit, log_add_exp, neg_log_one_minus_sigmoid,
                                    neg_log_sigmoid, sigmoid, softplus)

Weights = tuple[Column, Column]


def _pos(label: str = "label") -> Column:
    return F.col(label) == F.lit(1)


def _ab(pos: Column, a_pos: Column, b_pos: Column, a_neg: Column, b_neg: Column) -> Weights:
    return (F.when(pos, a_pos).otherwise(a_neg).cast("double"),
            F.when(pos, b_pos).otherwise(b_neg).cast("double"))


ONE, ZERO, TWO = 1.0, 0.0, 2.0


def weights_cross_entropy(x: Column, label: str = "label") -> Weights:
    """Positive (1, 0), negative (0, 1)."""
    return _ab(_pos(label), ONE, ZERO, ZERO, ONE)


def weights_fake_negative_weighted(x: Column, label: str = "label") -> Weights:
    """Positive (1 + p, 0), negative (0, 1 - p^2)."""
    p = sigmoid(x)
    return _ab(_pos(label), ONE + p, ZERO, ZERO, ONE - p * p)


def weights_fake_negative_corrected(x: Column, label: str = "label") -> Weights:
    """Positive (1, 0), negative (p^2, 1 - p^2)."""
    p = sigmoid(x)
    return _ab(_pos(label), ONE, ZERO, p * p, ONE - p * p)


def weights_elapsed(x: Column, q: Column, t: Column, label: str = "label") -> Weights:
    """Positive (1 + q, 0), negative (0, (1 + q) t)."""
    return _ab(_pos(label), ONE + q, ZERO, ZERO, (ONE + q) * t)


def weights_label_corrected(x: Column, q: Column, t: Column, label: str = "label",
                            typed_positives: bool = False, is_immediate: str = "is_immediate") -> Weights:
    """Every positive (2 + q, 0); negative (z q, (1 - z)(1 + q)) with z = 1 - t.

    With ``typed_positives`` immediate positives get (1 + q, 0) and delayed
    positives (1, 0) instead.
    """
    z = ONE - t
    a_pos = ((F.when(F.col(is_immediate) == 1, ONE + q).otherwise(ONE)) if typed_positives
             else TWO + q)
    return _ab(_pos(label), a_pos, ZERO, z * q, (ONE - z) * (ONE + q))


def weights_duplicate(x: Column, r: Column, label: str = "label", importance_ratios: bool = False) -> Weights:
    """Positive (2 (2 - r), 0); negative (0, (1 - p) / (1 - p + r / 2)).

    With ``importance_ratios`` the weights are the importance ratios of the
    duplicated distribution with q = p r: positive p / (p - q / 2) and
    negative (1 - p) / (1 - p + q / 2).
    """
    p = sigmoid(x)
    if importance_ratios:
        q = p * r
        return _ab(_pos(label), F.coalesce(F.try_divide(p, p - q / TWO), F.lit(0.0)), ZERO, ZERO,
                   F.coalesce(F.try_divide(ONE - p, ONE - p + q / TWO), F.lit(0.0)))
    return _ab(_pos(label), TWO * (TWO - r), ZERO, ZERO,
               F.coalesce(F.try_divide(ONE - p, ONE - p + r / TWO), F.lit(0.0)))


def weights_duplicate_corrected(x: Column, r: Column, t: Column, label: str = "label") -> Weights:
    """Positive (2 + r, 0); negative (z r, (1 - z)(1 + r)) with z = 1 - t."""
    z = ONE - t
    return _ab(_pos(label), TWO + r, ZERO, z * r, (ONE - z) * (ONE + r))


def weights_real_negative(x: Column, q: Column, label: str = "label") -> Weights:
    """k = 2 - p + q: positive (k, 0); negative (0, k (1 - p) / (2 (1 - p) + q))."""
    p = sigmoid(x)
    k = TWO - p + q
    return _ab(_pos(label), k, ZERO, ZERO,
               F.coalesce(F.try_divide(k * (ONE - p), TWO * (ONE - p) + q), F.lit(0.0)))


def weighted_loss(scored: DataFrame, x: Column, weights: Weights, keys: list[str]) -> DataFrame:
    """n and mean(a L+(x) + b L-(x)) per group."""
    a, b = weights
    term = a * neg_log_sigmoid(x) + b * neg_log_one_minus_sigmoid(x)
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(term).alias("loss"))


def exponential_delay_nll(x: Column, rate_logit: Column, event: Column, duration: Column) -> Column:
    """Per-row negative log-likelihood of the exponential delay model.

    lambda = softplus(rate_logit), u = duration.  Converted: L+(x) - ln(lambda)
    + lambda u.  Not converted: -ln(1 - p + p exp(-lambda u)), as a
    log-sum-exp of ln(1 - p) = -L-(x) and ln p - lambda u = -L+(x) - lambda u.
    """
    lam = softplus(rate_logit)
    lam_u = lam * duration
    # softplus(r) = exp(r) up to rounding for very negative r, where it would underflow to 0.
    log_lam = F.when(rate_logit < -40, rate_logit).otherwise(F.log(lam))
    converted = neg_log_sigmoid(x) - log_lam + lam_u
    censored = -log_add_exp(-neg_log_one_minus_sigmoid(x), -neg_log_sigmoid(x) - lam_u)
    return F.when(event == 1, converted).otherwise(censored)


def loss_exponential_delay(scored: DataFrame, keys: list[str], x: str = "logit",
                           rate: str = "rate_logit", event: str = "event",
                           duration: str = "duration") -> DataFrame:
    term = exponential_delay_nll(F.col(x), F.col(rate), F.col(event), F.col(duration))
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(term).alias("loss"))


def masked_mean(values: Column, mask: Column) -> Column:
    """sum(mask * values) / sum(mask), NULL when the mask sums to 0."""
    m = mask.cast("double")
    return F.try_divide(F.sum(m * values), F.sum(m))


def loss_tn_dp(scored: DataFrame, keys: list[str], tn_logit: str = "tn_logit",
               dp_logit: str = "dp_logit") -> DataFrame:
    """Masked real-negative cross-entropy (mask 1 - pos + dp) plus the mean
    delayed-positive cross-entropy."""
    mask = F.lit(1) - F.col("pos") + F.col("dp")
    return (scored.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 masked_mean(cross_entropy_logit(F.col("tn"), F.col(tn_logit)), mask).alias("tn_loss"),
                 F.avg(cross_entropy_logit(F.col("dp"), F.col(dp_logit))).alias("dp_loss"))
            .withColumn("loss", F.col("tn_loss") + F.col("dp_loss")))


def loss_two_head_pretrain(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Mean cross-entropy of the in head on in_label plus that of the out head on out_label."""
    return (scored.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(cross_entropy_logit(F.col("in_label"), F.col("in_logit"))).alias("in_loss"),
                 F.avg(cross_entropy_logit(F.col("out_label"), F.col("out_logit"))).alias("out_loss"))
            .withColumn("loss", F.col("in_loss") + F.col("out_loss")))


def loss_two_head_corrected(scored: DataFrame, keys: list[str], out_corrected: bool = True) -> DataFrame:
    """In head: cross-entropy on label over rows with in_mask.  Out head: the
    fake-negative-corrected loss on out_label over all rows (plain
    cross-entropy when ``out_corrected`` is False)."""
    xo = F.col("out_logit")
    a, b = (weights_fake_negative_corrected(xo, "out_label") if out_corrected
            else weights_cross_entropy(xo, "out_label"))
    out_term = a * neg_log_sigmoid(xo) + b * neg_log_one_minus_sigmoid(xo)
    return (scored.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 masked_mean(cross_entropy_logit(F.col("label"), F.col("in_logit")),
                             F.col("in_mask")).alias("in_loss"),
                 F.avg(out_term).alias("out_loss"))
            .withColumn("loss", F.col("in_loss") + F.col("out_loss")))


def _single(weight_fn: Callable[..., Weights], *helpers: str) -> Callable[[DataFrame, list[str]], DataFrame]:
    def run(scored: DataFrame, keys: list[str], x: str = "logit") -> DataFrame:
        args = [sigmoid(F.col(h)) for h in helpers]
        return weighted_loss(scored, F.col(x), weight_fn(F.col(x), *args), keys)
    run.__doc__ = weight_fn.__doc__
    return run


loss_cross_entropy = _single(weights_cross_entropy)
loss_fake_negative_weighted = _single(weights_fake_negative_weighted)
loss_fake_negative_corrected = _single(weights_fake_negative_corrected)
# Helper heads read from logged logits: q = sigmoid(dp_logit), t = sigmoid(tn_logit).
loss_elapsed_weighted = _single(weights_elapsed, "dp_logit", "tn_logit")
loss_label_corrected = _single(weights_label_corrected, "dp_logit", "tn_logit")
loss_duplicate_weighted = _single(weights_duplicate, "dp_logit")
loss_duplicate_corrected = _single(weights_duplicate_corrected, "dp_logit", "tn_logit")
loss_real_negative_weighted = _single(weights_real_negative, "dp_logit")
