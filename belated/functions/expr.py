"""Numerically stable Column expressions used by losses, metrics and scoring.

Everything here stays inside Spark's JVM expressions (whole-stage codegen);
none of it is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower clip for probabilities before taking a logarithm.
PROB_FLOOR = 1e-20


def softplus(x: Column) -> Column:
    """ln(1 + exp(x)), exact and finite for any finite x."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def neg_log_sigmoid(x: Column) -> Column:
    """-ln(sigmoid(x)) = softplus(-x): the loss of a positive at logit x."""
    return softplus(-x)


def neg_log_one_minus_sigmoid(x: Column) -> Column:
    """-ln(1 - sigmoid(x)) = softplus(x): the loss of a negative at logit x."""
    return softplus(x)


def sigmoid(x: Column) -> Column:
    """1 / (1 + exp(-x)) without overflow for large |x|."""
    e = F.exp(-F.abs(x))
    return F.when(x >= 0, F.lit(1.0) / (F.lit(1.0) + e)).otherwise(e / (F.lit(1.0) + e))


def clip_prob(p: Column) -> Column:
    """min(1, max(1e-20, p))."""
    return F.least(F.lit(1.0), F.greatest(F.lit(PROB_FLOOR), p))


def log_add_exp(a: Column, b: Column) -> Column:
    """ln(exp(a) + exp(b)) computed stably."""
    return F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))


def cross_entropy_logit(y: Column, x: Column) -> Column:
    """y * L+(x) + (1 - y) * L-(x) for a 0/1 target y and logit x."""
    yd = y.cast("double")
    return yd * neg_log_sigmoid(x) + (F.lit(1.0) - yd) * neg_log_one_minus_sigmoid(x)


def clipped_log_loss(y: Column, p: Column) -> Column:
    """-(y ln clip(p) + (1-y) ln clip(1-p))."""
    yd = y.cast("double")
    return -(yd * F.log(clip_prob(p)) + (F.lit(1.0) - yd) * F.log(clip_prob(F.lit(1.0) - p)))


def flag(cond: Column) -> Column:
    """A boolean condition as an INT 0/1; NULL conditions count as false."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def md5_bucket(s: Column, n: int | Column) -> Column:
    """Bucket of a string: first 8 hex digits of MD5(UTF-8 bytes) mod n.

    NULL and the empty string have no bucket (NULL).  The rule is a fixed
    function of the exact bytes, so equal strings always share a bucket.
    """
    h = F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")
    return F.when(s.isNull() | (s == F.lit("")), F.lit(None).cast("int")).otherwise(
        (h % (n if isinstance(n, Column) else F.lit(n))).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """``ts`` truncated to a multiple of ``seconds`` since the epoch (UTC hour
    or day), independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / F.lit(seconds)) * F.lit(seconds))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join a table of one row per group to ``rows``; a NULL key is a group like any other."""
    renamed = groups.select(*[F.col(k).alias(f"_of_{k}") for k in keys], *[c for c in groups.columns if c not in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return rows.join(renamed, same, how).drop(*[f"_of_{k}" for k in keys])
