"""Feature encoding: imputation, min-max scaling, bucketing and hashing.

The encoded form of a click is two short integer lists: ``slots`` - one
active one-hot slot per numeric feature - and ``cat_buckets`` - one hash
bucket per categorical feature (NULL when the category is missing).  Linear
models over these 1,560 inputs (1,488 one-hot slots plus one 8-value
embedding per category) are scored and trained from them.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belated.functions.expr import md5_bucket
from belated.sources.click_log import CAT_COLS, NUM_COLS

# One-hot bucket counts of the eight numeric features, in column order.
NUM_BUCKETS = [64, 16, 128, 64, 128, 64, 512, 512]
# Hash bucket counts of the nine categorical features, in column order.
CAT_BUCKETS = [512, 128, 256, 256, 64, 256, 256, 16, 256]
# Width of each category embedding.
EMBED_DIM = 8

SLOT_OFFSETS = [0] + list(accumulate(NUM_BUCKETS))[:-1]
NUM_SLOTS = sum(NUM_BUCKETS)                       # 1,488
INPUT_DIM = NUM_SLOTS + EMBED_DIM * len(CAT_BUCKETS)  # 1,560

SCALED_COLS = [f"x_{k}" for k in range(8)]
BUCKET_COLS = [f"b_{k}" for k in range(8)]
HASH_COLS = [f"h_{k}" for k in range(9)]


def impute_features(clicks: DataFrame) -> DataFrame:
    """Missing numbers (NULL or NaN) become -1.0, missing categories ''.

    Every other string is kept byte for byte: the texts 'null' or 'N/A' are
    values, and case, blanks and Unicode form are unchanged.
    """
    num = [F.when(F.col(c).isNull() | F.isnan(c), F.lit(-1.0)).otherwise(F.col(c)).alias(c)
           for c in NUM_COLS]
    cat = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in CAT_COLS]
    others = [c for c in clicks.columns if c not in NUM_COLS and c not in CAT_COLS]
    return clicks.select(*others, *num, *cat)


def fit_minmax(imputed: DataFrame) -> DataFrame:
    """One row holding min_k and max_k of every numeric column.

    A single global aggregate: each task keeps 16 running values, so the
    result is one row whatever the data size.
    """
    aggs = []
    for k, c in enumerate(NUM_COLS):
        aggs += [F.min(c).alias(f"min_{k}"), F.max(c).alias(f"max_{k}")]
    return imputed.agg(*aggs)


def minmax_scale(imputed: DataFrame, fitted: DataFrame | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """x_k = (value - min_k) / (max_k - min_k); a constant column gives 0.

    ``fitted`` is the one-row result of :func:`fit_minmax` (by default fitted
    on ``imputed`` itself).  It is joined as a broadcast cross join of exactly
    one row, so the scan of ``imputed`` is never shuffled.
    """
    fitted = fit_minmax(imputed) if fitted is None else fitted
    keep = ["click_id"] if keep is None else keep
    joined = imputed.crossJoin(F.broadcast(fitted))
    scaled = []
    for k, c in enumerate(NUM_COLS):
        lo, hi = F.col(f"min_{k}"), F.col(f"max_{k}")
        scaled.append(F.coalesce(F.try_divide(F.col(c) - lo, hi - lo), F.lit(0.0)).alias(f"x_{k}"))
    return joined.select(*keep, *scaled)


def nearest_cut(x: Column, n: int) -> Column:
    """The number j of the cut point j/(n-1) that is nearest to x, from 0 to n - 2."""
    at = F.floor(F.least(x, F.lit(1.0)) * F.lit(float(n - 1)) + F.lit(0.5))
    return F.least(F.greatest(at, F.lit(0)), F.lit(n - 2)).cast("int")


def bucket_at(x: Column, cut: Column, n: int) -> Column:
    """The bucket on x's side of its nearest cut point, which is computed as a
    double, so a value exactly on a cut always lands in the bucket the cut opens."""
    return cut + (x >= cut / F.lit(float(n - 1))).cast("int")


def bucketize(scaled: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """b_k = left-closed bucket of x_k for the cut points j/(n-1), j = 0..n-2, of its n = NUM_BUCKETS[k] buckets.

    Bucket 0 holds x < 0, bucket j holds (j-1)/(n-1) <= x < j/(n-1) and the
    last bucket holds x >= (n-2)/(n-1).  One comparison for each value keeps
    the generated code short enough for the JVM to compile.
    """
    keep = ["click_id"] if keep is None else keep
    cuts = scaled.select(*keep, *SCALED_COLS, *[nearest_cut(F.col(f"x_{k}"), n).alias(f"_c{k}") for k, n in enumerate(NUM_BUCKETS)])
    return cuts.select(*keep, *[bucket_at(F.col(f"x_{k}"), F.col(f"_c{k}"), n).alias(f"b_{k}") for k, n in enumerate(NUM_BUCKETS)])


def hash_bucket(clicks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """h_k = MD5 bucket of cat_k, NULL when cat_k is NULL or ''."""
    keep = ["click_id"] if keep is None else keep
    return clicks.select(*keep, *[md5_bucket(F.col(c), n).alias(f"h_{k}")
                                  for k, (c, n) in enumerate(zip(CAT_COLS, CAT_BUCKETS))])


def slots_column() -> Column:
    """The 8 active one-hot slots offset_k + b_k, ascending."""
    return F.array(*[(F.lit(off) + F.col(f"b_{k}")).cast("int") for k, off in enumerate(SLOT_OFFSETS)])


def cat_buckets_column() -> Column:
    return F.array(*[F.col(f"h_{k}").cast("int") for k in range(9)])


def assemble_features(bucketed: DataFrame, hashed: DataFrame) -> DataFrame:
    """Join bucketed numerics and hashed categories into the encoded lists."""
    return (bucketed.join(hashed, "click_id")
            .select("click_id", slots_column().alias("slots"), cat_buckets_column().alias("cat_buckets")))


def encode_clicks(clicks: DataFrame, fitted: DataFrame | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """All encoding steps as narrow projections over the clicks (no join).

    Output: ``keep`` columns plus ``slots`` and ``cat_buckets``.  Scaling
    uses ``fitted`` (one row from :func:`fit_minmax`; by default fitted on
    the clicks themselves), broadcast as a one-row cross join.
    """
    keep = list(clicks.columns) if keep is None else keep
    passthrough = [c for c in keep if c not in NUM_COLS and c not in CAT_COLS]
    imputed = impute_features(clicks)
    fitted = fit_minmax(imputed) if fitted is None else fitted
    scaled = minmax_scale(imputed, fitted, keep=passthrough + CAT_COLS)
    bucketed = bucketize(scaled, keep=passthrough + CAT_COLS)
    # Over a list, the hash is generated once and not for each category, so that the JVM compiles what is generated.
    hashes = F.zip_with(F.array(*CAT_COLS), F.array(*map(F.lit, CAT_BUCKETS)), md5_bucket)
    return bucketed.select(*passthrough, slots_column().alias("slots"), hashes.alias("cat_buckets"))


def _packed(values: list[Column], sizes: list[int]) -> Column:
    """Whole numbers from 0 to below their size, or NULL, side by side in one."""
    shifts = [0] + list(accumulate(n.bit_length() for n in sizes))[:-1]
    parts = [F.shiftleft(F.coalesce(v + F.lit(1), F.lit(0)).cast("bigint"), at) for v, at in zip(values, shifts)]
    return reduce(lambda a, b: a.bitwiseOR(b), parts)


def _unpacked(packed: str, sizes: list[int]) -> list[Column]:
    shifts = [0] + list(accumulate(n.bit_length() for n in sizes))[:-1]
    parts = [F.shiftright(packed, at).bitwiseAND(F.lit((1 << n.bit_length()) - 1)).cast("int") for n, at in zip(sizes, shifts)]
    return [F.when(v > 0, v - F.lit(1)) for v in parts]


FEATURES = {"buckets": NUM_BUCKETS, "hashes": CAT_BUCKETS[:5], "more_hashes": CAT_BUCKETS[5:]}


def packed_features(slots: str = "slots", cats: str = "cat_buckets") -> list[Column]:
    """The encoded features of a click as three whole numbers, named as in FEATURES."""
    buckets = [F.col(slots)[k] - F.lit(off) for k, off in enumerate(SLOT_OFFSETS)]
    hashes = [F.col(cats)[k] for k in range(9)]
    return [_packed(v, sizes).alias(name) for v, (name, sizes) in zip((buckets, hashes[:5], hashes[5:]), FEATURES.items())]


def unpacked_arrays(packed: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Slots [B, 8] and category buckets [B, 9] (-1 = missing) of the numbers that :func:`packed_features` makes."""
    columns = []
    for name, sizes in FEATURES.items():
        rest = packed[name]
        for n in sizes:
            columns.append((rest & ((1 << n.bit_length()) - 1)).astype(np.int16) - np.int16(1))
            rest = rest >> n.bit_length()
    return (np.stack(columns[:8], axis=1) + np.array(SLOT_OFFSETS, np.int16), np.stack(columns[8:], axis=1))


def distinct_encoded(encoded: DataFrame) -> DataFrame:
    """One row per click of encoded rows whose repeats are copies.

    The encoded features fit into three whole numbers, which a hash aggregate
    can hold.  Lists and texts would have to be sorted, twice."""
    keep = [c for c in encoded.columns if c not in ("slots", "cat_buckets")]
    one = encoded.select(*keep, *packed_features()).dropDuplicates(["click_id"])
    buckets, *hashes = [_unpacked(name, sizes) for name, sizes in FEATURES.items()]
    slots = [(F.lit(off) + b).cast("int") for off, b in zip(SLOT_OFFSETS, buckets)]
    return one.select(*keep, F.array(*slots).alias("slots"), F.array(*hashes[0], *hashes[1]).alias("cat_buckets"))
