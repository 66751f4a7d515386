"""Time slices, exact distributed ranking, batches and seeded shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from belated.functions.expr import join_groups
from belated.operators.symbols import HOUR
from belated.session import run_dir

# Bits of a shuffle key that number its range: 65,536 ranges at every size.
RANGE_BITS = 16


def tumbling_slices(samples: DataFrame, width: int = HOUR, ts: str = "sample_ts",
                    origin: int = 0) -> DataFrame:
    """slice_id = floor((ts - origin) / width); rows past the log end keep their number."""
    return samples.withColumn("slice_id", F.floor((F.col(ts) - F.lit(origin)) / F.lit(width)).cast("bigint"))


def in_ranges(rows: DataFrame, order: list[str], ranges: int | None = None) -> DataFrame:
    """rows in even ranges of ``order``, numbered upwards by ``_bucket``.

    The ranges are the partitions of a distributed sort (``ranges`` of them; by
    default as many as shuffles have, fewer for little data), so even one group
    with most of the rows is spread over all tasks.  They are written once,
    since another sort might draw other boundaries.
    """
    spread = rows.repartitionByRange(*[ranges] * bool(ranges), *[F.col(c) for c in order])
    path = f"{run_dir(rows.sparkSession, 'ranges')}/rows"
    spread.withColumn("_bucket", F.spark_partition_id()).write.parquet(path)
    return rows.sparkSession.read.schema(T.StructType([*rows.schema, T.StructField("_bucket", T.IntegerType())])).parquet(path)


def distributed_rank(df: DataFrame, partition: list[str], order: list[str], name: str = "rank",
                     ranges: int | None = None) -> DataFrame:
    """Exact 1-based rank of each row by ``order`` within ``partition``.

    ``order`` must make rows unique within a partition.  Instead of one
    window over a whole partition (one task per partition, however large),
    rows are ranked inside their range and shifted by the row counts of the
    lower ranges, taken from a small per-range table.
    """
    return rank_in_ranges(in_ranges(df, [*partition, *order], ranges), partition, order, name)


def rank_in_ranges(bucketed: DataFrame, partition: list[str], order: list[str], name: str = "rank") -> DataFrame:
    """Exact 1-based rank by ``order`` within ``partition`` of rows whose
    ``_bucket`` numbers ranges of that order."""
    part = list(partition) + ["_bucket"]
    local = bucketed.withColumn("_local", F.row_number().over(
        Window.partitionBy(*part).orderBy(*[F.col(c) for c in order])))
    sizes = bucketed.groupBy(*part).agg(F.count(F.lit(1)).alias("_size"))
    below = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(below), F.lit(0))).drop("_size")
    return (join_groups(local, offsets, part)
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_bucket", "_local", "_offset"))


def ordered_batches(sliced: DataFrame, batch_size: int = 1024) -> DataFrame:
    """Rank rows within each slice by (sample_ts, emission, click_id) and cut
    them into batches of ``batch_size``; the short last batch is kept."""
    ranked = distributed_rank(sliced, ["slice_id"], ["sample_ts", "emission", "click_id"])
    batch = F.floor((F.col("rank") - F.lit(1)) / F.lit(batch_size)).cast("bigint")
    return ranked.withColumn("batch", batch).withColumn(
        "pos", (F.col("rank") - F.lit(1) - F.col("batch") * F.lit(batch_size)).cast("int"))


def shuffle_key(seed: int, cols: list[str]) -> Column:
    """A seeded pseudo-random sort key depending only on the row's values."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def seeded_shuffle(rows: DataFrame, key_cols: list[str], seed: int = 0, within: list[str] | None = None) -> DataFrame:
    """position = 0..N-1, a permutation fixed by the seed and the key values.

    The order is by (hash(seed, keys), keys) - the same on any partitioning,
    file order or cluster - and ranked exactly without a single-task sort: the
    hash is uniform, so its highest bits cut the rows into even ranges.
    With ``within`` (for example a slice id) each group is shuffled on its
    own and positions restart at 0 per group.
    """
    keyed = rows.withColumn("_h", shuffle_key(seed, key_cols))
    ranges = keyed.withColumn("_bucket", F.shiftright("_h", 64 - RANGE_BITS))
    ranked = rank_in_ranges(ranges, list(within or []), ["_h"] + key_cols, name="_r")
    return ranked.withColumn("position", (F.col("_r") - F.lit(1)).cast("bigint")).drop("_h", "_r")


def train_test_schedule(train_samples: DataFrame, clicks: DataFrame, first_step: int = 720,
                        last_step: int = 1438, width: int = HOUR) -> DataFrame:
    """Pair policy samples of slice h (train) with the clicks of slice h + 1
    (test, true label conv) for h = first_step..last_step."""
    h = F.floor(F.col("sample_ts") / F.lit(width)).cast("int")
    train = (train_samples.withColumn("step", h)
             .where((F.col("step") >= first_step) & (F.col("step") <= last_step))
             .select("step", F.lit("train").alias("role"), "click_id", "emission", "sample_ts", "label"))
    c = F.col("click_ts")
    test = (clicks.withColumn("step", (F.floor(c / F.lit(width)) - F.lit(1)).cast("int"))
            .where((F.col("step") >= first_step) & (F.col("step") <= last_step))
            .select("step", F.lit("test").alias("role"), "click_id", F.lit(1).alias("emission"),
                    c.alias("sample_ts"),
                    F.when(F.col("conv_ts").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("label")))
    return train.unionByName(test)
