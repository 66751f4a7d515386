"""How filters of a corpus overlap, over every order in which they could be applied.

Which documents are left after some filters does not depend on the order of
these, so all orders walk through the same lattice: its states are sets of
applied filters, its edges apply one more.  An edge removes the documents
that fail its filter and none of the state it leaves.  Counting the orders
that reach an edge from the empty set, and those that go on from it to the
full set, gives the Shapley value of each filter without listing orders; the
steps of a given order are read from the same edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def orders_through(n: int) -> list[list[int]]:
    """For each set of n filters (bits of the index) and each filter outside it, the orders that apply the filter just then."""
    full = (1 << n) - 1
    reach, leave = [0] * (full + 1), [0] * (full + 1)
    reach[0] = leave[full] = 1
    for state in range(1, full + 1):
        reach[state] = sum(reach[state & ~(1 << f)] for f in range(n) if state >> f & 1)
        rest = full - state
        leave[rest] = sum(leave[rest | 1 << f] for f in range(n) if not rest >> f & 1)
    return [[0 if state >> f & 1 else reach[state] * leave[state | 1 << f] for f in range(n)]
            for state in range(full + 1)]


def lattice_edges(groups: DataFrame, filters: str, part: str, counts: list[str]) -> DataFrame:
    """For each part, state and filter: what the filter removes there, and what it finds to remove at any time.

    groups has a row for each part and set of failed filters (failed, as bits)
    with the columns counts, the first of which counts documents.  Columns:
    part, state, filter (its number), removed_<count> for each of counts,
    kept, fails, only (documents that fail this filter alone), orders (the
    orders through the edge).
    """
    n = len(filters)
    ways = F.array(*[F.array(*[F.lit(w) for w in row]) for row in orders_through(n)])
    bit = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    edges = groups.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1)))) \
        .withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).where(F.col("state").bitwiseAND(bit) == 0)
    fails = F.col("failed").bitwiseAND(bit) != 0
    here = F.col("failed").bitwiseAND(F.col("state")) == 0

    def total(cond: Column, count: str) -> Column:
        return F.sum(F.when(cond, F.col(count)).otherwise(0)).cast("long")

    return edges.groupBy(part, "state", "filter").agg(
        *[total(fails & here, c).alias(f"removed_{c}") for c in counts], total(here & ~fails, counts[0]).alias("kept"),
        total(fails, counts[0]).alias("fails"), total(F.col("failed") == bit, counts[0]).alias("only")) \
        .withColumn("orders", ways[F.col("state")][F.col("filter")])


def audit_filters(groups: DataFrame, filters: str, part: str = "part", counts: list[str] | None = None) -> DataFrame:
    """One row for each part, order of the filters and step.

    filters names each filter by one letter; the order of the letters is that
    of the bits of failed.  counts are columns of groups; the first counts
    documents.  Columns: part, filter_order, step (from 1), kept (documents
    after the step), removed_<count> for each of counts, redundant (documents
    that fail the filter but went before), unique_fails (those that fail only
    this filter) and shapley (what the filter removes, summed over all
    orders).  There are n! orders, so this is for a handful of filters.
    Without groups there are no rows.
    """
    counts = counts or ["documents"]
    edges = lattice_edges(groups, filters, part, counts)
    shapley = edges.groupBy(F.col(part).alias("_part"), F.col("filter").alias("_filter")).agg(
        F.sum(F.col(f"removed_{counts[0]}") * F.col("orders")).cast("long").alias("shapley"))
    steps = [("".join(filters[f] for f in order), k + 1, sum(1 << f for f in order[:k]), f)
             for order in permutations(range(len(filters))) for k, f in enumerate(order)]
    walks = groups.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return edges.join(F.broadcast(walks), ["state", "filter"]) \
        .join(shapley, F.col(part).eqNullSafe(F.col("_part")) & (F.col("filter") == F.col("_filter"))) \
        .select(part, "filter_order", "step", "kept", *[f"removed_{c}" for c in counts],
                (F.col("fails") - F.col(f"removed_{counts[0]}")).alias("redundant"), F.col("only").alias("unique_fails"),
                "shapley")


# The text filters, by their letters; E marks texts that an earlier document has.
FILTERS = "ABCDE"
_NOT_WORD = "[ \\t-\\r]+"


def failed_text_filters(text: Column) -> Column:
    """Bits 0 to 3: under 100 words; under 80 % distinct words; over 10 % of A-Z; a character of #$%&*|."""
    words = F.filter(F.split(text, _NOT_WORD), lambda w: w != "")

    def bits(words: Column) -> Column:
        n = F.size(words)
        capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
        failed = [n < 100, 100 * F.size(F.array_distinct(words)) < 80 * n, 100 * capitals > 10 * F.char_length(text),
                  text.rlike("[#$%&*|]")]
        return sum((F.when(f, F.lit(1 << k)).otherwise(F.lit(0)) for k, f in enumerate(failed)), F.lit(0))

    # transform binds the words to a variable, so that a text is split once.
    return F.transform(F.array(words), bits)[0]


def failed_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """Documents by part and failed filters: the columns part, failed, documents, good and toxic.

    Words are what stands between white space.  A null text is empty and a
    null part is the empty string.  A text fails E if a row with a smaller id
    has it; a row without an id neither fails E nor makes others fail.  good
    and toxic count documents that labels marks so; a document labelled more
    than once counts if any of its labels says so.

    Texts are reduced to digests on the way in, and equal texts to one row for
    each part, so a text that stands in a third of all documents is no hot spot.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.col(f"`{part}`"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(value.cast("binary"), 256)).alias("digest"),
                       failed_text_filters(value).alias("failed"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    each = rows.join(marks, "id", "left").groupBy("digest", "part", "failed", "id").agg(
        F.count("*").alias("documents"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])
    names = ["documents", "good", "toxic"]
    same = each.groupBy("digest", "part", "failed").agg(
        *[F.sum(c).alias(c) for c in names],
        *[F.sum(F.when(F.col("id").isNull(), F.col(c)).otherwise(0)).alias(f"{c}_unknown") for c in names],
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", *names))).alias("first"))
    texts = same.groupBy("digest").agg(F.min("first.id").alias("first_id"),
                                       F.collect_list(F.struct("part", "failed", "first", *names,
                                                               *[f"{c}_unknown" for c in names])).alias("parts"))
    parts = texts.select("first_id", F.inline("parts")).withColumn("is_first", F.col("first.id") == F.col("first_id"))
    pass_e = {c: F.col(f"{c}_unknown") + F.when(F.col("is_first"), F.col(f"first.{c}")).otherwise(0) for c in names}
    both = parts.select("part", F.inline(F.array(
        F.struct(F.col("failed").alias("failed"), *[pass_e[c].alias(c) for c in names]),
        F.struct((F.col("failed") + 16).alias("failed"), *[(F.col(c) - pass_e[c]).alias(c) for c in names]))))
    return both.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in names])
