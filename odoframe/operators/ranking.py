"""Exact order statistics without a single-task stage.

Spark's exact ``percentile`` merges every distinct value of a group in one
task, and an unpartitioned window numbers all rows in one task.  Both break on
a large column.  :func:`value_ranks` instead gives every distinct value of a
group its position among the group's sorted values:

1. count the distinct values per group (map-side combined);
2. cut each group's distinct values into order-preserving buckets on
   approximate quantile edges, so each bucket holds a bounded slice;
3. a running sum over the (small) bucket totals gives each bucket's offset,
   and a running sum inside each bucket gives each value's position.

ECDF positions derive from those.  :func:`exact_quantiles` needs no positions of
all values: it only ranks those near the quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odoframe.session import run_folder
from odoframe.sources.tables import write_table

DEFAULT_BUCKETS = 64
# Rows over this number bound the rank error of the sketches that narrow a quantile down.
DEFAULT_ACCURACY = 10_000
# Positions of a repeated value are written out in pieces of this many, dealt over the tasks.
POSITIONS_PER_PIECE = 100_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is a group)."""
    if not keys:
        return left.join(F.broadcast(right), F.lit(True), how)  # the right side is one row about all of the left
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_ranks(df: DataFrame, keys: Sequence[str], value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group and distinct non-NULL value: ``_cnt`` occurrences, ``_below`` values
    strictly smaller in the group and ``_n`` non-NULL values in the group."""
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        edges = counts.groupBy(*keys).agg(F.percentile_approx(value, probs, 10000).alias("_edges"))
        counts = join_null_safe(counts, edges, keys).withColumn(
            "_b", F.size(F.filter("_edges", lambda e: e < F.col(value)))).drop("_edges")
    else:
        counts = counts.withColumn("_b", F.lit(0))
    totals = counts.groupBy(*keys, "_b").agg(F.sum("_cnt").alias("_bt"))
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    totals = totals.select(
        *keys, "_b",
        F.coalesce(F.sum("_bt").over(group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_bt").over(group).alias("_n"),
    )
    ranked = join_null_safe(counts, totals, keys + ["_b"])
    inside = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return ranked.select(
        *keys, value, "_cnt", "_n",
        (F.col("_off") + F.coalesce(F.sum("_cnt").over(inside), F.lit(0))).alias("_below"),
    )


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles by linear interpolation at 0-based position ``p * (n - 1)``.

    Returns one row per group with ``n`` and one double column per probability
    (named ``q_<i>`` unless ``names`` is given).

    Two scans: a mergeable sketch per group first narrows each quantile to a range
    of about ``4 / accuracy`` of the rows; then values inside the ranges are counted
    one by one, and all others only per stretch between ranges.  The ranges are written
    as a table, so that Spark knows their size when it joins them to the rows.
    """
    keys = list(keys)
    names = list(names) if names else [f"q_{i}" for i in range(len(probs))]
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    v = F.col("_v")
    inner = sorted({float(p) for p in probs if 0 < p < 1})
    slot, inside = F.lit(0), F.lit(False)
    if inner:
        # the sketch errs by 1 / accuracy of the rows at most
        ends = [min(1.0, max(0.0, p + side * 2 / accuracy)) for p in inner for side in (-1, 1)]
        ranges = rows.groupBy(*keys).agg(F.percentile_approx("_v", ends, accuracy).alias("_ends"))
        known = write_table(ranges, run_folder(df.sparkSession, "quantile-ranges"))
        rows = join_null_safe(rows, known, keys)
        edges = [F.col("_ends")[i] for i in range(len(ends))]
        slot = reduce(add, [(e < v).cast("int") for e in edges])
        inside = reduce(or_, [v.between(low, high) for low, high in zip(edges[::2], edges[1::2])])
    counts = rows.groupBy(*keys, slot.alias("_slot"), F.when(inside, v).alias("_one")).agg(
        F.count("*").alias("_cnt"), F.min("_v").cast("double").alias("_min"), F.max("_v").cast("double").alias("_max"))
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    # values outside the ranges are below those inside that have the same slot
    upto = F.sum("_cnt").over(group.orderBy("_slot", F.col("_one").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.select(*keys, "_min", "_max", (upto - F.col("_cnt")).alias("_first"), (upto - 1).alias("_last"),
                           F.sum("_cnt").over(group).alias("n"))

    def value_at(place: Column) -> Column:
        same = (F.col("_min") == F.col("_max")) & place.between(F.col("_first"), F.col("_last"))
        return F.max(F.when(same | (place == F.col("_first")), F.col("_min")).when(place == F.col("_last"), F.col("_max")))

    places = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    found = placed.groupBy(*keys).agg(
        F.max("n").alias("n"), *(value_at(side(at)).alias(f"_{end}_{name}") for name, at in zip(names, places)
                                 for end, side in (("low", F.floor), ("high", F.ceil))))
    missed = F.raise_error(F.lit("a quantile lies outside the range its sketch gave")).cast("double")
    return found.select(*keys, "n", *(
        F.when(F.col("n") > 0, F.coalesce(F.col(f"_low_{name}") + (F.col(f"_high_{name}") - F.col(f"_low_{name}")) * (at - F.floor(at)), missed)).alias(name)
        for name, at in zip(names, places)))


def ecdf_positions(df: DataFrame, keys: Sequence[str], value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per non-NULL value with its 1-based ``position`` in sorted order.

    Equal values take successive positions (unlike ``cume_dist``); ``n`` is the
    group's count.  One value may have most rows: its positions are made in pieces.
    """
    keys = list(keys)
    first, last = F.col("_below") + 1, F.col("_below") + F.col("_cnt")
    pieces = value_ranks(df, keys, value, buckets).select(
        *keys, F.col(value).cast("double").alias("value"), F.col("_n").cast("bigint").alias("n"), last.alias("_last"),
        F.explode(F.sequence(first, last, F.lit(POSITIONS_PER_PIECE).cast("bigint"))).alias("_first"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pieces.repartition(tasks, *keys, "_first").select(
        *keys, "value", "n",
        F.explode(F.sequence("_first", F.least("_last", F.col("_first") + POSITIONS_PER_PIECE - 1))).alias("position"))


def rank_ascending(df: DataFrame, partition: Sequence[str], value: str, name: str = "rank") -> DataFrame:
    """Ascending rank inside each partition, ties sharing the lowest rank; NULL stays NULL."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).asc_nulls_last())
    return df.withColumn(name, F.when(F.col(value).isNotNull(), F.rank().over(w)))
