"""Mixing sources to target weights by Pareto order sampling.

A mix gives every source a target number of words.  A document first gets the
whole copies its source can afford for all; the rest of the target is a sample
without replacement.  Documents are ranked by the odds of a random number
divided by their inclusion odds, and taken in that order until the words are
reached, so the size of the sample is fixed and documents with higher odds are
likelier.  The random numbers are hashes: reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odoframe.llm.scratch import Scratch
from odoframe.llm.text import count_words

#: Ranks are whole numbers below 2**RANK_BITS; their leading BUCKET_BITS choose a bucket.
RANK_BITS = 52
BUCKET_BITS = 14


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` of all words.  No target exceeds ``most_copies`` of its source; the
    excess goes to the others by weight.  With sources sorted by how soon they
    fill up, the words per unit of weight left to the others peak where the last
    full source has been set aside.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
    before, onwards = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(ordered) - 1) % len(weights) + 1
    return (
        sizes.withColumn("_weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
        .withColumn("_most", F.col("source_size") * float(most_copies))
        .withColumn("_fills_at", F.col("_most") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
        .withColumn("_level", F.max(F.col("_left") / F.sum("_weight").over(onwards)).over(everything))
        .select("source", "source_size", F.least("_most", F.col("_level") * F.col("_weight")).alias("target"))
    )


def _rank(key: Column, odds: Column, seed: int) -> Column:
    """Pareto rank: a random number's odds over ``odds``, mapped back to a whole number.

    The source's own inclusion odds are the same for all its documents and don't change their order.
    """
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 64 - RANK_BITS) + 0.5) / F.lit(float(1 << RANK_BITS))
    return F.floor(u / (u + (1 - u) * odds) * float(1 << RANK_BITS)).cast("long")


def mix(docs: DataFrame, weights: tuple[float, ...], share: float, most_copies: int = 2, *, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", odds_col: str | None = None, seed: int = 0) -> DataFrame:
    """Returns ``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``copies`` is how often the mix takes the document, ``taken`` the words that
    makes.  Each source's taken words miss its target by half a document at most.
    ``odds_col`` makes documents likelier (null or not above 0: 1).  Null texts have
    no words.  A document without words is taken with its neighbours in rank.
    Rows that repeat id and text share a rank and are taken together.  Input
    columns with the names of the added ones are replaced.

    A source may hold most rows: its cutoff comes from word totals per bucket of
    ranks, and only the bucket in which the target is reached is sorted.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    scratch = Scratch(docs.sparkSession, "mixing")
    odds = F.when(F.col(odds_col) > 0, F.col(odds_col).cast("double")) if odds_col else F.lit(None).cast("double")
    rank = _rank(F.xxhash64(id_col, text_col), F.coalesce(odds, F.lit(1.0)), seed)
    sized = scratch.write(docs.select(F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"), rank.alias("rank")), "sized")
    bucket = F.shiftright("rank", RANK_BITS - BUCKET_BITS)

    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = scratch.write(targets.withColumn("whole", whole.cast("long")).withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size")), "targets")

    totals = sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    up_to = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    reached = (
        totals.withColumn("upto", F.sum("words").over(up_to)).alias("b")
        .join(targets.alias("t"), F.expr("b.source <=> t.source"))
        .where("upto >= extra and upto - words < extra")
        .select("t.source", "bucket", "extra", (F.col("upto") - F.col("words")).alias("below"))
    )
    inside = sized.withColumn("bucket", bucket).alias("r").join(reached.alias("b"), F.expr("r.source <=> b.source and r.bucket = b.bucket"))
    ranked = Window.partitionBy("b.source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    cutoffs = (
        inside.select("b.source", "b.bucket", "rank", "size", "extra", (F.col("below") + F.sum("size").over(ranked)).alias("upto"))
        .groupBy("source", "bucket")
        .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("extra"), F.col("rank"))).alias("last"))
        .select("source", F.coalesce("last", F.shiftleft("bucket", RANK_BITS - BUCKET_BITS) - 1).alias("cutoff"))
    )
    plan = scratch.write(
        targets.alias("t").join(cutoffs.alias("c"), F.expr("t.source <=> c.source"), "left")
        .select(F.col("t.source").alias("_source"), "source_size", "target", "whole", F.coalesce("cutoff", F.lit(-1)).alias("_cutoff")), "plan")
    scratch.drop("sized", "targets")

    return (
        docs.withColumn("size", count_words(F.col(text_col))).withColumn("_rank", rank)
        .join(plan, F.col(source_col).eqNullSafe(F.col("_source")))
        .withColumn("copies", F.col("whole") + (F.col("_rank") <= F.col("_cutoff")).cast("long"))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select(*docs.columns, "size", "source_size", "target", "copies", "taken")
    )
