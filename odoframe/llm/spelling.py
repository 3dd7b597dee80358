"""Grouping spelling variants: words that differ by one character, found with a variable-length gram index.

A gram here is what a word has outside a gap: some first characters and some last ones.
One edit inside the gap leaves the gram as it is.  Every word starts with two grams, its
first half and its last half, and an edit affects only one of them, so two near words have a
gram in common.  A gram that many words have selects little: it is pruned from the index and
replaced by two longer ones, each with half of the gap, of which an edit again affects only
one.  Words that meet in a kept gram are verified.

Whether a gram is pruned depends on nothing but how many words have it, so near words always
agree on the grams they share.  Lists are short whatever the vocabulary: the pairs to verify
grow with the number of words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoframe.llm.scratch import Scratch

#: Grams that more words have are pruned and extended.
LONGEST_LIST = 24


def _grams(rows: DataFrame) -> DataFrame:
    """Adds the gram of each row: a hash of the characters before and after the gap, and of where it lies.

    ``length`` and the gap (``low`` to ``high``) are those of the shorter words; a word that
    is one longer (``longer``) has one character more inside the gap.
    """
    after = F.expr("right(word, length - high)")
    return rows.withColumn("gram", F.xxhash64("length", "low", "high", F.expr("left(word, low)"), after))


def _halve(rows: DataFrame) -> DataFrame:
    """Two rows for each: one with either half of its gap."""
    middle = F.expr("(low + high) div 2").cast("int")
    gaps = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))
    return rows.withColumn("gap", F.explode(gaps)).select("word", "n", "length", "longer", F.col("gap.low").alias("low"), F.col("gap.high").alias("high"))


def near_words(words: DataFrame, scratch: Scratch, longest_list: int = LONGEST_LIST) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character.

    ``words`` has distinct ``word`` with ``n``; returns ``word``, ``n``, ``near`` and ``near_n``, each pair in both directions.
    """
    size = F.length("word")
    shorter = F.explode(F.array(F.struct(size.alias("length"), F.lit(False).alias("longer")), F.struct((size - 1).alias("length"), F.lit(True).alias("longer"))))
    rows = words.withColumn("as", shorter).select("word", "n", "as.*", F.lit(0).alias("low"), F.col("as.length").alias("high"))
    rows, found, step = _grams(_halve(rows)), [], 0
    while True:
        rows = scratch.write(rows, f"grams-{step}")
        crowded = rows.where("high - low > 1").groupBy("gram").agg(F.count("*").alias("words")).where(F.col("words") > longest_list).select("gram")
        crowded = scratch.write(crowded, f"crowded-{step}")
        kept = rows.join(crowded, "gram", "left_anti")
        left = kept.where("not longer").select("gram", "word", "n")
        right = kept.select("gram", F.col("word").alias("near"), F.col("n").alias("near_n"), "longer")
        pairs = left.join(right, "gram").where("(longer or word < near) and levenshtein(word, near, 1) = 1")
        found.append(scratch.write(pairs.select("word", "n", "near", "near_n"), f"pairs-{step}"))
        extended = None if crowded.isEmpty() else _grams(_halve(rows.join(crowded, "gram", "left_semi")))
        if extended is None:
            break
        rows, step = extended, step + 1
    once = reduce(DataFrame.unionByName, found).distinct()
    pairs = scratch.write(once.unionByName(once.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))), "near")
    scratch.drop(*(f"{name}-{k}" for name in ("grams", "crowded", "pairs") for k in range(step + 1)))
    return pairs


def follow_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word`` and ``root`` for rows of ``word`` and ``form``: the last form that forms lead to.

    Every round doubles how far a word sees, so long chains take few rounds.
    """
    seen, step = scratch.write(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        onwards = seen.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = scratch.write(seen.join(onwards, "root", "left"), f"onwards-{step}")
        done = joined.where("further is not null").isEmpty()
        step += 1
        seen = scratch.write(joined.select("word", F.coalesce("further", "root").alias("root")), f"roots-{step}")
        scratch.drop(f"onwards-{step - 1}", f"roots-{step - 1}")
        if done:
            return seen


def group_variants(words: DataFrame, *, word_col: str = "word", count_col: str | None = None, least_length: int = 7, least_count: int = 2,
                   times_commoner: int = 10, longest_list: int = LONGEST_LIST) -> DataFrame:
    """Finds for every word the commoner one that it is probably a misspelling of.

    Rows are occurrences, or counted ones with ``count_col``; repeated rows add up, nulls are
    left out.  Words need ``least_length`` characters and ``least_count`` occurrences.
    Returns ``word``, ``n``, ``n_near`` (words one edit away), ``form`` (the commonest of
    these if at least ``times_commoner`` times commoner; the first in code-point order of
    equally common ones), ``form_n`` and ``root`` (where forms lead in the end, or the word
    itself).
    """
    scratch = Scratch(words.sparkSession, "spelling")
    occurrences = F.sum(count_col) if count_col else F.count("*")
    counted = words.select(F.col(word_col).alias("word"), *([count_col] if count_col else [])).where((F.length("word") >= least_length) & F.col("word").isNotNull())
    counted = scratch.write(counted.groupBy("word").agg(occurrences.cast("long").alias("n")).where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    around = near_words(counted, scratch, longest_list).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = F.when(-F.col("best.less") >= times_commoner * F.col("n"), F.col("best"))
    joined = counted.join(around, "word", "left").withColumn("best", formed)
    named = scratch.write(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")), "named")
    roots = follow_forms(named.where("form is not null"), scratch)
    result = scratch.write(named.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word")), "result")
    scratch.drop("words", "near", "named")
    return result
