"""A split-block Bloom filter as a small table.

It lets rows whose key isn't on a list pass without a shuffle.  Its size is bounded,
so it can be broadcast for a list of any length; longer lists only raise the share of
false hits, which the exact join that follows removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Odd multipliers; each chooses one bit in one of a block's eight 64-bit words.
WORD_SALTS = (0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31)
#: Blocks have 64 bytes: at most 32 MB.
MOST_BLOCKS = 1 << 19
KEYS_PER_BLOCK = 32


def _bit(hashed: Column, salt: int) -> Column:
    """The bit that the lower half of the hash sets in the word of this salt, as a number with that bit alone."""
    place = F.shiftrightunsigned(hashed.bitwiseAND(F.lit(0x7FFFFFFF)) * F.lit(salt), 20).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _block(hashed: Column, blocks: int) -> Column:
    return F.shiftrightunsigned(hashed, 33) % blocks


def split_by_list(rows: DataFrame, key: Column, listed: DataFrame, listed_col: str) -> tuple[DataFrame, DataFrame]:
    """Splits ``rows`` into those whose key isn't in ``listed`` for certain, and possible hits.

    Rows with a null key are among the former.  ``listed`` is read twice.
    """
    blocks = max(1, min(MOST_BLOCKS, listed.count() // KEYS_PER_BLOCK + 1))
    hashed = F.xxhash64(listed_col)
    table = listed.groupBy(_block(hashed, blocks).alias("_block")).agg(*(F.bit_or(_bit(hashed, s)).alias(f"_w{i}") for i, s in enumerate(WORD_SALTS)))
    bits_set = key.isNotNull()
    for i, salt in enumerate(WORD_SALTS):
        bits_set &= F.col(f"_w{i}").bitwiseAND(_bit(F.col("_hashed"), salt)) != 0
    hashed_rows = rows.withColumn("_hashed", F.xxhash64(key)).withColumn("_at", _block(F.col("_hashed"), blocks))
    tested = hashed_rows.join(F.broadcast(table), F.col("_at") == F.col("_block"), "left").withColumn("_possible", F.coalesce(bits_set, F.lit(False)))
    return tested.where(~F.col("_possible")).select(rows.columns), tested.where("_possible").select(rows.columns)


def without_listed(rows: DataFrame, key_col: str, listed: DataFrame, listed_col: str) -> DataFrame:
    """``rows`` whose key isn't in ``listed``; only those that may be are shuffled.  Null keys stay."""
    passed, possible = split_by_list(rows, F.col(key_col), listed, listed_col)
    return passed.unionByName(possible.join(listed.select(F.col(listed_col).alias("_listed")), F.col(key_col) == F.col("_listed"), "left_anti"))
