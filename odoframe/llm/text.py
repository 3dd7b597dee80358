"""Words of a text, as every operator here counts them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters between words: the space and the ASCII control characters from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"


def count_words(text: Column) -> Column:
    """Number of words; null and blank texts have none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).cast("long")
