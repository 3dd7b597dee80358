"""Row and value cleaning rules expressed as Column predicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exclude_rows(df: DataFrame, rules: Sequence[Column]) -> DataFrame:
    """Removes rows matching any rule; a rule that evaluates to NULL (missing key) keeps the row."""
    out = df
    for rule in rules:
        out = out.where(~F.coalesce(rule, F.lit(False)))
    return out


def impute_where(df: DataFrame, col: str, value, condition: Column) -> DataFrame:
    """Fills NULLs of ``col`` with ``value`` only on rows matching ``condition``."""
    return df.withColumn(col, F.when(F.coalesce(condition, F.lit(False)) & F.col(col).isNull(), F.lit(value))
                         .otherwise(F.col(col)))


def nullify_where(df: DataFrame, col: str, condition: Column) -> DataFrame:
    """Blanks a value known to be wrong, keeping the row."""
    return df.withColumn(col, F.when(F.coalesce(condition, F.lit(False)), F.lit(None)).otherwise(F.col(col)))


def row_total(cols: Sequence[str]) -> Column:
    """Sum across columns; NULL when any term is NULL."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def every_nth_period(col: str, start: int, stop: int, step: int) -> Column:
    """Predicate for periods start, start + step, ... strictly below stop."""
    c = F.col(col)
    return (c >= start) & (c < stop) & (F.pmod(c - F.lit(start), F.lit(step)) == 0)
