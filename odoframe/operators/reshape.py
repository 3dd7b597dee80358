"""Wide/long reshaping and grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var_name: str = "variable",
         value_name: str = "value") -> DataFrame:
    """Wide to long, one row per input row and value column, NULL values kept.

    ``DataFrame.unpivot`` keeps NULLs (SQL ``UNPIVOT`` would drop them) and
    emits the value columns in the given order.
    """
    return df.unpivot(list(ids), list(values), var_name, value_name)


def scale_columns(df: DataFrame, factors: dict[str, float]) -> DataFrame:
    """Multiplies each named column by its constant factor; NULL stays NULL."""
    return df.select(*[(F.col(c) * F.lit(factors[c])).alias(c) if c in factors else F.col(c) for c in df.columns])


def pivot_grid(long: DataFrame, index: str, columns: str, value: str, column_values: Sequence) -> DataFrame:
    """Long (index, column, value) cells as a wide grid; missing cells are NULL.

    The column values are passed explicitly so Spark does not run an extra
    job to discover them and the grid has a fixed shape.
    """
    return long.groupBy(index).pivot(columns, list(column_values)).agg(F.first(value))
