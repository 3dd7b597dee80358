"""Profiling: column profiles, summary statistics, cardinality, value counts, coverage.

Each profile is one aggregate pass (map-side combined) over the table, turned
into a long (column, statistic) table with ``unpivot``; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odoframe.operators.ranking import exact_quantiles


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: 0-based position, name, simple type, rows, non-NULL and NULL counts."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i, c, df.schema[c].dataType.simpleString()) for i, c in enumerate(cols)],
        "position int, column_name string, data_type string")
    long = wide.select(F.col("_rows").alias("row_count"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"_nn{i}").alias("non_null_count")) for i in range(len(cols))
    ])).alias("_s")).select("row_count", "_s.position", "_s.non_null_count")
    return (meta.join(long, "position")
            .select("position", "column_name", "data_type", F.col("row_count").cast("bigint"),
                    F.col("non_null_count").cast("bigint"),
                    (F.col("row_count") - F.col("non_null_count")).cast("bigint").alias("null_count"))
            .orderBy("position"))


def _long(df: DataFrame, cols: Sequence[str], value_type: str = "double") -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(value_type).alias("value")) for c in cols
    ])).alias("_s")).select("_s.column_name", "_s.value")


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column.

    The table is melted to (column, value) once; moments come from one
    grouped aggregate and quartiles from exact selection in two scans.
    """
    long = _long(df, cols)
    mom = long.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    mom = mom.withColumn("std", F.when(F.col("count") >= 2, F.col("std")))
    q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _o int")
    return (order.join(mom, "column_name", "left").join(q, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std",
                    "min", "q25", "q50", "q75", "max", "_o")
            .orderBy("_o").drop("_o"))


def cardinality(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct non-NULL values per column, and that plus one when a NULL occurs.

    One aggregate with a ``count(DISTINCT c)`` per column: Spark expands the
    rows once per column and de-duplicates in two map-side-combined phases, so
    no column's values meet in one task.  Doubles compare by value.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_distinct(F.col(f"`{c}`")).alias(f"_d{i}"))
        aggs.append(F.max(F.col(f"`{c}`").isNull().cast("int")).alias(f"_h{i}"))
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_o"), F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("d"),
                 F.coalesce(F.col(f"_h{i}"), F.lit(0)).alias("h")) for i, c in enumerate(cols)
    ])).alias("_s")).select("_s.*")
    return (long.select("column_name", F.col("d").cast("bigint").alias("distinct_non_null"),
                        (F.col("d") + F.col("h")).cast("bigint").alias("distinct_with_null"), "_o")
            .orderBy("_o").drop("_o"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a column (NULL included once when present)."""
    return df.select(col).distinct()


def value_counts(df: DataFrame, cols: Sequence[str], slice_name: str = "all") -> DataFrame:
    """Frequency of each non-NULL value per column, values as text."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols
    ])).alias("_s")).select("_s.column_name", "_s.value").where(F.col("value").isNotNull())
    return (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(slice_name).alias("slice"), "column_name", "value", "rows"))


def coverage_by_group(df: DataFrame, keys: Sequence[str], cols: Sequence[str], *more: Column) -> DataFrame:
    """Rows and non-NULL count of every column per group (a NULL key is its own group), then ``more`` aggregates."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                 *[F.count(c).cast("bigint").alias(f"{c}_n") for c in cols], *more)


def missingness(df: DataFrame, keys: Sequence[str], cols: Sequence[str], period: str) -> DataFrame:
    """Which columns are missing together per group, with rows and first and last period."""
    flags = [F.col(c).isNull().alias(f"{c}_missing") for c in cols]
    return (df.select(*keys, period, *flags)
            .groupBy(*keys, *[f"{c}_missing" for c in cols])
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.min(period).alias(f"first_{period}"), F.max(period).alias(f"last_{period}")))
