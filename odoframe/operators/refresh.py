"""Incremental refresh of the staged ping table by local date.

A refresh rewrites only the local dates ``as_of - days + 1 .. as_of``.  Rows
of those dates are staged with each vehicle's previous and next cleaned pings
outside the range as neighbours, so the refreshed dates equal a full build.
The two-date replacement uses static partition overwrite on a catalog table
over the staged folder, which also empties a date that has no rows any more.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoframe.operators import trajectory as tr
from odoframe.sources.tables import read_if_present, write_partitioned


def neighbour_context(base: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Per vehicle: its last cleaned ping before ``lo`` and first after ``hi`` (local dates)."""
    day = F.to_date("last_updated_ct")
    clean = tr.drop_bad_coordinates(base)
    reading = F.struct(F.col("last_updated_utc").alias("_u"), *[F.col(c).alias(f"_{c}") for c in tr.ORDER_TAIL],
                       *[F.col(c) for c in tr.BASE_COLUMNS])
    ends = clean.where((day < F.lit(lo)) | (day > F.lit(hi))).groupBy("bike_id").agg(
        F.max(F.when(day < F.lit(lo), reading)).alias("_before"),
        F.min(F.when(day > F.lit(hi), reading)).alias("_after"))
    both = ends.select(F.explode(F.array("_before", "_after")).alias("_r")).where(F.col("_r").isNotNull())
    return both.select(*[F.col(f"_r.{c}").alias(c) for c in tr.BASE_COLUMNS])


def full_build(base: DataFrame, target: str, tz: str = tr.LOCAL_TZ) -> None:
    """Stages every row and writes the staged table partitioned by local date."""
    staged = tr.stage_pings(base, tz).select(*tr.STAGED_COLUMNS).withColumn("local_date", F.to_date("last_updated_ct"))
    write_partitioned(staged, target, "local_date", ["bike_id", "last_updated_utc"])


def refresh_staged(base: DataFrame, target: str, as_of: dt.date, days: int = 2, tz: str = tr.LOCAL_TZ,
                   table_name: str | None = None, full: bool = False) -> None:
    """Rewrites the local dates ``as_of - days + 1 .. as_of`` of the staged table at ``target``.

    The first run (no table at ``target`` yet) or ``full=True`` builds every date instead.
    """
    spark = base.sparkSession
    if full or read_if_present(spark, target) is None:
        full_build(base, target, tz)
        return
    table_name = table_name or f"staged_refresh_{uuid.uuid4().hex[:12]}"
    rows_view = f"{table_name}_rows"
    lo = as_of - dt.timedelta(days=days - 1)
    day = F.to_date("last_updated_ct")
    rows = base.where((day >= F.lit(lo)) & (day <= F.lit(as_of)))
    staged = tr.stage_pings(rows, tz, context=neighbour_context(base, lo, as_of)).select(*tr.STAGED_COLUMNS)
    # Each refreshed date is inserted separately; stage the range once for all of them.
    staged = staged.withColumn("local_date", F.to_date("last_updated_ct")).persist(StorageLevel.MEMORY_AND_DISK)
    staged.createOrReplaceTempView(rows_view)
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.catalog.createTable(table_name, path=target, source="parquet")
    spark.sql(f"ALTER TABLE {table_name} RECOVER PARTITIONS")
    cols = ", ".join(tr.STAGED_COLUMNS)
    for i in range(days):
        d = (lo + dt.timedelta(days=i)).isoformat()
        spark.sql(f"INSERT OVERWRITE TABLE {table_name} PARTITION (local_date = DATE'{d}') "
                  f"SELECT {cols} FROM {rows_view} WHERE local_date = DATE'{d}' "
                  f"DISTRIBUTE BY bike_id SORT BY bike_id, last_updated_utc")
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.catalog.dropTempView(rows_view)
    staged.unpersist()
