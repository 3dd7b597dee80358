"""Feed discovery and snapshot ingest jobs."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from odoframe.session import run_folder, use_utc
from odoframe.sources import feeds
from odoframe.sources.tables import append_table, read_table

log = logging.getLogger(__name__)


def list_feed_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed each discovery document advertises in English."""
    use_utc(spark)
    return feeds.list_feeds(read_table(spark, tables, "feed_directory"), "en")


def resolve_status_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Each discovery document's free-vehicle-status url (NULL when it lists none)."""
    use_utc(spark)
    return feeds.resolve_feed(read_table(spark, tables, "feed_directory"))


def ingest(docs: DataFrame, log_path: str, quarantine_path: str) -> dict:
    """Flattens landed status documents, appends them to the raw ping log and quarantines the rest.

    The parsed documents are persisted once so both outputs come from one parse.
    Returns the appended rows and the log's total rows and columns.
    """
    parsed = feeds.parse_snapshots(docs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = feeds.flatten_snapshots(parsed)
        total_rows, total_cols = append_table(rows, log_path)
        bad = feeds.quarantined(parsed)
        bad.write.mode("append").parquet(quarantine_path)
    finally:
        parsed.unpersist()
    return {"log_rows": total_rows, "log_columns": total_cols}


def ingest_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Ingests every landed snapshot into a fresh ping log and returns the log."""
    use_utc(spark)
    out = run_folder(spark, "ingest")
    report = ingest(read_table(spark, tables, "feed_snapshots"), f"{out}/ping_log", f"{out}/quarantine")
    log.info("raw ping log now holds %d rows and %d columns", report["log_rows"], report["log_columns"])
    return spark.read.parquet(f"{out}/ping_log").select(*feeds.PING_LOG_COLUMNS)
