"""Continuous ingest of landed status documents into the raw ping log.

Two streaming queries read the landing folder: one appends flattened pings to
the log, the other appends unreadable documents to the quarantine.  Both use
the file sink, whose commit log together with the checkpoint makes every
landed file count exactly once, across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from odoframe.session import use_utc
from odoframe.sources import feeds


def start_snapshot_ingest(spark: SparkSession, landing: str, log_path: str, quarantine_path: str,
                          checkpoint: str, available_now: bool = True,
                          files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Starts the ping-log and quarantine streams over JSON-lines files in ``landing``."""
    use_utc(spark)
    reader = spark.readStream.schema(feeds.LANDED_SNAPSHOT)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    parsed = feeds.parse_snapshots(reader.json(landing))

    def start(df, path, name):
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
        return writer.start(path)

    return [start(feeds.flatten_snapshots(parsed), log_path, "ping_log"),
            start(feeds.quarantined(parsed), quarantine_path, "quarantine")]
