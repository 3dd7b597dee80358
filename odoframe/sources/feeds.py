"""Landed feed documents: discovery directories and vehicle-status snapshots.

Documents arrive as JSON text in a ``body`` column (one row per landed file).
They are parsed with explicit schemas by ``from_json``, so a malformed or
truncated document yields NULL fields instead of failing the job, and is
routed to a quarantine table by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odoframe.functions.time import epoch_to_text

FEED = T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])
DIRECTORY_SCHEMA = T.StructType([
    T.StructField("data", T.MapType(T.StringType(), T.StructType([
        T.StructField("feeds", T.ArrayType(FEED))]))),
])
VEHICLE = T.StructType([
    T.StructField("bike_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("is_reserved", T.BooleanType()),
    T.StructField("is_disabled", T.BooleanType()),
    T.StructField("vehicle_type_id", T.StringType()),
    T.StructField("pricing_plan_id", T.StringType()),
])
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("last_updated", T.LongType()),
    T.StructField("data", T.StructType([T.StructField("bikes", T.ArrayType(VEHICLE))])),
])
# The landed-file record: one status document per row.
LANDED_SNAPSHOT = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("system_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
PING_LOG_COLUMNS = [
    "snapshot_id", "system_id", "bike_id", "vehicle_type_id", "lat", "lon", "is_reserved", "is_disabled",
    "pricing_plan_id", "last_updated", "ingested_at",
]
# Feed that lists free vehicles and their positions.
STATUS_FEED = "free_bike_status"


def _feeds(body, lang: str):
    return F.from_json(body, DIRECTORY_SCHEMA)["data"][lang]["feeds"]


def list_feeds(docs: DataFrame, lang: str = "en") -> DataFrame:
    """One (position, name, url) row per entry of ``data.<lang>.feeds``, as stored."""
    return docs.select("directory_id", "system_id", F.posexplode(_feeds(F.col("body"), lang))).select(
        "directory_id", "system_id", F.col("pos").cast("int").alias("position"),
        F.col("col.name").alias("name"), F.col("col.url").alias("url"))


def resolve_feed(docs: DataFrame, name: str = STATUS_FEED, lang: str = "en") -> DataFrame:
    """Per document: the first url listed under ``name``, single quotes removed; NULL if none."""
    first = F.try_element_at(F.filter(_feeds(F.col("body"), lang), lambda f: f["name"] == F.lit(name)), F.lit(1))
    return docs.select("directory_id", "system_id", "fetched_at",
                       F.replace(first["url"], F.lit("'"), F.lit("")).alias("url"))


def parse_snapshots(docs: DataFrame) -> DataFrame:
    """Adds ``_doc`` (the parsed document) and ``_readable`` (it holds a ``data.bikes`` array)."""
    parsed = docs.withColumn("_doc", F.from_json("body", SNAPSHOT_SCHEMA))
    return parsed.withColumn("_readable", F.coalesce(F.col("_doc.data.bikes").isNotNull(), F.lit(False)))


def flatten_snapshots(parsed: DataFrame) -> DataFrame:
    """One raw ping row per vehicle of every readable document, stamped with its poll time.

    Nothing is de-duplicated: a document landed twice gives its rows under both ids.
    """
    return (parsed.where("_readable")
            .select("snapshot_id", "system_id", F.col("received_at").alias("ingested_at"),
                    epoch_to_text(F.col("_doc.last_updated")).alias("last_updated"),
                    F.explode("_doc.data.bikes").alias("v"))
            .select("snapshot_id", "system_id", "v.bike_id", "v.vehicle_type_id", "v.lat", "v.lon",
                    "v.is_reserved", "v.is_disabled", "v.pricing_plan_id", "last_updated", "ingested_at"))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Documents that do not parse or hold no ``data.bikes`` array, by id."""
    return parsed.where(~F.col("_readable")).select("snapshot_id", "system_id", "received_at")
