"""Exact deduplication with the state of a stream.

The digests of arriving texts update keyed state on disk that never expires: per
digest the document that stays, the file that holds its text, and how many rows
had it.  A later run with the same checkpoint folder goes on from that state.
Rows that hit a digest are compared byte by byte with the text that stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoframe.llm.bloom import split_by_list
from odoframe.llm.scratch import Scratch

#: State on disk.  RocksDB would else reserve 4 MB of disk in advance for each partition of the state.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    """Lower-case hex digest of the text in UTF-8; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def update_digest_state(arrivals: DataFrame, checkpoint: str) -> None:
    """Adds the rows of a stream (``digest``, ``id``, ``file``) to the state below ``checkpoint``.

    Takes what has arrived, then stops.  Rows that an earlier call took don't count again.
    """
    spark = arrivals.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        seen = arrivals.groupBy("digest").agg(F.max(F.struct("id", "file")), F.count("*"))
        seen.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_digest_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state as rows: ``digest``, ``keep_id``, ``keep_file`` and ``group_size``."""
    state = spark.read.format("statestore").load(checkpoint)
    keep, rows = state.schema["value"].dataType.names
    return state.select("key.digest", F.col("value")[keep]["id"].alias("keep_id"), F.col("value")[keep]["file"].alias("keep_file"), F.col("value")[rows].alias("group_size"))


def find_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``digest``, ``keep_id`` and ``group_size``.

    Rows with identical texts form a group, in which the largest id stays; null
    counts as empty text.  Rows that repeat an id with the same text are counted each.
    Texts that share a digest but differ are grouped by their bytes.

    One text may have most rows: digests are pre-aggregated before they reach the
    state, and the joins back to the rows are plain equi-joins that Spark can split.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "exact-dedup")
    text = F.coalesce(F.col(text_col), F.lit(""))
    arrived = scratch.write(docs.select(F.col(id_col).alias("id"), digest(F.col(text_col)).alias("digest"), F.input_file_name().alias("file")), "arrived")
    update_digest_state(spark.readStream.schema(arrived.schema).parquet(f"{scratch.folder}/arrived"), f"{scratch.folder}/state")
    state = scratch.write(read_digest_state(spark, f"{scratch.folder}/state"), "groups")
    grouped = scratch.write(arrived.join(state, "digest").select("id", "digest", "keep_id", "keep_file", "group_size"), "grouped")

    shared = scratch.write(state.where("group_size > 1"), "shared")
    rows = docs.select(F.col(id_col).alias("id"), F.input_file_name().alias("file"), digest(F.col(text_col)).alias("digest"), text.alias("text"))
    _, possible = split_by_list(rows, F.col("digest"), shared, "digest")
    hits = possible.join(shared, "digest")
    stays = hits.where(F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("file") == F.col("keep_file"))).groupBy("digest").agg(F.min("text").alias("stays"))
    stays = scratch.write(stays, "stays")
    # nothing is grouped right after the join, so that Spark can split a text that most rows have
    different = scratch.write(hits.select("digest", "text").join(stays, "digest").where("text != stays").select("digest"), "different")
    differing = scratch.write(different.distinct(), "differing")
    scratch.drop("arrived", "groups", "stays", "different")
    if differing.isEmpty():
        return grouped.drop("keep_file")

    rows = rows.drop("file").join(differing, "digest")
    by_bytes = rows.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    regrouped = rows.join(by_bytes, ["digest", "text"]).select("id", "digest", "keep_id", "group_size")
    return grouped.drop("keep_file").join(differing, "digest", "left_anti").select(regrouped.columns).unionByName(regrouped)


def drop_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, that of the largest id; columns stay as they are."""
    shared = find_copies(docs, id_col=id_col, text_col=text_col).where("group_size > 1").select(F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep_id")).distinct()
    passed, possible = split_by_list(docs.withColumn("_digest", sha256(F.col(text_col))), F.col("_digest"), shared, "_digest")
    single = possible.join(shared, "_digest", "left_anti")
    stays = possible.join(shared, (possible["_digest"] == shared["_digest"]) & F.col(id_col).eqNullSafe(F.col("_keep_id")), "left_semi")
    return passed.unionByName(single).unionByName(stays.dropDuplicates(["_digest"])).select(docs.columns)
