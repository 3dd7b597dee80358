"""Reading and publishing tables.

Published layers follow one rule: a view is registered for cheap layers, and
heavier layers are written as Parquet tables (fully rebuilt, or with only some
date partitions replaced).  Writing a layer and reading it back is also how a
job cuts its lineage, so a lost executor never recomputes the whole chain.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoframe.session import run_folder, shared_root


# Bytes of a table's files for each partition that shuffles start with, and the most of these partitions.
SHUFFLE_BYTES = 1 << 20
MOST_PARTITIONS = 10_000
# Compressed bytes up to which adaptive execution joins partitions: sorted, they take some 25 times as much memory.
JOINED_BYTES = 32 << 20
# Bytes of files that a task scans: the rows of a log that it combines before a shuffle take some 30 times as much memory.
SCANNED_BYTES = 16 << 20


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scans ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def size_shuffles(spark: SparkSession, folder: str, name: str) -> None:
    """Lets the session's scans and shuffles have enough partitions for ``<folder>/<name>.parquet``.

    With a fixed number, a task's share grows with the table until it spills.  Adaptive
    execution joins partitions that turn out small, up to a size that a task can sort in
    memory, and scans are split so that a task can combine its rows in memory; a larger
    number of partitions and sizes that the session sets stay.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    size = path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    present = int(spark.conf.get(setting, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if present < (wanted := min(MOST_PARTITIONS, size // SHUFFLE_BYTES)):
        spark.conf.set(setting, str(wanted))
    for limit, size in (("spark.sql.adaptive.advisoryPartitionSizeInBytes", JOINED_BYTES), ("spark.sql.files.maxPartitionBytes", SCANNED_BYTES)):
        if spark.conf.get(limit, None) is None:
            spark.conf.set(limit, str(size))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is none; any other error is raised, so it can't pass for a missing table."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or an empty one
            raise
        return None


def files_version(scan: DataFrame) -> str:
    """A digest of the files behind ``scan``: their paths, sizes and times of change.  Reads no columns."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files, digest = scan.select(file.alias("file")).distinct().agg(F.count("*"), F.hex(F.bit_xor("file"))).first()
    return f"{files}-{digest}"


def publish_once(spark: SparkSession, name: str, write: Callable[[str], object]) -> str:
    """Path of the layer ``name``; ``write(path)`` makes it if no earlier job did.

    A finished layer is entered in a small table, so readers never see a half-written
    one.  Of two jobs that write it at once, each leaves a whole copy and later readers
    agree on one.
    """
    finished = f"{shared_root(spark)}/odoframe/layers/{name}"
    entries = read_if_present(spark, finished)
    if entries is not None:
        return entries.agg(F.min("path")).first()[0]
    path = run_folder(spark, name)
    write(path)
    spark.range(1, numPartitions=1).select(F.lit(path).alias("path")).write.mode("append").parquet(finished)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, below: str) -> Iterator[str]:
    """A new folder below ``below`` for the tables of one step, deleted when the step ends."""
    path = f"{below.rstrip('/')}/{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publishes a layer as a temporary view and returns it."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Fully rebuilds the table at ``path`` and returns it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str, sort_cols: list[str]) -> None:
    """Writes ``df`` partitioned by ``partition_col``, rows sorted by ``sort_cols`` inside each file.

    Rows are rebalanced on the partition column: adaptive execution splits large
    partitions and joins small ones by their measured size, so files are neither tiny
    nor written by a single task, and the input is computed once.
    """
    (df.hint("rebalance", partition_col).sortWithinPartitions(partition_col, *sort_cols)
     .write.mode("overwrite").partitionBy(partition_col).parquet(path))


def append_table(df: DataFrame, path: str) -> tuple[int, int]:
    """Appends rows to the table at ``path`` without de-duplicating.

    Returns the target's total (rows, columns) after the append, the figures
    the ingest job reports.
    """
    df.write.mode("append").parquet(path)
    target = df.sparkSession.read.parquet(path)
    return target.count(), len(target.columns)
