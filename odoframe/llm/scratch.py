"""Tables an operator writes between its steps, and drops when it no longer needs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odoframe.session import run_folder


class Scratch:
    """One run's folder below the shared checkpoint folder.

    Writing a step and reading it back cuts the lineage: a lost executor repeats
    one step, not the chain.  Only tables this object wrote can be dropped.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._written: set[str] = set()
        self.folder = run_folder(spark, job)

    def write(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path, partitionBy=partition_by)
        self._written.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self._spark._jvm
        for name in self._written & set(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(name)
