"""Headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Reads a headed, comma-separated file; an empty field is NULL.

    Without ``schema`` the types are inferred from the text (one extra pass);
    pass a schema for production scans.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST").option("nullValue", "")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
