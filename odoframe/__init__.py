"""odoframe: Spark-native vehicle-telemetry pipelines and distributed statistics.

Every operator takes and returns a Spark DataFrame (sinks take a path too), so
operators compose with ``DataFrame.transform`` and run on a cluster unchanged.

Subpackages
-----------
functions   Column expressions: time zones, great-circle distance, safe ratios,
            normal and Student-t distribution helpers.
sources     Landed feed documents, CSV files, Parquet tables and sinks.
operators   Cleaning, trajectory staging, trip detection, profiling, reshaping,
            distributions, resampling and regression.
plans       The end-to-end jobs (fleet marts, listings, panel, rainfall), each a
            function of a Spark session and the folder that holds the tables.
streaming   Structured Streaming versions of ingest, cleaning and trip upkeep.
"""

__version__ = "0.1.0"
