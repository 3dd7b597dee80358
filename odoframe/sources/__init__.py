"""Sources and sinks: landed feed documents, headed CSV files, Parquet tables and published layers."""
