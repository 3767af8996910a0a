"""Data sources and sinks: delimited files, Parquet datasets, the lake and databases."""
