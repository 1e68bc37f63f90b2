"""Table sources and sinks: Parquet, CSV or JSON directories, and SQL databases."""
