"""Table schemas, Parquet readers and writers, and the position-topic connectors."""
