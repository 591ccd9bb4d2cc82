"""tripstream: taxi-trip telemetry analytics on Spark.

Trip records are joined to zone outlines, expanded into one position per trip
second, published as per-minute JSON messages, and ingested with Structured
Streaming into an append-only served table.  Every job is a Spark DataFrame
plan over a folder of Parquet tables; nothing is gathered on the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
