"""Jobs: each reads a folder of tables and returns the job's result DataFrame.

A table folder holds ``trip_records.parquet``, ``taxi_zones.parquet``,
``gps_pings.parquet`` and ``gps_messages.parquet``.
"""
