"""Column-level helpers built only from Spark's native expressions (no Python UDFs)."""
