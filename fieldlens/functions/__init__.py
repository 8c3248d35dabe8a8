"""Column expressions built only from native Spark SQL functions."""
