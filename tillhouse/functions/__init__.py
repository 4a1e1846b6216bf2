"""Column expressions built entirely from native Spark SQL functions, with no Python UDFs."""
