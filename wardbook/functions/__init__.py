"""Column expressions built only from native Spark functions, with no Python UDFs."""
