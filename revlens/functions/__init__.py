"""Column expressions and statistics built only from Spark's native functions."""
