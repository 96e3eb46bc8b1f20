"""Column expressions that use only Spark built-in functions, so nothing runs in a Python worker."""
