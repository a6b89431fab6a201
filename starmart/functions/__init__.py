"""Column expressions, all composed from Spark built-ins."""
