"""Column expressions for money, dates, text and JSON, using only Spark built-in functions."""
