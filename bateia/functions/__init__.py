"""Column expressions for dates, money, text and casts, using only built-in Spark functions."""
