"""Column expressions: keys, codes, casts, time ranges and their SQL-function forms."""
