"""Column expressions based on Spark's built-in functions, and conversions between Arrow and NumPy."""
