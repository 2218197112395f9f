"""General-purpose DataFrame operators that keep per-task memory bounded on skewed data."""
