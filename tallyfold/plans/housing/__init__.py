"""Profile and clean imported property sales data."""
