"""Machine learning on Spark. Spark handles partitioning and aggregation; NumPy does the per-task computation."""
