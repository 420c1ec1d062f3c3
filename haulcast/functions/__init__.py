"""Column expression helpers that take and return columns without triggering a Spark job."""
