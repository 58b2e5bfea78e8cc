"""Native Spark column expressions used across the jobs."""
