"""Models that are fitted and applied by Spark jobs."""
