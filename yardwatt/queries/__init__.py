"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory holds the input tables as ``<name>.parquet``. Queries that run a full job write
its outputs to a new directory under ``spark.checkpoint.dir``; call the job in ``yardwatt.plans``
directly to set the output path.
"""
