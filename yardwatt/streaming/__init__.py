"""Structured Streaming jobs that incrementally update Parquet tables.

Late readings must never be dropped, so a watermark cannot evict state and Spark's state store would
grow without bound. State is kept in the tables instead: each micro-batch is aggregated and merged
into only the affected time partitions.
"""
