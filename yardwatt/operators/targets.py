"""Parsing and lookup of the target hours to forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardwatt.functions.columns import with_pushdown_barrier
from yardwatt.functions.times import is_hour_aligned, parse_timestamp
from yardwatt.operators.skew import join_lookup
from yardwatt.schema import HOUR_KEY


def parse_targets(targets: DataFrame) -> DataFrame:
    """Parse each target's UTC timestamp into ``ts`` and add a status: ok, off_hour, blank or bad."""
    raw_ts = F.col("timestamp_utc")
    status = (
        F.when(raw_ts.isNull() | (F.trim(raw_ts) == ""), "blank")
        .when(F.col("ts").isNull(), "bad")
        .when(is_hour_aligned("ts"), "ok")
        .otherwise("off_hour")
    )
    parsed = targets.select(
        "terminal_id",
        raw_ts,
        with_pushdown_barrier(parse_timestamp(raw_ts)).alias("ts"),
    )
    return parsed.withColumn("status", status)


def get_valid_targets(targets: DataFrame) -> DataFrame:
    """Return the terminal and timestamp of every parseable target, including duplicates."""
    return parse_targets(targets).filter(F.col("ts").isNotNull()).select(HOUR_KEY)


def get_target_times(targets: DataFrame) -> DataFrame:
    """Return the distinct valid target timestamps for each terminal."""
    return get_valid_targets(targets).distinct()


def get_target_span(targets: DataFrame) -> DataFrame:
    """Return each terminal's ``first_target`` and ``last_target``; null if no target is valid."""
    return (
        parse_targets(targets)
        .groupBy("terminal_id")
        .agg(F.min("ts").alias("first_target"), F.max("ts").alias("last_target"))
    )


def attach_forecast(targets: DataFrame, forecast: DataFrame) -> DataFrame:
    """Left-join the forecast onto the targets, preserving their original timestamp strings."""
    return join_lookup(parse_targets(targets), forecast, HOUR_KEY).drop("ts", "status")
