"""Aggregation of container readings to one row per terminal and hour.

This is the main data reduction step. Cleaned readings reuse the daily partitioning from cleaning.
Others are partially aggregated before the shuffle, so a busy terminal is summed by many tasks.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from yardwatt.functions.numbers import is_finite, kilowatts, zero_if_null
from yardwatt.functions.times import hour_bucket
from yardwatt.operators.cleaning import clean, get_timestamped_readings
from yardwatt.operators.gathering import BUCKET_COLUMN, repartition_by_terminal_day
from yardwatt.schema import HOUR_KEY, TEMPERATURES

COUNTS = ("container_count", "visit_count", "customer_count")
HOURLY_MEASURES = {
    "power_w": "double",
    **{name: "bigint" for name in COUNTS},
    **{name: "double" for name in TEMPERATURES},
    **{f"{name}_std": "double" for name in TEMPERATURES},
    "power_per_container": "double",
}
COMPACT_MEASURES = (
    "power_w",
    "container_count",
    "visit_count",
    "ambient_c",
    "setpoint_c",
)

# Input columns required by the uncleaned rollups. Cleaning compares every column of a reading.
LOAD_INPUTS = ("ts", "power_w")
COMPACT_INPUTS = (*LOAD_INPUTS, "container_id", "visit_id", "ambient_c", "setpoint_c")
HOURLY_INPUTS = (*LOAD_INPUTS, "container_id", "visit_id", "customer_id", *TEMPERATURES)

_ID_COUNTS = {"visit_count": "visit_id", "customer_count": "customer_id"}


def group_by_hour(readings: DataFrame, *keys: Column | str) -> GroupedData:
    """Group timestamped readings by terminal, hour and any additional keys."""
    return readings.withColumn("ts", hour_bucket("ts")).groupBy(*HOUR_KEY, *keys)


def aggregate_hourly_measures(readings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute the hourly measures and ``extra_aggs`` from timestamped readings, without cleaning.

    Readings already partitioned by ``BUCKET_COLUMN`` need no further shuffle. Otherwise, distinct
    counts are aggregated separately: in a single aggregation, Spark would triple the rows and
    shuffle the buffers of all other measures with each copy. Spark also eliminates the join when
    neither count is selected.
    """
    measures = (
        zero_if_null(F.sum("power_w")).alias("power_w"),
        F.count("container_id").alias("container_count"),
        *(F.expr(f"avg({name}) AS {name}") for name in TEMPERATURES),
        *(F.expr(f"stddev_samp({name}) AS {name}_std") for name in TEMPERATURES),
        F.avg("power_w").alias("power_per_container"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    if BUCKET_COLUMN in readings.columns:
        counts = (
            F.size(F.collect_set(i)).cast("bigint").alias(n)
            for n, i in _ID_COUNTS.items()
        )
        hourly = group_by_hour(readings, BUCKET_COLUMN).agg(*measures, *counts)
    else:
        counts = (F.count_distinct(i).alias(n) for n, i in _ID_COUNTS.items())
        grouped = group_by_hour(readings)
        hourly = grouped.agg(*measures).join(grouped.agg(*counts), HOUR_KEY, "left")
    return hourly.selectExpr(*HOUR_KEY, *HOURLY_MEASURES, *extra_aggs)


def repartition_hourly_inputs(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the hourly rollup inputs and ``extra_columns``, repartitioned by terminal and day."""
    return repartition_by_terminal_day(
        readings.select("terminal_id", *HOURLY_INPUTS, *extra_columns)
    )


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Clean raw telemetry and roll it up to power, occupancy and temperature statistics."""
    return aggregate_hourly_measures(clean(readings, keep_share=True))


def build_compact_rollup(readings: DataFrame) -> DataFrame:
    """Roll uncleaned telemetry up to the five measures that the smaller models use."""
    return aggregate_hourly_measures(get_timestamped_readings(readings)).select(
        *HOUR_KEY, *COMPACT_MEASURES
    )


def filter_metered_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings that count towards load: those with a timestamp and finite power."""
    return readings.filter(F.col("ts").isNotNull() & is_finite("power_w"))


def aggregate_hourly_power(readings: DataFrame, *keys: str) -> DataFrame:
    """Sum power and count metered readings per hour. Both are additive across batches."""
    return group_by_hour(filter_metered_readings(readings), *keys).agg(
        F.sum("power_w").alias("power_w"), F.count("*").alias("reading_count")
    )


def hourly_load(readings: DataFrame) -> DataFrame:
    """Return the uncleaned load in kW used to score forecasts. Unmetered hours are omitted."""
    return aggregate_hourly_power(readings).select(
        *HOUR_KEY, kilowatts("power_w").alias("load_kw"), "reading_count"
    )
