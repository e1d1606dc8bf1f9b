"""Hourly aggregates and lag features from weather station data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardwatt.functions.numbers import finite_or_null
from yardwatt.functions.times import floor_hour, add_hours
from yardwatt.functions.windows import (
    BY_BLOCK,
    last_non_null_as_of_lag,
    previous_known,
    lag_rows,
    terminal_window,
)
from yardwatt.operators import timeline
from yardwatt.operators.features import LAG_HOURS
from yardwatt.operators.rollup import group_by_hour
from yardwatt.operators.targets import get_target_span
from yardwatt.schema import HOUR_KEY

WEATHER_MEASURES = ("air_temp_c", "wind_ms")
WEATHER_LAGS = {
    f"{name}_lag_{hours}": (name, hours)
    for name in WEATHER_MEASURES
    for hours in LAG_HOURS
}


def aggregate_hourly_weather(observations: DataFrame) -> DataFrame:
    """Deduplicate observations, then average air temperature and wind per terminal and hour."""
    deduplicated = (
        observations.filter(F.col("observed_at").isNotNull())
        .select(
            "terminal_id",
            F.col("observed_at").alias("ts"),
            *(finite_or_null(name).alias(name) for name in WEATHER_MEASURES),
        )
        .distinct()
    )
    return group_by_hour(deduplicated).agg(
        *(F.avg(name).alias(name) for name in WEATHER_MEASURES)
    )


def add_weather(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Add same-hour weather and the last known values as of one, two and seven days earlier.

    The full outer join lets lags use weather from hours that are missing from ``hourly``.
    """
    joined = hourly.withColumn("_wanted", F.lit(True)).join(weather, HOUR_KEY, "full")
    lag_columns = {
        lag: last_non_null_as_of_lag(name, hours)
        for lag, (name, hours) in WEATHER_LAGS.items()
    }
    return joined.withColumns(lag_columns).filter("_wanted").drop("_wanted")


def build_weather_timeline(
    readings: DataFrame, targets: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build a dense hourly timeline with the weather columns of ``add_weather``.

    The timeline runs from the first reading to the last reading or target, whichever is later.
    """
    max_lag_hours = max(LAG_HOURS)
    bounds = F.array(
        add_hours("first", -max_lag_hours), F.greatest("last", "last_target")
    )
    anchors = (
        readings.filter(F.isnotnull("ts"))
        .groupBy("terminal_id")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        .join(get_target_span(targets), "terminal_id", "left")
        .select(
            "terminal_id", F.explode(F.transform(bounds, floor_hour)).alias("anchor")
        )
        .withColumn("ts", F.col("anchor"))
    )
    forward_fill_columns = {
        f"known_{name}": previous_known(name) for name in WEATHER_MEASURES
    }
    forward_fill_columns["since"] = F.min("anchor").over(terminal_window())
    series = (
        anchors.join(weather, HOUR_KEY, "full")
        .withColumns(
            forward_fill_columns | {"end": F.max("anchor").over(terminal_window())}
        )
        .filter(F.col("ts").between(F.col("since"), F.col("end")))
    )
    lag_columns = {
        lag: lag_rows(f"known_{name}", hours, BY_BLOCK)
        for lag, (name, hours) in WEATHER_LAGS.items()
    }
    return (
        timeline.build_dense_blocks(
            series, max_lag_hours, carry=list(forward_fill_columns)
        )
        .withColumns(lag_columns)
        .transform(timeline.without_overlap)
        .filter(F.col("ts") >= add_hours("since", max_lag_hours))
        .select(*HOUR_KEY, *WEATHER_MEASURES, *lag_columns)
    )


def compute_ambient_sensor_bias(cleaned: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute temperature bias (container sensor minus station) by stack tier and hour of day.

    Readings are pre-aggregated by hour and tier, so only hourly rows are joined to the weather.
    """
    hourly_sensors = group_by_hour(
        cleaned.filter(F.col("ambient_c").isNotNull()), "stack_tier"
    ).agg(
        F.count("*").alias("readings"),
        F.sum("ambient_c").alias("total_c"),
        F.max("ambient_c").alias("highest_c"),
    )
    air_temp = F.col("air_temp_c")
    total_bias = F.sum(F.col("total_c") - F.col("readings") * air_temp)
    return (
        hourly_sensors.join(weather.filter(air_temp.isNotNull()), HOUR_KEY)
        .groupBy("terminal_id", "stack_tier", F.hour("ts").alias("hour"))
        .agg(
            F.sum("readings").alias("reading_count"),
            (total_bias / F.sum("readings")).alias("mean_bias_c"),
            F.max(F.col("highest_c") - air_temp).alias("max_bias_c"),
        )
    )
