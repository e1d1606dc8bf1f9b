"""Queries that profile the telemetry and the drivers of load."""

from pyspark.sql import DataFrame, SparkSession

from yardwatt.operators import (
    cleaning,
    hardware,
    insights,
    profiling,
    sketches,
    visits,
    weather,
)
from yardwatt.plans import explore, ingest
from yardwatt.queries.series import hourly_load_kw, hourly_rollup
from yardwatt.session import new_scratch_path
from yardwatt.sources.tables import read_table, table_path


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "container_readings")


def _read_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.aggregate_hourly_weather(
        read_table(spark, data_dir, "weather_observations")
    )


def explore_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling reports and return each terminal's time range and hourly load."""
    telemetry_path = table_path(data_dir, "container_readings")
    return explore.explore_telemetry(
        spark, telemetry_path, new_scratch_path(spark, "profile")
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position, type and missing values of every telemetry column."""
    return profiling.profile_columns(_read_readings(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, spread, min, max and quartiles of every numeric column.

    The readings are not cleaned, but NaN and infinite values are excluded.
    """
    return profiling.profile_numeric(_read_readings(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by controller model, container size and stack tier, ranked by frequency."""
    return profiling.value_counts(_read_readings(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of all numeric columns."""
    return profiling.correlation_matrix(_read_readings(spark, data_dir))


def sample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten raw readings.

    Intended for initial data exploration; no cleaning is applied.
    """
    return profiling.sample_rows(_read_readings(spark, data_dir))


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every numeric column, per terminal and overall."""
    return sketches.approx_quartiles(_read_readings(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct container, visit and customer counts per terminal and day, with totals."""
    return sketches.approx_distinct_counts(_read_readings(spark, data_dir))


def approx_clip_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip temperature outliers and return the bounds and the number of clipped values."""
    telemetry_path = table_path(data_dir, "container_readings")
    return ingest.clip_temperatures(
        spark, telemetry_path, new_scratch_path(spark, "clipped")
    )


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical and high load for each hour of the week."""
    return insights.build_weekly_profile(hourly_load_kw(spark, data_dir))


def load_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hourly power with occupancy, temperatures and weather.

    Returns one row per terminal and factor, with the Pearson coefficient over the hours where the
    factor is available.
    """
    return insights.correlate_load_factors(
        hourly_rollup(spark, data_dir), _read_hourly_weather(spark, data_dir)
    )


def temperature_delta_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate watts per degree of ambient-to-setpoint difference for each controller model."""
    return hardware.fit_temperature_response(
        cleaning.clean(_read_readings(spark, data_dir))
    )


def ambient_sensor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare container sensors with station weather by tier and hour to reveal solar heating."""
    cleaned_df = cleaning.clean(_read_readings(spark, data_dir))
    return weather.compute_ambient_sensor_bias(
        cleaned_df, _read_hourly_weather(spark, data_dir)
    )


def customer_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy consumption and cost per customer and month.

    Totals span all terminals, and readings without a customer form their own group.
    """
    return insights.compute_customer_energy_cost(
        cleaning.clean(_read_readings(spark, data_dir))
    )


def load_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each hour's day-over-day load change to arrived, departed and remaining containers.

    Readings without a visit are reported separately, so that the components sum to the change.
    """
    return visits.attribute_load_changes(
        cleaning.clean(_read_readings(spark, data_dir))
    )


def visit_energy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each visit's hourly energy readings with its cumulative meter.

    The meter also covers unreported hours. A decrease in its value is treated as a meter reset.
    """
    return visits.audit_visit_energy(cleaning.clean(_read_readings(spark, data_dir)))
