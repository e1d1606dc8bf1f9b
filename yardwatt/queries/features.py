"""Queries that build feature tables for the models."""

from pyspark.sql import DataFrame, SparkSession

from yardwatt.operators import cleaning, features, hardware, splits, weather
from yardwatt.plans import incremental, training_data
from yardwatt.queries.series import hourly_rollup, hourly_rollup_compact
from yardwatt.schema import HOUR_KEY
from yardwatt.session import checkpoint, new_scratch_path
from yardwatt.sources.tables import read_table, table_path


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gap-filled timeline with all calendar, lag and rolling features for training."""
    output_path = new_scratch_path(spark, "training-data")
    return training_data.prepare_training_data(
        spark,
        table_path(data_dir, "container_readings"),
        frame_output=output_path,
        training_output=output_path,
        targets=table_path(data_dir, "forecast_targets"),
    )


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the 24 default features for every hour with enough history.

    ``power_diff_24`` is derived from the label, so forecasting models must exclude it to avoid
    target leakage.
    """
    return features.training_table(
        features.build_observed_features(hourly_rollup(spark, data_dir))
    )


def export_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the train and validation tables and return each terminal's cutoff and row counts."""
    return training_data.export_training_split(
        spark,
        table_path(data_dir, "container_readings"),
        new_scratch_path(spark, "training-split"),
        targets=table_path(data_dir, "forecast_targets"),
    )


def refresh_power_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored power features with data received in the last week and report changes.

    A late reading affects its own hour and the lag and rolling features of the next 191 hours.
    """
    telemetry_path = table_path(data_dir, "container_readings")
    output_path = new_scratch_path(spark, "feature-store")
    return incremental.refresh_power_features(spark, telemetry_path, output_path)


def day_ahead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main model's features without look-ahead bias, with each row's role and weight.

    ``row_role`` is 'train' before the terminal's first target, 'target' at a target, or 'unused'.
    """
    targets_df = read_table(spark, data_dir, "forecast_targets")
    features_df = features.day_ahead_features(
        hourly_rollup(spark, data_dir), targets_df
    )
    return features_df.withColumnRenamed("split", "row_role")


def backtest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the twelve backtest features with a 30-day holdout and peak weights."""
    return features.backtest_features(hourly_rollup_compact(spark, data_dir))


def compact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compact model's complete feature rows with a 7-day holdout."""
    return features.compact_features(hourly_rollup_compact(spark, data_dir))


def compact_target_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the compact model's features for each target from the latest state and exact lags.

    Missing lags are imputed with the terminal's mean power.
    """
    hourly_df = checkpoint(hourly_rollup_compact(spark, data_dir))
    return features.build_compact_target_features(
        hourly_df, read_table(spark, data_dir, "forecast_targets")
    )


def row_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build row-based power lags, along with the actual offset in hours."""
    return features.build_row_lag_features(hourly_rollup_compact(spark, data_dir))


def weather_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align station weather to the hourly timeline and add one-, two- and seven-day lags."""
    return weather.build_weather_timeline(
        read_table(spark, data_dir, "container_readings"),
        read_table(spark, data_dir, "forecast_targets"),
        weather.aggregate_hourly_weather(
            read_table(spark, data_dir, "weather_observations")
        ),
    )


def hardware_mix_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each controller model's reading count, share and power per terminal and hour."""
    cleaned_df = cleaning.clean(read_table(spark, data_dir, "container_readings"))
    return hardware.compute_hardware_mix(hardware.aggregate_hardware_hourly(cleaned_df))


def hardware_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hour's load from its mix of controller models.

    Each controller model is target-encoded as its mean power before the last 30 days, so those days
    can be held out.
    """
    telemetry_path = table_path(data_dir, "container_readings")
    return training_data.encode_hardware(
        spark, telemetry_path, new_scratch_path(spark, "hardware")
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of each terminal's compact rows."""
    return splits.random_split(compact_features(spark, data_dir).select(HOUR_KEY))
