"""Queries on the hourly time series of each terminal."""

from pyspark.sql import DataFrame, SparkSession

from yardwatt.operators import rollup, timeline
from yardwatt.plans import explore, incremental, ingest
from yardwatt.schema import HOUR_KEY, TEMPERATURES
from yardwatt.session import new_scratch_path
from yardwatt.sources.tables import read_table, table_path


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned readings into thirteen hourly power, occupancy and temperature metrics.

    ``container_count`` counts readings with a container ID; visits and customers are distinct
    counts. An hour in which every power value is missing has 0 W.
    """
    return rollup.hourly_rollup(read_table(spark, data_dir, "container_readings"))


def hourly_rollup_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw readings into the five hourly metrics for the backtest and compact model."""
    return rollup.build_compact_rollup(
        read_table(spark, data_dir, "container_readings")
    )


def hourly_load_kw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual hourly load in kW, the ground truth for evaluating forecasts.

    Readings are used as reported, including duplicates. Hours without a power reading are omitted.
    """
    return rollup.hourly_load(read_table(spark, data_dir, "container_readings"))


def release_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly rollup from the release CSV files.

    Files overlap, so readings are deduplicated across files regardless of formatting differences.
    """
    releases_path = table_path(data_dir, "release_files")
    return ingest.roll_up_releases(
        spark, releases_path, new_scratch_path(spark, "release-hours")
    )


def winsorize_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize hourly mean temperatures to limit sensor outliers, leaving power unchanged."""
    hourly_df = hourly_rollup(spark, data_dir).select(
        *HOUR_KEY, "power_w", *TEMPERATURES
    )
    return timeline.winsorize(hourly_df)


def filled_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hour up to the last target, imputing temperatures and counts but not power.

    A 24-row lag equals a 24-hour lag only on a gap-free timeline.
    """
    targets_df = read_table(spark, data_dir, "forecast_targets")
    return timeline.build_filled_timeline(hourly_rollup(spark, data_dir), targets_df)


def timeline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each terminal's telemetry."""
    return timeline.gaps(hourly_rollup(spark, data_dir))


def occupancy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-free hourly count of plugged-in containers.

    During a gap, ``observed`` is false and the count is forward-filled.
    """
    telemetry_path = table_path(data_dir, "container_readings")
    return explore.export_occupancy(
        spark, telemetry_path, new_scratch_path(spark, "occupancy")
    )


def upsert_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last week's daily batches into the stored hourly rollup and report changes.

    An hour is 'inserted' if it was absent from the initial load, and 'updated' if it has received
    new readings since.
    """
    telemetry_path = table_path(data_dir, "container_readings")
    return incremental.upsert_hourly(
        spark, telemetry_path, new_scratch_path(spark, "hourly-store")
    )
