"""Queries that replay a stored table through a streaming job and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from yardwatt.plans.requests import train_request_model
from yardwatt.session import new_scratch_path
from yardwatt.sources.tables import read_table, table_path
from yardwatt.streaming import forecasts, telemetry
from yardwatt.streaming.job import StreamJob


def _replay(
    spark: SparkSession, data_dir: str, job_cls: type[StreamJob], *job_args
) -> DataFrame:
    job = job_cls(spark, new_scratch_path(spark, "stream"), *job_args)
    return job.replay(read_table(spark, data_dir, job.source_table))


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streamed readings and deduplicate them across micro-batches."""
    return _replay(spark, data_dir, telemetry.CleanReadingsStream)


def stream_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly load from a stream of readings."""
    return _replay(spark, data_dir, telemetry.HourlyLoadStream)


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the cleaned hourly rollup, handling late and duplicate readings."""
    return _replay(spark, data_dir, telemetry.HourlyRollupStream)


def stream_release_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly load from ZIP archives as they arrive."""
    return _replay(spark, data_dir, telemetry.ArchiveLoadStream)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each terminal's latest load, occupancy and ambient temperature."""
    return _replay(spark, data_dir, telemetry.LatestStateStream)


def stream_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a rolling naive forecast for the 24 hours after each terminal's latest load."""
    return _replay(spark, data_dir, forecasts.NaiveForecastStream)


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for target hours whose load is outside the forecast's tolerance band.

    An alert is retracted if later readings invalidate it.
    """
    targets_df = read_table(spark, data_dir, "forecast_targets")
    return _replay(spark, data_dir, forecasts.BandAlertStream, targets_df)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return one response per streamed prediction request."""
    model_path = new_scratch_path(spark, "request-model")
    train_request_model(spark, table_path(data_dir, "container_readings"), model_path)
    return _replay(spark, data_dir, forecasts.PredictionRequestStream, model_path)
