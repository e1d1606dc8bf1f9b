"""Entry points that run streaming jobs on files arriving in a source directory.

Without a trigger ``interval``, such as '5 minutes', a job processes the available files and stops,
which suits scheduled runs. In both modes, the next run resumes from the checkpoint. A backlog is
processed ``files_per_batch`` files at a time. Setting ``max_file_age``, such as '30d', limits how
many file names the job tracks and skips files that are already older than that on arrival.
"""

from pyspark.sql import DataFrame, SparkSession

from yardwatt.sources.inputs import read_targets
from yardwatt.streaming import forecasts, telemetry
from yardwatt.streaming.job import FILES_PER_BATCH, MAX_FILE_AGE, StreamJob

READING_STREAMS = {
    stream_cls.name: stream_cls
    for stream_cls in (
        telemetry.CleanReadingsStream,
        telemetry.HourlyLoadStream,
        telemetry.HourlyRollupStream,
        telemetry.LatestStateStream,
        forecasts.NaiveForecastStream,
    )
}


def _run_stream(
    job: StreamJob, source: str, *start_args: int | str | None
) -> DataFrame:
    job.start(source, *start_args).awaitTermination()
    return job.result()


def follow_readings(
    spark: SparkSession,
    source: str,
    table: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """Incrementally update a table from incoming Parquet files of readings.

    The table is one of clean_readings, hourly_load, hourly_rollup, latest_state or naive_forecast.
    """
    if table not in READING_STREAMS:
        raise ValueError(
            f"table must be one of {', '.join(READING_STREAMS)}, not {table}"
        )
    job = READING_STREAMS[table](spark, output)
    return _run_stream(job, source, files_per_batch, interval, max_file_age)


def follow_archives(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """Incrementally update the hourly load from incoming ZIP archives."""
    job = telemetry.ArchiveLoadStream(spark, output, zip_files=True)
    return _run_stream(job, source, files_per_batch, interval, max_file_age)


def follow_alerts(
    spark: SparkSession,
    source: str,
    targets: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """Incrementally update active alerts from incoming Parquet files of readings."""
    job = forecasts.BandAlertStream(spark, output, read_targets(spark, targets))
    return _run_stream(job, source, files_per_batch, interval, max_file_age)


def follow_requests(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """Score prediction requests from incoming Parquet files with a saved model."""
    job = forecasts.PredictionRequestStream(spark, output, model)
    return _run_stream(job, source, files_per_batch, interval, max_file_age)
