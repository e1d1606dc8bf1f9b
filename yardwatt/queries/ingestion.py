"""Queries that parse, validate, clean and store raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from yardwatt.operators import cleaning, requests, submissions, targets
from yardwatt.plans import incremental, ingest
from yardwatt.session import new_scratch_path
from yardwatt.sources.inputs import read_releases
from yardwatt.sources.tables import read_table, table_path


def parse_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse target timestamps to UTC, flagging those that are blank, invalid or not on the hour.

    Every input row is kept. Other queries ignore targets without a parsed timestamp.
    """
    return targets.parse_targets(read_table(spark, data_dir, "forecast_targets"))


def parse_submission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse submitted forecast rows into timestamps and numbers; invalid values become null."""
    return submissions.parse_lines(read_table(spark, data_dir, "submission_rows"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated prediction requests with their six typed fields and first error.

    ``error`` is 'bad_json', the name of the first invalid field, or null. Ranges are not checked.
    """
    return requests.validate_requests(read_table(spark, data_dir, "scoring_requests"))


def validate_release_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each release CSV file can be loaded, and count its malformed lines.

    A bad line has an unclosed quote or more fields than the header. A short line has fewer fields
    and can still be loaded.
    """
    return read_releases(spark, table_path(data_dir, "release_files")).report()


def ingest_release_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the release CSV files as typed readings.

    No cleaning is applied. Rejected files and bad lines are quarantined so that they can be
    returned to the sender.
    """
    releases_path = table_path(data_dir, "release_files")
    return ingest.ingest_files(
        spark, releases_path, new_scratch_path(spark, "ingested-files")
    )


def ingest_release_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded ZIP archives as typed readings.

    A corrupt archive yields no rows, and invalid bytes become the Unicode replacement character.
    """
    archives_path = table_path(data_dir, "release_archives")
    return ingest.ingest_archives(
        spark, archives_path, new_scratch_path(spark, "ingested-archives")
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the telemetry of rows without a timestamp, exact duplicates and negative power."""
    telemetry_path = table_path(data_dir, "container_readings")
    return ingest.clean_telemetry(
        spark, telemetry_path, new_scratch_path(spark, "cleaned")
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning drops or modifies, by terminal and reason.

    The null-timestamp, duplicate and clean row counts sum to the raw count, so every dropped row is
    accounted for.
    """
    return cleaning.audit_cleaning(read_table(spark, data_dir, "container_readings"))


def merge_release_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored telemetry after an insert-only merge of the release files.

    ``file_id`` identifies the first file to deliver a reading, and is null for existing readings.
    """
    return incremental.merge_releases(
        spark,
        table_path(data_dir, "container_readings"),
        table_path(data_dir, "release_files"),
        new_scratch_path(spark, "merged"),
    )
