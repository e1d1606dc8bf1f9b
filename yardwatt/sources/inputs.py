"""Path-based readers for job inputs. Each accepts a Parquet table or its raw source files."""

import logging
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardwatt.functions import delimited
from yardwatt.schema import (
    PREDICTION_COLUMNS,
    READING_SCHEMA,
    MissingColumnsError,
    UnusableInputError,
    cast_to_schema,
)
from yardwatt.session import count_input_files, materialize
from yardwatt.sources.archives import read_archive_folder, unpack
from yardwatt.sources.releases import (
    CsvFileSource,
    terminal_id_from_path,
    read_whole_files,
    extension_filter_options,
)
from yardwatt.sources.tables import conform_to_schema, read_parquet

_LOG = logging.getLogger(__name__)

FORECAST_COLUMNS = ("timestamp_utc", *PREDICTION_COLUMNS)


def _detect_raw_formats(spark: SparkSession, path: str, *raw_formats: str) -> set[str]:
    """Return the ``raw_formats`` found at a path, or an empty set for a Parquet table.

    Raises ``UnusableInputError`` for any other combination of formats.
    """
    found_formats = {
        extension
        for extension in ("parquet", "csv", "zip")
        if count_input_files(read_whole_files(spark.read, path, extension))
    }
    if found_formats == {"parquet"}:
        return set()
    if not found_formats <= set(raw_formats):
        raise UnusableInputError(
            f"{path} holds {' and '.join(sorted(found_formats))} files, where either a table or "
            f"{' and '.join(raw_formats)} files are expected; select them by a glob pattern"
        )
    return found_formats


def read_releases(spark: SparkSession, path: str) -> CsvFileSource:
    """Read release CSV files from a ``release_files`` table, a directory or a single file."""
    if _detect_raw_formats(spark, path, "csv"):
        return CsvFileSource.from_folder(spark, path)
    return CsvFileSource.from_table(read_parquet(spark, path, "release_files"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read ZIP archives from a ``release_archives`` table, a directory or a single file."""
    if _detect_raw_formats(spark, path, "zip"):
        return read_archive_folder(spark.read, path)
    return read_parquet(spark, path, "release_archives")


def _parse_telemetry(
    releases: CsvFileSource | None,
    archives_df: DataFrame | None,
    needed: Collection[str],
) -> DataFrame:
    """Parse and union the readings from CSV releases and ZIP archives.

    The readings are materialized because parsing is expensive and jobs read them repeatedly.
    """
    reading_dfs, error_dfs = [], []
    if releases is not None:
        parsed = releases.load("received_at", columns=needed)
        reading_dfs.append(parsed.readings)
        missing_message = F.concat(F.lit("missing columns: "), "missing")
        reason = F.when(F.col("status") == "empty", "empty file").otherwise(
            missing_message
        )
        error_dfs.append(parsed.rejected_files.select(reason.alias("reason")))
    if archives_df is not None:
        unpacked = unpack(archives_df)
        reading_dfs.append(
            materialize(unpacked.readings("received_at", columns=needed))
        )
        error_dfs.append(unpacked.unusable.select("reason"))
    readings_df = reduce(DataFrame.unionByName, reading_dfs)
    skipped_count, sample_reason = (
        reduce(DataFrame.union, error_dfs).agg(F.count("*"), F.max("reason")).first()
    )
    if skipped_count and readings_df.isEmpty():
        raise MissingColumnsError(
            f"no telemetry file has the required columns ({sample_reason})"
        )
    if skipped_count:
        _LOG.warning(
            "Skipping %d files that hold no telemetry (%s)",
            skipped_count,
            sample_reason,
        )
    return conform_to_schema(
        cast_to_schema(readings_df, READING_SCHEMA), "container_readings"
    )


def read_telemetry(
    spark: SparkSession, path: str, needed: Collection[str] = tuple(READING_SCHEMA)
) -> DataFrame:
    """Read typed, uncleaned readings from a table, or all CSV releases and ZIP archives at a path.

    Raises an error if a table lacks a required column, or if some raw files are rejected and the
    rest yield no readings. For raw files, only the ``needed`` columns are parsed; others are null.
    """
    if raw_formats := _detect_raw_formats(spark, path, "csv", "zip"):
        releases = (
            CsvFileSource.from_folder(spark, path) if "csv" in raw_formats else None
        )
        archives_df = (
            read_archive_folder(spark.read, path) if "zip" in raw_formats else None
        )
        return _parse_telemetry(releases, archives_df, needed)
    df = spark.read.parquet(path)
    content_type = dict(df.dtypes).get("content")
    if content_type == "string":
        return _parse_telemetry(
            CsvFileSource.from_table(conform_to_schema(df, "release_files")),
            None,
            needed,
        )
    if content_type == "binary":
        return _parse_telemetry(None, conform_to_schema(df, "release_archives"), needed)
    return conform_to_schema(df, "container_readings")


def read_targets(spark: SparkSession, path: str) -> DataFrame:
    """The target list, from a table or from CSV with a ``timestamp_utc`` column."""
    if not _detect_raw_formats(spark, path, "csv"):
        return read_parquet(spark, path, "forecast_targets")
    df = spark.read.csv(
        path,
        header=True,
        escape='"',
        enforceSchema=False,
        **extension_filter_options("csv"),
    )
    if "terminal_id" not in df.columns:
        df = df.withColumn("terminal_id", terminal_id_from_path())
    return conform_to_schema(df, "forecast_targets")


def read_submission_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read unvalidated forecast submission rows from a table or ``<submission id>.csv`` files.

    Each file is parsed using its own header. Missing forecast columns become null, so the file
    fails validation without blocking other teams' submissions. A file with any other name cannot
    be attributed to a team, so the whole directory is rejected.
    """
    if not _detect_raw_formats(spark, path, "csv"):
        return read_parquet(spark, path, "submission_rows")
    file_name = F.col("_metadata.file_name")
    submission_id = F.regexp_extract(file_name, r"^(-?\d+)\.\w+$", 1).try_cast("bigint")
    misnamed_df = read_whole_files(spark.read, path, "csv").filter(
        submission_id.isNull()
    )
    misnamed_count, sample_name = misnamed_df.agg(
        F.count("*"), F.min(file_name)
    ).first()
    if misnamed_count:
        raise UnusableInputError(
            f"{misnamed_count} files, such as {sample_name}, are not <submission id>.csv"
        )
    text_df = spark.read.text(
        path, wholetext=True, **extension_filter_options("csv")
    ).select(
        submission_id.alias("submission_id"),
        delimited.split_lines("value").alias("text"),
    )
    lines_df = text_df.withColumn(
        "names", delimited.parse_header(F.get("text", 0), ",")
    ).select("submission_id", "names", F.posexplode("text").alias("line_no", "line"))
    field_exprs = {
        name: F.get("fields", delimited.find_column_index("names", name))
        for name in FORECAST_COLUMNS
    }
    parsed_df = (
        lines_df.filter(F.col("line_no") > 0)
        .withColumn("fields", delimited.split_fields("line", ","))
        .withColumns(field_exprs)
    )
    return conform_to_schema(parsed_df, "submission_rows")
