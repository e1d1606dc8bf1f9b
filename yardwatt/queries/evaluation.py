"""Queries that validate and score teams' forecast submissions."""

from pyspark.sql import DataFrame, SparkSession

from yardwatt.operators import scoring, submissions
from yardwatt.operators.targets import get_target_times
from yardwatt.plans import leaderboard
from yardwatt.queries.ingestion import parse_submission_rows
from yardwatt.queries.series import hourly_load_kw
from yardwatt.session import new_scratch_path
from yardwatt.sources.tables import read_table, table_path

_SUBMISSION_TABLES = ("submissions", "submission_rows", "forecast_targets")


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each submission's violations per rule and flag whether it is valid.

    A valid file has exactly one line per target, with a non-negative point forecast and a P90 that
    is greater than or equal to it.
    """
    paths = (table_path(data_dir, name) for name in _SUBMISSION_TABLES)
    return leaderboard.check_submissions(spark, *paths)


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission's hourly residuals against the actual load.

    Invalid submissions are included. For duplicate hours in a file, the first usable line is kept.
    """
    registry = read_table(spark, data_dir, "submissions")
    target_times = get_target_times(read_table(spark, data_dir, "forecast_targets"))
    matched = submissions.match_targets(
        registry, parse_submission_rows(spark, data_dir), target_times
    )
    return submissions.compute_residuals(matched, hourly_load_kw(spark, data_dir))


def score_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak-aware score of each valid submission.

    The score weights overall error at 50%, peak-hour error at 30% and the P90 loss at 20%.
    Lower is better.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in (*_SUBMISSION_TABLES, "container_readings")
    )
    _, scores = leaderboard.validate_and_score(*tables)
    return scores


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard regression metrics for each submission."""
    return scoring.compute_regression_metrics(
        forecast_residuals(spark, data_dir), ["submission_id"]
    )


def scale_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each submission's mean with its terminal's latest load to detect unit errors."""
    registry = read_table(spark, data_dir, "submissions")
    lines = parse_submission_rows(spark, data_dir)
    return submissions.check_scale(registry, lines, hourly_load_kw(spark, data_dir))


def finalize_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert submissions to export format: one row per target, non-negative and clipped below.

    Targets missing from a file are kept, with null predictions.
    """
    paths = (table_path(data_dir, name) for name in _SUBMISSION_TABLES)
    return leaderboard.finalize_forecasts(
        spark, *paths, new_scratch_path(spark, "final-forecasts")
    )


def submission_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each terminal's teams by their best valid submission.

    Only a team's first five submissions are eligible, and invalid ones count toward that limit.
    """
    paths = (
        table_path(data_dir, name)
        for name in (*_SUBMISSION_TABLES, "container_readings")
    )
    return leaderboard.rank_submissions(
        spark, *paths, new_scratch_path(spark, "leaderboard")
    )
