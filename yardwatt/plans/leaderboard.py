"""Jobs that validate, score, rank and finalize teams' forecast submissions."""

from pyspark.sql import DataFrame, SparkSession

from yardwatt.operators import rollup
from yardwatt.operators import submissions as handed_in
from yardwatt.operators.targets import get_target_times
from yardwatt.session import checkpoint
from yardwatt.sources.inputs import read_submission_rows, read_targets, read_telemetry
from yardwatt.sources.outputs import write_csv
from yardwatt.sources.tables import read_parquet


def validate_and_score(
    registry: DataFrame, raw_lines: DataFrame, targets: DataFrame, readings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return validation results for all submissions and scores for valid ones, parsing once."""
    target_times = get_target_times(targets)
    matched = checkpoint(
        handed_in.match_targets(
            registry, handed_in.parse_lines(raw_lines), target_times
        )
    )
    validation_results = checkpoint(handed_in.validate(registry, matched, target_times))
    residuals = handed_in.compute_residuals(matched, rollup.hourly_load(readings))
    return validation_results, handed_in.score(registry, validation_results, residuals)


def check_submissions(
    spark: SparkSession, submissions: str, forecasts: str, targets: str
) -> DataFrame:
    """Count violations of each validation rule per registered submission."""
    registry = read_parquet(spark, submissions, "submissions")
    lines = handed_in.parse_lines(read_submission_rows(spark, forecasts))
    target_times = get_target_times(read_targets(spark, targets))
    return handed_in.validate(
        registry, handed_in.match_targets(registry, lines, target_times), target_times
    )


def rank_submissions(
    spark: SparkSession,
    submissions: str,
    forecasts: str,
    targets: str,
    telemetry: str,
    output: str,
) -> DataFrame:
    """Write each terminal's ``leaderboard``, and ``rejected_submissions`` with their violations."""
    registry = read_parquet(spark, submissions, "submissions")
    validation_results, scores = validate_and_score(
        registry,
        read_submission_rows(spark, forecasts),
        read_targets(spark, targets),
        read_telemetry(spark, telemetry, rollup.LOAD_INPUTS),
    )
    write_csv(
        handed_in.get_rejected_submissions(validation_results),
        output,
        "rejected_submissions",
    )
    leaderboard = handed_in.leaderboard(registry, scores)
    write_csv(leaderboard, output, "leaderboard", order=["terminal_id", "team_rank"])
    return leaderboard


def finalize_forecasts(
    spark: SparkSession, submissions: str, forecasts: str, targets: str, output: str
) -> DataFrame:
    """Write raw forecasts as ``final_forecasts``: one row per target, clipped below and rounded."""
    registry = read_parquet(spark, submissions, "submissions")
    lines = handed_in.parse_lines(read_submission_rows(spark, forecasts))
    target_times = get_target_times(read_targets(spark, targets))
    final_forecasts = checkpoint(handed_in.finalize(registry, lines, target_times))
    write_csv(
        final_forecasts.drop("ts"),
        output,
        "final_forecasts",
        order=["submission_id", "ts"],
    )
    return final_forecasts
