"""Validation, scoring and ranking of the forecast files submitted by teams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardwatt.functions.columns import with_pushdown_barrier
from yardwatt.functions.numbers import zero_if_null, parse_number, round_stable
from yardwatt.functions.times import format_iso_utc, parse_timestamp
from yardwatt.operators.scoring import (
    SCORES,
    add_scale_ratio,
    apply_floors,
    compute_peak_aware_scores,
)
from yardwatt.operators.skew import join_lookup, add_group_row_number
from yardwatt.schema import HOUR_KEY, PREDICTION_COLUMNS

MAX_FILES_PER_TEAM = 5
_VALUE_RULES = ("non_numeric_lines", "negative_lines", "crossed_lines")
RULES = ("missing_targets", "extra_lines", "duplicate_lines", *_VALUE_RULES)


def parse_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse each field of the submitted lines independently; invalid values become null."""
    return raw_lines.select(
        "submission_id",
        "line_no",
        with_pushdown_barrier(parse_timestamp("timestamp_utc")).alias("ts"),
        *(parse_number(name).alias(name) for name in PREDICTION_COLUMNS),
    )


def aggregate_lines_by_time(lines: DataFrame) -> DataFrame:
    """Return the first usable prediction and violation counts per submission and timestamp."""
    point, upper = (F.col(name) for name in PREDICTION_COLUMNS)
    usable_line_no = F.when(point.isNotNull(), F.col("line_no"))
    return lines.groupBy("submission_id", "ts").agg(
        *(F.min_by(name, usable_line_no).alias(name) for name in PREDICTION_COLUMNS),
        F.count("*").alias("lines"),
        F.count_if(point.isNull() | upper.isNull()).alias("non_numeric_lines"),
        F.count_if((point < 0) | (upper < 0)).alias("negative_lines"),
        F.count_if(upper < point).alias("crossed_lines"),
    )


def match_targets(
    submissions: DataFrame, lines: DataFrame, target_times: DataFrame
) -> DataFrame:
    """Aggregate registered submissions by timestamp, adding ``terminal_id`` and ``is_target``."""
    registry = submissions.select("submission_id", "terminal_id")
    predictions = aggregate_lines_by_time(lines).join(registry, "submission_id")
    matched = join_lookup(
        predictions, target_times.withColumn("is_target", F.lit(True)), HOUR_KEY
    )
    return matched.fillna({"is_target": False})


def validate(
    submissions: DataFrame, predictions: DataFrame, target_times: DataFrame
) -> DataFrame:
    """Count each submission's violations per rule, using the output of ``match_targets``."""
    line_count = F.col("lines")
    is_target = F.col("is_target")
    violations = predictions.groupBy("submission_id").agg(
        F.count_if(is_target).alias("answered"),
        F.sum(F.when(~is_target, line_count)).alias("extra_lines"),
        F.sum(F.when(F.col("ts").isNotNull(), line_count - 1)).alias("duplicate_lines"),
        *(F.sum(rule).alias(rule) for rule in _VALUE_RULES),
    )
    target_counts = target_times.groupBy("terminal_id").agg(F.count("*").alias("asked"))
    return (
        join_lookup(submissions, target_counts, "terminal_id")
        .join(violations, "submission_id", "left")
        .withColumn("missing_targets", F.col("asked") - zero_if_null("answered"))
        .select(
            "submission_id",
            "terminal_id",
            *(zero_if_null(rule).alias(rule) for rule in RULES),
        )
        .withColumn("is_valid", F.greatest(*RULES) == 0)
    )


def get_rejected_submissions(checks: DataFrame) -> DataFrame:
    """Return the invalid submissions with the names of the rules they violate."""
    broken_rules = F.concat_ws(", ", *(F.when(F.col(rule) > 0, rule) for rule in RULES))
    return (
        checks.filter(~F.col("is_valid"))
        .drop("is_valid")
        .withColumn("broken_rules", broken_rules)
    )


def compute_residuals(predictions: DataFrame, load: DataFrame) -> DataFrame:
    """Join target-hour predictions to the actual load and compute the residuals."""
    predicted = predictions.filter(
        F.col("is_target") & F.col("pred_power_kw").isNotNull()
    )
    actual = load.select(*HOUR_KEY, F.col("load_kw").alias("actual_kw"))
    return join_lookup(predicted, actual, HOUR_KEY, "inner").select(
        "submission_id",
        *HOUR_KEY,
        "actual_kw",
        *PREDICTION_COLUMNS,
        (F.col("actual_kw") - F.col("pred_power_kw")).alias("residual_kw"),
    )


def score(submissions: DataFrame, checks: DataFrame, residuals: DataFrame) -> DataFrame:
    """Score the valid submissions. Scores are null if no target hour has a measured load."""
    return (
        submissions.join(checks.filter("is_valid"), "submission_id", "left_semi")
        .select("submission_id", "terminal_id", "team_id")
        .join(
            compute_peak_aware_scores(residuals, ["submission_id"]),
            "submission_id",
            "left",
        )
        .fillna({"hours": 0})
    )


def leaderboard(
    submissions: DataFrame, scores: DataFrame, files_per_team: int = MAX_FILES_PER_TEAM
) -> DataFrame:
    """Rank each terminal's teams by the best of their first ``files_per_team`` submissions.

    Spark applies both per-team limits before the shuffle, so a team with a very large number of
    submissions does not overload a single task.
    """
    team_key = ["terminal_id", "team_id"]
    rank_order = [
        round_stable("combined_score"),
        round_stable("mae_peak"),
        F.col("submission_id"),
    ]
    submission_number = F.row_number().over(
        Window.partitionBy(team_key).orderBy("submitted_at", "submission_id")
    )
    eligible = submissions.withColumn("_sent", submission_number).filter(
        F.col("_sent") <= files_per_team
    )
    best_scores = (
        scores.filter(F.col("combined_score").isNotNull())
        .join(eligible, "submission_id", "left_semi")
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(team_key).orderBy(*rank_order)),
        )
        .filter(F.col("_place") == 1)
        .join(
            submissions.groupBy(team_key).agg(F.count("*").alias("files_sent")),
            team_key,
        )
    )
    ranked = add_group_row_number(best_scores, ["terminal_id"], rank_order, "team_rank")
    return ranked.select(*team_key, "team_rank", "submission_id", *SCORES, "files_sent")


def check_scale(submissions: DataFrame, lines: DataFrame, load: DataFrame) -> DataFrame:
    """Compare each submission's mean prediction over all lines with its terminal's recent load."""
    means = lines.groupBy("submission_id").agg(
        F.avg("pred_power_kw").alias("forecast_mean_kw")
    )
    registry = submissions.select("submission_id", "terminal_id")
    with_ratio = add_scale_ratio(registry.join(means, "submission_id", "left"), load)
    return with_ratio.select(
        *registry.columns, "forecast_mean_kw", "recent_mean_kw", "scale_ratio"
    )


def finalize(
    submissions: DataFrame, lines: DataFrame, target_times: DataFrame
) -> DataFrame:
    """Format raw forecasts for export: one row per target, with floors and rounding applied."""
    expected_rows = join_lookup(submissions, target_times, "terminal_id", "inner")
    predictions = expected_rows.join(
        aggregate_lines_by_time(lines), ["submission_id", "ts"], "left"
    )
    return apply_floors(predictions).select(
        "submission_id",
        "ts",
        format_iso_utc("ts").alias("timestamp_utc"),
        *(round_stable(name).alias(name) for name in PREDICTION_COLUMNS),
    )
