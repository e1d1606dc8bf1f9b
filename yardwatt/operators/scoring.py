"""Forecast evaluation metrics and the lower bounds applied to every published forecast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardwatt.functions import statistics
from yardwatt.functions.numbers import clip, zero_if_null
from yardwatt.functions.times import HOURS_PER_DAY
from yardwatt.functions.windows import series_quantile
from yardwatt.operators.skew import join_lookup
from yardwatt.operators.splits import PEAK_QUANTILE, is_train
from yardwatt.operators.timeline import get_latest_rows

UPPER_QUANTILE = 0.9

# The P90 estimate is at least P90_FLOOR times the point forecast. When missing, it defaults to
# P90_UPLIFT times the point forecast.
P90_FLOOR = 1.05
P90_UPLIFT = 1.10

# Component weights for the combined score. Lower scores are better.
SCORE_WEIGHTS = {"mae_all": 0.5, "mae_peak": 0.3, "pinball_p90": 0.2}
SCORES = (*SCORE_WEIGHTS, "combined_score")


def apply_floors(forecast: DataFrame) -> DataFrame:
    """Clip the point forecast at zero, then apply the P90 floor or fill a missing P90."""
    point = F.col("pred_power_kw")
    upper = F.col("pred_p90_kw")
    return forecast.withColumn("pred_power_kw", clip(point, 0.0)).withColumn(
        "pred_p90_kw", F.coalesce(clip(upper, P90_FLOOR * point), P90_UPLIFT * point)
    )


def compute_peak_aware_scores(
    hourly: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    peak_quantile: float = PEAK_QUANTILE,
) -> DataFrame:
    """Score each forecast by overall MAE, peak-hour MAE and P90 pinball loss.

    ``hourly`` must contain ``actual_kw``, ``pred_power_kw`` and ``pred_p90_kw``. ``keys`` identify
    one forecast for one terminal, so a group has at most one row per hour. ``extra_aggs`` are
    computed in the same aggregation.
    """
    actual = F.col("actual_kw")
    point = F.col("pred_power_kw")
    threshold = F.percentile(actual, peak_quantile).over(Window.partitionBy(*keys))
    peak_actual = F.when(actual >= F.col("peak_threshold_kw"), actual)
    metrics = (
        hourly.withColumn("peak_threshold_kw", threshold)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("hours"),
            F.max("peak_threshold_kw").alias("peak_threshold_kw"),
            statistics.mean_absolute_error(actual, point).alias("mae_all"),
            statistics.mean_absolute_error(peak_actual, point).alias("mae_peak"),
            statistics.pinball_loss(actual, "pred_p90_kw", UPPER_QUANTILE).alias(
                "pinball_p90"
            ),
            *extra_aggs,
        )
    )
    combined = sum(weight * F.col(name) for name, weight in SCORE_WEIGHTS.items())
    return metrics.withColumn("combined_score", combined)


def build_calibration_report(hourly: DataFrame) -> DataFrame:
    """Calibrate each terminal's P90 estimate to 90% coverage and evaluate the result.

    An additive margin is fitted on rows whose ``split`` is 'train'. Raw and calibrated coverage and
    pinball loss are measured on the remaining rows. A negative margin lowers the estimate.
    """
    actual = F.col("actual_kw")
    upper = F.col("pred_p90_kw")
    margin = series_quantile(F.when(is_train(), actual - upper), UPPER_QUANTILE)
    calibrated = clip(
        upper + zero_if_null("margin_kw"), P90_FLOOR * F.col("pred_power_kw")
    )
    metrics = []
    for label, estimate in (("raw", upper), ("calibrated", calibrated)):
        loss = statistics.pinball_loss(actual, estimate, UPPER_QUANTILE)
        coverage = F.avg((actual <= estimate).cast("double"))
        metrics += [coverage.alias(f"{label}_coverage"), loss.alias(f"{label}_pinball")]
    return (
        hourly.withColumn("margin_kw", margin)
        .filter(~is_train())
        .groupBy("terminal_id", "margin_kw")
        .agg(F.count("*").alias("hours"), *metrics)
    )


def compute_regression_metrics(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute regression metrics for ``pred_power_kw`` against ``actual_kw``, per group."""
    columns = ("actual_kw", "pred_power_kw")
    mae = statistics.mean_absolute_error(*columns)
    mape = statistics.mean_absolute_percentage_error(*columns)
    return hourly.groupBy(*keys).agg(
        F.count("*").alias("hours"),
        mae.alias("mae_kw"),
        F.try_divide(100 * mae, F.avg("actual_kw")).alias("mae_pct"),
        F.sqrt(statistics.mean_squared_error(*columns)).alias("rmse_kw"),
        statistics.r_squared(*columns).alias("r2"),
        mape.alias("mape_pct"),
        (100 - mape).alias("precision_pct"),
    )


def add_scale_ratio(
    means: DataFrame, load: DataFrame, recent_rows: int = HOURS_PER_DAY
) -> DataFrame:
    """Add the ratio of mean forecast to mean recent load. Near 1000 indicates W instead of kW."""
    recent_means = (
        get_latest_rows(load, recent_rows)
        .groupBy("terminal_id")
        .agg(F.avg("load_kw").alias("recent_mean_kw"))
    )
    ratio = F.try_divide("forecast_mean_kw", "recent_mean_kw")
    return join_lookup(means, recent_means, "terminal_id").withColumn(
        "scale_ratio", ratio
    )
