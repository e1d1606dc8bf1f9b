"""Seasonal-naive forecast: a weighted average of the load one day and one week earlier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from yardwatt.functions.numbers import clip, kilowatts, zero_if_null, round_stable
from yardwatt.functions.times import HOURS_PER_DAY, HOURS_PER_WEEK, add_hours
from yardwatt.functions.windows import lag_hours
from yardwatt.operators.rollup import group_by_hour, filter_metered_readings
from yardwatt.operators.scoring import (
    P90_UPLIFT,
    SCORES,
    UPPER_QUANTILE,
    compute_peak_aware_scores,
)
from yardwatt.operators.skew import join_lookup
from yardwatt.operators.splits import HOLDOUT_DAYS, holdout_start
from yardwatt.schema import HOUR_KEY, PREDICTION_COLUMNS

# Blend weight of the one-day lag; the one-week lag gets the remainder.
DAY_WEIGHT_PCT = 70

# Load columns needed for each target hour, mapped to their lag in hours.
LOAD_LAG_HOURS = {
    "actual_kw": 0,
    "day_ago_kw": HOURS_PER_DAY,
    "week_ago_kw": HOURS_PER_WEEK,
}


def value_at_lag(column: str, hours: int) -> Column:
    """Return an aggregate that selects ``column`` at the given lag within a target time's group."""
    return F.max(F.when(F.col("age") == hours, F.col(column)))


def group_lagged_hours(
    target_times: DataFrame, hourly: DataFrame, how: str = "left"
) -> GroupedData:
    """Group the hourly rows at each lag in ``LOAD_LAG_HOURS`` by distinct target time.

    Only the small target side is shuffled, and a single join covers all lags, so the readings are
    aggregated once and the hourly rows are not reshuffled.
    """
    lookup_keys = (
        target_times.withColumnRenamed("ts", "target")
        .withColumn("age", F.explode(F.lit(list(LOAD_LAG_HOURS.values()))))
        .withColumn("ts", add_hours("target", -F.col("age")))
    )
    joined = lookup_keys.join(hourly, HOUR_KEY, how).withColumn("ts", F.col("target"))
    return joined.groupBy(target_times.columns)


def blend(
    day_lag: Column, week_lag: Column, day_weight_pct: Column | int = DAY_WEIGHT_PCT
) -> Column:
    """Return the weighted average of two lagged loads, falling back to the non-null one, then 0."""
    weighted_avg = (
        day_weight_pct / 100 * day_lag + (100 - day_weight_pct) / 100 * week_lag
    )
    return F.coalesce(weighted_avg, day_lag, week_lag, F.lit(0.0))


def add_forecast(
    df: DataFrame, day_weight_pct: Column | int = DAY_WEIGHT_PCT
) -> DataFrame:
    """Forecast from ``day_ago_kw`` and ``week_ago_kw``; ``basis`` records which were available."""
    day_lag = F.col("day_ago_kw")
    week_lag = F.col("week_ago_kw")
    basis = (
        F.when(day_lag.isNotNull() & week_lag.isNotNull(), "blend")
        .when(day_lag.isNotNull(), "day")
        .when(week_lag.isNotNull(), "week")
        .otherwise("none")
    )
    prediction = blend(day_lag, week_lag, day_weight_pct)
    return df.withColumns(
        {
            "basis": basis,
            "pred_power_kw": prediction,
            "pred_p90_kw": P90_UPLIFT * prediction,
        }
    )


def forecast_seasonal_naive(
    load: DataFrame, target_times: DataFrame, day_weight_pct: int = DAY_WEIGHT_PCT
) -> DataFrame:
    """Forecast distinct (terminal, time) targets, including the actual load where available."""
    lagged_loads = (
        value_at_lag("load_kw", lag).alias(name) for name, lag in LOAD_LAG_HOURS.items()
    )
    return add_forecast(
        group_lagged_hours(target_times, load).agg(*lagged_loads), day_weight_pct
    )


def forecast_point_in_time(readings: DataFrame, target_times: DataFrame) -> DataFrame:
    """Forecast from readings received before each target, and in hindsight with late data included.

    Each hour feeds the targets exactly one day and one week later, so both arrival cutoffs are
    known at aggregation time and individual readings never need to be joined to the targets.
    """
    agg_exprs = [kilowatts(F.sum("power_w")).alias("load_kw")]
    for lag in (HOURS_PER_DAY, HOURS_PER_WEEK):
        is_on_time = F.col("received_at") < add_hours("ts", lag)
        agg_exprs.append(
            kilowatts(F.sum(F.when(is_on_time, F.col("power_w")))).alias(f"known_{lag}")
        )
        agg_exprs.append(F.count_if(~is_on_time).alias(f"late_{lag}"))
    hindsight = blend(
        value_at_lag("load_kw", HOURS_PER_DAY), value_at_lag("load_kw", HOURS_PER_WEEK)
    )
    late_count = sum(
        zero_if_null(value_at_lag(f"late_{lag}", lag))
        for lag in (HOURS_PER_DAY, HOURS_PER_WEEK)
    )
    lagged_loads = group_lagged_hours(
        target_times, group_by_hour(filter_metered_readings(readings)).agg(*agg_exprs)
    ).agg(
        value_at_lag(f"known_{HOURS_PER_DAY}", HOURS_PER_DAY).alias("day_ago_kw"),
        value_at_lag(f"known_{HOURS_PER_WEEK}", HOURS_PER_WEEK).alias("week_ago_kw"),
        hindsight.alias("hindsight_power_kw"),
        late_count.alias("late_readings"),
    )
    return add_forecast(lagged_loads).select(
        *HOUR_KEY, "basis", *PREDICTION_COLUMNS, "hindsight_power_kw", "late_readings"
    )


def with_lagged_loads(load: DataFrame) -> DataFrame:
    """Add the actual load and its one-day and one-week lags to every observed hour."""
    return load.withColumns(
        {
            "actual_kw": F.col("load_kw"),
            "day_ago_kw": lag_hours("load_kw", HOURS_PER_DAY),
            "week_ago_kw": lag_hours("load_kw", HOURS_PER_WEEK),
        }
    )


def compute_historical_residuals(load: DataFrame) -> DataFrame:
    """Compute actual minus forecast load for every observed hour with at least one lagged load."""
    forecast = add_forecast(with_lagged_loads(load)).filter(F.col("basis") != "none")
    return forecast.withColumn(
        "residual_kw", F.col("actual_kw") - F.col("pred_power_kw")
    )


def _filter_holdout(load: DataFrame, holdout_days: int) -> DataFrame:
    with_cutoff = with_lagged_loads(load).withColumn(
        "_start", holdout_start(holdout_days)
    )
    return with_cutoff.filter(F.col("ts") >= F.col("_start"))


def backtest(load: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Score the naive forecast on each terminal's holdout period."""
    return compute_peak_aware_scores(
        add_forecast(_filter_holdout(load, holdout_days)), ["terminal_id"]
    )


def compare_blends(
    load: DataFrame,
    day_weights_pct: Sequence[int] = range(0, 101, 10),
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Backtest several blend weights and rank them per terminal."""
    trials = _filter_holdout(load, holdout_days).withColumn(
        "day_weight_pct", F.explode(F.lit(list(day_weights_pct)))
    )
    keys = ["terminal_id", "day_weight_pct"]
    scores = compute_peak_aware_scores(
        add_forecast(trials, F.col("day_weight_pct")), keys
    )
    rank_window = Window.partitionBy("terminal_id").orderBy(
        round_stable("combined_score"), F.desc("day_weight_pct")
    )
    return scores.select(
        *keys, *SCORES, F.row_number().over(rank_window).alias("blend_rank")
    )


def rank_hours_by_error(load: DataFrame) -> DataFrame:
    """Rank each terminal's hours of the day by the naive forecast's MAE, highest first."""
    errors = (
        compute_historical_residuals(load)
        .groupBy("terminal_id", F.hour("ts").alias("hour"))
        .agg(
            F.count("*").alias("hours"),
            F.avg(F.abs("residual_kw")).alias("mae_kw"),
            F.avg("residual_kw").alias("bias_kw"),
        )
    )
    rank_window = Window.partitionBy("terminal_id").orderBy(
        round_stable("mae_kw").desc(), "hour"
    )
    return errors.withColumn("difficulty_rank", F.row_number().over(rank_window))


def filter_load_before_targets(load: DataFrame, target_times: DataFrame) -> DataFrame:
    """Keep only the hours before each terminal's ``first_target`` to avoid look-ahead leakage."""
    first_targets = target_times.groupBy("terminal_id").agg(
        F.min("ts").alias("first_target")
    )
    return load.join(first_targets, "terminal_id").filter(
        F.col("ts") < F.col("first_target")
    )


def build_calibrated_forecast(
    load: DataFrame, target_times: DataFrame, calibration_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Forecast with a P90 calibrated on the residuals from the days just before the targets.

    Terminals without calibration data fall back to the fixed uplift.
    """
    margins = (
        compute_historical_residuals(filter_load_before_targets(load, target_times))
        .filter(
            F.col("ts") >= add_hours("first_target", -calibration_days * HOURS_PER_DAY)
        )
        .groupBy("terminal_id")
        .agg(
            clip(F.percentile("residual_kw", UPPER_QUANTILE), 0.0).alias("margin_kw"),
            F.count("*").alias("calibration_hours"),
        )
    )
    p90 = F.coalesce(F.col("pred_power_kw") + F.col("margin_kw"), "pred_p90_kw")
    return join_lookup(
        forecast_seasonal_naive(load, target_times), margins, "terminal_id"
    ).select(
        *HOUR_KEY,
        "pred_power_kw",
        p90.alias("pred_p90_kw"),
        "margin_kw",
        zero_if_null("calibration_hours").alias("calibration_hours"),
    )
