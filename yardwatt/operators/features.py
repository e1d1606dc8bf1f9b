"""Calendar, lag and rolling features, and the feature tables built from them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardwatt.functions.numbers import zero_if_null
from yardwatt.functions.times import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    epoch_hour,
    is_hour_aligned,
    add_hours,
)
from yardwatt.functions.windows import (
    BY_BLOCK,
    BY_TERMINAL,
    lag_hours,
    ordered_terminal_window,
    last_non_null_as_of_lag,
    rolling,
    lag_rows,
)
from yardwatt.operators import splits, timeline
from yardwatt.operators.rollup import COUNTS
from yardwatt.operators.skew import join_lookup
from yardwatt.operators.targets import get_target_span, get_target_times
from yardwatt.schema import HOUR_KEY, TEMPERATURES

LAG_HOURS = (24, 48, 168)
CONDITIONS = (*TEMPERATURES, *COUNTS)
COMPACT_HOLDOUT_DAYS = 7

# Rolling windows end 24 hours back, the latest hour available to a day-ahead forecast. They are
# null unless the daily or weekly window has the minimum number of non-null power values.
ROLLING_POWER = ("power_roll_mean_24", "power_roll_std_24", "power_roll_mean_168")
MIN_HOURS_PER_DAY = 6
MIN_HOURS_PER_WEEK = 24
LOOKBACK_HOURS = HOURS_PER_DAY + HOURS_PER_WEEK - 1

CALENDAR_FEATURES = ("hour", "day_of_week", "month", "day_of_year")
CYCLICAL_FEATURES = ("hour_sin", "hour_cos", "doy_sin", "doy_cos")
POWER_LAGS = tuple(f"power_w_lag_{hours}" for hours in LAG_HOURS)

TRAINING_FEATURES = (
    *CALENDAR_FEATURES,
    "is_weekend",
    *CYCLICAL_FEATURES,
    *POWER_LAGS,
    *(f"{name}_lag_24" for name in CONDITIONS),
    *ROLLING_POWER,
    "power_diff_24",
    "temp_delta_lag_24",
)
# Exclude power_diff_24 to avoid target leakage: adding it to the 24-hour lag gives the label.
DAY_AHEAD_FEATURES = tuple(
    name for name in TRAINING_FEATURES if name != "power_diff_24"
)
_DAY_AHEAD_COLUMNS = (
    *HOUR_KEY,
    "power_w",
    *DAY_AHEAD_FEATURES,
    "split",
    "sample_weight",
)
BACKTEST_CONDITIONS = ("container_count", "ambient_c", "setpoint_c")
BACKTEST_FEATURES = (
    *CALENDAR_FEATURES,
    *POWER_LAGS,
    *(f"{name}_lag_24" for name in BACKTEST_CONDITIONS),
    "temp_delta_lag_24",
    "power_roll_mean_24",
)
COMPACT_FEATURES = (
    "hour",
    "day_of_week",
    "ambient_c",
    "visit_count",
    "power_w_lag_24",
    "power_w_lag_168",
)


def add_calendar(df: DataFrame) -> DataFrame:
    """Add calendar features of ``ts`` (Monday is 0) and cyclical hour and day-of-year encodings."""
    day_angle = F.hour("ts") * math.tau / HOURS_PER_DAY
    year_angle = F.dayofyear("ts") * math.tau / 365.25
    return df.withColumns(
        {
            "hour": F.hour("ts"),
            "day_of_week": F.weekday("ts"),
            "month": F.month("ts"),
            "day_of_year": F.dayofyear("ts"),
            "is_weekend": (F.weekday("ts") >= 5).cast("int"),
            "hour_sin": F.sin(day_angle),
            "hour_cos": F.cos(day_angle),
            "doy_sin": F.sin(year_angle),
            "doy_cos": F.cos(year_angle),
        }
    )


def build_lag_columns(
    columns: Sequence[str], hours: Sequence[int] = LAG_HOURS, by: str = BY_TERMINAL
) -> dict[str, Column]:
    """Build the ``<column>_lag_<hours>`` expressions for a gap-free timeline."""
    return {
        f"{name}_lag_{lag}": lag_rows(name, lag, by)
        for name in columns
        for lag in hours
    }


def _rolling_previous_day(
    aggregate: str, min_values: int = 0, by: str = BY_TERMINAL
) -> Column:
    return rolling(
        aggregate, "power_w", 2 * HOURS_PER_DAY - 1, HOURS_PER_DAY, min_values, by
    )


def add_rolling_power(dense: DataFrame, by: str = BY_TERMINAL) -> DataFrame:
    """Add rolling power statistics to a gap-free timeline.

    Spark recomputes a sliding window for every row, so the weekly mean is derived from seven
    daily sums and counts.
    """

    def weekly_sum(daily_col: str) -> Column:
        return sum(
            zero_if_null(lag_rows(daily_col, lag, by))
            for lag in range(0, HOURS_PER_WEEK, HOURS_PER_DAY)
        )

    daily_stats = {
        "power_roll_mean_24": _rolling_previous_day("avg", MIN_HOURS_PER_DAY, by),
        "power_roll_std_24": _rolling_previous_day(
            "stddev_samp", MIN_HOURS_PER_DAY, by
        ),
        "_day_power_w": _rolling_previous_day("sum", by=by),
        "_day_hours": _rolling_previous_day("count", by=by),
    }
    hour_count = weekly_sum("_day_hours")
    weekly_mean = F.when(
        hour_count >= MIN_HOURS_PER_WEEK, weekly_sum("_day_power_w") / hour_count
    )
    rolling_df = dense.withColumns(daily_stats).withColumn(
        "power_roll_mean_168", weekly_mean
    )
    return rolling_df.drop("_day_power_w", "_day_hours")


def add_differences(df: DataFrame) -> DataFrame:
    """Add the 24-hour power difference and the ambient-to-setpoint delta lagged by 24 hours."""
    return df.withColumns(
        {
            "power_diff_24": F.col("power_w") - F.col("power_w_lag_24"),
            "temp_delta_lag_24": F.col("ambient_c_lag_24") - F.col("setpoint_c_lag_24"),
        }
    )


def add_all_features(filled: DataFrame, by: str = BY_TERMINAL) -> DataFrame:
    """Add every calendar, lag, rolling and difference feature to a filled timeline."""
    lagged = add_calendar(filled).withColumns(
        build_lag_columns(("power_w", *CONDITIONS), by=by)
    )
    return add_differences(add_rolling_power(lagged, by))


def feature_frame(hourly: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Build a gap-filled timeline with all features from the hourly rollup."""
    blocks = timeline.build_filled_blocks(hourly, targets, overlap=LOOKBACK_HOURS)
    return timeline.without_overlap(add_all_features(blocks, BY_BLOCK))


def build_observed_features(hourly: DataFrame) -> DataFrame:
    """Build the ``feature_frame`` rows for observed hours only, i.e. those with a label."""
    series = timeline.clean_observed_hours(hourly)
    padded = timeline.with_lookback(
        series, LOOKBACK_HOURS, timeline.FORWARD_FILL_MEASURES, TEMPERATURES
    )
    return add_all_features(padded).filter("observed").drop("observed")


def is_trainable() -> Column:
    """Check that a row has a label, a one-week power lag and a lagged temperature delta."""
    return (
        F.col("power_w").isNotNull()
        & F.col("power_w_lag_168").isNotNull()
        & F.col("temp_delta_lag_24").isNotNull()
    )


def training_table(features_df: DataFrame) -> DataFrame:
    """Select the label and default features from the trainable rows."""
    return features_df.filter(is_trainable()).select(
        *HOUR_KEY, "power_w", *TRAINING_FEATURES
    )


def _is_history() -> Column:
    return F.coalesce(F.col("ts") < F.col("first_target"), F.lit(True))


def _with_target_span(hourly: DataFrame, targets: DataFrame) -> DataFrame:
    series = hourly.select(*HOUR_KEY, "power_w", *CONDITIONS)
    return series.join(get_target_span(targets), "terminal_id", "left")


def compute_history_bounds(hourly: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the temperature bounds used by ``day_ahead_features``, to store with its models."""
    return timeline.compute_winsorize_bounds(
        _with_target_span(hourly, targets), learn_from=_is_history()
    )


def _with_target_hours(series: DataFrame, target_times: DataFrame) -> DataFrame:
    """Mark the target hours, add rows for any that are missing, and forward-fill conditions."""
    target_hours = target_times.filter(is_hour_aligned("ts")).select(
        *HOUR_KEY, F.lit("target").alias("wanted")
    )
    split = F.coalesce("wanted", "split")
    joined = (
        series.join(target_hours, HOUR_KEY, "full")
        .withColumn("split", split)
        .drop("wanted")
    )
    # Observed counts are never null, so this only drops targets before the first reading.
    return timeline.forward_fill(joined, CONDITIONS).filter(
        F.isnotnull("container_count")
    )


def _build_day_ahead_series(hourly: DataFrame, targets: DataFrame) -> DataFrame:
    """Build winsorized, forward-filled observed and target hours with splits and sample weights."""
    series = timeline.winsorize(
        _with_target_span(hourly, targets), learn_from=_is_history()
    )
    temp_delta = last_non_null_as_of_lag(
        "ambient_c", HOURS_PER_DAY
    ) - last_non_null_as_of_lag("setpoint_c", HOURS_PER_DAY)
    trainable = F.isnotnull(
        F.col("power_w") + lag_hours("power_w", HOURS_PER_WEEK) + temp_delta
    )
    series = series.withColumn("split", F.when(_is_history() & trainable, "train"))
    series = splits.add_peak_weights(series).drop("first_target")
    return timeline.forward_fill(
        _with_target_hours(series, get_target_times(targets)), ["last_target"]
    )


def _build_features_for_splits(series: DataFrame) -> DataFrame:
    padded = timeline.with_lookback(series, LOOKBACK_HOURS, carry=CONDITIONS)
    return add_all_features(padded).filter(F.isnotnull("split"))


def day_ahead_features(hourly: DataFrame, targets: DataFrame) -> DataFrame:
    """Build the main model's features for every hour without look-ahead leakage.

    Temperature bounds and training rows come only from the hours before a terminal's first target,
    and gaps are only forward-filled. ``split`` is 'train', 'target' or 'unused'.
    """
    series = _build_day_ahead_series(hourly, targets)
    blocks = timeline.build_dense_blocks(
        series, LOOKBACK_HOURS, "last_target", carry=CONDITIONS
    )
    features_df = timeline.without_overlap(add_all_features(blocks, BY_BLOCK))
    return features_df.select(*_DAY_AHEAD_COLUMNS).fillna({"split": "unused"})


def build_train_and_target_features(hourly: DataFrame, targets: DataFrame) -> DataFrame:
    """Build ``day_ahead_features`` without generating unused rows, even for distant targets."""
    return _build_features_for_splits(_build_day_ahead_series(hourly, targets)).select(
        *_DAY_AHEAD_COLUMNS
    )


def build_target_features(
    hourly: DataFrame, target_times: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Build day-ahead features for the target hours.

    Temperatures are clipped to ``bounds``, precomputed by ``compute_history_bounds``.
    """
    series = hourly.select(
        *HOUR_KEY, "power_w", *CONDITIONS, F.lit(None).alias("split")
    )
    clipped = timeline.clip_to_bounds(series.join(bounds, "terminal_id", "left"))
    features_df = _build_features_for_splits(_with_target_hours(clipped, target_times))
    return features_df.select(*HOUR_KEY, "power_w", *DAY_AHEAD_FEATURES)


def build_backtest_features(compact_hourly: DataFrame) -> DataFrame:
    """Build the twelve backtest features per observed hour, null where history is insufficient."""
    filled = timeline.forward_fill(compact_hourly, BACKTEST_CONDITIONS)
    padded = timeline.with_lookback(filled, HOURS_PER_WEEK, carry=BACKTEST_CONDITIONS)
    full_day_mean = _rolling_previous_day("avg", min_values=HOURS_PER_DAY)
    lag_cols = build_lag_columns(["power_w"]) | build_lag_columns(
        BACKTEST_CONDITIONS, [HOURS_PER_DAY]
    )
    lagged = add_calendar(padded).withColumns(
        lag_cols | {"power_roll_mean_24": full_day_mean}
    )
    features_df = add_differences(lagged).select(
        *HOUR_KEY, "power_w", *BACKTEST_FEATURES
    )
    return features_df.filter(F.isnotnull("power_w"))


def backtest_features(
    compact_hourly: DataFrame, holdout_days: int = splits.HOLDOUT_DAYS
) -> DataFrame:
    """Build weighted backtest rows with a one-week lag, holding out each terminal's last days."""
    features_df = build_backtest_features(compact_hourly).filter(
        F.isnotnull("power_w_lag_168")
    )
    return splits.add_peak_weights(splits.time_split(features_df, holdout_days))


def compact_features(
    compact_hourly: DataFrame, holdout_days: int = COMPACT_HOLDOUT_DAYS
) -> DataFrame:
    """Build the compact model's features, dropping rows with nulls instead of imputing them."""
    features_df = add_calendar(compact_hourly).withColumns(
        {
            "power_w_lag_24": lag_hours("power_w", HOURS_PER_DAY),
            "power_w_lag_168": lag_hours("power_w", HOURS_PER_WEEK),
            "power_mean_6": rolling("avg", "power_w", oldest=5, newest=0, min_values=6),
        }
    )
    complete_rows = features_df.select(
        *HOUR_KEY, "power_w", *COMPACT_FEATURES, "power_mean_6"
    ).dropna()
    return splits.time_split(complete_rows, holdout_days)


def build_compact_target_features(
    compact_hourly: DataFrame,
    targets: DataFrame,
    reference_hours: DataFrame | None = None,
) -> DataFrame:
    """Build the compact model's features for the target times.

    Future conditions are unknown, so each target uses its terminal's latest values. Missing lags
    are imputed with the terminal's mean power over ``reference_hours`` (e.g. the training rows),
    or over its full history if it has no such rows. ``compact_hourly`` is read three times, so
    checkpoint it first.
    """
    terminal_stats = compact_hourly.groupBy("terminal_id").agg(
        F.max_by("ambient_c", "ts").alias("ambient_c"),
        F.max_by("visit_count", "ts").alias("visit_count"),
        F.avg("power_w").alias("mean_power_w"),
    )
    if reference_hours is not None:
        reference_means = reference_hours.groupBy("terminal_id").agg(
            F.avg("power_w").alias("typical_w")
        )
        terminal_stats = terminal_stats.join(reference_means, "terminal_id", "left")
        terminal_stats = terminal_stats.withColumn(
            "mean_power_w", F.coalesce("typical_w", "mean_power_w")
        )
    features_df = join_lookup(
        get_target_times(targets), terminal_stats, "terminal_id", "inner"
    )
    for lag in (HOURS_PER_DAY, HOURS_PER_WEEK):
        lag_col = f"power_w_lag_{lag}"
        lagged = compact_hourly.select(
            "terminal_id",
            add_hours("ts", lag).alias("ts"),
            F.col("power_w").alias(lag_col),
        )
        features_df = features_df.join(lagged, HOUR_KEY, "left")
        features_df = features_df.withColumn(
            lag_col, F.coalesce(lag_col, "mean_power_w")
        )
    return add_calendar(features_df).select(*HOUR_KEY, *COMPACT_FEATURES)


def build_row_lag_features(hourly: DataFrame) -> DataFrame:
    """Build row-based power lags and a rolling mean.

    ``hours_back_<n>`` is the number of hours a lag actually spans, which grows across outages.
    """
    offsets = (HOURS_PER_DAY, HOURS_PER_WEEK)
    window = ordered_terminal_window().rowsBetween(-5, 0)
    rolling_mean = F.when(
        F.count("power_w").over(window) == 6, F.avg("power_w").over(window)
    )
    return hourly.withColumn("_hour", epoch_hour("ts")).select(
        *HOUR_KEY,
        "power_w",
        *(lag_rows("power_w", n).alias(f"power_row_lag_{n}") for n in offsets),
        *(
            (F.col("_hour") - lag_rows("_hour", n)).alias(f"hours_back_{n}")
            for n in offsets
        ),
        rolling_mean.alias("power_mean_6_rows"),
    )
