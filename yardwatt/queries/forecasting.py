"""Queries that fit boosted-tree models and forecast with them."""

from pyspark.sql import DataFrame, SparkSession

from yardwatt.models.peaks import add_peak_probability
from yardwatt.operators.features import day_ahead_features
from yardwatt.operators.splits import is_validation
from yardwatt.plans import (
    backtests,
    compact,
    containers,
    daily,
    forecasts,
    hand_in,
    requests,
)
from yardwatt.plans.incremental import store_readings
from yardwatt.queries.features import backtest_features
from yardwatt.queries.series import hourly_rollup
from yardwatt.schema import HOUR_KEY, PREDICTION_COLUMNS
from yardwatt.session import checkpoint, run_concurrently, new_scratch_path
from yardwatt.sources.tables import read_table, table_path


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "container_readings")


def model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main models' point and P90 forecasts for every row of the target list.

    Both are null for a target that does not fall on the terminal's hourly timeline, and for a
    terminal with too little history to train on.
    """
    return forecasts.model_forecast(
        spark,
        table_path(data_dir, "container_readings"),
        table_path(data_dir, "forecast_targets"),
        new_scratch_path(spark, "model-forecast"),
    )


def hand_in_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validated forecast for every valid target, with P90 calibrated on held-out hours.

    ``source`` identifies the method used: the terminal's own models, the fleet models or the naive
    forecast.
    """
    return hand_in.hand_in_forecast(
        spark,
        table_path(data_dir, "container_readings"),
        table_path(data_dir, "forecast_targets"),
        new_scratch_path(spark, "hand-in"),
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the release files and forecast the 24 hours after each terminal's latest reading.

    The models and the readings store are initialized first, from the telemetry alone.
    """
    run_dir = new_scratch_path(spark, "daily-run")
    store_path = f"{run_dir}/store"
    models_path = f"{run_dir}/models"
    hourly_df = checkpoint(hourly_rollup(spark, data_dir))
    targets_df = read_table(spark, data_dir, "forecast_targets")
    run_concurrently(
        spark,
        lambda: forecasts.train_main_models(hourly_df, targets_df, models_path),
        lambda: store_readings(
            spark, table_path(data_dir, "container_readings"), store_path
        ),
    )
    releases_path = table_path(data_dir, "release_files")
    return daily.next_day_forecast(
        spark, store_path, releases_path, models_path, f"{run_dir}/output"
    )


def container_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the power of every reading in each terminal's last 30 days.

    A single model is trained on all earlier readings, using temperatures, controller model, size
    and tier as features.
    """
    telemetry_path = table_path(data_dir, "container_readings")
    return containers.container_power_model(
        spark, telemetry_path, new_scratch_path(spark, "containers")
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the main models, then score every day-ahead feature row."""
    targets_df = read_table(spark, data_dir, "forecast_targets")
    hourly_df = checkpoint(hourly_rollup(spark, data_dir))
    models_path = new_scratch_path(spark, "models")
    features_df, _ = run_concurrently(
        spark,
        lambda: checkpoint(day_ahead_features(hourly_df, targets_df)),
        lambda: forecasts.train_main_models(hourly_df, targets_df, models_path),
    )
    loaded_models = forecasts.MainModels.load(spark, models_path)
    scored_df = loaded_models.forecast(
        features_df.withColumnRenamed("split", "row_role")
    )
    return scored_df.select(*HOUR_KEY, "row_role", "actual_kw", *PREDICTION_COLUMNS)


def peak_specialist_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise the main forecast towards a peak-hour model's prediction where a peak is likely."""
    targets_df = read_table(spark, data_dir, "forecast_targets")
    return forecasts.peak_specialist_forecast(
        _read_readings(spark, data_dir), targets_df
    )


def peak_hour_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-ahead peak probability and the actual peak label for each held-out hour."""
    scored_df = add_peak_probability(backtest_features(spark, data_dir))
    return scored_df.filter(is_validation()).select(
        *HOUR_KEY, "is_peak", "peak_probability"
    )


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly point and P90 forecasts for each terminal's held-out last 30 days."""
    forecast_df = backtests.forecast_holdout(backtest_features(spark, data_dir))
    return forecast_df.select(*HOUR_KEY, "actual_kw", *PREDICTION_COLUMNS)


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the models' peak-aware score on each terminal's held-out last 30 days.

    ``baseline_mae`` is the error of always predicting the median, which any model must beat.
    """
    return backtests.holdout_backtest(spark, table_path(data_dir, "container_readings"))


def forward_fold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest on each of the last four weeks, refitting on all earlier data.

    Unlike a single holdout, four folds show whether the score is stable.
    """
    return backtests.forward_fold_backtest(_read_readings(spark, data_dir))


def weather_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether lagged station weather improves the backtest score."""
    observations_df = read_table(spark, data_dir, "weather_observations")
    return backtests.weather_backtest(_read_readings(spark, data_dir), observations_df)


def model_versus_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the models' improvement over the naive forecast for each terminal."""
    return backtests.model_versus_naive(_read_readings(spark, data_dir))


def upper_estimate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the P90 model's coverage on held-out data, before and after calibration."""
    return backtests.upper_estimate_calibration(_read_readings(spark, data_dir))


def fleet_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one model on all terminals, even those with too little history for their own."""
    return backtests.fleet_backtest(_read_readings(spark, data_dir))


def compact_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compact model's forecast in watts for every row of the target list."""
    return compact.compact_forecast(
        spark,
        table_path(data_dir, "container_readings"),
        table_path(data_dir, "forecast_targets"),
        new_scratch_path(spark, "compact-forecast"),
    )


def compact_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily energy and cost with the compact model, with a sanity check on the scale."""
    targets_df = read_table(spark, data_dir, "forecast_targets")
    return compact.build_compact_cost_forecast(
        _read_readings(spark, data_dir), targets_df
    )


def compact_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 168 observed hours and the compact forecast with its 15% tolerance band."""
    targets_df = read_table(spark, data_dir, "forecast_targets")
    return compact.build_compact_early_warning(
        _read_readings(spark, data_dir), targets_df
    )


def compact_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compact model's residuals over its 7-day holdout."""
    telemetry_path = table_path(data_dir, "container_readings")
    return compact.validate_compact(
        spark, telemetry_path, new_scratch_path(spark, "compact-validation")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the compact model's features by gain and by split count, per terminal and overall."""
    return compact.feature_importance(_read_readings(spark, data_dir))


def heatwave_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each terminal's load increase during a week that is five degrees warmer."""
    return compact.simulate_heatwave(_read_readings(spark, data_dir))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then score each logged prediction request.

    The status is 'invalid' for a malformed request and 'no_model' for a terminal without telemetry.
    """
    output_path = new_scratch_path(spark, "answers")
    model_path = f"{output_path}/model"
    requests.train_request_model(
        spark, table_path(data_dir, "container_readings"), model_path
    )
    return requests.score_requests(
        spark, table_path(data_dir, "scoring_requests"), model_path, output_path
    )
