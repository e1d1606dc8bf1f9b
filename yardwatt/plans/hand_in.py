"""Submission-ready forecasts: one non-null prediction per target, with a calibrated P90.

Each target uses its terminal's own models, falling back to the fleet model and then to the naive
forecast. Quantile models have lower coverage out of sample than in sample, so each model type is
also fitted with the last training days held out. Its P90 is then adjusted by the margin needed to
reach 90% coverage on that holdout.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardwatt.functions.numbers import clip, kilowatts, zero_if_null
from yardwatt.functions.times import HOURS_PER_DAY, format_iso_utc_precise
from yardwatt.functions.windows import terminal_window
from yardwatt.models import fleet, load
from yardwatt.models.boosting import predict_holdout
from yardwatt.models.trees import BoostingParams
from yardwatt.operators import features, naive, rollup, splits, submissions
from yardwatt.operators.scoring import P90_UPLIFT, UPPER_QUANTILE
from yardwatt.operators.targets import parse_targets, get_target_times
from yardwatt.schema import HOUR_KEY, PREDICTION_COLUMNS, UnusableInputError
from yardwatt.session import checkpoint, run_concurrently
from yardwatt.sources.inputs import read_targets, read_telemetry
from yardwatt.sources.outputs import write_csv, write_csv_per_terminal

CALIBRATION_DAYS = 14

# Fits on the training rows and returns validation forecasts with their error scale, ``scale_kw``.
Forecaster = Callable[[DataFrame], DataFrame]


def _make_per_terminal_forecaster(settings: BoostingParams) -> Forecaster:
    def forecast(rows: DataFrame) -> DataFrame:
        train_stddev = F.stddev_pop(F.when(splits.is_train(), F.col("power_w"))).over(
            terminal_window()
        )
        specs = load.build_point_and_upper_specs(features.DAY_AHEAD_FEATURES, settings)
        with_scale = rows.withColumn("scale_kw", kilowatts(train_stddev.cast("float")))
        return load.to_forecast(predict_holdout(with_scale, specs))

    return forecast


def _forecast_with_fleet_model(rows: DataFrame) -> DataFrame:
    predictions = fleet.predict_holdout(rows)
    return load.to_forecast(predictions).withColumn("scale_kw", kilowatts("level_w"))


def _fit_calibration_margin(
    forecaster: Forecaster, train: DataFrame, calibration_days: int
) -> float:
    """Return the P90 margin, as a multiple of ``scale_kw``, that gives 90% holdout coverage.

    The margin is pooled across terminals because errors are autocorrelated, so a few days are too
    small a sample for a per-terminal estimate.
    """
    latest_first = terminal_window().orderBy(F.desc("ts"))
    holdout_size = F.least(
        F.lit(calibration_days * HOURS_PER_DAY),
        F.count("*").over(terminal_window()) / 4,
    )
    split = F.when(
        F.row_number().over(latest_first) <= holdout_size, "validation"
    ).otherwise("train")
    holdout_forecast = forecaster(train.withColumn("split", split))
    scaled_residual = F.try_divide(
        F.col("actual_kw") - F.col("pred_p90_kw"), "scale_kw"
    )
    # Rounding reduces the residuals' cardinality, so the exact percentile needs little memory.
    return holdout_forecast.agg(
        zero_if_null(F.percentile(F.round(scaled_residual, 3), UPPER_QUANTILE))
    ).first()[0]


def _build_calibrated_forecast(
    source: str,
    forecaster: Forecaster,
    train: DataFrame,
    target_rows: DataFrame,
    calibration_days: int,
) -> DataFrame:
    rows = train.union(target_rows.withColumn("split", F.lit("validation")))
    if target_rows.isEmpty():
        forecast, margin = forecaster(target_rows), 0.0
    else:
        forecast, margin = run_concurrently(
            train.sparkSession,
            lambda: checkpoint(forecaster(rows)),
            lambda: _fit_calibration_margin(forecaster, train, calibration_days),
        )
    point_kw = F.col("pred_power_kw")
    return _select_forecast_output(
        forecast,
        source,
        clip(F.col("pred_p90_kw") + margin * F.col("scale_kw"), point_kw),
    )


def _select_forecast_output(
    forecast: DataFrame, source: str, p90_kw: Column
) -> DataFrame:
    return forecast.select(
        *HOUR_KEY,
        F.lit(source).alias("source"),
        "pred_power_kw",
        p90_kw.alias("pred_p90_kw"),
    )


def build_complete_forecast(
    readings: DataFrame,
    targets: DataFrame,
    settings: BoostingParams = load.MAIN_PARAMS,
    calibration_days: int = CALIBRATION_DAYS,
) -> DataFrame:
    """Return one forecast per distinct valid target, with its ``source``: model, fleet or naive."""
    has_model = F.bool_or(splits.is_train()).over(terminal_window())
    rows = features.build_train_and_target_features(
        rollup.hourly_rollup(readings), targets
    )
    rows = checkpoint(rows.withColumn("has_model", has_model))
    train = rows.filter(splits.is_train())
    target_rows = rows.filter(~splits.is_train())
    terminal_targets = target_rows.filter("has_model")
    cold_start_targets = target_rows.filter(
        ~F.col("has_model") & F.isnotnull(F.coalesce(*features.POWER_LAGS))
    )
    terminal_forecast, fleet_forecast = run_concurrently(
        readings.sparkSession,
        lambda: _build_calibrated_forecast(
            "model",
            _make_per_terminal_forecaster(settings),
            train,
            terminal_targets,
            calibration_days,
        ),
        lambda: _build_calibrated_forecast(
            "fleet",
            _forecast_with_fleet_model,
            train,
            cold_start_targets,
            calibration_days,
        ),
    )
    model_forecasts = terminal_forecast.union(fleet_forecast)
    remaining_targets = get_target_times(targets).join(
        model_forecasts, HOUR_KEY, "left_anti"
    )
    naive_forecast = naive.forecast_seasonal_naive(
        rollup.hourly_load(readings), remaining_targets
    )
    naive_forecast = naive_forecast.withColumn(
        "pred_power_kw", clip("pred_power_kw", 0.0)
    )
    return model_forecasts.union(
        _select_forecast_output(
            naive_forecast, "naive", P90_UPLIFT * F.col("pred_power_kw")
        )
    )


def require_valid_submission(lines: DataFrame, targets: DataFrame) -> None:
    """Raise ``UnusableInputError`` if any terminal's forecast would fail submission validation."""
    target_times = get_target_times(targets)
    submission_id = F.col("terminal_id").alias("submission_id")
    registry = target_times.select(submission_id, "terminal_id").distinct()
    string_columns = (F.col(name).cast("string") for name in PREDICTION_COLUMNS)
    raw_lines = lines.select(
        submission_id, F.lit(1).alias("line_no"), "timestamp_utc", *string_columns
    )
    matched = submissions.match_targets(
        registry, submissions.parse_lines(raw_lines), target_times
    )
    if rejected := submissions.get_rejected_submissions(
        submissions.validate(registry, matched, target_times)
    ).first():
        raise UnusableInputError(
            f"the forecast of terminal {rejected.terminal_id} has {rejected.broken_rules}"
        )


def hand_in_forecast(
    spark: SparkSession,
    telemetry: str,
    targets: str,
    output: str,
    calibration_days: int = CALIBRATION_DAYS,
    settings: BoostingParams = load.MAIN_PARAMS,
) -> DataFrame:
    """Write each terminal's complete, calibrated and validated forecast file under ``hand_in``.

    ``sources`` counts forecasts by terminal and source. ``bad_targets`` lists targets without a
    valid timestamp.
    """
    readings = read_telemetry(spark, telemetry)
    targets_df = read_targets(spark, targets)
    forecast = checkpoint(
        build_complete_forecast(readings, targets_df, settings, calibration_days)
    )
    lines = forecast.select(
        *HOUR_KEY,
        format_iso_utc_precise("ts").alias("timestamp_utc"),
        *PREDICTION_COLUMNS,
    )
    require_valid_submission(lines, targets_df)
    bad_targets = parse_targets(targets_df).filter(F.isnull("ts")).drop("ts")
    run_concurrently(
        spark,
        lambda: write_csv_per_terminal(lines, output, "hand_in"),
        lambda: write_csv(
            forecast.groupBy("terminal_id", "source").count(), output, "sources"
        ),
        lambda: write_csv(bad_targets, output, "bad_targets"),
    )
    return forecast
