"""Jobs and analyses for the compact model, a six-feature model trained with early stopping.

The model uses same-hour occupancy and temperature. This suits analysis of load drivers, but makes
its validation error an optimistic estimate of forecast error; report backtest results instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardwatt.functions.numbers import kilowatts
from yardwatt.functions.statistics import mean_absolute_error
from yardwatt.models import load
from yardwatt.models.boosting import BoostedModels, ModelSpec
from yardwatt.models.trees import BoostingParams
from yardwatt.operators import features, insights, rollup, scoring, splits
from yardwatt.operators.targets import attach_forecast
from yardwatt.plans.forecasts import publish_forecast
from yardwatt.schema import HOUR_KEY
from yardwatt.session import checkpoint
from yardwatt.sources.inputs import read_targets, read_telemetry
from yardwatt.sources.outputs import write_csv

PREDICTION_COLUMN = "pred_power_w"
HEATWAVE_C = 5.0


def fit_compact(
    compact_hourly: DataFrame, settings: BoostingParams = load.COMPACT_PARAMS
) -> tuple[BoostedModels, DataFrame]:
    """Fit and checkpoint the compact model; return it with its early-stopping validation rows."""
    feature_rows = checkpoint(
        splits.filter_trainable_series(features.compact_features(compact_hourly))
    )
    spec = ModelSpec(PREDICTION_COLUMN, features.COMPACT_FEATURES, settings)
    return BoostedModels.fit(feature_rows, [spec]).checkpoint(), feature_rows.filter(
        splits.is_validation()
    )


def predict_targets(
    model: BoostedModels, compact_hourly: DataFrame, targets: DataFrame
) -> DataFrame:
    """Predict ``total_power_w`` for each distinct target time, dropping null predictions."""
    target_features = checkpoint(
        features.build_compact_target_features(compact_hourly, targets)
    )
    total_power = F.col(PREDICTION_COLUMN).alias("total_power_w")
    return model.predict(target_features).select(*HOUR_KEY, total_power).dropna()


def compact_forecast(
    spark: SparkSession,
    telemetry: str,
    targets: str,
    output: str,
    settings: BoostingParams = load.COMPACT_PARAMS,
) -> DataFrame:
    """Write the compact model's ``forecast`` in watts, and its ``best_iteration`` per terminal."""
    targets_df = read_targets(spark, targets)
    readings = read_telemetry(spark, telemetry, rollup.COMPACT_INPUTS)
    hourly = checkpoint(rollup.build_compact_rollup(readings))
    model, _ = fit_compact(hourly, settings)
    write_csv(model.validation_curve().filter("is_best"), output, "best_iteration")
    return publish_forecast(
        attach_forecast(targets_df, predict_targets(model, hourly, targets_df)), output
    )


def build_compact_cost_forecast(
    readings: DataFrame,
    targets: DataFrame,
    settings: BoostingParams = load.COMPACT_PARAMS,
) -> DataFrame:
    """Compute energy and cost from the compact model's forecast, with a scale sanity check.

    Returns one row per terminal and day, plus a total row with a null day. ``scale_ratio`` compares
    the mean forecast with the terminal's latest 24 observed hours.
    """
    hourly = checkpoint(rollup.build_compact_rollup(readings))
    model, _ = fit_compact(hourly, settings)
    predictions = predict_targets(model, hourly, targets)
    costs = insights.compute_energy_cost(
        predictions.withColumn("pred_power_kw", kilowatts("total_power_w"))
    )
    costs_with_mean = costs.withColumn(
        "forecast_mean_kw", F.col("energy_kwh") / F.col("hours")
    )
    return scoring.add_scale_ratio(
        costs_with_mean, hourly.withColumn("load_kw", kilowatts("power_w"))
    )


def build_compact_early_warning(
    readings: DataFrame,
    targets: DataFrame,
    settings: BoostingParams = load.COMPACT_PARAMS,
) -> DataFrame:
    """Combine each terminal's last week of load with the compact forecast and tolerance band."""
    hourly = checkpoint(rollup.build_compact_rollup(readings))
    model, _ = fit_compact(hourly, settings)
    return insights.build_early_warning(hourly, predict_targets(model, hourly, targets))


def validate_compact(
    spark: SparkSession,
    telemetry: str,
    output: str,
    settings: BoostingParams = load.COMPACT_PARAMS,
) -> DataFrame:
    """Return the holdout residuals; write the ``validation_curve`` and ``validation_error``."""
    readings = read_telemetry(spark, telemetry, rollup.COMPACT_INPUTS)
    model, holdout = fit_compact(rollup.build_compact_rollup(readings), settings)
    write_csv(
        model.validation_curve(), output, "validation_curve", ["terminal_id", "tree_no"]
    )
    residual = (F.col("power_w") - F.col(PREDICTION_COLUMN)).alias("residual_w")
    residuals = checkpoint(
        model.predict(holdout).select(*HOUR_KEY, "power_w", PREDICTION_COLUMN, residual)
    )
    mae = mean_absolute_error("power_w", PREDICTION_COLUMN)
    metrics = residuals.groupBy("terminal_id").agg(
        mae.alias("mae_w"), F.try_divide(100 * mae, F.avg("power_w")).alias("mae_pct")
    )
    write_csv(metrics, output, "validation_error")
    return residuals


def feature_importance(
    readings: DataFrame, settings: BoostingParams = load.COMPACT_PARAMS
) -> DataFrame:
    """Rank the compact model's features by gain and by split count."""
    model, _ = fit_compact(rollup.build_compact_rollup(readings), settings)
    return model.feature_importance(PREDICTION_COLUMN)


def simulate_heatwave(
    readings: DataFrame,
    warming_c: float = HEATWAVE_C,
    settings: BoostingParams = load.COMPACT_PARAMS,
) -> DataFrame:
    """Estimate each terminal's load increase in its last week with air ``warming_c`` warmer."""
    model, holdout = fit_compact(rollup.build_compact_rollup(readings), settings)
    is_warm = F.col("is_warm")
    prediction = F.col(PREDICTION_COLUMN)
    scenarios = holdout.withColumn(
        "is_warm", F.explode(F.lit([False, True]))
    ).withColumn(
        "ambient_c", F.col("ambient_c") + F.when(is_warm, warming_c).otherwise(0.0)
    )
    base_mean = F.avg(F.when(~is_warm, prediction))
    heatwave_mean = F.avg(F.when(is_warm, prediction))
    return (
        model.predict(scenarios)
        .groupBy("terminal_id")
        .agg(
            F.count_if(~is_warm).alias("hours"),
            F.avg("power_w").alias("actual_mean_w"),
            base_mean.alias("base_mean_w"),
            heatwave_mean.alias("heatwave_mean_w"),
            F.try_divide(100 * (heatwave_mean - base_mean), base_mean).alias(
                "increase_pct"
            ),
        )
    )
