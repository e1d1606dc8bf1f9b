"""Features and comparisons by controller model. The fleet is heavily skewed toward one model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardwatt.functions.numbers import zero_if_null
from yardwatt.functions.statistics import pearson_correlation, has_multiple_values
from yardwatt.functions.times import HOURS_PER_DAY, add_hours
from yardwatt.operators.rollup import group_by_hour
from yardwatt.operators.splits import HOLDOUT_DAYS
from yardwatt.schema import HOUR_KEY


def aggregate_hardware_hourly(
    cleaned: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Aggregate reading counts and power per terminal, hour and model, overall and pre-holdout.

    The holdout is the last ``holdout_days`` days of the whole fleet's telemetry.
    """
    cutoff = cleaned.select(
        add_hours(F.max("ts"), -holdout_days * HOURS_PER_DAY)
    ).scalar()
    with_train_power = cleaned.withColumn(
        "train_power_w", F.when(F.col("ts") < cutoff, F.col("power_w"))
    )
    return group_by_hour(with_train_power, "hardware_type").agg(
        F.count("*").alias("reading_count"),
        zero_if_null(F.sum("power_w")).alias("power_w"),
        F.count("train_power_w").alias("train_readings"),
        F.sum("train_power_w").alias("train_power_w"),
    )


def compute_hardware_mix(hardware_hourly: DataFrame) -> DataFrame:
    """Compute each model's share of readings from the output of ``aggregate_hardware_hourly``.

    The counts are equivalent to a summed one-hot encoding in long format.
    """
    hourly_total = F.sum("reading_count").over(Window.partitionBy(HOUR_KEY))
    share = (F.col("reading_count") / hourly_total).alias("reading_share")
    return hardware_hourly.select(
        *HOUR_KEY, "hardware_type", "reading_count", share, "power_w"
    )


def fit_hardware_encoding(hardware_hourly: DataFrame) -> DataFrame:
    """Target-encode each model as its mean power before the holdout.

    The row with a null ``hardware_type`` holds the fleet mean, the fallback for unknown models.
    """
    train_df = hardware_hourly.filter(F.col("train_readings") > 0)
    mean_power = (F.sum("train_power_w") / F.sum("train_readings")).alias("code_w")
    encodings = (
        train_df.filter(F.col("hardware_type").isNotNull())
        .groupBy("hardware_type")
        .agg(mean_power)
    )
    return encodings.unionByName(train_df.agg(mean_power), allowMissingColumns=True)


def compute_expected_load(
    hardware_hourly: DataFrame, encodings: DataFrame
) -> DataFrame:
    """Estimate hourly load from the hardware mix and each model's encoded mean power."""
    is_fallback = F.col("hardware_type").isNull()
    fallback = encodings.filter(is_fallback).select(F.first("code_w")).scalar()
    reading_count = F.col("reading_count")
    mean_power = F.col("code_w")
    return (
        hardware_hourly.join(encodings.filter(~is_fallback), "hardware_type", "left")
        .withColumn("expected_w", reading_count * F.coalesce(mean_power, fallback))
        .groupBy(HOUR_KEY)
        .agg(
            F.sum(reading_count).alias("reading_count"),
            zero_if_null(F.sum(F.when(mean_power.isNull(), reading_count))).alias(
                "fallback_count"
            ),
            F.sum("expected_w").alias("expected_power_w"),
        )
    )


def fit_temperature_response(cleaned: DataFrame) -> DataFrame:
    """Fit a linear regression of power on the ambient-to-setpoint delta for each model."""
    samples = cleaned.select(
        "hardware_type",
        "power_w",
        (F.col("ambient_c") - F.col("setpoint_c")).alias("delta_c"),
    ).dropna(subset=["power_w", "delta_c"])
    has_variance = has_multiple_values("delta_c")
    return samples.groupBy("hardware_type").agg(
        F.count("*").alias("reading_count"),
        F.avg("power_w").alias("mean_power_w"),
        F.avg("delta_c").alias("mean_delta_c"),
        F.when(has_variance, F.regr_slope("power_w", "delta_c")).alias("slope_w_per_c"),
        F.when(has_variance, F.regr_intercept("power_w", "delta_c")).alias(
            "intercept_w"
        ),
        pearson_correlation("delta_c", "power_w").alias("correlation"),
    )
