"""Job that trains and evaluates the container-level power model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardwatt.functions.statistics import mean_absolute_error
from yardwatt.functions.times import HOURS_PER_DAY, add_hours
from yardwatt.models.containers import INPUT_COLUMNS, ContainerModel
from yardwatt.operators import cleaning, splits
from yardwatt.session import materialize, run_concurrently
from yardwatt.sources.inputs import read_telemetry
from yardwatt.sources.outputs import write_csv, write_table


def container_power_model(
    spark: SparkSession,
    telemetry: str,
    output: str,
    holdout_days: int = splits.HOLDOUT_DAYS,
) -> DataFrame:
    """Save a ``container_model`` and write its ``predictions`` for each terminal's holdout period.

    ``validation_error`` reports error metrics per hardware type. If no readings precede the
    holdout period, no model is saved and ``predictions`` is empty.
    """
    readings = materialize(
        cleaning.clean(read_telemetry(spark, telemetry))
        .dropna(subset=["power_w", "ambient_c", "setpoint_c"])
        .select("terminal_id", "visit_id", "ts", *INPUT_COLUMNS, "power_w")
    )
    cutoff = add_hours(F.max("ts"), -holdout_days * HOURS_PER_DAY).alias("cut")
    with_cutoff = readings.join(
        materialize(readings.groupBy("terminal_id").agg(cutoff)), "terminal_id"
    )
    train = with_cutoff.filter("ts < cut")
    holdout = with_cutoff.filter("ts >= cut").drop("cut")
    if train.isEmpty():
        empty_predictions = holdout.limit(0).withColumn(
            "pred_power_w", F.col("power_w")
        )
        predictions = write_table(empty_predictions, output, "predictions")
    else:
        model = ContainerModel.fit(train)
        predictions, _ = run_concurrently(
            spark,
            lambda: write_table(model.predict(holdout), output, "predictions"),
            lambda: model.save(f"{output}/container_model"),
        )
    metrics = predictions.groupBy("hardware_type").agg(
        F.count("*").alias("reading_count"),
        mean_absolute_error("power_w", "pred_power_w").alias("mae_w"),
        F.avg(F.col("power_w") - F.col("pred_power_w")).alias("bias_w"),
    )
    write_csv(metrics, output, "validation_error")
    return predictions
