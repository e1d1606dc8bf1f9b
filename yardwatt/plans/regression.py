"""Jobs that model each terminal's load with linear regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardwatt.models import linear
from yardwatt.operators import features, rollup, splits
from yardwatt.schema import HOUR_KEY
from yardwatt.session import checkpoint
from yardwatt.sources.inputs import read_telemetry
from yardwatt.sources.outputs import write_csv

# Maps each feature of the full model to the output column for its coefficient.
LOAD_COEFFICIENT_COLUMNS = {
    "ambient_c": "coef_ambient",
    "visit_count": "coef_visits",
    "power_w_lag_168": "coef_lag_168",
}
HOLDOUT_FEATURES = ("ambient_c", "visit_count")


def fit_linear_load_model(readings: DataFrame) -> DataFrame:
    """Fit a linear model per terminal and return its coefficients and in-sample fit metrics."""
    hourly_features = features.compact_features(rollup.build_compact_rollup(readings))
    train = checkpoint(
        hourly_features.select("terminal_id", "power_w", *LOAD_COEFFICIENT_COLUMNS)
    )
    fitted = linear.predict_linear(
        train, linear.fit_linear(train, list(LOAD_COEFFICIENT_COLUMNS))
    )
    renamed = fitted.withColumnsRenamed(
        {
            f"coef_{feature}": column
            for feature, column in LOAD_COEFFICIENT_COLUMNS.items()
        }
    )
    return linear.compute_fit_metrics(
        renamed, "intercept_w", *LOAD_COEFFICIENT_COLUMNS.values()
    )


def linear_holdout(
    spark: SparkSession, telemetry: str, output: str, seed: int = splits.SEED
) -> DataFrame:
    """Evaluate on a random 80/20 train/test split and write each terminal's ``test_error``."""
    readings = read_telemetry(spark, telemetry, rollup.COMPACT_INPUTS)
    hourly_features = features.compact_features(rollup.build_compact_rollup(readings))
    split_rows = splits.random_split(
        hourly_features.select(*HOUR_KEY, "power_w", *HOLDOUT_FEATURES), seed=seed
    )
    predictions = linear.predict_test_rows(checkpoint(split_rows), HOLDOUT_FEATURES)
    write_csv(
        linear.compute_fit_metrics(predictions.filter(F.col("subset") == "test")),
        output,
        "test_error",
    )
    return predictions.select(
        *HOUR_KEY, "subset", "power_w", "pred_power_w", "residual_w"
    )
