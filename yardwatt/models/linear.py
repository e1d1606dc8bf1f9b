"""Ordinary least squares regression for all terminals at once.

MLlib fits one model per job. Here a single aggregation computes each terminal's covariances, and
the small system of normal equations is solved with column expressions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardwatt.functions import statistics

# A feature is collinear if the others leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def _covariance_column_name(row: int, column: int) -> str:
    return f"_cov_{row}_{column}"


def _eliminate(equations_df: DataFrame, pivot: int, num_features: int) -> DataFrame:
    """Apply one Gauss-Jordan elimination step. A near-zero pivot makes the whole solution null."""
    diagonal = F.col(_covariance_column_name(pivot, pivot))
    divisor = F.when(
        diagonal > _COLLINEARITY_TOLERANCE * F.col(f"_variance_{pivot}"), diagonal
    )
    updated_cols = {}
    for column in range(pivot + 1, num_features + 1):
        scaled = F.col(_covariance_column_name(pivot, column)) / divisor
        for row in range(num_features):
            reduced = (
                F.col(_covariance_column_name(row, column))
                - F.col(_covariance_column_name(row, pivot)) * scaled
            )
            updated_cols[_covariance_column_name(row, column)] = (
                scaled if row == pivot else reduced
            )
    return equations_df.withColumns(updated_cols)


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], label_col: str = "power_w"
) -> DataFrame:
    """Fit a linear model per terminal and return ``intercept_w`` and ``coef_<feature>``.

    All coefficients are null unless the solution is unique. Features and label must not be null.
    """
    input_cols = [*feature_cols, label_col]
    num_features = len(feature_cols)
    equations_df = df.groupBy("terminal_id").agg(
        F.count("*").alias("_rows"),
        *(F.avg(name).alias(f"_mean_{index}") for index, name in enumerate(input_cols)),
        *(
            F.when(statistics.has_multiple_values(name), F.var_pop(name)).alias(
                f"_variance_{index}"
            )
            for index, name in enumerate(feature_cols)
        ),
        *(
            F.covar_pop(input_cols[row], input_cols[column]).alias(
                _covariance_column_name(row, column)
            )
            for row in range(num_features)
            for column in range(num_features + 1)
        ),
    )
    for pivot in range(num_features):
        equations_df = _eliminate(equations_df, pivot, num_features)
    slopes = [
        F.when(
            F.col("_rows") > num_features,
            F.col(_covariance_column_name(row, num_features)),
        )
        for row in range(num_features)
    ]
    mean_contribution = sum(
        slope * F.col(f"_mean_{index}") for index, slope in enumerate(slopes)
    )
    return equations_df.select(
        "terminal_id",
        (F.col(f"_mean_{num_features}") - mean_contribution).alias("intercept_w"),
        *(slope.alias(f"coef_{name}") for name, slope in zip(feature_cols, slopes)),
    )


def predict_linear(df: DataFrame, coefficients_df: DataFrame) -> DataFrame:
    """Add each terminal's coefficients and its prediction ``pred_power_w`` to hourly rows."""
    coef_cols = [name for name in coefficients_df.columns if name.startswith("coef_")]
    terms = (F.col(name) * F.col(name.removeprefix("coef_")) for name in coef_cols)
    prediction = sum(terms, F.col("intercept_w"))
    return df.join(coefficients_df, "terminal_id", "left").withColumn(
        "pred_power_w", prediction
    )


def predict_test_rows(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Fit on the 'train' ``subset`` and add predictions and residuals for the 'test' rows."""
    is_test = F.col("subset") == "test"
    predictions_df = predict_linear(df, fit_linear(df.filter(~is_test), feature_cols))
    prediction = F.when(is_test, F.col("pred_power_w"))
    return predictions_df.select(
        *df.columns,
        prediction.alias("pred_power_w"),
        (F.col("power_w") - prediction).alias("residual_w"),
    )


def compute_fit_metrics(predictions_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute goodness-of-fit metrics for ``pred_power_w`` per terminal.

    ``passthrough_cols`` are copied to the output and must be constant within each terminal.
    """
    mape = statistics.mean_absolute_percentage_error("power_w", "pred_power_w")
    return predictions_df.groupBy("terminal_id").agg(
        F.count("*").alias("row_count"),
        *(F.first(name).alias(name) for name in passthrough_cols),
        (100 * statistics.r_squared("power_w", "pred_power_w")).alias("r2_pct"),
        mape.alias("mape_pct"),
        (100 - mape).alias("precision_pct"),
    )
