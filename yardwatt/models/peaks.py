"""Day-ahead peak load probability, from a single logistic regression across all terminals.

Each terminal has few peak examples. Standardizing every feature against the terminal's own training
period puts large and small terminals on the same scale, so their training data can be pooled.
"""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardwatt.functions.numbers import DECIMALS, zero_if_null
from yardwatt.operators.features import POWER_LAGS
from yardwatt.operators.splits import PEAK_QUANTILE, is_train, train_quantile
from yardwatt.session import checkpoint

_RECENT_LOADS = (*POWER_LAGS, "power_roll_mean_24")
_CONDITIONS = ("container_count_lag_24", "ambient_c_lag_24", "temp_delta_lag_24")

# Features are clipped at this many standard deviations to limit the effect of outliers on the fit.
MAX_DEVIATIONS = 6.0


def _aggregate_over_train(
    agg_func: Callable[[Column], Column], col_name: str, *partition_cols: str
) -> Column:
    return agg_func(F.when(is_train(), F.col(col_name))).over(
        Window.partitionBy("terminal_id", *partition_cols)
    )


def _build_peak_features(max_z_score: float) -> dict[str, Column]:
    """Build clipped z-scores, centring loads on the peak threshold and conditions on their mean."""

    def standardize(value: Column, centre: Column, col_name: str) -> Column:
        z_score = zero_if_null(
            F.try_divide(value - centre, _aggregate_over_train(F.stddev_pop, col_name))
        )
        return F.greatest(F.least(z_score, F.lit(max_z_score)), F.lit(-max_z_score))

    loads = {
        name: F.coalesce(name, *POWER_LAGS, "_weekday_w") for name in _RECENT_LOADS
    }
    loads |= {"weekday": F.col("_weekday_w"), "hour": F.col("_hour_w")}
    feature_exprs = {
        name: standardize(load, F.col("_peak_w"), "power_w")
        for name, load in loads.items()
    }
    for name in _CONDITIONS:
        feature_exprs[name] = standardize(
            F.col(name), _aggregate_over_train(F.avg, name), name
        )
    return {f"_signal_{name}": expr for name, expr in feature_exprs.items()}


def _fit_log_odds(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a logistic regression and return the log-odds of a peak as a column expression.

    Coefficients are rounded so that they do not depend on task order.
    """
    if train_df.isEmpty():
        return F.lit(0.0)
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    labelled_df = assembled_df.withColumn("label", F.col("is_peak").cast("double"))
    model = LogisticRegression(regParam=0.01, family="binomial").fit(labelled_df)
    intercept, *slopes = (
        round(float(c), DECIMALS) for c in (model.intercept, *model.coefficients)
    )
    return intercept + sum(
        slope * F.col(name) for slope, name in zip(slopes, feature_cols)
    )


def add_peak_probability(
    df: DataFrame,
    peak_quantile: float = PEAK_QUANTILE,
    max_z_score: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Add ``is_peak`` and ``peak_probability`` to feature rows, fitting on training rows only.

    Terminals without training rows have no peak threshold and are dropped. Standardized features
    are clipped at ``max_z_score`` standard deviations.
    """
    baseline_exprs = {
        "_peak_w": train_quantile(peak_quantile),
        "_weekday_w": _aggregate_over_train(F.avg, "power_w", "day_of_week"),
        "_hour_w": _aggregate_over_train(F.avg, "power_w", "hour"),
    }
    feature_exprs = _build_peak_features(max_z_score)
    labelled_df = checkpoint(
        df.withColumns(baseline_exprs)
        .filter(F.col("_peak_w").isNotNull())
        .withColumns(feature_exprs | {"is_peak": F.col("power_w") >= F.col("_peak_w")})
    )
    log_odds = _fit_log_odds(labelled_df.filter(is_train()), list(feature_exprs))
    probability = (1 / (1 + F.exp(-log_odds))).alias("peak_probability")
    return labelled_df.select(*df.columns, "is_peak", probability)
