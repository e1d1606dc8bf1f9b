"""Aggregate expressions that return null instead of raising when a statistic is undefined."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardwatt.functions.columns import as_column


def has_multiple_values(value: Column | str) -> Column:
    """Check for multiple distinct values in a group, without the rounding error of a variance."""
    return F.min(value) < F.max(value)


def pearson_correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation over non-null pairs; null if either column is constant."""
    x, y = as_column(x), as_column(y)
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_multiple_values(x) & has_multiple_values(y), coefficient)


def mean_absolute_error(actual: Column | str, predicted: Column | str) -> Column:
    """Compute the mean absolute error (MAE) between actual and predicted values."""
    return F.avg(F.abs(as_column(actual) - as_column(predicted)))


def mean_squared_error(actual: Column | str, predicted: Column | str) -> Column:
    """Compute the mean squared error (MSE) between actual and predicted values."""
    return F.avg((as_column(actual) - as_column(predicted)) ** 2)


def mean_absolute_percentage_error(
    actual: Column | str, predicted: Column | str
) -> Column:
    """Compute MAPE in percent, flooring the denominator at epsilon to avoid division by zero."""
    denominator = F.greatest(F.abs(actual), F.lit(sys.float_info.epsilon))
    return 100 * F.avg(F.abs(as_column(actual) - as_column(predicted)) / denominator)


def r_squared(actual: Column | str, predicted: Column | str) -> Column:
    """Compute the coefficient of determination; null if the actual values are constant."""
    unexplained_ratio = F.try_divide(
        mean_squared_error(actual, predicted), F.var_pop(actual)
    )
    return F.when(has_multiple_values(actual), 1 - unexplained_ratio)


def pinball_loss(
    actual: Column | str, predicted: Column | str, quantile: float
) -> Column:
    """Compute the mean quantile loss.

    Underprediction is weighted by ``quantile`` and overprediction by ``1 - quantile``.
    """
    residual = as_column(actual) - as_column(predicted)
    return F.avg(F.greatest(quantile * residual, (quantile - 1) * residual))
