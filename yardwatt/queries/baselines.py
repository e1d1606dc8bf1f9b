"""Queries for the seasonal-naive forecast and the business insights derived from it."""

from pyspark.sql import DataFrame, SparkSession

from yardwatt.operators import insights, naive
from yardwatt.operators.targets import get_target_times
from yardwatt.plans import forecasts
from yardwatt.queries.series import hourly_load_kw
from yardwatt.session import checkpoint, new_scratch_path
from yardwatt.sources.tables import read_table, table_path


def _read_target_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_target_times(read_table(spark, data_dir, "forecast_targets"))


def _build_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return naive.forecast_seasonal_naive(
        hourly_load_kw(spark, data_dir), _read_target_times(spark, data_dir)
    )


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each target from the load at the same hour one day and one week earlier.

    The daily lag is weighted 70% and the weekly lag 30%. ``basis`` records which lags were
    available; with neither, the forecast is 0. The P90 is 10% above the point forecast.
    """
    return _build_naive_forecast(spark, data_dir).drop("actual_kw")


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the naive forecast in export format directly from the uploaded ZIP archives."""
    return forecasts.naive_forecast(
        spark,
        table_path(data_dir, "release_archives"),
        table_path(data_dir, "forecast_targets"),
        new_scratch_path(spark, "naive-forecast"),
    )


def as_received_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the naive forecast with and without late-arriving readings.

    The difference measures the accuracy lost to telemetry latency.
    """
    readings = read_table(spark, data_dir, "container_readings")
    return naive.forecast_point_in_time(readings, _read_target_times(spark, data_dir))


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the naive forecast on the last 30 days as a baseline for other models."""
    return naive.backtest(hourly_load_kw(spark, data_dir))


def compare_naive_blends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank eleven weightings of the daily and weekly lags per terminal."""
    return naive.compare_blends(hourly_load_kw(spark, data_dir))


def hardest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by naive forecast error.

    A positive ``bias_kw`` means that the forecast tends to underpredict at that hour.
    """
    return naive.rank_hours_by_error(hourly_load_kw(spark, data_dir))


def calibrated_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive forecast with a P90 calibrated on its recent residuals.

    The margin gives 90% coverage over the 30 days before the first target.
    """
    return naive.build_calibrated_forecast(
        hourly_load_kw(spark, data_dir), _read_target_times(spark, data_dir)
    )


def daily_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely and possible peak-load hours of each forecast day.

    Peak load is the top 20% of the terminal's hourly loads before its first target. Days without
    peak hours are omitted.
    """
    load = hourly_load_kw(spark, data_dir)
    target_times = _read_target_times(spark, data_dir)
    history = naive.filter_load_before_targets(load, target_times)
    return insights.rank_daily_peak_hours(
        naive.forecast_seasonal_naive(load, target_times), history
    )


def energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast's energy and cost per day and in total.

    The row with a null date is the terminal's total. Energy is priced at 0.20 EUR per kWh.
    """
    return insights.compute_energy_cost(_build_naive_forecast(spark, data_dir))


def tolerance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast's tolerance band and flag hours where the actual load is outside it.

    The band is +/-15%. The status is 'unknown' where the load or forecast is missing.
    """
    return insights.select_band_report_columns(
        insights.add_tolerance_band(_build_naive_forecast(spark, data_dir))
    )


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the last week of observed load with the forecast for plotting."""
    load = checkpoint(hourly_load_kw(spark, data_dir))
    return insights.combine_history_and_forecast(
        load, naive.forecast_seasonal_naive(load, _read_target_times(spark, data_dir))
    )
