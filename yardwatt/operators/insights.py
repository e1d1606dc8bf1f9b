"""Business reports on loads and forecasts: peaks, cost, warnings and load patterns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardwatt.functions.numbers import kilowatts, zero_if_null, round_stable
from yardwatt.functions.statistics import pearson_correlation
from yardwatt.functions.times import HOURS_PER_WEEK, is_hour_aligned
from yardwatt.functions.windows import series_quantile
from yardwatt.operators.rollup import COUNTS
from yardwatt.operators.scoring import UPPER_QUANTILE
from yardwatt.operators.splits import PEAK_QUANTILE
from yardwatt.operators.timeline import get_latest_rows
from yardwatt.operators.weather import WEATHER_MEASURES
from yardwatt.schema import HOUR_KEY, TEMPERATURES

EUR_PER_KWH = 0.20

# The normal range as multiples of the forecast, and the floating-point tolerance at its bounds.
NORMAL_RANGE = (0.85, 1.15)
_TOLERANCE_KW = 1e-9

LOAD_FACTORS = (*COUNTS, *TEMPERATURES, "temp_delta_c", *WEATHER_MEASURES)


def _has_forecast_basis(forecast: DataFrame) -> Column:
    """Check that a row has a prediction, excluding the naive forecast's no-data default of 0."""
    if "basis" in forecast.columns:
        return F.col("basis") != "none"
    return F.col("pred_power_kw").isNotNull()


def rank_daily_peak_hours(
    forecast: DataFrame, history: DataFrame, peak_quantile: float = PEAK_QUANTILE
) -> DataFrame:
    """Rank, per day, the forecast hours that may reach the peak threshold derived from ``history``.

    Risk is 'likely' if the point forecast reaches the threshold, 'possible' if only the P90 does.
    """
    thresholds = history.groupBy("terminal_id").agg(
        F.percentile("load_kw", peak_quantile).alias("peak_threshold_kw")
    )
    prediction = round_stable("pred_power_kw")
    threshold = round_stable("peak_threshold_kw")
    day_window = Window.partitionBy("terminal_id", F.col("ts").cast("date")).orderBy(
        prediction.desc(), "ts"
    )
    return (
        forecast.filter(_has_forecast_basis(forecast))
        .join(thresholds, "terminal_id")
        .filter(round_stable("pred_p90_kw") >= threshold)
        .select(
            *HOUR_KEY,
            "pred_power_kw",
            "pred_p90_kw",
            "peak_threshold_kw",
            F.when(prediction >= threshold, "likely")
            .otherwise("possible")
            .alias("risk"),
            F.row_number().over(day_window).alias("day_rank"),
        )
    )


def compute_energy_cost(
    forecast: DataFrame, eur_per_kwh: float = EUR_PER_KWH
) -> DataFrame:
    """Compute forecast energy and cost per terminal and day; a null date is the terminal total."""
    keys = ["terminal_id", "forecast_date"]
    return (
        forecast.filter(is_hour_aligned("ts"))
        .withColumn("forecast_date", F.col("ts").cast("date"))
        .groupingSets([keys, ["terminal_id"]], *keys)
        .agg(F.count("*").alias("hours"), F.sum("pred_power_kw").alias("energy_kwh"))
        .withColumn("cost_eur", eur_per_kwh * F.col("energy_kwh"))
    )


def compute_customer_energy_cost(
    cleaned: DataFrame, eur_per_kwh: float = EUR_PER_KWH
) -> DataFrame:
    """Compute energy use and cost per customer and month. Each reading represents one hour."""
    month = F.trunc(F.col("ts").cast("date"), "month").alias("month_start")
    return (
        cleaned.groupBy("customer_id", month)
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("visit_id").alias("visit_count"),
            kilowatts(zero_if_null(F.sum("power_w"))).alias("energy_kwh"),
        )
        .withColumn("cost_eur", eur_per_kwh * F.col("energy_kwh"))
    )


def add_tolerance_band(
    forecast: DataFrame, normal_range: tuple[float, float] = NORMAL_RANGE
) -> DataFrame:
    """Add a tolerance band around the forecast and a ``status`` comparing the actual load to it."""
    lower, upper = (factor * F.col("pred_power_kw") for factor in normal_range)
    actual = F.col("actual_kw")
    status = (
        F.when(actual.isNull() | ~_has_forecast_basis(forecast), "unknown")
        .when(actual - upper > _TOLERANCE_KW, "above")
        .when(lower - actual > _TOLERANCE_KW, "below")
        .otherwise("inside")
    )
    return forecast.withColumns(
        {"lower_kw": lower, "upper_kw": upper, "status": status}
    )


def select_band_report_columns(band_df: DataFrame) -> DataFrame:
    """Select the tolerance band columns shown to operators."""
    return band_df.select(
        *HOUR_KEY, "pred_power_kw", "lower_kw", "upper_kw", "actual_kw", "status"
    )


def combine_history_and_forecast(
    load: DataFrame, forecast: DataFrame, history_rows: int = HOURS_PER_WEEK
) -> DataFrame:
    """Union each terminal's latest observed hours and its forecast into one series for charting."""

    def select_series(df: DataFrame, kind: str, power_col: str) -> DataFrame:
        return df.select(
            "terminal_id",
            F.lit(kind).alias("kind"),
            "ts",
            F.col(power_col).alias("power_kw"),
        )

    history = select_series(get_latest_rows(load, history_rows), "history", "load_kw")
    return history.unionByName(select_series(forecast, "forecast", "pred_power_kw"))


def build_early_warning(
    hourly: DataFrame,
    forecast: DataFrame,
    history_rows: int = HOURS_PER_WEEK,
    normal_range: tuple[float, float] = NORMAL_RANGE,
) -> DataFrame:
    """Union recent history with a ``total_power_w`` forecast, flagging out-of-range actuals."""
    actuals = hourly.select(*HOUR_KEY, F.col("power_w").alias("actual_w"))
    actual = F.col("actual_w")
    prediction = F.col("total_power_w")
    lower, upper = (factor * prediction for factor in normal_range)
    status = (
        F.when(actual.isNull(), "unknown")
        .when(actual > upper, "above")
        .when(actual < lower, "below")
        .otherwise("inside")
    )

    def select_series(df: DataFrame, kind: str, **extra_cols: Column) -> DataFrame:
        aliased_cols = (column.alias(name) for name, column in extra_cols.items())
        return df.select(
            "terminal_id", F.lit(kind).alias("kind"), "ts", actual, *aliased_cols
        )

    band_cols = {
        "pred_power_w": prediction,
        "lower_w": lower,
        "upper_w": upper,
        "status": status,
    }
    forecast_series = select_series(
        forecast.join(actuals, HOUR_KEY, "left"), "forecast", **band_cols
    )
    history = select_series(get_latest_rows(actuals, history_rows), "history")
    return forecast_series.unionByName(history, allowMissingColumns=True)


def build_weekly_profile(
    load: DataFrame, peak_quantile: float = PEAK_QUANTILE
) -> DataFrame:
    """Compute mean, P90 and maximum load and the peak count per terminal and hour of the week."""
    is_peak = F.col("load_kw") >= series_quantile("load_kw", peak_quantile)
    return (
        load.withColumn("is_peak", is_peak)
        .groupBy(
            "terminal_id",
            F.weekday("ts").alias("day_of_week"),
            F.hour("ts").alias("hour"),
        )
        .agg(
            F.count("*").alias("hours"),
            F.avg("load_kw").alias("mean_kw"),
            F.percentile("load_kw", UPPER_QUANTILE).alias("p90_kw"),
            F.max("load_kw").alias("max_kw"),
            F.count_if("is_peak").alias("peak_hours"),
        )
    )


def _with_hourly_weather(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Add hourly weather columns, leaving the result partitioned by terminal.

    A join would spread each terminal's hours across partitions, so every task would then shuffle
    partial aggregates for every terminal.
    """
    flagged = hourly.withColumn("_wanted", F.lit(True))
    combined = flagged.unionByName(
        weather.dropna(subset=HOUR_KEY), allowMissingColumns=True
    )
    agg_exprs = (
        F.max(name).alias(name) for name in combined.columns if name not in HOUR_KEY
    )
    merged = combined.repartition("terminal_id").groupBy(HOUR_KEY).agg(*agg_exprs)
    return merged.filter("_wanted").drop("_wanted")


def correlate_load_factors(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Correlate each terminal's hourly power with occupancy, temperatures and weather."""
    factors = (
        _with_hourly_weather(hourly, weather)
        .withColumn("temp_delta_c", F.col("ambient_c") - F.col("setpoint_c"))
        .unpivot(["terminal_id", "power_w"], list(LOAD_FACTORS), "factor", "value")
    )
    return factors.groupBy("terminal_id", "factor").agg(
        F.count("value").alias("hours"),
        pearson_correlation("value", "power_w").alias("correlation"),
    )
