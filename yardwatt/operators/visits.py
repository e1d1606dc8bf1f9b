"""Per-visit energy meter audits and attribution of load changes to container visits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardwatt.functions.numbers import kilowatts, zero_if_null
from yardwatt.functions.times import HOURS_PER_DAY, epoch_day, epoch_hour, add_hours
from yardwatt.operators.rollup import group_by_hour
from yardwatt.schema import HOUR_KEY

_VISIT_KEY = ["terminal_id", "visit_id"]


def _merge_visit_segments(
    segments: DataFrame, keys: list[str], observed_hours: Column
) -> DataFrame:
    """Aggregate consecutive segments of a visit, detecting meter resets between them."""
    segment_window = Window.partitionBy(keys).orderBy("first_ts", "first_wh")
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    pre_reset_wh = F.when(F.col("first_wh") < F.col("before_wh"), F.col("before_wh"))
    metered_row_number = F.when(F.isnotnull("first_wh"), F.col("place"))
    return (
        segments.withColumns(
            {
                "before_wh": F.last("last_wh", ignorenulls=True).over(preceding_window),
                "place": F.row_number().over(segment_window),
            }
        )
        .groupBy(keys)
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            observed_hours.alias("observed_hours"),
            F.sum("energy_wh").alias("energy_wh"),
            F.min_by("first_wh", metered_row_number).alias("first_wh"),
            F.max_by("last_wh", metered_row_number).alias("last_wh"),
            (F.sum("meter_restarts") + F.count(pre_reset_wh)).alias("meter_restarts"),
            (F.sum("lost_wh") + zero_if_null(F.sum(pre_reset_wh))).alias("lost_wh"),
        )
    )


def audit_visit_energy(cleaned: DataFrame) -> DataFrame:
    """Reconcile each visit's hourly energy with its cumulative meter, accounting for resets.

    Readings are aggregated by day and then by visit, so no task sorts all of a visit's readings.
    """
    readings = cleaned.filter(F.isnotnull("visit_id")).select(
        *_VISIT_KEY,
        epoch_day("ts").alias("day"),
        *(F.col("ts").alias(name) for name in ("first_ts", "last_ts")),
        *(F.col("energy_total_wh").alias(name) for name in ("first_wh", "last_wh")),
        "energy_wh",
        F.lit(0).alias("meter_restarts"),
        F.lit(0.0).alias("lost_wh"),
    )
    distinct_hour_count = F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(first_ts))")))
    daily_segments = _merge_visit_segments(
        readings, [*_VISIT_KEY, "day"], distinct_hour_count
    )
    hourly_kwh = kilowatts("energy_wh")
    meter_kwh = kilowatts(F.col("last_wh") + F.col("lost_wh"))
    return _merge_visit_segments(
        daily_segments, _VISIT_KEY, F.sum("observed_hours")
    ).select(
        *_VISIT_KEY,
        "first_ts",
        "last_ts",
        (epoch_hour("last_ts") - epoch_hour("first_ts") + 1).alias("span_hours"),
        "observed_hours",
        hourly_kwh.alias("hourly_kwh"),
        "meter_restarts",
        meter_kwh.alias("meter_kwh"),
        (meter_kwh - hourly_kwh).alias("difference_kwh"),
    )


def attribute_load_changes(
    cleaned: DataFrame, lag_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Attribute each hour's load change over ``lag_hours`` to arrived, departed and ongoing visits.

    Each reading is exploded into its own hour and the hour ``lag_hours`` later to avoid a self-join.
    """
    is_current = F.col("age") == 0
    exploded = cleaned.withColumn("age", F.explode(F.lit([0, lag_hours]))).withColumn(
        "ts", F.when(is_current, F.col("ts")).otherwise(add_hours("ts", lag_hours))
    )
    visits = group_by_hour(exploded, "visit_id").agg(
        F.sum(F.when(is_current, zero_if_null("power_w"))).alias("now_w"),
        F.sum(F.when(~is_current, zero_if_null("power_w"))).alias("earlier_w"),
    )
    has_visit_id = F.isnotnull("visit_id")
    change_w = zero_if_null("now_w") - zero_if_null("earlier_w")
    arrived = has_visit_id & F.isnull("earlier_w")
    departed = has_visit_id & F.isnull("now_w")
    stayed = has_visit_id & ~arrived & ~departed

    def sum_kw_if(condition: Column, watts: Column = change_w) -> Column:
        return kilowatts(zero_if_null(F.sum(F.when(condition, watts))))

    return (
        visits.groupBy(HOUR_KEY)
        .agg(
            kilowatts(F.sum("now_w") - F.sum("earlier_w")).alias("change_kw"),
            F.count_if(arrived).alias("arrived_visits"),
            F.count_if(departed).alias("departed_visits"),
            F.count_if(stayed).alias("stayed_visits"),
            sum_kw_if(arrived).alias("arrived_kw"),
            sum_kw_if(departed, F.col("earlier_w")).alias("departed_kw"),
            sum_kw_if(stayed).alias("cooling_change_kw"),
            sum_kw_if(~has_visit_id).alias("unassigned_change_kw"),
        )
        .filter(F.isnotnull("change_kw"))
    )
