"""Approximate statistics from mergeable sketches, for tables too large to profile exactly.

Each task builds a sketch of its own partition, so only bounded-size sketches are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardwatt.functions.numbers import clip
from yardwatt.operators.profiling import (
    NUMERIC_COLUMNS,
    QUARTILES,
    select_numeric_columns,
    aggregate_per_column,
)
from yardwatt.operators.skew import broadcast_if_small, salted_join
from yardwatt.operators.timeline import WINSORIZE_QUANTILES
from yardwatt.schema import READING_SCHEMA, TEMPERATURES

ID_COUNTS = {
    "containers": "container_id",
    "visits": "visit_id",
    "customers": "customer_id",
}

# Broadcast the bounds for up to this many terminals; beyond that, use a shuffle join.
MAX_BROADCAST_TERMINALS = 50_000


def approx_quartiles(readings: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate each numeric column's quartiles, per terminal and overall (null ``terminal_id``).

    Count, min and max are exact. A quartile's relative rank error is at most ``1 / accuracy``
    (Greenwald and Khanna, 2001).
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        estimates = F.percentile_approx(name, list(QUARTILES.values()), accuracy)
        return {
            "value_count": F.count(name),
            "min_value": F.min(name),
            **{label: estimates[index] for index, label in enumerate(QUARTILES)},
            "max_value": F.max(name),
        }

    grouped = select_numeric_columns(readings).rollup("terminal_id")
    return aggregate_per_column(grouped, NUMERIC_COLUMNS, build_aggregates).filter(
        F.col("value_count") > 0
    )


def approx_distinct_counts(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct containers, visits and customers per terminal and day.

    Null keys mark totals. A theta sketch keeps the ``2 ** precision`` lowest ID hashes, regardless
    of input order. Smaller counts are exact; larger ones have a standard error of 0.8% by default.
    """
    sketches = []
    for name, column in ID_COUNTS.items():
        # Hash the IDs first: the sketch ignores empty strings, which are valid IDs.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        sketches.append(F.theta_sketch_agg(hashed, precision).alias(name))
    unions = (F.theta_union_agg(name, precision).alias(name) for name in ID_COUNTS)
    merged = (
        readings.filter(F.col("ts").isNotNull())
        .groupBy("terminal_id", F.col("ts").cast("date").alias("load_date"))
        .agg(F.count("*").alias("row_count"), *sketches)
        .cube("terminal_id", "load_date")
        .agg(F.sum("row_count").alias("row_count"), *unions)
    )
    estimates = {
        name: F.theta_sketch_estimate(name).cast("bigint") for name in ID_COUNTS
    }
    return merged.withColumns(estimates)


def estimate_spike_bounds(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the tail quantiles of each temperature per terminal, as ``<name>_bounds``.

    Tail quantiles need a higher sketch accuracy than quartiles.
    """
    return cleaned.groupBy("terminal_id").agg(
        *(
            F.percentile_approx(name, list(WINSORIZE_QUANTILES), accuracy).alias(
                f"{name}_bounds"
            )
            for name in TEMPERATURES
        )
    )


def _get_bounds(name: str) -> tuple[Column, Column]:
    bounds = F.col(f"{name}_bounds")
    return bounds[0], bounds[1]


def with_bounds(cleaned: DataFrame, bounds: DataFrame) -> DataFrame:
    """Join each reading to its terminal's bounds from ``estimate_spike_bounds``."""
    lookup = broadcast_if_small(bounds, MAX_BROADCAST_TERMINALS)
    return salted_join(cleaned, lookup, "terminal_id", salt_by=["ts", *TEMPERATURES])


def clip_spikes(readings: DataFrame) -> DataFrame:
    """Clip temperatures to the bounds added by ``with_bounds``."""
    clipped = {name: clip(name, *_get_bounds(name)) for name in TEMPERATURES}
    return readings.withColumns(clipped).select(*READING_SCHEMA)


def build_spike_report(readings: DataFrame) -> DataFrame:
    """Report the bounds and exact counts of clipped readings per terminal and temperature."""

    def build_aggregates(name: str) -> dict[str, Column]:
        lower, upper = _get_bounds(name)
        return {
            "value_count": F.count(name),
            "lower_c": F.max(lower),
            "upper_c": F.max(upper),
            "raised_rows": F.count_if(F.col(name) < lower),
            "lowered_rows": F.count_if(F.col(name) > upper),
        }

    report = aggregate_per_column(
        readings.groupBy("terminal_id"), TEMPERATURES, build_aggregates
    )
    return report.filter(F.col("value_count") > 0)
