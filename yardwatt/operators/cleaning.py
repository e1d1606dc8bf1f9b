"""Cleaning transformations for raw telemetry.

Deduplication runs before power is clipped, so two readings that differ only in their negative
power values are treated as distinct and both are kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardwatt.functions.numbers import clip, finite_or_null, zero_if_null
from yardwatt.functions.times import is_hour_aligned
from yardwatt.operators.gathering import (
    BUCKET_COLUMN,
    repartition_by_terminal_day,
    compute_num_partitions,
)
from yardwatt.schema import (
    MEASUREMENTS,
    READING_SCHEMA,
    REQUIRED_READING_COLUMNS,
    require_columns,
    cast_to_schema,
)

# Target partition size for sorting. Does not affect the output rows.
READINGS_PER_SORT_PARTITION = 250_000


def normalize(readings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Conform telemetry to the reading schema, also keeping ``passthrough_cols``.

    Non-finite measurements and missing optional columns become null. A missing required column
    raises an error.
    """
    require_columns(readings, REQUIRED_READING_COLUMNS, "telemetry")
    finite_exprs = {name: finite_or_null(name) for name in MEASUREMENTS}
    return (
        cast_to_schema(readings, READING_SCHEMA)
        .withColumns(finite_exprs)
        .selectExpr(*READING_SCHEMA, *passthrough_cols)
    )


def get_timestamped_readings(readings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return normalized readings with a non-null timestamp."""
    return normalize(readings, *passthrough_cols).filter(F.col("ts").isNotNull())


def deduplicate_readings(readings: DataFrame, keep_share: bool = False) -> DataFrame:
    """Return distinct timestamped readings, deduplicating map-side before the shuffle.

    If ``keep_share`` is set, retain the ``BUCKET_COLUMN`` used for repartitioning.
    """
    deduplicated_df = repartition_by_terminal_day(
        get_timestamped_readings(readings), thin_copies=True
    ).distinct()
    return deduplicated_df if keep_share else deduplicated_df.drop(BUCKET_COLUMN)


def get_new_readings(
    readings: DataFrame, existing_df: DataFrame, *lineage_cols: str
) -> DataFrame:
    """Return deduplicated, timestamped readings not in ``existing_df``, partitioned by date.

    Each reading keeps the ``lineage_cols`` of the duplicate that sorts first by those columns.
    """
    incoming_df = get_timestamped_readings(readings, *lineage_cols).withColumn(
        "is_known", F.lit(False)
    )
    stored_df = existing_df.select(*READING_SCHEMA, F.lit(True).alias("is_known"))
    combined_df = incoming_df.unionByName(stored_df, allowMissingColumns=True)
    reading_groups = repartition_by_terminal_day(combined_df, thin_copies=True).groupBy(
        *READING_SCHEMA, BUCKET_COLUMN
    )
    lineage_exprs = (
        F.min(F.struct(*lineage_cols))[name].alias(name) for name in lineage_cols
    )
    flagged_df = reading_groups.agg(
        F.bool_or("is_known").alias("is_known"), *lineage_exprs
    )
    return flagged_df.filter(~F.col("is_known")).select(*READING_SCHEMA, *lineage_cols)


def clip_power(readings: DataFrame) -> DataFrame:
    """Clip negative power to 0, since a cooling unit cannot feed the grid."""
    return readings.withColumn("power_w", clip("power_w", 0.0))


def clean(readings: DataFrame, keep_share: bool = False) -> DataFrame:
    """Drop readings with null timestamps and exact duplicates, then clip negative power."""
    return clip_power(deduplicate_readings(readings, keep_share))


def sort_readings(readings: DataFrame, estimated_count: int | None = None) -> DataFrame:
    """Sort readings for storage. Range partitioning splits high-volume terminals by time.

    The partition count scales with the data so that each partition is sorted in memory. Pass
    ``estimated_count`` to avoid counting the rows.
    """
    sort_keys = [
        F.asc_nulls_last(name)
        for name in ("terminal_id", "ts", "container_id", "visit_id")
    ]
    row_count = readings.count() if estimated_count is None else estimated_count
    num_partitions = compute_num_partitions(
        readings.sparkSession, row_count, READINGS_PER_SORT_PARTITION
    )
    return readings.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def audit_cleaning(readings: DataFrame) -> DataFrame:
    """Count, per terminal, the rows that each cleaning stage drops or changes."""
    reading_counts_df = (
        normalize(readings).groupBy(*READING_SCHEMA).agg(F.count("*").alias("copies"))
    )
    has_timestamp = F.col("ts").isNotNull()
    occurrences = F.col("copies")
    power = F.col("power_w")
    return reading_counts_df.groupBy("terminal_id").agg(
        F.sum(occurrences).alias("raw_rows"),
        zero_if_null(F.sum(F.when(~has_timestamp, occurrences))).alias(
            "null_time_rows"
        ),
        zero_if_null(F.sum(F.when(has_timestamp, occurrences - 1))).alias(
            "repeated_rows"
        ),
        F.count_if(has_timestamp).alias("clean_rows"),
        F.count_if(has_timestamp & (power < 0)).alias("clipped_power_rows"),
        F.count_if(has_timestamp & power.isNull()).alias("null_power_rows"),
        F.count_if(~is_hour_aligned("ts")).alias("off_hour_rows"),
    )
