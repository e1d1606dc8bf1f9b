"""Data profiling of raw telemetry using exact statistics."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from yardwatt.functions.numbers import zero_if_null, parse_number, format_decimal
from yardwatt.functions.times import floor_hour
from yardwatt.operators.cleaning import normalize
from yardwatt.operators.correlation import correlations
from yardwatt.operators.skew import add_group_row_number, add_running_total
from yardwatt.operators.splits import SEED
from yardwatt.schema import HOUR_KEY, MEASUREMENTS

NUMERIC_COLUMNS = (*MEASUREMENTS, "container_size")
CATEGORY_COLUMNS = ("hardware_type", "container_size", "stack_tier")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def select_numeric_columns(readings: DataFrame) -> DataFrame:
    """Select terminal, time and numeric columns from raw telemetry, keeping only finite values."""
    size = parse_number("container_size").alias("container_size")
    return normalize(readings).select(*HOUR_KEY, *MEASUREMENTS, size)


def aggregate_per_column(
    grouped: GroupedData,
    columns: Iterable[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute the same metrics for several columns in one pass, one row per group and column."""
    metric_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(metric.alias(name) for name, metric in build_metrics(column).items()),
        )
        for column in columns
    ]
    aggregated = grouped.agg(F.array(metric_structs).alias("_entries"))
    return aggregated.select("*", F.inline("_entries")).drop("_entries")


def profile_columns(table: DataFrame) -> DataFrame:
    """Profile each column's position, type and missing count in one scan. NaN counts as missing."""
    dtypes = dict(table.dtypes)

    def build_metrics(name: str) -> dict[str, Column]:
        is_missing = (
            F.isnull(name) | F.isnan(name)
            if dtypes[name] == "double"
            else F.isnull(name)
        )
        return {
            "column_position": F.lit(list(dtypes).index(name) + 1),
            "data_type": F.lit(dtypes[name].removesuffix("_ntz")),
            "row_count": F.count("*"),
            "missing_count": F.count_if(is_missing),
        }

    return aggregate_per_column(table.groupBy(), dtypes, build_metrics)


def _quantile_from_ranks(quantile: float) -> Column:
    """Linearly interpolate a quantile from distinct values and their cumulative counts."""
    position = quantile * (F.col("value_count") - 1)

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("rows_through") > index, F.col("value")))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _moments(name: str) -> dict[str, Column]:
    return {
        "value_count": F.count(name),
        "mean_value": F.avg(name),
        "std_value": F.stddev(name),
    }


def profile_numeric(readings: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column.

    ``percentile`` would collect all of a column's distinct values in one task. Instead, this counts
    value frequencies and locates the quartiles with a distributed running total.
    """
    numeric_df = select_numeric_columns(readings)
    frequencies = (
        numeric_df.unpivot([], list(NUMERIC_COLUMNS), "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    ranked = add_running_total(
        frequencies, ["column_name"], ["value"], F.col("rows"), "rows_through"
    )
    counts = ranked.groupBy("column_name").agg(F.sum("rows").alias("value_count"))
    # Safe to broadcast: counts has one row per numeric column, regardless of table size.
    order_statistics = (
        ranked.join(F.broadcast(counts), "column_name")
        .groupBy("column_name")
        .agg(
            F.min("value").alias("min_value"),
            *(
                _quantile_from_ranks(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )
    moments = aggregate_per_column(numeric_df.groupBy(), NUMERIC_COLUMNS, _moments)
    return moments.join(order_statistics, "column_name", "left")


def value_counts(readings: DataFrame) -> DataFrame:
    """Count each controller model, container size and stack tier, ranked by descending count."""
    combinations = (
        normalize(readings).groupBy(*CATEGORY_COLUMNS).agg(F.count("*").alias("rows"))
    )
    counts = (
        combinations.withColumn("stack_tier", format_decimal("stack_tier"))
        .unpivot("rows", list(CATEGORY_COLUMNS), "column_name", "value_text")
        .filter(F.col("value_text").isNotNull())
        .groupBy("column_name", "value_text")
        .agg(F.sum("rows").alias("row_count"))
    )
    frequency_order = [F.desc("row_count"), "value_text"]
    return add_group_row_number(
        counts, ["column_name"], frequency_order, "frequency_rank"
    )


def correlation_matrix(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of numeric columns in one scan.

    Missing values are dropped pairwise, so a null in a third column does not exclude the row.
    """
    return correlations(select_numeric_columns(readings), NUMERIC_COLUMNS)


def terminal_summary(readings: DataFrame) -> DataFrame:
    """Summarize each terminal's row count, time range and uncleaned hourly load."""
    hourly = (
        normalize(readings)
        .groupBy("terminal_id", floor_hour("ts").alias("hour"))
        .agg(
            F.count("*").alias("rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            zero_if_null(F.sum("power_w")).alias("power_w"),
        )
    )
    power = F.when(F.col("hour").isNotNull(), F.col("power_w"))
    return hourly.groupBy("terminal_id").agg(
        F.sum("rows").alias("row_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count("hour").alias("hours"),
        F.avg(power).alias("mean_power_w"),
        F.max(power).alias("max_power_w"),
        F.min(power).alias("min_power_w"),
    )


def sample_rows(
    parquet_table: DataFrame, size: int = 10, seed: int = SEED
) -> DataFrame:
    """Sample rows from a Parquet table without replacement.

    Rows are ordered by a hash of their values and file position, so duplicates are sampled
    independently and the result does not depend on the cluster. Each task keeps only its ``size``
    lowest hashes.
    """
    position_cols = ("_metadata.file_name", "_metadata.row_index")
    sort_key = F.xxhash64(F.lit(seed), *position_cols, *parquet_table.columns)
    return (
        parquet_table.withColumn("_lot", sort_key)
        .orderBy("_lot")
        .limit(size)
        .drop("_lot")
    )
