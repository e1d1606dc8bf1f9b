"""Skew-resistant joins, partitioning, running totals and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from yardwatt.session import checkpoint, count_input_files

_MIN_PARTITIONS = 4


def broadcast_if_small(lookup: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Count a narrow lookup table and mark it for broadcast if it has at most ``max_rows`` rows.

    Adaptive query execution (AQE) would only choose a broadcast after shuffling the other side.
    """
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table aggregated by the join keys.

    AQE broadcasts the lookup if its runtime size allows. Otherwise it splits the skewed
    partitions of ``df``, but only when both sides come directly from a shuffle. The rebalance
    hint ensures this: without it, the aggregation would feed the join directly.
    """
    return df.join(lookup.hint("rebalance"), keys, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Sequence[str],
    num_salts: int = 8,
) -> DataFrame:
    """Left-join on a salted key, replicating each lookup row ``num_salts`` times.

    Use this before aggregating by the same key, where AQE would leave a skewed partition unsplit
    to avoid another shuffle. Once the key is salted, AQE can split the partitions further.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*salt_by), F.lit(num_salts)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition text input across all cores when there are fewer files than cores.

    Compressed text is small on disk, so Spark would parse it in only one or two tasks. Large
    inputs already span many files and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 0 < count_input_files(df) < cores else df


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks_per_core: int = 6
) -> DataFrame:
    """Hash-partition by ``keys`` for CPU-intensive work on small amounts of data.

    AQE sizes partitions by bytes and would coalesce many such groups into one task. Running
    several tasks per core also offsets an uneven hash distribution.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions, tasks_per_core * spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys)


def repartition_and_group(
    df: DataFrame, keys: Sequence[str], tasks_per_core: int = 6
) -> GroupedData:
    """Apply ``repartition_by_keys``, then group by the same keys."""
    return repartition_by_keys(df, keys, tasks_per_core).groupBy(*keys)


def repartition_deterministically(
    df: DataFrame, key: Sequence[str], rows_per_partition: int = 500_000
) -> DataFrame:
    """Partition and sort by a unique key so that the layout depends only on the data.

    MLlib draws seeded samples per partition, so this is required to reproduce a model on any
    cluster. Changing ``rows_per_partition`` acts like changing the seed; all rows are still used.
    """
    num_partitions = max(_MIN_PARTITIONS, df.count() // rows_per_partition)
    return df.repartition(num_partitions, *key).sortWithinPartitions(*key)


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row.

    A plain window would sort a whole group in one task. Instead, groups are range-partitioned,
    and each range is summed separately and offset by the total of the preceding ranges.
    ``keys`` must not be null, and ``order_by`` must not produce ties.
    """
    ranges = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so both branches below must read the same materialized data.
    ranges = checkpoint(ranges)
    range_key = [*keys, "_range"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranges.groupBy(range_key)
        .agg(F.sum(amount).alias("_total"))
        .select(
            *range_key,
            F.coalesce(F.sum("_total").over(offset_window), F.lit(0)).alias("_offset"),
        )
    )
    range_window = (
        Window.partitionBy(range_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("_offset") + F.sum(amount).over(range_window)
    return ranges.join(offsets, range_key).select(*df.columns, total.alias(output_col))


def add_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to groups of any size."""
    numbered = add_running_total(df, keys, order_by, F.lit(1), output_col)
    return numbered.withColumn(output_col, F.col(output_col).cast("int"))
