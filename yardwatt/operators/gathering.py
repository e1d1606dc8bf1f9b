"""Co-locate readings by terminal and day in a single compact shuffle.

ID columns make up most of a reading's size and repeat every hour for the same container. To reduce
shuffle volume, readings are packed into bundles: one row of IDs with arrays of timestamps and
measurements. The output is partitioned by ``BUCKET_COLUMN``, so any grouping that includes that
column needs no further shuffle.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardwatt.functions.times import epoch_day
from yardwatt.schema import MEASUREMENTS, to_ddl

BUCKET_COLUMN = "_share"

# Per-task tuning: input chunk size, buffer flush threshold and readings per bucket. None of these
# settings affects the output rows.
CHUNK_BYTES = 48 * 2**20
POOL_BYTES = 96 * 2**20
SHARE_READINGS = 100_000
MIN_BUCKET_READINGS = 10_000

# A larger bundle has more than one reading per minute, which suggests heavy duplication.
_TYPICAL_BUNDLE_SIZE = 1440


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


class _Pool(NamedTuple):
    """Buffer of readings to bundle. ``owner`` maps each row of ``values`` to its row in ``ids``."""

    ids: pa.Table
    owner: np.ndarray
    values: pa.Table

    def plus(self, chunk: pa.Table, thin_copies: bool = False) -> "_Pool":
        key_cols = self.ids.column_names
        offset = len(self.ids)
        all_keys = pa.concat_tables(
            [self.ids, chunk.select(key_cols)], promote_options="default"
        )
        indexed = all_keys.append_column("row", pa.array(np.arange(len(all_keys))))
        groups = indexed.group_by(key_cols, use_threads=False).aggregate(
            [("row", "list")]
        )
        row_indices = groups["row_list"].combine_chunks()
        group_ids = np.empty(len(all_keys), np.int32)
        group_ids[row_indices.values.to_numpy()] = (
            row_indices.value_parent_indices().to_numpy()
        )
        if (
            thin_copies
            and np.bincount(group_ids[offset:]).max(initial=0) > _TYPICAL_BUNDLE_SIZE
        ):
            return self.plus(
                chunk.group_by(chunk.column_names, use_threads=False).aggregate([])
            )
        # Force a copy: a zero-copy select would keep the source batches in memory, including IDs.
        new_values = chunk.select(self.values.column_names).take(np.arange(len(chunk)))
        value_group_ids = np.concatenate([group_ids[self.owner], group_ids[offset:]])
        return _Pool(
            groups.select(key_cols),
            value_group_ids,
            pa.concat_tables([self.values, new_values]),
        )

    def size(self) -> int:
        return sum(field.nbytes for field in self)

    def bundles(self) -> list[pa.RecordBatch]:
        sort_indices = self.owner.argsort(kind="stable")
        bundles = self.ids
        offsets = np.append(0, np.bincount(self.owner).cumsum())
        for name in self.values.column_names:
            values = self.values[name].combine_chunks().take(sort_indices)
            bundles = bundles.append_column(
                name, pa.ListArray.from_arrays(offsets, values)
            )
        return bundles.to_batches(max_chunksize=10_000)


def _bundle_batches(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str], thin_copies: bool
) -> Iterator[pa.RecordBatch]:
    """Bundle readings by key, buffering across chunks.

    In a large fleet, consecutive readings of one container can be a whole chunk apart.
    """
    buffer = None
    for chunk in _chunks(batches):
        if buffer is None:
            empty = chunk.schema.empty_table()
            buffer = _Pool(
                empty.select(key_cols),
                np.zeros(0, np.int32),
                empty.drop_columns(key_cols),
            )
        buffer = buffer.plus(chunk, thin_copies)
        if buffer.size() >= POOL_BYTES:
            yield from buffer.bundles()
            buffer = None
    if buffer is not None:
        yield from buffer.bundles()


def _bundle_readings(readings: DataFrame, thin_copies: bool) -> DataFrame:
    """Pack buffered readings that differ only in timestamp and measurements into one row."""
    array_types = {
        name: f"array<{dtype}>"
        for name, dtype in readings.dtypes
        if name in ("ts", *MEASUREMENTS)
    }
    key_types = {
        name: dtype for name, dtype in readings.dtypes if name not in array_types
    }

    def bundle_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _bundle_batches(batches, list(key_types), thin_copies)

    return readings.mapInArrow(bundle_partition, to_ddl(key_types | array_types))


def compute_num_partitions(spark: SparkSession, readings: int, per_task: int) -> int:
    """Return a partition count that caps readings at ``per_task`` and uses the available cores."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, readings // MIN_BUCKET_READINGS
    )
    return max(math.ceil(readings / per_task), parallelism, 2)


def _assign_buckets(bundles: DataFrame, daily_counts: pa.Table) -> DataFrame:
    """Range-partition bundles by day and terminal hash into buckets with similar reading counts."""
    spark = bundles.sparkSession
    counts = daily_counts["count"].to_numpy()
    total = max(int(counts.sum()), 1)
    num_buckets = compute_num_partitions(spark, total, SHARE_READINGS)
    widths = counts * num_buckets / total
    day_ranges = pa.table(
        {
            "_day": daily_counts["_day"],
            "_at": widths.cumsum() - widths,
            "_width": widths,
        }
    )
    hash_fraction = F.hash("terminal_id") / 2**32 + 0.5
    bucket = F.coalesce(
        (F.col("_at") + F.col("_width") * hash_fraction).cast("int"), F.lit(0)
    )
    joined = bundles.join(
        F.broadcast(spark.createDataFrame(day_ranges)), "_day", "left"
    )
    return joined.select(*bundles.columns, bucket.alias(BUCKET_COLUMN)).repartitionById(
        num_buckets, BUCKET_COLUMN
    )


def repartition_by_terminal_day(
    readings: DataFrame, thin_copies: bool = False
) -> DataFrame:
    """Partition timestamped readings by a new ``BUCKET_COLUMN``, co-locating each terminal-day.

    Readings are counted per day first, because bundle size is a poor estimate of memory use after
    unpacking. Each bucket holds consecutive days, which suits writing a date-partitioned table.
    With ``thin_copies``, heavily duplicated rows are deduplicated per chunk before the shuffle.
    """
    with_day = readings.withColumn("_day", epoch_day("ts"))
    daily_counts = with_day.groupBy("_day").count().toArrow().sort_by("_day")
    bucketed = _assign_buckets(_bundle_readings(with_day, thin_copies), daily_counts)
    array_cols = [name for name, dtype in bucketed.dtypes if dtype.startswith("array")]
    key_cols = [name for name in bucketed.columns if name not in array_cols]
    return bucketed.select(*key_cols, F.inline(F.arrays_zip(*array_cols))).select(
        *readings.columns, BUCKET_COLUMN
    )
