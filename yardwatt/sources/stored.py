"""Incrementally updated Parquet tables that allow any batch to be retried.

The cost of a batch should scale with the data it affects, not with table size. Terminals are hashed
into ``NUM_HASH_SLOTS`` slots. Tables are partitioned by time period and slot bucket, and an update
rewrites only the affected partitions. Files are sorted by slot, so lookups also skip most of each
file.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardwatt.functions.numbers import zero_if_null
from yardwatt.functions.times import epoch_day, epoch_hour
from yardwatt.operators.skew import broadcast_if_small, join_lookup
from yardwatt.schema import UnusableInputError, to_ddl
from yardwatt.sources import files
from yardwatt.sources.outputs import ZSTD_OPTIONS

NUM_HASH_SLOTS = 256

# Bucket count for new tables, up to NUM_HASH_SLOTS. Increase it for a large fleet.
NUM_BUCKETS_CONFIG_KEY = "spark.yardwatt.terminalBuckets"
DEFAULT_NUM_BUCKETS = 4

# Hash slots affected by a batch, keyed by epoch day. None selects the whole table.
SlotsByDay = Mapping[int, Collection[int]] | None

_PARTITION_COLUMNS = ("period", "bucket")


def _hash_slot() -> Column:
    return F.pmod(F.hash("terminal_id"), F.lit(NUM_HASH_SLOTS))


def collect_slots_by_day(
    df: DataFrame, day: Column | None = None
) -> dict[int, set[int]]:
    """Collect the distinct hash slots for each ``day``, which defaults to the day of ``ts``.

    The result size is bounded by the number of days and slots.
    """
    rows_by_day = df.groupBy((epoch_day("ts") if day is None else day).alias("day"))
    return {
        day: set(slots)
        for day, slots in rows_by_day.agg(F.collect_set(_hash_slot()))
        .dropna()
        .collect()
    }


@dataclass(frozen=True)
class PartitionedTable:
    """A plain, single-writer Parquet table partitioned into periods of ``period_days`` days.

    A table without a time column has a single period. An append-only table needs only one bucket.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    time_column: str | None = "ts"
    period_days: int = 7
    buckets: int | None = None

    def read(self, slots_by_day: SlotsByDay = None) -> DataFrame:
        """Read the whole table, or all rows in the partitions selected by ``slots_by_day``."""
        return self._read_folders(self._folders(slots_by_day)).drop("slot")

    def in_hours_of(self, df: DataFrame, slots_by_day: SlotsByDay = None) -> DataFrame:
        """Return stored rows that match a terminal and hour in ``df``.

        ``slots_by_day`` prunes the scan and must cover ``df``.
        """
        partitions = self._folders(slots_by_day)
        existing_df = self._read_folders(partitions)
        if not partitions:
            return existing_df.select(*self.columns)
        if slots_by_day:
            slots = sorted(set().union(*slots_by_day.values()))
            existing_df = existing_df.filter(f"slot IN ({', '.join(map(str, slots))})")
        return (
            self._mark_hours(existing_df, df, "inner")
            .filter("_in_hours")
            .select(*self.columns)
        )

    def missing(
        self, df: DataFrame, keys: Sequence[str], slots_by_day: SlotsByDay = None
    ) -> DataFrame:
        """Return rows whose ``keys`` are not yet stored for their terminal and hour."""
        join_condition = F.expr(
            " AND ".join(f"new.{name} <=> old.{name}" for name in keys)
        )
        existing_df = self.in_hours_of(df, slots_by_day)
        return df.alias("new").join(
            existing_df.alias("old"), join_condition, "left_anti"
        )

    def append(self, df: DataFrame, by_date: bool = False) -> None:
        """Append rows without checking for duplicates.

        Set ``by_date`` to skip the shuffle when ``df`` is already partitioned by date.
        """
        writer = self._arranged(df, regroup=not by_date).write.options(**ZSTD_OPTIONS)
        writer.mode("append").partitionBy(*_PARTITION_COLUMNS).parquet(self.path)

    def insert_new(
        self, df: DataFrame, keys: Sequence[str], slots_by_day: SlotsByDay = None
    ) -> None:
        """Append rows that are not yet stored. ``df`` must be unique on ``keys``.

        This is idempotent: a retry, even after a partial write, adds only the rows still missing.
        """
        self.append(self.missing(df, keys, slots_by_day))

    def is_applied(self, batch_name: str) -> bool:
        """Return whether ``revise`` has committed the named batch."""
        return files.exists(self.spark, f"{self.path}/_applied/{batch_name}")

    def revise(
        self,
        batch_name: str,
        transform: Callable[[DataFrame], DataFrame],
        slots_by_day: SlotsByDay = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``transform``, once per batch name.

        The output is staged before any partition is overwritten. An interrupted overwrite resumes
        from the staged copy, so no rows are lost and no update is applied twice.
        """
        if self.is_applied(batch_name):
            return
        staging_dir = f"{self.path}/_staged/{batch_name}"
        for name in files.list_names(self.spark, staging_dir):
            if files.exists(self.spark, f"{staging_dir}/{name}/complete"):
                self._publish(batch_name, f"{staging_dir}/{name}")
                return
        attempt_dir = files.ManagedFolder(self.spark, staging_dir)
        partitions = self._folders(slots_by_day)
        updated_df = self._arranged(
            transform(self._read_folders(partitions).drop("slot"))
        )
        updated_df.write.options(**ZSTD_OPTIONS).partitionBy(
            *_PARTITION_COLUMNS
        ).parquet(f"{attempt_dir.path}/rows")
        for empty_partition in partitions - self._folders_in(
            f"{attempt_dir.path}/rows"
        ):
            files.write_text(
                self.spark, f"{attempt_dir.path}/emptied/{empty_partition}"
            )
        files.write_text(self.spark, f"{attempt_dir.path}/complete")
        self._publish(batch_name, attempt_dir.path)
        attempt_dir.remove()

    def upsert(
        self,
        batch_name: str,
        updates_df: DataFrame,
        keys: list[str],
        slots_by_day: SlotsByDay = None,
        readings_df: DataFrame | None = None,
    ) -> None:
        """Insert ``updates_df``, replacing existing rows with the same keys.

        If the update keys are exactly the terminals and hours of a set of readings, pass those as
        ``readings_df`` to match existing and new rows without shuffling either.
        """

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            if readings_df is not None:
                unchanged_df = self._mark_hours(
                    existing_df, readings_df, "left"
                ).filter(~F.col("_in_hours"))
                return updates_df.select(*self.columns).union(
                    unchanged_df.select(*self.columns)
                )
            new_df = updates_df.selectExpr(
                *keys, f"struct({', '.join(self.columns)}) AS new"
            )
            joined_df = new_df.join(
                existing_df.selectExpr(*keys, "struct(*) AS old"), keys, "full"
            )
            return joined_df.selectExpr("coalesce(new, old) AS newest").select(
                "newest.*"
            )

        self.revise(batch_name, merge_updates, slots_by_day)

    def compact(self, batch_name: str, slots_by_day: SlotsByDay = None) -> None:
        """Rewrite partitions to compact the small files left by repeated inserts."""
        self.revise(batch_name, lambda df: df, slots_by_day)

    @cached_property
    def _bucket_count(self) -> int:
        """The bucket count, fixed on first write regardless of later configuration changes."""
        for stored_count in files.list_names(self.spark, f"{self.path}/_buckets"):
            return int(stored_count)
        if files.glob_relative_paths(self.spark, self.path, "period=*"):
            raise UnusableInputError(
                f"{self.path} has no terminal buckets; build it anew"
            )
        return self.buckets or int(
            self.spark.conf.get(NUM_BUCKETS_CONFIG_KEY, str(DEFAULT_NUM_BUCKETS))
        )

    def _mark_hours(
        self, existing_df: DataFrame, batch_df: DataFrame, how: str
    ) -> DataFrame:
        """Add ``_in_hours``, flagging existing rows whose terminal and hour occur in ``batch_df``.

        Hours are packed into bitmasks, 64 per row, so the lookup is small enough to broadcast even
        for a large batch. This avoids shuffling the existing rows.
        """
        hour = epoch_hour(self.time_column)
        hour_block = F.shiftright(hour, 6).alias("_span")
        hour_bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), hour.bitwiseAND(63).cast("int")
        )
        bitmasks_df = batch_df.groupBy("terminal_id", hour_block).agg(
            F.bit_or(hour_bit).alias("_hours")
        )
        join_keys = ["terminal_id", "_span"]
        joined_df = join_lookup(
            existing_df.select("*", hour_block),
            broadcast_if_small(bitmasks_df),
            join_keys,
            how,
        )
        return joined_df.withColumn(
            "_in_hours", zero_if_null("_hours").bitwiseAND(hour_bit) != 0
        )

    def _folders_in(self, root: str, period_glob: str = "period=*") -> set[str]:
        return files.glob_relative_paths(self.spark, root, f"{period_glob}/bucket=*")

    def _folders(self, slots_by_day: SlotsByDay) -> set[str]:
        num_buckets = self._bucket_count
        if slots_by_day is None:
            return self._folders_in(self.path)
        affected_partitions = {
            f"period={day // self.period_days if self.time_column else 0}/bucket={bucket}"
            for day, slots in slots_by_day.items()
            for bucket in {slot % num_buckets for slot in slots}
        }
        periods = files.glob_relative_paths(self.spark, self.path, "period=*")
        periods &= {
            partition_dir.partition("/")[0] for partition_dir in affected_partitions
        }
        return periods and affected_partitions & self._folders_in(
            self.path, f"{{{','.join(periods)}}}"
        )

    def _read_folders(self, partitions: Collection[str]) -> DataFrame:
        schema = {**self.columns, "slot": "int"}
        if not partitions:
            null_exprs = [
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in schema.items()
            ]
            return self.spark.range(1).selectExpr(null_exprs).limit(0)
        paths = (f"{self.path}/{name}" for name in sorted(partitions))
        return self.spark.read.schema(to_ddl(schema)).parquet(*paths)

    def _arranged(self, df: DataFrame, regroup: bool = True) -> DataFrame:
        """Partition and sort rows for writing. Rebalancing splits large partitions across tasks."""
        if not files.exists(
            self.spark, marker_path := f"{self.path}/_buckets/{self._bucket_count}"
        ):
            files.write_text(self.spark, marker_path)
        day = F.lit(0) if self.time_column is None else epoch_day(self.time_column)
        partition_exprs = {
            "slot": _hash_slot(),
            "period": F.floor(day / self.period_days),
            "bucket": _hash_slot() % self._bucket_count,
        }
        keyed_df = df.selectExpr(*self.columns).withColumns(partition_exprs)
        partitioned_df = (
            keyed_df.hint("rebalance", *_PARTITION_COLUMNS) if regroup else keyed_df
        )
        return partitioned_df.sortWithinPartitions(
            *_PARTITION_COLUMNS, "slot", "terminal_id"
        )

    def _publish(self, batch_name: str, staged_path: str) -> None:
        schema = to_ddl(
            {**self.columns, "slot": "int", "period": "bigint", "bucket": "int"}
        )
        staged_df = self.spark.read.schema(schema).parquet(f"{staged_path}/rows")
        writer = staged_df.sortWithinPartitions(
            *_PARTITION_COLUMNS, "slot", "terminal_id"
        ).write
        writer = writer.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **ZSTD_OPTIONS
        )
        writer.partitionBy(*_PARTITION_COLUMNS).parquet(self.path)
        for empty_partition in self._folders_in(f"{staged_path}/emptied"):
            self._read_folders(()).write.mode("overwrite").parquet(
                f"{self.path}/{empty_partition}"
            )
        files.write_text(self.spark, f"{self.path}/_applied/{batch_name}")
