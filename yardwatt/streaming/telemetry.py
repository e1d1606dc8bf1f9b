"""Streaming jobs that clean telemetry and incrementally update its hourly tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from yardwatt.functions.numbers import finite_or_null, kilowatts, zero_if_null
from yardwatt.functions.times import floor_hour
from yardwatt.operators import cleaning, rollup
from yardwatt.operators.skew import join_lookup
from yardwatt.plans.incremental import Delivery, HourlyStore
from yardwatt.schema import HOUR_COLUMNS, HOUR_KEY, READING_SCHEMA
from yardwatt.session import cached, run_concurrently
from yardwatt.sources.archives import UnpackedArchives, read_archive_folder, unpack
from yardwatt.sources.outputs import write_table
from yardwatt.sources.stored import PartitionedTable, collect_slots_by_day
from yardwatt.streaming.job import StreamJob, merge_partial_sums

_LOAD_SUM_TYPES = {"power_w": "double", "reading_count": "bigint"}


class CleanReadingsStream(StreamJob):
    """Appends deduplicated readings and writes those with a null timestamp to ``quarantine``."""

    name = "clean_readings"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        # Deduplication compares the reported power, so store it alongside the clipped value.
        schema = {**READING_SCHEMA, "reported_power_w": "double"}
        path = f"{output_dir}/clean_readings"
        self.table = PartitionedTable(spark, path, schema, period_days=1, buckets=1)

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        stored_df = self.table.in_hours_of(
            cleaning.get_timestamped_readings(batch_df), collect_slots_by_day(batch_df)
        )
        stored_raw_df = stored_df.withColumn("power_w", F.col("reported_power_w"))
        new_df = cleaning.get_new_readings(batch_df, stored_raw_df)
        null_ts_df = batch_df.filter(F.isnull("ts"))
        cleaned_df = cleaning.clip_power(
            new_df.withColumn("reported_power_w", F.col("power_w"))
        )
        run_concurrently(
            self.spark,
            lambda: self.table.append(cleaned_df, by_date=True),
            lambda: write_table(
                null_ts_df, f"{self.folder}/quarantine", f"batch={batch_name}"
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*READING_SCHEMA)


class HourlyRollupStream(StreamJob):
    """Maintains exact hourly aggregates of cleaned readings, handling late and duplicate data."""

    name = "hourly_rollup"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.store = HourlyStore(spark, output_dir)

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        self.store.apply(Delivery(batch_name, batch_df))

    def result(self) -> DataFrame:
        return self.store.table.read().drop("change_kind")


class HourlyLoadStream(StreamJob):
    """Updates each terminal's hourly load by merging every batch's sums into the stored totals."""

    name = "hourly_load"
    source_columns = ("terminal_id", *rollup.LOAD_INPUTS)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        schema = {**HOUR_COLUMNS, "load_kw": "double", **_LOAD_SUM_TYPES}
        self.loads = PartitionedTable(spark, f"{output_dir}/hourly_load", schema)

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        hourly_df = rollup.aggregate_hourly_power(batch_df)

        def merge_hourly_load(stored_df: DataFrame) -> DataFrame:
            return merge_partial_sums(stored_df, hourly_df, HOUR_KEY).withColumn(
                "load_kw", kilowatts("power_w")
            )

        with cached(hourly_df):
            self.loads.revise(
                batch_name, merge_hourly_load, collect_slots_by_day(hourly_df)
            )

    def result(self) -> DataFrame:
        return self.loads.read().drop("power_w")


class ArchiveLoadStream(StreamJob):
    """Updates hourly load from ZIP archives and records invalid ones in ``unusable_archives``.

    Hourly partial sums are stored per archive, so a redelivered archive is counted only once.
    With ``zip_files``, the source directory contains ZIP archives rather than Parquet files.
    """

    name = "archive_load"
    source_table = "release_archives"

    def __init__(
        self, spark: SparkSession, output_dir: str, zip_files: bool = False
    ) -> None:
        super().__init__(spark, output_dir)
        self.zip_files = zip_files
        partial_sums_schema = {
            **HOUR_COLUMNS,
            "archive_id": "bigint",
            **_LOAD_SUM_TYPES,
        }
        self.shares = PartitionedTable(
            spark, f"{output_dir}/archive_hours", partial_sums_schema, buckets=1
        )
        aggregate_types = {
            "load_kw": "double",
            "reading_count": "bigint",
            "archive_count": "bigint",
        }
        self.loads = PartitionedTable(
            spark, f"{output_dir}/archive_load", {**HOUR_COLUMNS, **aggregate_types}
        )

    def read(self, reader: DataStreamReader, source_path: str) -> DataFrame:
        if self.zip_files:
            return read_archive_folder(reader, source_path)
        return super().read(reader, source_path)

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        archives = unpack(batch_df.dropDuplicates(["archive_id"]))
        unusable_path = f"{self.folder}/unusable_archives"
        run_concurrently(
            self.spark,
            lambda: self._add_archives(batch_name, archives),
            lambda: write_table(
                archives.unusable, unusable_path, f"batch={batch_name}"
            ),
        )

    def _add_archives(self, batch_name: str, archives: UnpackedArchives) -> None:
        readings_df = archives.readings("archive_id", columns=rollup.LOAD_INPUTS)
        with cached(
            rollup.aggregate_hourly_power(readings_df, "archive_id")
        ) as partial_sums_df:
            affected_slots = collect_slots_by_day(partial_sums_df)
            self.shares.insert_new(
                partial_sums_df, ["archive_id", "ts"], affected_slots
            )
            affected_sums_df = self.shares.in_hours_of(partial_sums_df, affected_slots)
            hourly_df = affected_sums_df.groupBy(HOUR_KEY).agg(
                kilowatts(F.sum("power_w")).alias("load_kw"),
                F.sum("reading_count").alias("reading_count"),
                F.count("*").alias("archive_count"),
            )
            self.loads.upsert(batch_name, hourly_df, HOUR_KEY, affected_slots)

    def result(self) -> DataFrame:
        return self.loads.read()


class LatestStateStream(StreamJob):
    """Tracks the load, occupancy and ambient temperature of each terminal's latest hour.

    Distinct visit counts are not additive across batches, so sums are stored per visit,
    for the latest hour only.
    """

    name = "latest_state"
    source_columns = ("terminal_id", *rollup.LOAD_INPUTS, "visit_id", "ambient_c")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        sum_types = {
            "power_w": "double",
            "ambient_total": "double",
            "ambient_count": "bigint",
        }
        visit_schema = {**HOUR_COLUMNS, "visit_id": "string", **sum_types}
        self.visits = PartitionedTable(
            spark, f"{output_dir}/latest_visits", visit_schema, time_column=None
        )
        state_schema = HOUR_COLUMNS | {
            "power_w": "double",
            "visit_count": "bigint",
            "ambient_c": "double",
        }
        self.state = PartitionedTable(
            spark, f"{output_dir}/latest_state", state_schema, time_column=None
        )

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        batch_sums_df = rollup.group_by_hour(batch_df, "visit_id").agg(
            F.sum(finite_or_null("power_w")).alias("power_w"),
            F.sum(finite_or_null("ambient_c")).alias("ambient_total"),
            F.count(finite_or_null("ambient_c")).alias("ambient_count"),
        )

        def merge_latest_hour(stored_df: DataFrame) -> DataFrame:
            timestamps_df = batch_df.select(HOUR_KEY).union(stored_df.select(HOUR_KEY))
            latest_hour_df = timestamps_df.groupBy("terminal_id").agg(
                floor_hour(F.max("ts")).alias("ts")
            )
            visits_df = merge_partial_sums(
                stored_df, batch_sums_df, [*HOUR_KEY, "visit_id"]
            )
            return join_lookup(visits_df, latest_hour_df, HOUR_KEY, "left_semi")

        affected_slots = collect_slots_by_day(batch_df)
        self.visits.revise(batch_name, merge_latest_hour, affected_slots)
        state_df = (
            self.visits.read(affected_slots)
            .groupBy(HOUR_KEY)
            .agg(
                zero_if_null(F.sum("power_w")).alias("power_w"),
                F.count("visit_id").alias("visit_count"),
                F.try_divide(F.sum("ambient_total"), F.sum("ambient_count")).alias(
                    "ambient_c"
                ),
            )
        )
        self.state.revise(batch_name, lambda _: state_df, affected_slots)

    def result(self) -> DataFrame:
        return self.state.read()
