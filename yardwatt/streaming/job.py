"""Shared streaming job logic: file sources, checkpointing and table replay."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from yardwatt.schema import TABLE_SCHEMAS, to_ddl
from yardwatt.session import count_input_files, temporary_scratch
from yardwatt.sources import files
from yardwatt.sources.outputs import ARRIVALS_PARQUET_OPTIONS, write_table

FILES_PER_BATCH = 1000

# Spark tracks files up to this age, relative to the newest file, and skips older ones.
# The default skips nothing, at the cost of tracking every file name.
MAX_FILE_AGE = "36500d"


def merge_partial_sums(
    existing_df: DataFrame, increments_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Add a batch's partial sums to the existing totals by key."""
    sum_exprs = (
        F.sum(name).alias(name) for name in increments_df.columns if name not in keys
    )
    return (
        increments_df.union(existing_df.select(increments_df.columns))
        .groupBy(keys)
        .agg(*sum_exprs)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one directory.

    On restart, Spark passes the unfinished micro-batch to ``apply`` again under the same name.
    Table writes are idempotent, so no data is lost or double-counted.
    """

    name: ClassVar[str]
    source_table: ClassVar[str] = "container_readings"
    # Spark cannot prune columns through foreachBatch, so jobs that need a subset list it here.
    source_columns: ClassVar[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = output_dir

    @abstractmethod
    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def read(self, reader: DataStreamReader, source: str) -> DataFrame:
        """Stream Parquet files from a directory using the source table's declared schema."""
        table_schema = TABLE_SCHEMAS[self.source_table]
        read_schema = {
            name: table_schema[name] for name in self.source_columns or table_schema
        }
        return reader.schema(to_ddl(read_schema)).parquet(source)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(self.spark):
            self.apply(f"batch-{batch_id}", batch_df)

    def start(
        self,
        source: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
        max_file_age: str = MAX_FILE_AGE,
    ) -> StreamingQuery:
        """Start the file stream, triggering every ``interval`` or using ``availableNow`` if unset."""
        reader = self.spark.readStream.options(
            maxFileAge=max_file_age, maxFilesPerTrigger=files_per_batch
        )
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.read(reader, source)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def replay(self, df: DataFrame, batches: int = 3) -> DataFrame:
        """Backfill from a table by streaming all its rows in roughly ``batches`` micro-batches."""
        landing_dir = f"{self.folder}/replayed/{self.name}"
        if not files.exists(self.spark, f"{landing_dir}/_SUCCESS"):
            target_file_count = batches * self.spark.sparkContext.defaultParallelism
            options = ARRIVALS_PARQUET_OPTIONS | {
                "maxRecordsPerFile": math.ceil(df.count() / target_file_count)
            }
            source_df = df.select(*(self.source_columns or df.columns))
            write_table(source_df, f"{self.folder}/replayed", self.name, **options)
        file_count = count_input_files(
            self.spark.read.schema(df.schema).parquet(landing_dir)
        )
        self.start(
            landing_dir, files_per_batch=math.ceil(file_count / batches)
        ).awaitTermination()
        return self.result()
