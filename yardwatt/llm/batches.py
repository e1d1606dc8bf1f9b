"""Helpers for passing text to Python workers in size-limited Arrow batches."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardwatt.functions.columns import as_column
from yardwatt.operators.skew import repartition_for_parsing


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, repartitioning across cores if input files are few."""
    return repartition_for_parsing(
        documents.select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly at row boundaries, with up to about ``target_bytes`` of ``column`` each."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        target_offsets = np.linspace(
            0, offsets[-1], offsets[-1] // target_bytes + 1, endpoint=False
        )
        boundaries = np.unique(
            [*np.searchsorted(offsets, target_offsets), batch.num_rows]
        )
        for start, end in itertools.pairwise(boundaries):
            yield batch.slice(start, end - start)
        # Workers are reused and would otherwise retain the peak memory of earlier tasks.
        pa.default_memory_pool().release_unused()
