"""Shared vector search utilities: deduplication, matrix conversion, sharded search and ranking.

The index is split into shards and the queries into batches, both of bounded size. Each task
searches one shard for one batch, so neither side is broadcast, and emits only each query's top
matches.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yardwatt.operators.skew import repartition_and_group

ROWS_PER_SHARD = 65_536
QUERIES_PER_BATCH = 32_768
_MIN_ROWS_PER_SHARD = 4096
_QUERY_BATCH_SIZE = 64

# Takes a shard's rows and returns a function that maps a batch of probes to result columns.
Searcher = Callable[[pa.Table], Callable[[pa.RecordBatch], list[np.ndarray]]]


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm as a double. Null, NaN and infinite components propagate."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def deduplicate_vectors(vectors: DataFrame, is_valid: Column) -> DataFrame:
    """Return the lexicographically smallest valid ``embedding`` for each non-null ``vec_id``."""
    return (
        vectors.where(is_valid & F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width`` (default: the maximum length)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    max_length = int(lengths.max(initial=width or 0))
    matrix = np.zeros((len(vectors), max_length), values.dtype)
    matrix[np.arange(max_length) < lengths[:, None]] = values
    return matrix[:, :width]


def top_k_indices_per_query(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k``, by descending score and then ascending id."""
    order = np.lexsort((ids, -scores, queries))
    sorted_queries = queries[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k
    ]


def shard_size(spark: SparkSession, rows: int) -> int:
    """Return the rows per shard, sized to fit in task memory and to give each core a shard."""
    rows_per_core = math.ceil(rows / spark.sparkContext.defaultParallelism)
    return min(ROWS_PER_SHARD, max(_MIN_ROWS_PER_SHARD, rows_per_core))


def search_shards(
    index: DataFrame,
    probes: DataFrame,
    query_count: int,
    searcher: Searcher,
    schema: pa.Schema,
) -> DataFrame:
    """Search each ``shard`` of the index with the probes routed to it."""

    def search(shard_rows: pa.Table, shard_probes: pa.Table) -> pa.Table:
        if not shard_rows.num_rows or not shard_probes.num_rows:
            return schema.empty_table()
        results = map(
            searcher(shard_rows),
            shard_probes.combine_chunks().to_batches(_QUERY_BATCH_SIZE),
        )
        return pa.table([np.concatenate(column) for column in zip(*results)], schema)

    num_batches = max(1, math.ceil(query_count / QUERIES_PER_BATCH))
    index = index.withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1)))
    )
    probes = probes.withColumn("batch", F.pmod(F.hash("query_id"), F.lit(num_batches)))
    keys = ["shard", "batch"]
    cogrouped = repartition_and_group(index, keys).cogroup(
        repartition_and_group(probes, keys)
    )
    return cogrouped.applyInArrow(search, from_arrow_schema(schema))


def rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` across shards with a ``rank``, breaking ties by smaller id."""
    if k < 1:
        raise ValueError("k must be at least 1.")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select(
        "query_id", rank, *candidates.drop("query_id").columns
    ).where(F.col("rank") <= k)
