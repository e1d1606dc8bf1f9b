"""Exact top-k search by integer inner product, with block-max pruning.

Follows Mallia, Suel and Tonellotto (2024), treating each dimension as a term. Rows with consecutive
ids are grouped into blocks. Each block stores a forward index of its vectors, per-term maxima and,
since weights may be negative, per-term minima. A query uses these to compute an upper bound per
block, scores blocks in descending bound order, and stops when the next bound is below its k-th
score. Pruning is more effective when adjacent rows are similar, but never changes the result.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardwatt.llm.vectors import (
    as_matrix,
    top_k_indices_per_query,
    deduplicate_vectors,
    rank_top_k,
    search_shards,
    shard_size,
    squared_norm,
)
from yardwatt.session import materialize

_SCORE_SENTINEL = -(2**63) + 1
_BLOCK_SCHEMA = "shard int, ids array<long>, forward array<array<long>>, maxima array<long>, minima array<long>"
_RESULT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Quantize each component x of ``embedding`` to ``floor(scale * x)``, or null if not finite."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    quantized = F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))
    return vectors.withColumn("embedding", quantized)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by id.

    By the Cauchy-Schwarz inequality, the norm limit guarantees that every score fits in 64 bits.
    """
    int_vectors = vectors.select("vec_id", F.col("embedding").cast("array<long>"))
    return materialize(
        deduplicate_vectors(int_vectors, squared_norm("embedding") < 9.2e18)
    )


def build_block_index(vectors: DataFrame, block_rows: int = 16) -> DataFrame:
    """Build an index with one row per block of integer vectors. It can be saved and reused.

    Drops rows with a null id, a null vector or component, or a norm large enough to overflow a
    64-bit score. Duplicate ids keep their smallest vector in sort order. Shorter vectors are
    treated as zero-padded.
    """

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.arange(0, batch.num_rows, block_rows)
            offsets = np.append(starts, batch.num_rows)
            matrix = as_matrix(batch["embedding"])
            yield pa.record_batch(
                {
                    "shard": batch["shard"].take(starts),
                    "ids": pa.ListArray.from_arrays(offsets, batch["vec_id"]),
                    "forward": pa.ListArray.from_arrays(offsets, batch["embedding"]),
                    "maxima": list(np.maximum.reduceat(matrix, starts)),
                    "minima": list(np.minimum.reduceat(matrix, starts)),
                }
            )

    valid_vectors = _filter_valid_vectors(vectors)
    num_vectors = valid_vectors.count()
    num_shards = max(
        1, math.ceil(num_vectors / shard_size(valid_vectors.sparkSession, num_vectors))
    )
    partitioned = valid_vectors.repartitionByRange(
        num_shards, "vec_id"
    ).sortWithinPartitions("vec_id")
    return materialize(
        partitioned.withColumn("shard", F.spark_partition_id()).mapInArrow(
            build_blocks, _BLOCK_SCHEMA
        )
    )


class Shard:
    """Searchable in-memory index for one shard. ``blocks_read`` counts the blocks scored."""

    def __init__(self, blocks: pa.Table, k: int) -> None:
        ids = blocks["ids"].combine_chunks()
        self._k = k
        self._ids = ids.flatten().to_numpy()
        self._block_of = ids.value_parent_indices().to_numpy()
        self._forward = as_matrix(blocks["forward"].combine_chunks().flatten())
        self._extremes = (
            np.hstack([as_matrix(blocks["maxima"]), as_matrix(blocks["minima"])]) * 1.0
        )
        self._largest = np.abs(self._extremes).max(initial=0)
        self.blocks_read = 0

    def _reach(self, queries: np.ndarray) -> float:
        """Return an upper bound on the magnitude of any partial sum of a score or block bound."""
        return float(np.abs(queries).sum(axis=1).max()) * self._largest

    def _bounds(self, queries: np.ndarray) -> np.ndarray:
        weights = np.hstack([np.maximum(queries, 0.0), np.minimum(queries, 0.0)])
        return weights @ self._extremes.T + 1e-12 * self._reach(queries)

    def _scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using floating point for speed when it is lossless."""
        max_magnitude = self._reach(queries)
        dtype = (
            np.float32
            if max_magnitude < 2**24
            else np.float64 if max_magnitude < 2**53 else np.int64
        )
        return (queries.astype(dtype) @ self._forward[rows].astype(dtype).T).astype(
            np.int64
        )

    def __call__(self, query_batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return the query ids, vector ids and scores of each query's top-k matches.

        Queries scan their own block rankings in lockstep, doubling the step size each iteration,
        so the next blocks for all queries can be scored in one matrix multiplication.
        """
        k = self._k
        query_ids = query_batch["query_id"].to_numpy()
        queries = as_matrix(query_batch["embedding"], self._forward.shape[1])
        bounds = self._bounds(queries)
        block_order = np.argsort(-bounds, axis=1)
        unvisited = np.ones(len(self._extremes), bool)
        top_hits = np.empty((3, 0), np.int64)
        kth_scores = np.full(len(queries), _SCORE_SENTINEL + 1)
        active, depth = np.arange(len(queries)), 0
        while depth < len(unvisited):
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                bounds[active, block_order[active, depth]] >= kth_scores[active]
            ]
            selected = np.zeros_like(unvisited)
            selected[block_order[active, depth : 2 * depth + 1]] = True
            rows = np.flatnonzero((selected & unvisited)[self._block_of])
            unvisited &= ~selected
            depth = 2 * depth + 1
            if not len(rows):
                continue
            scores = self._scores(queries[active], rows)
            scores[query_ids[active, None] == self._ids[rows]] = _SCORE_SENTINEL
            needs_threshold = not top_hits.size and len(rows) > k
            thresholds = (
                np.partition(scores, -k, axis=1)[:, -k]
                if needs_threshold
                else kth_scores[active]
            )
            query_idx, row_idx = np.nonzero(scores >= thresholds[:, None])
            top_hits = np.hstack(
                [
                    top_hits,
                    [
                        active[query_idx],
                        self._ids[rows[row_idx]],
                        scores[query_idx, row_idx],
                    ],
                ]
            )
            top_hits = top_hits[:, top_k_indices_per_query(*top_hits, k)]
            hit_counts = np.bincount(top_hits[0], minlength=len(queries))
            kth_scores[hit_counts == k] = top_hits[
                2, np.cumsum(hit_counts)[hit_counts == k] - 1
            ]
        self.blocks_read += int((~unvisited).sum())
        return [query_ids[top_hits[0]], top_hits[1], top_hits[2]]


def top_k(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` matches.

    Matches are ranked by inner product, with ties broken by the smaller id. The row with the
    query's own id is excluded. Fewer than ``k`` rows are returned only if the index has too few
    candidates. Queries are filtered and deduplicated as in ``build_block_index``.
    """
    queries = _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    shard_queries = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard)))
    )
    hits = search_shards(
        index,
        shard_queries,
        queries.count(),
        lambda blocks: Shard(blocks, k),
        _RESULT_SCHEMA,
    )
    return rank_top_k(hits, k)
