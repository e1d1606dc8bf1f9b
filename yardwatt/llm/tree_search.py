"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. Each query
traverses the tree in best-bin-first order and is scored exactly against the rows of the visited
leaves. The number of leaves to visit is calibrated by increasing it until sampled queries reach
the target recall against a brute-force search.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardwatt.llm.batches import lengths_to_offsets
from yardwatt.llm.kmeans_tree import KMeansTree
from yardwatt.llm.vectors import (
    as_matrix,
    top_k_indices_per_query,
    deduplicate_vectors,
    rank_top_k,
    search_shards,
    shard_size,
    squared_norm,
)
from yardwatt.operators.skew import repartition_for_parsing
from yardwatt.session import materialize

_MIN_LEAF_POINTS = 8
_ROUTING_BATCH_SIZE = 64
_PROBE_GROWTH_FACTOR = 1.05
_INDEX_SCHEMA = "vec_id long, embedding array<double>, leaf int"
_PROBE_SCHEMA = "query_id long, embedding array<double>, shard long, leaves array<long>"
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "leaf": pa.int32(),
    }
)


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and its recall against a brute-force search."""

    visits: int
    recall: float


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    double_vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>"))
    is_valid = (squared_norm("embedding") < math.inf) & F.exists(
        "embedding", lambda x: x != 0
    )
    return deduplicate_vectors(double_vectors, is_valid)


def _sample(vectors: DataFrame, size: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id")).limit(size)


class _LeafIndex:
    """An in-memory search index over one shard's rows, grouped by leaf."""

    def __init__(self, rows: pa.Table, k: int) -> None:
        rows = rows.sort_by("leaf")
        self._k = k
        self._ids = rows["vec_id"].to_numpy()
        self._leaf_of = rows["leaf"].to_numpy()
        self._points = as_matrix(rows["embedding"])
        self._leaves, sizes = np.unique(self._leaf_of, return_counts=True)
        self._ends = lengths_to_offsets(sizes)
        self._longest = np.linalg.norm(self._points, axis=1).max()

    def __call__(self, probes: pa.RecordBatch) -> list[np.ndarray]:
        ids, points = self._ids, self._points
        query_ids = probes["query_id"].to_numpy()
        queries = as_matrix(probes["embedding"], points.shape[1])
        masks = np.stack(
            [np.isin(self._leaves, x.values) for x in probes["leaves"]], axis=1
        )
        scores = np.full((len(queries), len(ids)), -np.inf)
        for query_mask, start, end in zip(masks, self._ends, self._ends[1:]):
            scores[query_mask, start:end] = queries[query_mask] @ points[start:end].T
        scores[query_ids[:, None] == ids] = -np.inf
        # Rounding in a matrix product depends on position. Rescore the candidates near or above the
        # top-k cutoff with a fixed summation order, so that identical vectors tie.
        kth = -min(self._k, len(ids))
        tolerance = 1e-12 * self._longest * np.linalg.norm(queries, axis=1)
        cutoff = np.partition(scores, kth, axis=1)[:, kth] - tolerance
        query, row = np.nonzero(
            scores >= np.maximum(cutoff, np.finfo(float).min)[:, None]
        )
        rescored = sum(
            queries[query, dim] * points[row, dim] for dim in range(points.shape[1])
        )
        top_k = top_k_indices_per_query(query, ids[row], rescored, self._k)
        return [
            query_ids[query[top_k]],
            ids[row[top_k]],
            rescored[top_k],
            self._leaf_of[row[top_k]],
        ]


@dataclass(frozen=True)
class _QueryRouter:
    """Traverses the tree for each query and routes it to the shards holding the visited leaves."""

    tree: KMeansTree
    sizes: list[int]
    shards_of: list[range]
    visits: int
    k: int

    def _leaves_by_shard(self, query: np.ndarray) -> dict[int, list[int]]:
        shard_leaves = defaultdict(list)
        num_candidates = 0
        for num_visited, leaf in enumerate(self.tree.best_bins_first(query), 1):
            num_candidates += self.sizes[leaf]
            for shard in self.shards_of[leaf]:
                shard_leaves[shard].append(leaf)
            if num_visited >= self.visits and num_candidates > self.k:
                break
        return shard_leaves

    def probes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROUTING_BATCH_SIZE):
                queries = batch.slice(start, _ROUTING_BATCH_SIZE)
                routes = [
                    (row, shard, leaves)
                    for row, query in enumerate(
                        as_matrix(queries["embedding"], self.tree.width)
                    )
                    for shard, leaves in self._leaves_by_shard(query).items()
                ]
                if routes:
                    row_indices, shards, leaves = map(pa.array, zip(*routes))
                    routed = queries.take(row_indices).append_column("shard", shards)
                    yield routed.append_column("leaves", leaves)


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree, the indexed vectors with their ``leaf``, and the row count per node.

    Rows with a null id are dropped from both the index and the queries, as are vectors that are
    null, all zero, or contain a null or non-finite component. Duplicate ids keep the
    lexicographically smallest vector. Shorter vectors are treated as zero-padded.
    """

    tree: KMeansTree
    rows: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        branching_factor: int = 16,
        leaf_rows: int = 64,
        sample_size: int = 32_768,
        seed: int = 0,
    ) -> "TreeIndex":
        """Fit the tree on a hash-based sample of at most ``sample_size`` rows, then index all rows.

        Leaves hold about ``leaf_rows`` rows, or more if the sample is too small to split further.
        """
        vectors = materialize(_filter_valid_vectors(vectors))
        num_vectors = vectors.count()
        sample = _sample(vectors, sample_size).toArrow()["embedding"]
        points = as_matrix(sample) if num_vectors else np.zeros((1, 1))
        leaf_points = max(
            _MIN_LEAF_POINTS, leaf_rows * len(points) / max(num_vectors, 1)
        )
        tree = KMeansTree.fit(points, branching_factor, leaf_points, seed)

        def assign_leaves(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = tree.leaves_of(as_matrix(batch["embedding"], tree.width))
                yield batch.append_column("leaf", pa.array(leaves))

        rows = materialize(vectors.mapInArrow(assign_leaves, _INDEX_SCHEMA))
        sizes = np.zeros(len(tree.centres), np.int64)
        for leaf, size in rows.groupBy("leaf").count().collect():
            sizes[leaf] = size
        return cls(tree, rows, sizes)

    def _search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Search the index in evenly sized shards, ordered by leaf. A large leaf spans several."""
        spark = queries.sparkSession
        sizes = self.sizes.tolist()
        *starts, total_rows = lengths_to_offsets(self.sizes).tolist()
        rows_per_shard = shard_size(spark, total_rows)
        layout = pa.table({"leaf": range(len(sizes)), "start": starts, "size": sizes})
        offset = F.col("start") + F.pmod(F.xxhash64("vec_id"), "size")
        index = self.rows.join(
            F.broadcast(spark.createDataFrame(layout)), "leaf"
        ).select(*self.rows.columns, F.floor(offset / rows_per_shard).alias("shard"))
        shards_by_leaf = [
            range(
                start // rows_per_shard,
                (start + size - 1) // rows_per_shard + 1 if size else 0,
            )
            for start, size in zip(starts, sizes)
        ]
        router = _QueryRouter(self.tree, sizes, shards_by_leaf, visits, k)
        query_rows = repartition_for_parsing(queries).withColumnRenamed(
            "vec_id", "query_id"
        )
        probes = query_rows.mapInArrow(router.probes, _PROBE_SCHEMA)
        candidates = search_shards(
            index,
            probes,
            queries.count(),
            lambda rows: _LeafIndex(rows, k),
            _RESULT_SCHEMA,
        )
        return rank_top_k(candidates, k)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.95,
        sample_size: int = 256,
    ) -> Calibration:
        """Increase the leaves visited until ``sample_size`` queries reach the target mean recall.

        The sample mean must exceed the target by two standard errors, so that it generalises to
        the remaining queries.
        """
        if not 0 < target_recall <= 1:
            raise ValueError("The recall must be in (0, 1].")
        sample = materialize(_sample(_filter_valid_vectors(queries), sample_size))
        ground_truth = (
            self._search(sample, k, visits=len(self.sizes))
            .groupBy(F.col("query_id").alias("vec_id"))
            .agg(F.collect_list("leaf").alias("leaves"))
            .join(sample, "vec_id")
            .toArrow()
            .sort_by("vec_id")
        )
        leaf_ranks = []
        for query, leaves in zip(
            as_matrix(ground_truth["embedding"], self.tree.width),
            ground_truth["leaves"],
        ):
            rank_by_leaf = {
                leaf: i for i, leaf in enumerate(self.tree.best_bins_first(query), 1)
            }
            leaf_ranks.append(np.array([rank_by_leaf[leaf] for leaf in leaves.as_py()]))
        visits = 1
        while leaf_ranks:
            recalls = np.array([(ranks <= visits).mean() for ranks in leaf_ranks])
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
                >= target_recall
            ):
                return Calibration(visits, float(recalls.mean()))
            visits = math.ceil(visits * _PROBE_GROWTH_FACTOR)
        return Calibration(visits, 1.0)

    def nearest(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for the top ``k`` matches.

        Ties are broken by the smaller id, and a query never matches its own id. Extra leaves are
        visited until there are ``k`` other candidates, so fewer are returned only if the index is
        exhausted.
        """
        return self._search(
            materialize(_filter_valid_vectors(queries)), k, visits
        ).drop("leaf")
