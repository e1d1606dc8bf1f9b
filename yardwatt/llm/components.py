"""Connected components of a document graph."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardwatt.llm.joins import broadcast_join_if_small
from yardwatt.session import materialize

EDGE_SCHEMA = "doc_id long, other_id long"
EDGES_PER_TASK = 1_000_000


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest: one edge from each non-root id to its component's minimum."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = ids != ids[parent]
    return pa.record_batch({"doc_id": ids[is_leaf], "other_id": ids[parent][is_leaf]})


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield to_star_edges(edges["doc_id"].to_numpy(), edges["other_id"].to_numpy())


def _find_label_updates(star_edges: DataFrame) -> DataFrame:
    """Find ids with conflicting roots across partitions, with the smallest root as ``nearest``."""
    return materialize(
        star_edges.select(
            F.explode(F.array("doc_id", "other_id")).alias("end"), "other_id"
        )
        .groupBy("end")
        .agg(F.min("other_id").alias("nearest"), F.max("other_id").alias("rival"))
        .filter("nearest < rival")
        .select(F.col("end").alias("other_id"), "nearest")
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the smallest id in its component.

    Each iteration contracts every partition's edges to stars, then redirects each edge to the
    smallest neighbour of its target. The edge count never grows, and path lengths halve. The first
    iteration avoids a shuffle, since colocated edges tend to share a component. Later iterations
    repartition by the larger endpoint, which spreads very large stars across tasks to avoid skew.
    """
    edges = materialize(edges)
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    edges = edges.coalesce(num_partitions)
    while True:
        star_edges = materialize(edges.mapInArrow(_contract_edges, EDGE_SCHEMA))
        if (
            num_partitions == 1
            or not (label_updates := _find_label_updates(star_edges)).count()
        ):
            return star_edges.withColumnRenamed("other_id", "component_id")
        edges = (
            broadcast_join_if_small(star_edges, label_updates, "other_id", "left")
            .select("doc_id", F.coalesce("nearest", "other_id").alias("other_id"))
            .repartition(num_partitions, "doc_id")
        )
