"""Find connected components within candidate groups of any size.

Pairs are compared inside tasks, one bounded tile at a time, and are never materialised as rows:
each tile emits only enough edges to span the components it found.

1. Each group is hash-partitioned into blocks, with its most central member replicated to every
   block. Comparing within blocks fully resolves small groups and connects large clusters of near
   duplicates in linear time.
2. Members of a large group that are still not connected to its centre are flagged as ``stray``
   and compared with all other members. Only pairs known to be connected are skipped, so the
   components match those of an all-pairs comparison.
"""

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardwatt.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from yardwatt.llm.joins import broadcast_join_if_small
from yardwatt.session import materialize

# Takes a tile's payloads and left and right masks, and returns a left-by-right boolean match matrix.
Comparison = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _bipartite_components(
    matches: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column masks of each connected component of a bipartite graph."""
    unvisited = matches.any(axis=1)
    while unvisited.any():
        columns = matches[unvisited.argmax()]
        while True:
            rows = matches[:, columns].any(axis=1)
            reachable = matches[rows].any(axis=0)
            if np.array_equal(reachable, columns):
                break
            columns = reachable
        unvisited &= ~rows
        yield rows, columns


def _link_tiles(
    compare: Comparison, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        components = []
        for tile in batch["seats"]:
            ids, left, right, payloads = (
                field.to_numpy(zero_copy_only=False) for field in tile.values.flatten()
            )
            matches = compare(payloads, left, right) & (ids[left, None] != ids[right])
            for rows, columns in _bipartite_components(matches):
                components.append(
                    np.concatenate([ids[left][rows], ids[right][columns]])
                )
        if components:
            root_ids = np.repeat(
                [c[0] for c in components], [len(c) for c in components]
            )
            yield to_star_edges(np.concatenate(components), root_ids)


def _compare_in_tiles(
    members: DataFrame, payloads: DataFrame, tiles: Column, compare: Comparison
) -> DataFrame:
    """Group members into tiles (pairs of blocks), compare within each tile and return the edges."""
    own_block = F.col("own")
    partner_block = F.col("partner")
    tile_member = F.struct(
        "doc_id", own_block <= partner_block, own_block >= partner_block, "payload"
    )
    return (
        broadcast_join_if_small(payloads, members, "doc_id")
        .select("group", "doc_id", "payload", F.inline(tiles))
        .groupBy(
            "group",
            F.least(own_block, partner_block),
            F.greatest(own_block, partner_block),
        )
        .agg(F.collect_list(tile_member).alias("seats"))
        .select("seats")
        .mapInArrow(functools.partial(_link_tiles, compare), EDGE_SCHEMA)
    )


def _hash_to_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _make_tile(own_block: Column, partner_block: Column) -> Column:
    return F.struct(own_block.alias("own"), partner_block.alias("partner"))


def _diagonal_tiles() -> Column:
    centre_blocks = F.when(
        F.col("doc_id") == F.col("centre_id"), _index_range(F.col("blocks"))
    )
    own_blocks = centre_blocks.otherwise(F.array(_hash_to_block("blocks")))
    return F.transform(own_blocks, lambda block: _make_tile(block, block))


def _tiles_with_strays() -> Column:
    """Return a member's tiles. Unlinked blocks are numbered first; only they pair with every block."""
    is_unlinked = F.col("stray")
    num_unlinked_blocks = F.col("stray_blocks")
    linked_block = num_unlinked_blocks + _hash_to_block("blocks")
    own_block = F.when(is_unlinked, _hash_to_block("stray_blocks")).otherwise(
        linked_block
    )
    partner_blocks = _index_range(
        num_unlinked_blocks + F.when(is_unlinked, F.col("blocks")).otherwise(0)
    )
    return F.transform(
        partner_blocks, lambda partner_block: _make_tile(own_block, partner_block)
    )


def _groups_with_unlinked_members(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return all members of groups in which some member is not connected to the centre.

    ``stray`` flags the unlinked members, and ``stray_blocks`` is the number of blocks they need.
    """
    for id_col in ("doc_id", "centre_id"):
        members = broadcast_join_if_small(
            members, components.toDF(id_col, f"{id_col}_part"), id_col, "left"
        )
    is_unlinked = F.coalesce("doc_id_part", "doc_id") != F.coalesce(
        "centre_id_part", "centre_id"
    )
    flagged_members = materialize(
        members.select(
            "group", "doc_id", "weight", "blocks", is_unlinked.alias("stray")
        )
    )
    num_unlinked_blocks = F.ceil(F.sum("weight")).alias("stray_blocks")
    block_counts = materialize(
        flagged_members.filter("stray").groupBy("group").agg(num_unlinked_blocks)
    )
    return materialize(broadcast_join_if_small(flagged_members, block_counts, "group"))


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    compare: Comparison,
    known: DataFrame | None = None,
) -> DataFrame:
    """Link all matching members of each group and return the connected components.

    ``members`` is a materialised DataFrame of ``group``, ``doc_id``, ``weight`` (the fraction of a
    block the member occupies) and ``centrality`` (higher if it is likely to match many others).
    ``payloads`` has ``doc_id`` and the ``payload`` passed to ``compare``. ``known`` supplies
    additional precomputed edges.
    """
    centre_id = F.max(F.struct("centrality", "doc_id"))["doc_id"]
    large_groups = materialize(
        members.groupBy("group")
        .agg(F.ceil(F.sum("weight")).alias("blocks"), centre_id.alias("centre_id"))
        .filter("blocks > 1")
    )
    members = broadcast_join_if_small(members, large_groups, "group", "left").fillna(
        {"blocks": 1}
    )
    edges = _compare_in_tiles(members, payloads, _diagonal_tiles(), compare)
    components = connected_components(
        edges if known is None else edges.unionByName(known)
    )
    if not large_groups.count():
        return components
    unresolved_members = _groups_with_unlinked_members(
        members.filter("blocks > 1"), components
    )
    if not unresolved_members.count():
        return components
    edges = _compare_in_tiles(
        unresolved_members, payloads, _tiles_with_strays(), compare
    )
    return connected_components(edges.union(components))
