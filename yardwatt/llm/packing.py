"""Bin-pack document pieces into as few fixed-length training sequences as possible.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed by best-fit
decreasing. Dual feasible functions then give a lower bound on the pool's sequence count. A pool
that meets its bound is certified optimal and finalised. Pools with an optimality gap keep their
full sequences, while the others are shuffled into new pools and repacked.
"""

import bisect
import functools
import itertools
import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardwatt.llm.joins import broadcast_join_if_small
from yardwatt.session import materialize

# Every dual feasible function gives a valid bound, so trying fewer can only loosen it.
_NUM_THRESHOLDS = 512
_NUM_STEP_FUNCTIONS = 20
_PACKED_SCHEMA = (
    "row_id long, length long, sequence_id long, offset long, full boolean, "
    "pool long, sequences long, lower_bound long, saved long"
)


class PackingResult(NamedTuple):
    """The packed pieces, plus ``sequences`` and ``lower_bound`` for each ``round`` and ``pool``."""

    pieces: DataFrame
    certificates: DataFrame


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each piece, in input order, to the sequence where it leaves the least free space.

    Returns each piece's sequence, identified by the index of its first piece, and its offset.
    """
    free_sizes = []
    sequences_by_free_size = defaultdict(list)
    sequences, offsets = [], []
    for position, length in enumerate(lengths):
        best_index = bisect.bisect_left(free_sizes, length)
        if best_index == len(free_sizes):
            sequence, free_size = position, capacity
        else:
            free_size = free_sizes[best_index]
            sequence = sequences_by_free_size[free_size].pop()
            if not sequences_by_free_size[free_size]:
                del free_sizes[best_index]
        sequences.append(sequence)
        offsets.append(capacity - free_size)
        if remaining := free_size - length:
            if not sequences_by_free_size[remaining]:
                bisect.insort(free_sizes, remaining)
            sequences_by_free_size[remaining].append(sequence)
    return sequences, offsets


def _apply_dual_feasible_functions(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield rescaled sizes and capacities under which every feasible packing stays feasible.

    Uses the function families of Fekete and Schepers, of Martello and Toth, and of Carlier,
    Clautiaux and Moukrim.
    """
    yield sizes, capacity
    for num_steps in range(1, _NUM_STEP_FUNCTIONS + 1):
        step, remainder = np.divmod(sizes * (num_steps + 1), capacity)
        yield np.where(
            remainder == 0, sizes * num_steps, step * capacity
        ), num_steps * capacity
    small_sizes = sizes[2 * sizes <= capacity]
    for threshold in small_sizes[
        :: max(1, math.ceil(len(small_sizes) / _NUM_THRESHOLDS))
    ]:
        yield np.select(
            [sizes > capacity - threshold, sizes >= threshold], [capacity, sizes]
        ), capacity
        slots = capacity // threshold
        scaled_large = 2 * (slots - (capacity - sizes) // threshold)
        conditions = [2 * sizes > capacity, 2 * sizes == capacity]
        yield np.select(
            conditions, [scaled_large, slots], 2 * (sizes // threshold)
        ), 2 * slots


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack these lengths."""
    sizes, counts = np.unique(lengths, return_counts=True)
    return max(
        int(-(-(scaled_sizes @ counts) // scaled_capacity))
        for scaled_sizes, scaled_capacity in _apply_dual_feasible_functions(
            sizes, capacity
        )
    )


def _repack(pool: pa.Table, capacity: int) -> pa.Table:
    """Repack a pool, keeping the existing packing unless the new one uses fewer sequences."""
    pool = pool.sort_by([("length", "descending"), ("row_id", "ascending")])
    row_ids, lengths, sequence_ids, offsets = (
        pool[name].to_numpy() for name in ("row_id", "length", "sequence_id", "offset")
    )
    first_piece_indices, new_offsets = best_fit(lengths.tolist(), capacity)
    num_saved = max(0, len(np.unique(sequence_ids)) - len(set(first_piece_indices)))
    if num_saved:
        sequence_ids = row_ids[first_piece_indices]
        offsets = new_offsets
    unique_ids, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    return pa.table(
        {
            "row_id": row_ids,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "full": np.bincount(sequence_indices, lengths)[sequence_indices]
            == capacity,
            "pool": pool["pool"],
            "sequences": np.full(len(pool), len(unique_ids)),
            "lower_bound": np.full(len(pool), lower_bound(lengths, capacity)),
            "saved": np.full(len(pool), num_saved),
        }
    )


def _pack_pools(
    pieces: DataFrame, capacity: int, pool_size: int, seed: int
) -> DataFrame:
    """Hash-partition sequences into pools and repack each pool.

    Sequences stay whole so that each pool has a baseline sequence count to compare against.
    """
    num_pools = max(1, math.ceil(pieces.count() / pool_size))
    pool_id = F.pmod(F.xxhash64("sequence_id", F.lit(seed)), F.lit(num_pools))
    return materialize(
        pieces.select(
            "row_id", "length", "sequence_id", "offset", pool_id.alias("pool")
        )
        .groupBy("pool")
        .applyInArrow(lambda pool: _repack(pool, capacity), _PACKED_SCHEMA)
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    pool_size: int = 32_768,
    max_repack_rounds: int = 3,
) -> PackingResult:
    """Assign each piece a ``sequence_id`` and ``offset``. Pieces in a sequence are contiguous.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; a piece with a null or out-of-range length
    gets a null placement. Existing placements are overwritten and other columns are passed through.
    Packing uses only lengths, and duplicate rows count as separate pieces. Repacking stops when
    fewer than two pools have an optimality gap, when a round saves no sequences, or after
    ``max_repack_rounds`` additional rounds.
    """
    row_id_col = f"row_{uuid.uuid4().hex}"
    pieces = pieces.drop("sequence_id", "offset")
    pieces = materialize(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    length = F.col("length").cast("long")
    pending = pieces.filter(length.between(1, capacity - 1)).select(
        F.col(row_id_col).alias("row_id"),
        length,
        F.col(row_id_col).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    has_gap = F.col("sequences") > F.col("lower_bound")
    finalised, certificates = [], []
    for round_index in itertools.count():
        packed = _pack_pools(pending, capacity, pool_size, seed=round_index)
        pool_stats = packed.select(
            F.lit(round_index).alias("round"),
            "pool",
            "sequences",
            "lower_bound",
            "saved",
        ).distinct()
        certificates.append(pool_stats.drop("saved"))
        num_pools_with_gap, num_saved = pool_stats.agg(
            F.count_if(has_gap), F.sum("saved")
        ).first()
        if num_pools_with_gap < 2 or not num_saved or round_index >= max_repack_rounds:
            finalised.append(packed)
            break
        finalised.append(packed.filter(~has_gap | F.col("full")))
        pending = packed.filter(has_gap & ~F.col("full"))

    placements = functools.reduce(DataFrame.union, finalised).select(
        F.col("row_id").alias(row_id_col), "sequence_id", "offset"
    )
    is_full_length = length == capacity
    packed_pieces = broadcast_join_if_small(
        pieces, placements, row_id_col, "left"
    ).withColumns(
        {
            "sequence_id": F.when(is_full_length, F.col(row_id_col)).otherwise(
                F.col("sequence_id")
            ),
            "offset": F.when(is_full_length, 0).otherwise(F.col("offset")),
        }
    )
    return PackingResult(
        packed_pieces.drop(row_id_col), functools.reduce(DataFrame.union, certificates)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the ``token_bytes`` of packed pieces into one row per sequence.

    Each row has the ``token_bytes`` of the whole sequence and, for attention masks, the ``doc_ids``
    and ``offsets`` of its pieces.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id")))
    return (
        packed_pieces.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(
            F.expr("listagg(token_bytes) WITHIN GROUP (ORDER BY offset)").alias(
                "token_bytes"
            ),
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["offset"].alias("offsets"),
        )
    )
