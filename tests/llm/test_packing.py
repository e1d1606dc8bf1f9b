"""Tests that sequence packing is valid and efficient, and lower bounds never exceed the optimum."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from yardwatt.llm import queries
from yardwatt.llm.chunks import get_tokenizer_path
from yardwatt.llm.packing import (
    assemble_sequences,
    best_fit,
    lower_bound,
    pack_sequences,
)


def optimal_bin_count(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = {(*bin_loads, first)} | {
        tuple(sorted((*bin_loads[:i], load + first, *bin_loads[i + 1 :])))
        for i, load in enumerate(bin_loads)
        if load + first <= capacity
    }
    return min(optimal_bin_count(rest, capacity, candidate) for candidate in candidates)


def count_valid_sequences(plan, capacity):
    plan = plan.sort_values(["sequence_id", "offset"])
    end_offsets = plan.groupby("sequence_id").length.cumsum()
    assert (plan.offset == end_offsets - plan.length).all()
    assert end_offsets.max() <= capacity
    return plan.sequence_id.nunique()


def test_optimum_is_between_lower_bound_and_best_fit():
    rng, num_tighter_bounds = random.Random(0), 0
    for _ in range(400):
        capacity = rng.randint(2, 30)
        lengths = sorted((rng.randint(1, capacity) for _ in range(8)), reverse=True)
        bound = lower_bound(np.array(lengths), capacity)
        assert (
            bound
            <= optimal_bin_count(lengths, capacity)
            <= len(set(best_fit(lengths, capacity)[0]))
        )
        num_tighter_bounds += bound > math.ceil(sum(lengths) / capacity)
    assert num_tighter_bounds > 40


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit([7, 4, 4, 2, 2], 10) == ([0, 1, 1, 1, 0], [0, 0, 4, 8, 7])


def test_repacking_reduces_sequence_count(table_of):
    rng = random.Random(1)
    chunks_df = table_of(
        [(rng.randint(15, 60),) for _ in range(3000)], length=pa.int64()
    )
    packing = pack_sequences(chunks_df, 100, pool_size=40)
    certificates = packing.certificates.toPandas()
    assert (certificates.sequences >= certificates.lower_bound).all()
    assert certificates["round"].max() > 0
    initial_count = certificates.sequences[certificates["round"] == 0].sum()
    assert count_valid_sequences(packing.pieces.toPandas(), 100) < initial_count
    assert packing.pieces.drop("sequence_id", "offset").exceptAll(chunks_df).isEmpty()
    assert packing.pieces.count() == 3000


def test_provably_optimal_pools_are_not_repacked(table_of):
    certificates_df = pack_sequences(
        table_of([(34,)] * 200, length=pa.int64()), 100, pool_size=50
    ).certificates
    assert {
        (row["round"], row.sequences - row.lower_bound)
        for row in certificates_df.collect()
    } == {(0, 0)}


def test_assembles_sequences_excluding_oversized_and_null_length_chunks(table_of):
    rows = [
        (1, 1, b"a"),
        (None, 3, b"bbb"),
        (3, 4, b"cccc"),
        (4, 5, b""),
        (5, None, None),
    ]
    chunks_df = table_of(
        rows, doc_id=pa.int64(), length=pa.int32(), token_bytes=pa.binary()
    )
    packed_df = pack_sequences(chunks_df, 4).pieces
    assert packed_df.where("sequence_id IS NULL AND offset IS NULL").count() == 2
    sequences = sorted(
        tuple(row[1:]) for row in assemble_sequences(packed_df).collect()
    )
    assert sequences == [(b"bbba", [None, 1], [0, 3]), (b"cccc", [3], [0])]


def test_packs_all_sample_tokens_with_low_padding(result_of, sample_dir, sample_texts):
    plan = result_of(queries.packed_sequences, sample_dir).to_pandas()
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.BYTE_TOKENIZER)))
    encodings = tokenizer.encode_batch(
        list(sample_texts.values()), add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(sample_texts, encodings)
    }
    assert plan.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids[doc_id]) for doc_id in token_ids
    }
    for row in plan.itertuples():
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
    assert count_valid_sequences(plan, 1024) < 1.005 * plan.length.sum() / 1024
