"""Tests that near-duplicate clusters match a brute-force comparison across graph topologies."""

import random

import numpy as np
import pytest
from pytest import approx

from tests.llm import plain
from yardwatt.llm import joins, linking, near_duplicates, queries
from yardwatt.llm.components import EDGE_SCHEMA, connected_components
from yardwatt.llm.near_duplicates import (
    MinMaxHash,
    drop_near_duplicates,
    find_near_duplicates,
)


def make_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def assert_matches_brute_force(result, texts, shingle_size):
    rows = result.to_pylist()
    assert len(rows) == len(texts)
    actual = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows}
    assert actual == plain.near_duplicates(texts, shingle_size)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "TEXTS_PER_BLOCK", 8)


def test_sample_corpus_matches_brute_force(result_of, sample_dir, sample_texts):
    assert_matches_brute_force(
        result_of(queries.near_duplicates, sample_dir), sample_texts, 4
    )


def test_dense_clusters_chains_and_borderline_pairs_match_brute_force_across_blocks(
    documents_of, odd_texts, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(1)
    texts = [
        *odd_texts * 2,
        *(
            apply_random_edits(make_words(0, 120), rng.randrange(5), rng)
            for _ in range(150)
        ),
        *(make_words(1000 + 9 * step, 1100 + 9 * step) for step in range(40)),
        *(
            f"{make_words(2000, 2060)} {make_words(9000 + 20 * n, 9012 + 20 * n)}"
            for n in range(40)
        ),
        *(make_words(3000, end) for end in (3084, 3104)),
        *(make_words(4000, end) for end in (4083, 4104)),
        *("Two Words", "two\twords ", "two words two", "ÉCOLE", "école"),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_matches_brute_force(
        find_near_duplicates(documents_of(texts.items())).toArrow(), texts, 5
    )


def test_connects_large_cluster_without_pairwise_block_comparison(
    documents_of, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(
        linking, "_tiles_with_strays", lambda: pytest.fail("Blocks were paired.")
    )
    rng = random.Random(2)
    # Each copy meets the similarity threshold with the original, but rarely with another copy.
    copies = [
        (doc_id, apply_random_edits(make_words(0, 200), 3, rng))
        for doc_id in range(200)
    ]
    result_df = find_near_duplicates(documents_of([*copies, (777, make_words(0, 200))]))
    assert {row.component_id for row in result_df.collect()} == {0}


def test_deduplicates_repeated_rows_and_preserves_schema_and_null_ids(documents_of):
    text = make_words(0, 50)
    rows = [
        (2, text),
        (2, text),
        (3, text),
        (3, text),
        (None, text),
        (4, None),
        (5, None),
    ]
    documents_df = documents_of(rows)
    documents_df = documents_df.select(documents_df.columns[::-1])
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert [row.doc_id for row in deduplicated_df.sort("doc_id").collect()] == [
        None,
        2,
        4,
        5,
    ]


def test_finds_components_of_chain_and_star_graphs_across_tasks(spark):
    ids = random.Random(3).sample(range(5000), 900)
    edges = [
        *zip(ids[:300], ids[1:300]),
        *((ids[300], other_id) for other_id in ids[300:]),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=250
    )
    assert dict(zip(ids, ids)) | dict(
        result_df.collect()
    ) == plain.find_connected_components(ids, edges)


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    estimates = []
    for seed in range(1500):
        hasher = MinMaxHash(shingle_words=1, seed=seed)
        pair = [
            hasher.shingles(make_words(9 * seed + i, 9 * seed + i + 3).encode())
            for i in (0, 1)
        ]
        estimates.append(np.equal(*hasher.signatures(pair)).reshape(2, -1).mean(axis=1))
    assert np.mean(estimates, axis=0) == approx([0.5, 0.5], abs=0.006)
    assert np.var(np.mean(estimates, axis=1)) < 0.8 * (0.5 * 0.5 / 160)
