"""Test vector search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.support import assert_same_rows
from yardwatt.llm import queries, vectors
from yardwatt.llm.block_search import Shard, build_block_index, quantize, top_k
from yardwatt.llm.tree_search import TreeIndex

INVALID_VECTORS = [
    (None, [1.0]),
    (90, None),
    (91, [None, 1.0]),
    (92, [math.nan]),
    (93, [1.0, -math.inf]),
]


@pytest.fixture(scope="module")
def vectors_of(table_of):
    return lambda rows: table_of(
        list(rows), vec_id=pa.int64(), embedding=pa.list_(pa.float64())
    )


@pytest.fixture
def many_tiles(monkeypatch):
    monkeypatch.setattr(vectors, "ROWS_PER_SHARD", 300)
    monkeypatch.setattr(vectors, "QUERIES_PER_BATCH", 70)


def collect_sorted_rows(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns[:4])))


def recall(actual, expected):
    ground_truth = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    assert len(actual) == len(expected)
    return np.mean(
        [
            (query_id, vec_id, score) in ground_truth
            for query_id, _, vec_id, score in actual
        ]
    )


def test_exact_results_and_approximate_recall_on_sample_data(
    result_of, sample_dir, sample_table
):
    table = sample_table("embeddings")
    ids = np.array(table["vec_id"])
    embeddings = np.array(table["embedding"])
    expected = plain.brute_force_top_k(
        ids, np.floor(256 * embeddings).astype(int), ids[ids % 50 == 0], 5
    )
    assert (
        collect_sorted_rows(result_of(queries.exact_neighbours, sample_dir)) == expected
    )
    approx_rows = collect_sorted_rows(
        result_of(queries.approximate_neighbours, sample_dir)
    )
    assert (
        recall(
            approx_rows,
            plain.brute_force_top_k(ids, embeddings, ids[ids % 20 == 0], 20),
        )
        >= 0.95
    )


def test_exact_neighbours_match_reference_sql(result_of, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = pa.table(connection.sql(queries.EXACT_NEIGHBOURS_SQL))
    assert_same_rows(result_of(queries.exact_neighbours, sample_dir), expected)


@pytest.mark.parametrize("largest", [2, 10**5, 10**9])
def test_exact_search_with_ties_negative_weights_and_large_scores(
    vectors_of, many_tiles, largest
):
    rng = np.random.default_rng(0)
    embeddings = rng.integers(-largest, largest, (1000, 6))
    ids = rng.permutation(1000) - 500
    embeddings[::3] = embeddings[0]
    vectors_df = vectors_of(zip(ids, embeddings * 1.0))
    result_df = top_k(
        build_block_index(vectors_df, block_rows=4),
        vectors_df.filter("vec_id % 7 = 0"),
        k=5,
    )
    assert collect_sorted_rows(result_df) == plain.brute_force_top_k(
        ids, embeddings, ids[ids % 7 == 0], 5
    )


def test_exact_search_prunes_dissimilar_blocks(vectors_of):
    rng = np.random.default_rng(1)
    embeddings = rng.integers(-200, 200, (40, 16)).repeat(50, axis=0)
    embeddings += rng.integers(-5, 5, embeddings.shape)
    blocks = build_block_index(
        vectors_of(enumerate(embeddings * 1.0)), block_rows=10
    ).toArrow()
    shard = Shard(blocks, k=5)
    _, ids, _ = shard(
        pa.record_batch({"query_id": [777], "embedding": [embeddings[777]]})
    )
    assert list(ids) == [
        row[2] for row in plain.brute_force_top_k(range(2000), embeddings, [777], 5)
    ]
    assert shard.blocks_read < len(blocks) / 10


def test_exact_search_handles_duplicate_ragged_and_invalid_vectors(vectors_of):
    rows = [
        (1, [0.5, -0.26]),
        (1, [0.5, -0.26]),
        (2, [1.0]),
        (3, []),
        (94, [1e30]),
        *INVALID_VECTORS,
    ]
    quantized_df = quantize(vectors_of(rows), 4)
    result_df = top_k(
        build_block_index(quantized_df), quantized_df.filter("vec_id != 2"), k=5
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 8),
        (1, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]


def test_calibrated_recall_generalises_with_few_leaf_visits(vectors_of, many_tiles):
    rng = np.random.default_rng(2)
    embeddings = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)]
    embeddings = (embeddings + rng.normal(0, 0.3, embeddings.shape)) * rng.uniform(
        0.5, 2, (3000, 1)
    )
    embeddings[::3] = embeddings[0]
    vectors_df = vectors_of(enumerate(embeddings))
    index = TreeIndex.build(vectors_df, leaf_rows=20, sample_size=1500)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    leaf_visits, _ = index.calibrate(queries_df, k=10, sample_size=100)
    assert index.sizes.sum() == 3000
    assert leaf_visits < np.count_nonzero(index.sizes) / 4
    actual = collect_sorted_rows(index.nearest(queries_df, 10, leaf_visits))
    assert (
        recall(
            actual,
            plain.brute_force_top_k(range(3000), embeddings, range(0, 3000, 10), 10),
        )
        >= 0.93
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def test_approximate_search_handles_duplicate_ragged_and_invalid_vectors(vectors_of):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.0, 0.0]),
        (4, []),
        *INVALID_VECTORS,
    ]
    vectors_df = vectors_of(rows)
    result_df = TreeIndex.build(vectors_df).nearest(vectors_df, k=20, visits=1)
    assert collect_sorted_rows(result_df) == [(1, 1, 2, -3.0), (2, 1, 1, -3.0)]
