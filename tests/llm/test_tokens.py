"""Test that chunked encoding matches the tokenizer libraries' token IDs for the full text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm import plain
from tests.support import column
from tests.test_scale import get_final_plan
from yardwatt.llm import queries, sentence_pieces
from yardwatt.llm.byte_pairs import tokenize_into_pieces
from yardwatt.llm.chunks import TOKEN_IDS_TYPE, ChunkCache, get_tokenizer_path

SENTENCEPIECE_MODEL_PATH = get_tokenizer_path(queries.SENTENCEPIECE_MODEL)
BYTE_TOKENIZER_PATH = get_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def texts(odd_texts):
    rng = random.Random(0)
    fragments = [
        *"      \n\t\r\xa0\u2003\u2581aébß'.7日🙂",
        "the",
        "'s",
        "<|endoftext|>",
    ]
    return odd_texts + [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(SENTENCEPIECE_MODEL_PATH))


def test_sentencepiece_matches_library_across_blocks(
    documents_of, texts, library, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "BLOCK_BYTES", 4000)
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded_df = sentence_pieces.encode(
        documents_of(rows), SENTENCEPIECE_MODEL_PATH, add_start=True, add_end=True
    )
    actual = sentence_pieces.decode(encoded_df, SENTENCEPIECE_MODEL_PATH).collect()
    expected = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(
        (doc_id, *token_ids) for doc_id, token_ids in expected
    )
    assert all(row.text == library.decode(row.ids) for row in actual)


def test_empty_text_and_null_token_ids_decode_to_empty_string(spark, documents_of):
    encoded_df = sentence_pieces.encode(
        documents_of([(1, None), (2, "")]), SENTENCEPIECE_MODEL_PATH
    )
    null_tokens_df = spark.createDataFrame(
        [(3, None), (4, [None, 2])], encoded_df.schema
    )
    decoded_df = sentence_pieces.decode(
        encoded_df.union(null_tokens_df), SENTENCEPIECE_MODEL_PATH
    )
    assert [row.text for row in decoded_df.collect()] == [""] * 4
    assert not spark.catalog.listTables(pattern="chunk_blocks*")


def test_round_trip_digests_match_library(result_of, sample_dir, sample_texts, library):
    rows = result_of(queries.piece_round_trip, sample_dir).sort_by("doc_id").to_pylist()
    for row, (doc_id, text) in zip(rows, sorted(sample_texts.items()), strict=True):
        token_ids = library.encode(text, add_eos=True)
        digests = map(
            plain.sha256, (" ".join(map(str, token_ids)), library.decode(token_ids))
        )
        assert list(row.values()) == [doc_id, len(token_ids), *digests]


def test_only_distinct_chunks_and_their_ids_are_shuffled(documents_of):
    plan = get_final_plan(
        sentence_pieces.encode(documents_of([(1, "a b a")]), SENTENCEPIECE_MODEL_PATH)
    )
    assert plan.count("Exchange ") == 2
    assert "Bucketed: true" in plan


def test_round_trip_reassembles_and_decodes_in_one_step(
    spark, texts, library, tmp_path
):
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    digests_df = queries.piece_round_trip(spark, str(tmp_path))
    # One step looks up chunks and one reassembles them. A third would hold another copy of all IDs.
    assert get_final_plan(digests_df).count("MapInArrow") == 2
    expected = [
        plain.sha256(library.decode(library.encode(t or "", add_eos=True)))
        for t in texts
    ]
    assert column(digests_df, "decoded_sha256", order="doc_id") == expected


def test_chunks_are_tokenized_once_until_cache_is_full():
    tokenized_chunks = []

    def fake_tokenize(chunks):
        tokenized_chunks.extend(chunks.to_pylist())
        return pa.array([[len(chunk)] for chunk in chunks.to_pylist()], TOKEN_IDS_TYPE)

    cache = ChunkCache(fake_tokenize, max_chunks=2)
    for chunks in (["a", "bb", "a"], ["bb"], ["ccc", "a"], ["a"]):
        token_ids = cache.ids_of(pa.array(chunks, pa.large_string()))
        assert token_ids.to_pylist() == [[len(chunk)] for chunk in chunks]
    assert tokenized_chunks == ["a", "bb", "ccc", "a"]


def test_concatenated_bpe_pieces_match_full_text_encoding(documents_of, texts):
    tokenizer, texts = Tokenizer.from_file(str(BYTE_TOKENIZER_PATH)), [
        *texts,
        "\n" * 100_001,
    ]
    pieces_df = tokenize_into_pieces(
        documents_of(enumerate(texts)), BYTE_TOKENIZER_PATH, end_id=2, capacity=8
    )
    token_ids_by_doc = [[] for _ in texts]
    for row in pieces_df.sort("doc_id", "piece").collect():
        assert row.start == len(token_ids_by_doc[row.doc_id])
        assert row.length == len(row.token_bytes) / 4
        assert row.length == 8 or (row.piece == 0 and 0 < row.length < 8)
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.token_bytes, "<u4").tolist()
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert token_ids_by_doc == [[*encoding.ids, 2] for encoding in expected]


def test_rejects_non_byte_level_tokenizer(documents_of):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            documents_of([]),
            get_tokenizer_path("word_bpe_49k.json"),
            end_id=2,
            capacity=8,
        )
