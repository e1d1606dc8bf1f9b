"""Tokenize documents with byte-level BPE and split them to fit a maximum sequence length."""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from yardwatt.llm.batches import lengths_to_offsets, split_batches, select_texts
from yardwatt.llm.chunks import (
    SPACE_BYTE,
    ChunkCache,
    strings_to_bytes,
    framed,
    join_chunks,
    split_chunks,
    bytes_to_strings,
)

# Pre-tokenization regex that byte-level tokenizers use to split text into words.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# tiktoken fails on whitespace runs a few times longer than this.
_LONG_WHITESPACE_LENGTH = 100_000
_BATCH_BYTES = 2**21
_CHUNKS_PER_CALL = 256
_MAX_CACHED_CHUNKS = 250_000
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_bytes binary"


def _build_merge_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Map token bytes to ids. Raise ``ValueError`` if ranks alone cannot describe the tokenizer."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model.get("merges", ())]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        or merged_tokens != sorted(merged_tokens, key=model["vocab"].get)
    ):
        raise ValueError(
            "Only a plain byte-level tokenizer with ids in merge order can be used."
        )
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    byte_decoder = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
        enumerate(non_printable, 0x100)
    )
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _token_byte_lengths(tokenizer_json: str) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    config = json.loads(tokenizer_json)
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


def _build_encoder(
    tokenizer_json: str, ranks: dict[bytes, int]
) -> Callable[[str], np.ndarray]:
    """Build an encoder using tiktoken, which applies the same merges several times faster.

    Falls back to ``tokenizers`` for text with added tokens or very long whitespace runs.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    hf_tokenizer = Tokenizer.from_str(tokenizer_json)
    added_tokens = [
        token.content for token in hf_tokenizer.get_added_tokens_decoder().values()
    ]
    encoding = tiktoken.Encoding(
        "merges", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> np.ndarray:
        has_long_whitespace = len(text) >= _LONG_WHITESPACE_LENGTH and re.search(
            rf"(?<!\s)\s{{{_LONG_WHITESPACE_LENGTH}}}", text
        )
        if has_long_whitespace or any(token in text for token in added_tokens):
            return np.array(
                hf_tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
        return encoding.encode_to_numpy(text, disallowed_special=()).view(np.int32)

    return encode


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark spaces after a known non-whitespace character: visible ASCII or U+00C0 to U+07FF."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > SPACE_BYTE) & (data < 0x7F)
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[:-1] &= data == SPACE_BYTE
    return is_boundary


def _build_chunk_cache(
    encode: Callable[[str], np.ndarray], token_lengths: np.ndarray
) -> ChunkCache:
    def tokenize_chunks(chunks: pa.Array) -> pa.ListArray:
        # Call overhead exceeds the cost of encoding a word, so batch chunks that meet at a safe boundary.
        data, offsets = strings_to_bytes(chunks)
        split_mask = ~_find_chunk_boundaries(data)[offsets]
        split_mask[::_CHUNKS_PER_CALL] = split_mask[-1] = True
        ids = np.concatenate(
            [
                encode(text)
                for text in bytes_to_strings(data, offsets[split_mask]).to_pylist()
            ]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets), ids
        )

    return ChunkCache(tokenize_chunks, _MAX_CACHED_CHUNKS)


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int
) -> pa.RecordBatch:
    ids = np.asarray(encoded.values, "<i4")
    doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64)
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(end - start) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    token_bytes = pa.Array.from_buffers(pa.large_binary(), len(piece_idx), buffers)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "token_bytes": token_bytes.cast(pa.binary()),
        }
    )


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str | Path, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document as ``tokenizers`` would, append ``end_id``, and split it into pieces.

    Only documents longer than ``capacity`` tokens are split, and only the first piece can be
    shorter than that. Each piece has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset),
    ``length`` and ``token_bytes`` (token ids as little-endian uint32).

    All rows are encoded, including duplicates and rows with a null id. Null or empty text yields
    only ``end_id``. The tokenizer file is read once on the driver and is not needed on executors.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    sc = documents.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast((tokenizer_json, _build_merge_ranks(tokenizer_json)))
    token_lengths_bc = sc.broadcast(_token_byte_lengths(tokenizer_json))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = None
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            cache = cache or _build_chunk_cache(
                _build_encoder(*tokenizer_bc.value), token_lengths_bc.value
            )
            chunks, offsets = split_chunks(batch["text"], _find_chunk_boundaries)
            ids = join_chunks(cache.ids_of(chunks), offsets)
            yield _split_into_pieces(
                batch["doc_id"], framed(ids, None, end_id), capacity
            )

    return select_texts(documents).mapInArrow(encode_batches, _PIECE_SCHEMA)
