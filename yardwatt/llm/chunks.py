"""Cached tokenization: split text at token boundaries and tokenize each distinct chunk once."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

SPACE_BYTE = ord(" ")
TOKEN_IDS_TYPE = pa.list_(pa.int32())


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def strings_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``strings_to_bytes``."""
    buffers = [None, pa.py_buffer(np.asarray(offsets, np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def split_chunks(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat, ordered array of chunks and return it with each text's offsets.

    ``find_boundaries`` returns a mask of valid chunk starts: one entry per byte and one for the end.
    """
    data, text_offsets = strings_to_bytes(texts)
    is_boundary = find_boundaries(data)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return bytes_to_strings(data, offsets), np.searchsorted(offsets, text_offsets)


def join_chunks(chunk_token_ids: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the chunks' token ids per text, using the offsets from ``split_chunks``."""
    return pa.ListArray.from_arrays(
        chunk_token_ids.offsets.take(offsets), chunk_token_ids.values
    )


def framed(ids: pa.ListArray, start_id: int | None, end_id: int | None) -> pa.ListArray:
    """Prepend ``start_id`` and append ``end_id`` to each token sequence, skipping either if None."""
    offsets = ids.offsets.to_numpy()
    values = ids.values.to_numpy()
    for special_id, offset_slice in ((start_id, slice(-1)), (end_id, slice(1, None))):
        if special_id is not None:
            values = np.insert(values, offsets[offset_slice], special_id)
            offsets = offsets + np.arange(len(offsets))
    return pa.ListArray.from_arrays(offsets, values)


class ChunkCache:
    """Cache of token ids per distinct chunk, cleared once it exceeds ``max_chunks`` entries."""

    def __init__(
        self, tokenize: Callable[[pa.Array], pa.ListArray], max_chunks: int = 2_000_000
    ) -> None:
        self._segment = tokenize
        self._max_chunks = max_chunks
        self._clear()

    def _clear(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def ids_of(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk, tokenizing only cache misses."""
        if len(self._chunks) > self._max_chunks:
            self._clear()
        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        if len(new_chunks := dict_encoded.dictionary[num_cached:]):
            self._ids = pa.concat_arrays([self._ids, self._segment(new_chunks)])
            self._chunks = dict_encoded.dictionary
        return self._ids.take(dict_encoded.indices[num_cached:])
