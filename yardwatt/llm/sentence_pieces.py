"""SentencePiece encoding via a corpus-wide lookup table of distinct chunks, and decoding.

A chunk is a run of whitespace markers plus the following word. If no piece in the model has a
marker after another character, no piece crosses a chunk boundary, so a text's token ids are the
concatenated ids of its chunks.

1. Documents are grouped into dictionary-encoded blocks. Each block stores its distinct chunks and
   the dictionary index of the chunk at each position in its texts.
2. The distinct chunks of all blocks are hash-partitioned into shards, where each is tokenized once.
   A word is shuffled only once per block, regardless of its frequency.
3. The token ids are joined back to the requesting blocks and reassembled by position. The blocks
   are bucketed, so this join does not shuffle them.
"""

import functools
import itertools
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from yardwatt.llm.batches import lengths_to_offsets, split_batches, select_texts
from yardwatt.llm.chunks import (
    SPACE_BYTE,
    TOKEN_IDS_TYPE,
    ChunkCache,
    strings_to_bytes,
    framed,
    join_chunks,
    split_chunks,
    bytes_to_strings,
)
from yardwatt.session import new_scratch_path

WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
BLOCK_BYTES = 2**24
_BATCH_BYTES = 2**21
_ROW_BATCH_SIZE = 256
_CHUNKS_PER_CALL = 2**14
_MAX_BUCKETS = 100_000
_REQUEST_TYPE = pa.struct(
    {"shard": pa.int32(), "lengths": pa.binary(), "chunks": pa.binary()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "offsets": pa.list_(pa.int64()),
        "numbers": pa.binary(),
        "shards": pa.binary(),
        "requests": pa.list_(_REQUEST_TYPE),
    }
)
_RESPONSE_SCHEMA = "block long, shard int, lengths binary, ids binary"
_ENCODED_SCHEMA = "doc_id long, ids array<int>"


def _compress(numbers: np.ndarray) -> bytes:
    """Compress small non-negative integers with Zstandard after splitting them into byte planes."""
    return zstandard.compress(
        numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def _decompress(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), "<i4")


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == SPACE_BYTE) & (data[:-1] != SPACE_BYTE)
    return is_boundary


def _load_model(model: Broadcast) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.value)


def _validate_word_boundaries(model: SentencePieceProcessor) -> None:
    pieces = model.id_to_piece(list(range(model.vocab_size())))
    crosses_boundary = any(
        WORD_START_MARKER in piece.lstrip(WORD_START_MARKER) for piece in pieces
    )
    if (
        crosses_boundary
        or WORD_START_MARKER not in pieces
        or model.normalize("a") != f"{WORD_START_MARKER}a"
    ):
        raise ValueError(
            "The model must start every word with a marker that no piece crosses."
        )


def _dictionary_encode_chunks(
    model: SentencePieceProcessor, documents: pa.RecordBatch
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the documents' chunks as a dictionary array, with each document's offset into it."""
    parts, chunk_counts = [], []
    for batch in split_batches([documents], "text", _BATCH_BYTES):
        # Normalized text contains no spaces, so a single-byte space can represent the marker.
        normalized = [
            model.normalize(text).replace(WORD_START_MARKER, " ")
            for text in batch["text"].to_pylist()
        ]
        chunks, offsets = split_chunks(
            pa.array(normalized, pa.large_string()), _find_chunk_boundaries
        )
        parts.append(chunks.dictionary_encode())
        chunk_counts.append(np.diff(offsets))
    return pa.concat_arrays(parts), lengths_to_offsets(np.concatenate(chunk_counts))


def _build_block(
    model: SentencePieceProcessor, shards: int, documents: pa.RecordBatch
) -> dict:
    chunks, offsets = _dictionary_encode_chunks(model, documents)
    indices = chunks.indices.to_numpy()
    distinct_chunks = chunks.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    shard_ids = (
        np.fromiter(map(xxhash.xxh32_intdigest, distinct_chunks), np.int64) % shards
    )
    # Assign small indices to frequent chunks to improve compression.
    frequency_order = np.argsort(-np.bincount(indices), kind="stable")
    shard_order = np.argsort(shard_ids[frequency_order], kind="stable")
    data, byte_offsets = strings_to_bytes(
        chunks.dictionary.take(frequency_order[shard_order])
    )
    requested_shards, counts = np.unique(shard_ids, return_counts=True)
    return {
        "doc_ids": documents["doc_id"].to_pylist(),
        "offsets": offsets,
        "numbers": _compress(np.argsort(frequency_order).astype(np.int32)[indices]),
        "shards": _compress(shard_ids[frequency_order]),
        "requests": [
            {
                "shard": shard,
                "lengths": _compress(np.diff(byte_offsets[start : end + 1])),
                "chunks": zstandard.compress(
                    data[byte_offsets[start] : byte_offsets[end]]
                ),
            }
            for shard, (start, end) in zip(
                requested_shards, itertools.pairwise(lengths_to_offsets(counts))
            )
        ],
    }


def _segment(model: SentencePieceProcessor, chunks: pa.Array) -> pa.ListArray:
    """Tokenize each chunk with its first marker stripped.

    The model adds the marker back, unless the chunk consists of that marker alone.
    """
    marker_only_ids = [model.piece_to_id(WORD_START_MARKER)]
    parts = []
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        batch = chunks[start : start + _CHUNKS_PER_CALL].to_numpy(zero_copy_only=False)
        encoded = model.encode([chunk[1:] for chunk in batch], num_threads=1)
        parts.append(
            pa.array([ids or marker_only_ids for ids in encoded], TOKEN_IDS_TYPE)
        )
    return pa.concat_arrays(parts)


def _encode_requests(cache: ChunkCache, requests: pa.RecordBatch) -> pa.RecordBatch:
    lengths = [
        _decompress(compressed) for compressed in requests["lengths"].to_pylist()
    ]
    data = b"".join(map(zstandard.decompress, requests["chunks"].to_pylist()))
    ids = cache.ids_of(
        bytes_to_strings(data, lengths_to_offsets(np.concatenate(lengths)))
    )
    bounds = itertools.pairwise(
        lengths_to_offsets([len(chunk_lengths) for chunk_lengths in lengths])
    )
    responses = [ids[start:end] for start, end in bounds]
    return pa.record_batch(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "lengths": [
                _compress(response.value_lengths().to_numpy()) for response in responses
            ],
            "ids": [_compress(response.flatten().to_numpy()) for response in responses],
        }
    )


def _assemble_documents(
    block: dict, start_id: int | None, end_id: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield batches of per-document token ids from the block's shard responses (``answers``)."""
    parts = [
        pa.ListArray.from_arrays(
            lengths_to_offsets(_decompress(response["lengths"])),
            _decompress(response["ids"]),
        )
        for response in sorted(
            block["answers"] or (), key=lambda response: response["shard"]
        )
    ]
    response_ids = pa.chunked_array(parts, TOKEN_IDS_TYPE).combine_chunks()
    response_positions = np.argsort(
        np.argsort(_decompress(block["shards"]), kind="stable")
    )
    indices = _decompress(block["numbers"])
    doc_ids = pa.array(block["doc_ids"], pa.int64())
    for start in range(0, len(doc_ids), _ROW_BATCH_SIZE):
        offsets = np.array(block["offsets"][start : start + _ROW_BATCH_SIZE + 1])
        chunk_ids = response_ids.take(
            response_positions[indices[offsets[0] : offsets[-1]]]
        )
        ids = framed(join_chunks(chunk_ids, offsets - offsets[0]), start_id, end_id)
        yield pa.record_batch({"doc_id": doc_ids.slice(start, len(ids)), "ids": ids})


def _append_decoded_text(
    model: SentencePieceProcessor, encoded: pa.RecordBatch
) -> pa.RecordBatch:
    id_lists = (
        row.values.drop_null().to_numpy().tolist()
        for row in encoded["ids"].fill_null([])
    )
    texts = [model.decode(ids) if ids else "" for ids in id_lists]
    return encoded.append_column("text", pa.array(texts, pa.string()))


def _materialize_bucketed(blocks: DataFrame, buckets: int) -> DataFrame:
    """Write the blocks to a bucketed table and read them back.

    Bucketing metadata requires a catalog entry, which can be dropped once the table is resolved.
    """
    spark = blocks.sparkSession
    table_name = f"chunk_blocks_{uuid.uuid4().hex}"
    writer = blocks.write.format("parquet").bucketBy(
        min(buckets, _MAX_BUCKETS), "block"
    )
    writer.saveAsTable(table_name, path=new_scratch_path(spark, "blocks"))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def encode(
    documents: DataFrame,
    model_path: str | Path,
    add_start: bool = False,
    add_end: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, matching sentencepiece's output for each full text.

    ``decoded`` applies ``decode`` in the same task, avoiding a round trip of the ids through Spark.

    Every row is encoded, including duplicates and rows with a null id. Null text is treated as
    empty and yields only the requested BOS and EOS ids. The chunk table has one shard per shuffle
    partition. The model file is read once on the driver and need not exist on the executors.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(Path(model_path).read_bytes())
    model = _load_model(broadcast_model)
    _validate_word_boundaries(model)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BLOCK_BYTES):
            yield pa.RecordBatch.from_pylist(
                [_build_block(_load_model(broadcast_model), shards, batch)],
                _BLOCK_SCHEMA,
            )

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(functools.partial(_segment, _load_model(broadcast_model)))
        for requests in split_batches(batches, "chunks", _BATCH_BYTES):
            yield _encode_requests(cache, requests)

    start_id = model.bos_id() if add_start else None
    end_id = model.eos_id() if add_end else None

    def assemble_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                encoded_batches = _assemble_documents(
                    batch.slice(row_index, 1).to_pylist()[0], start_id, end_id
                )
                decode_batch = functools.partial(
                    _append_decoded_text, _load_model(broadcast_model)
                )
                yield from (
                    map(decode_batch, encoded_batches) if decoded else encoded_batches
                )

    blocks = select_texts(documents).mapInArrow(
        build_blocks, from_arrow_schema(_BLOCK_SCHEMA)
    )
    blocks = _materialize_bucketed(
        blocks.withColumn("block", F.monotonically_increasing_id()), shards
    )
    responses = (
        blocks.select("block", F.inline("requests"))
        .repartitionById(shards, F.col("shard"))
        .mapInArrow(encode_shard, _RESPONSE_SCHEMA)
        .groupBy("block")
        .agg(F.collect_list(F.struct("shard", "lengths", "ids")).alias("answers"))
    )
    blocks_with_responses = blocks.drop("requests").join(
        responses.hint("merge"), "block", "left"
    )
    return blocks_with_responses.mapInArrow(
        assemble_batches, _ENCODED_SCHEMA + (", text string" if decoded else "")
    )


def decode(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's ``ids`` into the ``text`` column.

    Null elements are skipped. An empty or null array decodes to an empty string.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )
    encoded = encoded.drop("text")

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = _load_model(broadcast_model)
            for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
                yield _append_decoded_text(model, batch.slice(start, _ROW_BATCH_SIZE))

    return encoded.mapInArrow(
        decode_batches, StructType([*encoded.schema]).add("text", "string")
    )
