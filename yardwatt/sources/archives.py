"""Read telemetry from ZIP archives. Python only decompresses them; Spark parses the CSV text."""

import io
import itertools
import lzma
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from yardwatt.functions import delimited
from yardwatt.operators.skew import repartition_for_parsing
from yardwatt.schema import cast_to_schema
from yardwatt.session import materialize
from yardwatt.sources import releases

DEFAULT_ZIP_MEMBER = "release.csv"

# Approximate number of characters per chunk, regardless of the size of the ZIP member.
CHUNK_SIZE = 1 << 18
_CHUNKS_PER_BATCH = 64
_UNPACKED_COLUMNS = ("content", "header", "reason")

_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_archive_folder(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read ZIP files into a batch or streaming DataFrame shaped like ``release_archives``."""
    files_df = releases.read_whole_files(reader, path, "zip")
    return files_df.select(*releases.file_metadata_columns("archive_id"), "content")


def _extract_csv_chunks(
    content: bytes | None, member: str, piece_size: int
) -> Iterator[dict[str, str]]:
    """Split a ZIP member at line boundaries into CSV chunks that each start with its header.

    The final record holds the header on success, or a failure reason that invalidates all earlier
    chunks, since corruption may only be detected by the final checksum.
    """
    if content is None:
        yield {"reason": "no content"}
        return
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(
            member
        ) as stream:
            reader = io.TextIOWrapper(
                stream, encoding="utf-8", errors="replace", newline="\n"
            )
            header = reader.readline()
            line = header.removeprefix(delimited.BYTE_ORDER_MARK)
            while line in ("\n", "\r\n"):
                line = reader.readline()
                header = f"\n{line}"
            while chunk := reader.read(piece_size):
                yield {"content": header + chunk + reader.readline()}
        yield {"header": header}
    except KeyError:
        yield {"reason": f"no member {member}"}
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"reason": f"unreadable: {error!r}"}


@dataclass(frozen=True)
class UnpackedArchives:
    """The CSV text of intact archives, plus ``unusable`` archives with a rejection ``reason``."""

    texts: releases.CsvFileSource
    unusable: DataFrame

    def readings(
        self,
        *passthrough_columns: str,
        columns: Collection[str] = tuple(releases.HEADER_ALIASES),
    ) -> DataFrame:
        """Return typed readings. Unlike with plain CSV files, lines with extra fields are kept."""
        return self.texts.readings(
            *passthrough_columns, columns=columns, ignore_surplus_fields=True
        )


def unpack(
    archives_df: DataFrame,
    member: str = DEFAULT_ZIP_MEMBER,
    piece_size: int = CHUNK_SIZE,
) -> UnpackedArchives:
    """Decompress each archive once and materialize the result. Corrupt archives yield no text."""

    def decompress_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                {"row": row_index} | chunk
                for row_index, content in enumerate(batch["content"])
                for chunk in _extract_csv_chunks(content.as_py(), member, piece_size)
            )
            while batch_chunks := list(itertools.islice(chunks, _CHUNKS_PER_BATCH)):
                output_batch = batch.drop_columns("content").take(
                    [chunk["row"] for chunk in batch_chunks]
                )
                for name in _UNPACKED_COLUMNS:
                    values = pa.array(
                        [chunk.get(name) for chunk in batch_chunks], pa.string()
                    )
                    output_batch = output_batch.append_column(name, values)
                yield output_batch

    metadata_df = archives_df.drop("content")
    schema = cast_to_schema(
        metadata_df, dict.fromkeys(_UNPACKED_COLUMNS, "string")
    ).schema
    unpacked_df = materialize(
        repartition_for_parsing(archives_df).mapInArrow(decompress_batches, schema)
    )
    corrupt_df = unpacked_df.filter(F.isnotnull("reason")).select("archive_id")
    intact_df = unpacked_df.filter(F.isnotnull("content")).join(
        materialize(corrupt_df), "archive_id", "anti"
    )

    header = F.get(delimited.split_lines("header"), 0)
    status_df = unpacked_df.filter(F.isnotnull("header") | F.isnotnull("reason"))
    validated_df = releases.with_layout(status_df.withColumn("header", header))
    missing_columns_error = F.concat(F.lit("missing columns: "), "missing")
    layout_error = F.when(F.col("status") == "empty", "empty member").otherwise(
        missing_columns_error
    )
    reason = F.coalesce("reason", layout_error).alias("reason")
    return UnpackedArchives(
        releases.CsvFileSource.from_table(
            intact_df.select(*metadata_df.columns, "content")
        ),
        validated_df.filter(F.col("status") != "ok").select(
            *metadata_df.columns, reason
        ),
    )
