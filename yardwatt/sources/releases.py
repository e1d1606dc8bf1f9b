"""Parse terminal telemetry exports: CSV with semicolons, decimal commas and varying headers."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from yardwatt.functions import delimited
from yardwatt.functions.columns import all_with_pushdown_barrier, with_pushdown_barrier
from yardwatt.functions.numbers import parse_number
from yardwatt.functions.times import instant_to_utc, parse_timestamp
from yardwatt.operators.skew import repartition_for_parsing
from yardwatt.schema import READING_SCHEMA, REQUIRED_READING_COLUMNS
from yardwatt.session import materialize

SEPARATOR = ";"

# Accepted header names for each column, preferred spelling first. Most exports misspell the supply
# temperature header.
HEADER_ALIASES = {
    "visit_id": ("container_visit_uuid",),
    "customer_id": ("customer_uuid",),
    "container_id": ("container_uuid",),
    "hardware_type": ("HardwareType",),
    "ts": ("EventTime",),
    "power_w": ("AvPowerCons",),
    "energy_wh": ("TtlEnergyConsHour",),
    "energy_total_wh": ("TtlEnergyCons",),
    "setpoint_c": ("TemperatureSetPoint",),
    "ambient_c": ("TemperatureAmbient",),
    "return_c": ("TemperatureReturn",),
    "supply_c": ("TemperatureSupply", "RemperatureSupply"),
    "container_size": ("ContainerSize",),
    "stack_tier": ("stack_tier",),
}

# Exports contain no terminal ID. Files outside a ``terminal_id=N`` directory use this default.
DEFAULT_TERMINAL = 0

_LAYOUT_COLUMNS = ("status", "missing", "width", "places")


def extension_filter_options(extension: str) -> dict[str, bool | str]:
    """Return reader options that recursively match files by extension, ignoring case."""
    pattern = "".join(f"[{letter}{letter.upper()}]" for letter in extension)
    return {"recursiveFileLookup": True, "pathGlobFilter": f"*.{pattern}"}


def read_whole_files(
    reader: DataFrameReader | DataStreamReader, path: str, extension: str
) -> DataFrame:
    """Read one row per file with the given extension. ``content`` is only loaded if it is used."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (
        reader.format("binaryFile")
        .schema(schema)
        .load(path, **extension_filter_options(extension))
    )


def terminal_id_from_path() -> Column:
    """Extract the terminal ID from the input file path, falling back to ``DEFAULT_TERMINAL``."""
    terminal_id = F.regexp_substr(
        "_metadata.file_path", F.lit(r"(?<=/terminal_id=)-?\d+(?=/)")
    )
    return F.coalesce(terminal_id.cast("bigint"), F.lit(DEFAULT_TERMINAL))


def file_metadata_columns(id_column: str) -> list[Column]:
    """Return columns for the input file's ID, terminal, arrival time and path."""
    return [
        F.xxhash64("_metadata.file_path").alias(id_column),
        terminal_id_from_path().alias("terminal_id"),
        instant_to_utc("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_path").alias("path"),
    ]


def with_layout(files_df: DataFrame) -> DataFrame:
    """Parse ``header`` once per file to add its status, field count and column indices."""
    column_indices = {
        column: delimited.find_column_index("names", *aliases)
        for column, aliases in HEADER_ALIASES.items()
    }
    missing_headers = [
        F.when(index.isNull(), HEADER_ALIASES[column][0])
        for column, index in column_indices.items()
        if column in REQUIRED_READING_COLUMNS
    ]
    status = (
        F.when(F.col("header").isNull(), "empty")
        .when(F.col("missing") != "", "missing_columns")
        .otherwise("ok")
    )
    header_names = with_pushdown_barrier(delimited.parse_header("header", SEPARATOR))
    layout = {
        "width": F.array_size("names"),
        "places": F.struct(
            [index.alias(column) for column, index in column_indices.items()]
        ),
        "missing": F.concat_ws(", ", *missing_headers),
    }
    return (
        files_df.withColumn("names", header_names)
        .withColumns(layout)
        .withColumn("status", status)
    )


def _parse_column(name: str) -> Column:
    if READING_SCHEMA[name] == "double":
        return parse_number(name)
    if READING_SCHEMA[name] == "timestamp_ntz":
        return parse_timestamp(name)
    return F.nullif(name, F.lit(""))


def _parse_lines(
    lines_df: DataFrame, passthrough_columns: list[str], columns: Collection[str]
) -> DataFrame:
    names = [name for name in HEADER_ALIASES if name in columns]
    raw_fields = {name: F.expr(f"get(fields, places.{name})") for name in names}
    # Use two projections so the generated code for each is small enough for the JVM to compile.
    raw_df = lines_df.select(
        *passthrough_columns, all_with_pushdown_barrier(raw_fields)
    )
    return raw_df.select(
        *passthrough_columns,
        all_with_pushdown_barrier({name: _parse_column(name) for name in names}),
    )


def _line_position() -> Column:
    """Return an increasing line position, ordered by block offset and then by row in the task."""
    block_start = F.col("_metadata.file_block_start").cast("decimal(18)")
    return block_start * (2**63 - 1) + F.monotonically_increasing_id()


def _with_file_boundaries(lines_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Add each file's ``header_place`` and ``open_place`` line positions.

    ``open_place`` marks a final line that ends in a carriage return with no line feed. Spark's line
    reader does not report whether the last line was terminated, so this is inferred from the file
    size, which works even if the reader has dropped a leading byte-order mark.
    """
    text, position = F.col("text"), F.col("place")
    file_stats_df = lines_df.groupBy("file_id").agg(
        F.sum(F.octet_length(text) + 1).alias("line_bytes"),
        F.max(F.when(text.endswith("\r"), position)).alias("last_return"),
        F.max(position).alias("last_place"),
        F.min(F.when(~text.isin("", "\r"), position)).alias("first_text"),
    )
    extra_bytes = F.col("line_bytes") - F.col("length")
    is_unterminated = extra_bytes.isin(1, 1 - len(delimited.BYTE_ORDER_MARK.encode()))
    last_position = F.col("last_place")
    trailing_cr_position = F.when(
        is_unterminated & (F.col("last_return") == last_position), last_position
    )
    return listing_df.join(file_stats_df, "file_id", "left").select(
        *listing_df.columns,
        F.coalesce("first_text", trailing_cr_position).alias("header_place"),
        trailing_cr_position.alias("open_place"),
    )


def _strip_line_ending() -> Column:
    """Strip a trailing carriage return only if it was part of a CRLF line ending."""
    text = F.col("text")
    is_crlf = text.endswith("\r") & ~F.col("place").eqNullSafe(F.col("open_place"))
    return F.when(is_crlf, F.left(text, F.length(text) - 1)).otherwise(text)


class ParsedFiles(NamedTuple):
    """Result of parsing input files: typed readings, malformed lines and rejected files."""

    readings: DataFrame
    bad_lines: DataFrame
    rejected_files: DataFrame


@dataclass(frozen=True)
class CsvFileSource:
    """CSV input files as one row per data line, plus a sentinel row per file with a null ``line``.

    ``identity`` lists the columns that identify a row's source file, starting with the file ID.
    """

    identity: tuple[str, ...]
    lines: DataFrame

    @classmethod
    def from_table(cls, df: DataFrame) -> CsvFileSource:
        """Create a source from rows with a whole file in ``content``; other columns identify it."""
        identity = tuple(name for name in df.columns if name != "content")
        text_df = df.select(*identity, delimited.split_lines("content").alias("text"))
        files_df = with_layout(text_df.withColumn("header", F.get("text", 0)))
        data_lines = F.coalesce(F.slice("text", 2, F.array_size("text")), F.array())
        line = F.explode(F.array_prepend(data_lines, F.lit(None).cast("string"))).alias(
            "line"
        )
        return cls(
            identity,
            repartition_for_parsing(files_df.select(*identity, *_LAYOUT_COLUMNS, line)),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> CsvFileSource:
        """Create a source from CSV files of any size, splitting large files across tasks."""
        file_id, *metadata_columns = file_metadata_columns("file_id")
        listing_df = read_whole_files(spark.read, path, "csv").select(
            file_id, *metadata_columns, "length"
        )
        identity = tuple(listing_df.columns[:-1])
        # Materialize to keep line positions stable and make layout sizes known for join planning.
        lines_df = materialize(
            spark.read.text(
                path, lineSep="\n", **extension_filter_options("csv")
            ).select(
                file_id, _line_position().alias("place"), F.col("value").alias("text")
            )
        )
        boundaries_df = materialize(_with_file_boundaries(lines_df, listing_df))
        headers_df = boundaries_df.withColumn("place", F.col("header_place")).join(
            lines_df, ["file_id", "place"]
        )
        headers_df = headers_df.select("file_id", _strip_line_ending().alias("header"))
        files_df = materialize(
            with_layout(boundaries_df.join(headers_df, "file_id", "left"))
        )
        data_lines_df = (
            lines_df.join(files_df, "file_id")
            .filter(F.col("place") > F.col("header_place"))
            .select(*identity, *_LAYOUT_COLUMNS, _strip_line_ending().alias("line"))
            .filter(F.col("line") != "")
        )
        return cls(
            identity,
            data_lines_df.union(
                files_df.select(*identity, *_LAYOUT_COLUMNS, F.lit(None))
            ),
        )

    def _split_lines(self) -> DataFrame:
        """Split each line into ``fields`` and flag malformed lines with a ``fault`` code."""
        fields = with_pushdown_barrier(delimited.split_fields("line", SEPARATOR))
        parse_error = F.when(
            F.isnotnull("line") & F.isnull("fields"), "unclosed_quote"
        ).when(F.array_size("fields") > F.col("width"), "too_many_fields")
        return self.lines.withColumn("fields", fields).withColumn("fault", parse_error)

    def report(self) -> DataFrame:
        """Return each file's status and its counts of data, malformed and short lines."""
        lines_by_file = self._split_lines().groupBy(
            self.identity[0], "terminal_id", "status"
        )
        return lines_by_file.agg(
            F.count("line").alias("data_lines"),
            F.count("fault").alias("bad_lines"),
            F.count_if(F.array_size("fields") < F.col("width")).alias("short_lines"),
        )

    def readings(
        self,
        *metadata_columns: str,
        columns: Collection[str] = tuple(HEADER_ALIASES),
        ignore_surplus_fields: bool = False,
    ) -> DataFrame:
        """Return typed, uncleaned readings from accepted files.

        The ``metadata_columns``, chosen from ``identity``, come first. Short lines are padded with
        nulls, and an invalid value nulls only that field. Only the given ``columns`` are parsed.
        """
        is_parseable = F.isnotnull("fields") & (
            F.isnull("fault") | F.lit(ignore_surplus_fields)
        )
        lines_df = self._split_lines().filter((F.col("status") == "ok") & is_parseable)
        return _parse_lines(lines_df, [*metadata_columns, "terminal_id"], columns)

    def load(
        self, *metadata_columns: str, columns: Collection[str] = tuple(HEADER_ALIASES)
    ) -> ParsedFiles:
        """Return readings, malformed lines and rejected files from a single materialized pass."""
        is_accepted = F.col("status") == "ok"
        parse_error = F.col("fault")
        lines_df = self._split_lines().withColumns(
            {
                "is_file": F.isnull("line"),
                "line": F.when(parse_error.isNotNull(), F.col("line")),
            }
        )
        passthrough_columns = [
            *self.identity,
            "status",
            "missing",
            "is_file",
            "fault",
            "line",
        ]
        parsed_df = materialize(
            _parse_lines(
                lines_df.filter(is_accepted | F.col("is_file")),
                passthrough_columns,
                columns,
            )
        )
        valid_df = parsed_df.filter(~F.col("is_file") & parse_error.isNull())
        return ParsedFiles(
            valid_df.select(
                *metadata_columns,
                "terminal_id",
                *parsed_df.columns[len(passthrough_columns) :],
            ),
            parsed_df.filter(parse_error.isNotNull()).select(
                *self.identity, "fault", "line"
            ),
            parsed_df.filter(~is_accepted).select(*self.identity, "status", "missing"),
        )
