"""Simple, unoptimised pure-Python reference parsers used to verify the Spark implementations."""

import datetime
import io
import json
import math
import re
import zipfile

from yardwatt.schema import READING_SCHEMA, REQUIRED_READING_COLUMNS
from yardwatt.sources.releases import HEADER_ALIASES


def number(text: str | None) -> float | None:
    """Parse a finite number with a decimal comma or point, or return None if invalid."""
    text = (text or "").strip(" ").replace(",", ".")
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value if set(text) <= set("0123456789+-.eE") and math.isfinite(value) else None
    )


def time(text: str | None) -> datetime.datetime | None:
    """Parse an ISO date or timestamp as a naive UTC datetime, or return None if invalid."""
    text = (text or "").strip(" ")
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?"
    if not re.fullmatch(pattern, text, re.ASCII) or text[11:13] == "24":
        return None
    try:
        parsed = datetime.datetime.fromisoformat(text)
        return parsed.replace(tzinfo=None) - (
            parsed.utcoffset() or datetime.timedelta()
        )
    except (ValueError, OverflowError):
        return None


def fields(line: str) -> list[str] | None:
    """Split a semicolon-delimited line into fields, or return None on an unterminated quote."""
    values, state = [""], "start"
    for character in line:
        if character == ";" and state != "quoted":
            values.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        else:
            values[-1] += character
            is_escaped_quote = character == '"' and state == "closed"
            state = "quoted" if state == "quoted" or is_escaped_quote else "bare"
    return None if state == "quoted" else values


def parse_archive_readings(content: bytes | None) -> list[dict]:
    """Parse ``release.csv`` from a ZIP archive into typed records, excluding the terminal ID."""
    try:
        text = zipfile.ZipFile(io.BytesIO(content or b"")).read("release.csv")
    except (zipfile.BadZipFile, KeyError):
        return []
    lines = [
        line for line in re.split("\r?\n", text.decode("utf-8-sig", "replace")) if line
    ]
    header = [name.strip(" ") for name in fields(lines[0]) or []] if lines else []
    column_indices = {}
    for column, aliases in HEADER_ALIASES.items():
        column_indices[column] = next(
            (header.index(name) for name in aliases if name in header), None
        )
    if any(
        column_indices.get(column, 0) is None for column in REQUIRED_READING_COLUMNS
    ):
        return []
    parsers = {
        "double": number,
        "timestamp_ntz": time,
        "string": lambda value: value or None,
    }
    rows = (
        dict(enumerate(values))
        for values in map(fields, lines[1:])
        if values is not None
    )
    return [
        {
            column: parsers[READING_SCHEMA[column]](row.get(index))
            for column, index in column_indices.items()
        }
        for row in rows
    ]


def _parse_strict_json(text: str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return None


def parse_request(payload: str | None) -> tuple:
    """Return a request's six typed values followed by its first validation error, or None."""
    field_names = (
        "TempAmbient",
        "TempSetPoint",
        "YardVolume",
        "Hour",
        "DayOfWeek",
        "Month",
    )
    body = _parse_strict_json(payload)
    if not isinstance(body, dict):
        return (*[None] * len(field_names), "bad_json")
    values = []
    for name in field_names:
        value = body.get(name)
        if isinstance(value, str) and value == value.strip():
            value = _parse_strict_json(value)
        if not isinstance(value, float) or not math.isfinite(value):
            value = None
        elif name in field_names[3:]:
            value = (
                int(value) if value.is_integer() and -(2**31) <= value < 2**31 else None
            )
        values.append(value)
    return (*values, field_names[values.index(None)] if None in values else None)
