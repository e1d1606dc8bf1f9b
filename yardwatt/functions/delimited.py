"""Parse CSV text whose schema is defined by each file's header.

``from_csv`` requires a fixed schema and does not expose a line's field count, so it can neither
handle per-file headers nor distinguish lines with too few fields from those with too many.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardwatt.functions.columns import as_column

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def strip_byte_order_mark(text: Column | str) -> Column:
    """Remove one leading byte-order mark, if present."""
    text = as_column(text)
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_lines(content: Column | str) -> Column:
    """Split file content on LF or CRLF and drop empty lines."""
    normalized_text = F.replace(
        strip_byte_order_mark(content), F.lit("\r\n"), F.lit("\n")
    )
    return F.array_remove(F.split(normalized_text, "\n"), "")


def _unquote(field: Column) -> Column:
    quoted_text = F.regexp_extract(field, rf'^"({_QUOTED_TEXT_PATTERN})"', 1)
    suffix = F.substr(field, F.length(quoted_text) + 3)
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column | str, separator: str) -> Column:
    """Split a line into unquoted fields, or return null if a quoted field is unterminated.

    A quote opens a quoted field only as the field's first character. Nearly all lines contain no
    quotes and use a plain split as a fast path.
    """
    line = as_column(line)
    field_pattern = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{separator}]*+'
    terminated_line = F.concat(line, F.lit(separator))
    raw_fields = F.regexp_extract_all(
        terminated_line, F.lit(f"({field_pattern}){separator}"), 1
    )
    return F.when(~line.contains('"'), F.split(line, separator)).when(
        terminated_line.rlike(rf"^(?:{field_pattern}{separator})*+\z"),
        F.transform(raw_fields, _unquote),
    )


def parse_header(header: Column | str, separator: str) -> Column:
    """Return the header's trimmed column names, or an empty array if it cannot be parsed."""
    column_names = F.transform(
        split_fields(header, separator), lambda name: F.trim(name)
    )
    return F.coalesce(column_names, F.array())


def find_column_index(column_names: Column | str, *aliases: str) -> Column:
    """Return the zero-based index of the first match, trying aliases in order, or null if none."""
    positions = (
        F.nullif(F.array_position(column_names, alias), F.lit(0)) for alias in aliases
    )
    return F.coalesce(*positions).cast("int") - 1
