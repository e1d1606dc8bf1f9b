"""Strict parsing of JSON objects and their numeric fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardwatt.functions.columns import as_column
from yardwatt.functions.numbers import finite_or_null

_JSON_NUMBER_PATTERN = r"^-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNumLen", "maxNestingDepth", "maxStringLen"), str(2**31 - 1)),
}

# The parser's key length limit is not configurable, so valid keys this long are emptied first.
_LONG_KEY_LENGTH = 10_000
_JSON_CHAR_PATTERN = r'[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4}'
_LONG_KEY_OR_STRING_PATTERN = rf'(?s)"(?:(?:{_JSON_CHAR_PATTERN}){{{_LONG_KEY_LENGTH},}}+(?="\s*+:)|((?:[^"\\]++|\\.)*+))("?)'


def parse_json_object(text: Column | str, field_names: Iterable[str]) -> Column:
    """Parse fields into a struct of strings; null unless ``text`` is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array whose second element is a sentinel containing the text's checksum. The parser
    reaches the sentinel only if the text is a single complete value.
    """
    text = as_column(text)
    checksum = F.xxhash64(text).cast("string")
    without_long_keys = F.regexp_replace(text, _LONG_KEY_OR_STRING_PATTERN, '"$1$2')
    text = F.when(F.octet_length(text) > _LONG_KEY_LENGTH, without_long_keys).otherwise(
        text
    )
    fields_ddl = ", ".join(f"`{name}` string" for name in (*field_names, "_checksum"))
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_checksum":"'), checksum, F.lit('"}]')
    )
    parsed = F.from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)

    def first_if_complete(values: Column) -> Column:
        is_complete = (F.array_size(values) == 2) & (
            F.get(values, 1)["_checksum"] == checksum
        )
        return F.when(is_complete, F.get(values, 0))

    # Bind the result to a lambda argument so the JSON is parsed once, not once per reference.
    return F.transform(F.array(parsed), first_if_complete)[0]


def json_number(member: Column) -> Column:
    """Parse a quoted or unquoted JSON number; return null if it is invalid or not finite."""
    return F.when(
        member.rlike(_JSON_NUMBER_PATTERN), finite_or_null(member.try_cast("double"))
    )


def json_integer(member: Column) -> Column:
    """Like ``json_number``, but for 32-bit integers: 3.0 is accepted and 3.5 returns null."""
    number = json_number(member)
    return F.when(number == F.rint(number), number.try_cast("int"))
