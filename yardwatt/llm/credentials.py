"""Finding passwords, keys and tokens in text, with SQL functions only and without a shuffle.

Secrets of a known form are found by pattern. Others give themselves away by looking random: a
window slides over every long run of one class of characters, and the run is reported if the
Shannon entropy of any window reaches the threshold of its class. A key padded with a repetitive
prefix is thus still found. Runs on the allow-list are never reported for their entropy.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardwatt.llm.batches import sanitize_text, select_texts
from yardwatt.llm.spans import let, candidates_to_spans, find_candidates, redact


class SecretPattern(NamedTuple):
    """A secret that is told by its pattern. A match counts if it also contains ``required``."""

    kind: str
    pattern: str
    required: str = ""


class CharacterClass(NamedTuple):
    """An alphabet, the pattern of its runs, and the bits per character that look random in it."""

    kind: str
    alphabet: str
    pattern: str
    window: int
    min_bits: float
    ignore_case: bool = False


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]++""",
        required=r"""^[^:=]++[:=] *+["']?+.{6}""",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}+"),
    SecretPattern("hex", "[0-9a-f]{24,}+"),
)
# A random window has about 3.5 bits per character in the first class and 4.0 in the second.
CHARACTER_CLASSES = (
    CharacterClass(
        "random_hex",
        "0123456789abcdef",
        "[0-9A-Fa-f]{24,}+",
        window=24,
        min_bits=3.0,
        ignore_case=True,
    ),
    CharacterClass(
        "random_base64",
        string.ascii_letters + string.digits + "+/_-",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?![0-9A-Fa-f]++(?![\w+/-]))[\w+/-]++",
        window=20,
        min_bits=3.75,
    ),
)
# Strings that look random and are harmless.
ALLOW_LIST = (
    # Identifiers of the 8-4-4-4-12 form, and integrity hashes of web resources.
    "^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    "^(?:sha1|sha256|sha384|sha512|md5)-",
    # Placeholders and spelled-out alphabets.
    "(?i)example|placeholder|changeme|redacted|abcdefgh|01234567",
    # The starts of embedded PNG, JPEG and GIF images.
    "^(?:iVBORw0KGgo|/9j/|R0lGOD)",
    # Words, paths and names in code: words, and numbers or capitals that end a part.
    "^(?:[A-Z]?[a-z]{2,}+|(?:[A-Z]++|[a-z]?[0-9]*+)(?:[+/_-]|$))++$",
)

# Sums of c * log2(c) are kept as whole multiples of this unit, so that they cannot drift.
_FIXED_POINT_UNIT = 2**-32


def peak_entropy(value: Column, characters: CharacterClass) -> Column:
    """The highest entropy, in bits per character, of any full window over a run of the class.

    The entropy of a window is ``log2(w) - sum(c * log2(c)) / w`` over its character counts. A step
    changes two counts, and the sum by the difference that each makes.
    """
    window = characters.window
    mass = [
        round(count * math.log2(count or 1) / _FIXED_POINT_UNIT)
        for count in range(window + 1)
    ]
    gains = F.array(
        *(F.lit(more - less).cast("long") for less, more in zip(mass, mass[1:]))
    )

    def state(counts: Column, total: Column, lowest: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), lowest.alias("lowest")
        )

    def slide(symbols: Column) -> Column:
        def step(before: Column, at: Column) -> Column:
            counts = before["counts"]
            entering = symbols[at]
            leaving = F.get(symbols, at - window)
            loss = F.coalesce(F.get(gains, F.get(counts, leaving) - 1), F.lit(0))
            total = before["total"] + gains[counts[entering]] - loss

            def recount(count: Column, symbol: Column) -> Column:
                raised = F.when(symbol == entering, count + 1)
                return raised.when(symbol == leaving, count - 1).otherwise(count)

            lowest = F.when(at >= window - 1, F.least(before["lowest"], total))
            after = state(F.transform(counts, recount), total, lowest)
            return F.when(entering == leaving, before).otherwise(after)

        nothing = F.array_repeat(F.lit(0), len(characters.alphabet))
        start = state(nothing, F.lit(0).cast("long"), F.lit(None).cast("long"))
        return F.aggregate(F.sequence(F.lit(0), F.size(symbols) - 1), start, step)[
            "lowest"
        ]

    letters = F.split(F.lower(value) if characters.ignore_case else value, "")
    numbered = F.transform(
        letters, lambda letter: F.instr(F.lit(characters.alphabet), letter) - 1
    )
    return F.round(
        math.log2(window) - let(numbered, slide) * (_FIXED_POINT_UNIT / window), 6
    )


def _detect_by_pattern(text: Column, form: SecretPattern) -> Column:
    kind, pattern, required = form
    return find_candidates(
        text, kind, pattern, lambda value: F.when(value.rlike(required), 0.0)
    )


def _detect_by_entropy(
    text: Column, characters: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allowed = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def rate(run: Column) -> Column:
        measured = F.when(~run.rlike(allowed), peak_entropy(run, characters))
        return let(measured, lambda bits: F.when(bits >= characters.min_bits, bits))

    return find_candidates(text, characters.kind, characters.pattern, rate)


def find_secret_spans(
    text: Column | str,
    allow_list: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
) -> Column:
    """An array of ``kind``, ``start``, ``end`` and ``entropy``, by start, then by kind as listed.

    The span of an assignment includes its name. Known forms are not measured and have an entropy of
    0. Spans of different kinds may overlap. A null or empty text has none.
    """

    def search(bound: Column) -> Column:
        known = [_detect_by_pattern(bound, form) for form in SECRET_PATTERNS]
        random = [
            _detect_by_entropy(bound, characters, allow_list) for characters in classes
        ]
        return candidates_to_spans(known + random, "entropy")

    # The sort is stable.
    return F.array_sort(
        let(sanitize_text(text), search), lambda a, b: a["start"] - b["start"]
    )


def find_secrets(
    documents: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """``doc_id`` and ``spans`` for every row, also a repeated one or one without an id."""
    return select_texts(documents).select(
        "doc_id", find_secret_spans("text", allow_list).alias("spans")
    )


def redact_secrets(
    documents: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Every row, with each span in ``text`` replaced by its kind. Nothing else changes."""
    text = F.col("text")
    return documents.withColumn(
        "text", redact(text, find_secret_spans(text, allow_list))
    )
