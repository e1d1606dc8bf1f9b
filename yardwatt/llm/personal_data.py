"""Finding and removing personal data, with SQL functions only and without a shuffle.

A pattern proposes a span, a validator such as a checksum confirms it, and the words around it raise
or lower its score. Repetitions in the patterns are possessive and start only where a run starts,
so that a long run of digits or letters takes linear time and no stack.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardwatt.llm.batches import sanitize_text, select_texts
from yardwatt.llm.checksums import (
    extract_digits,
    passes_luhn,
    passes_mod_97,
    passes_routing_check,
)
from yardwatt.llm.spans import (
    between,
    let,
    candidates_to_spans,
    split_into_pages,
    find_candidates,
    redact,
)

MIN_SCORE = 0.4
CONTEXT_BEFORE = 48
CONTEXT_AFTER = 24
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

# The countries that issue account numbers of each length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_CARD_WORDS = (
    "card credit debit visa mastercard amex cvv expires karte kreditkarte carte tarjeta"
)
_PHONE_WORDS = "phone tel telephone call mobile cell fax telefon téléphone teléfono"
_CATALOGUE_WORDS = "order invoice tracking serial isbn imei sku part"
_SIXTEEN_DIGIT_CARD_PATTERN = "[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}"


class Recognizer(NamedTuple):
    """How one kind of data is found. ``support`` and ``doubt`` list words, separated by spaces."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    support: str
    doubt: str = _CATALOGUE_WORDS


def _digit_count_validator(fewest: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(extract_digits(value)).between(fewest, most)


def _card_validator(fewest: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.when(
        _digit_count_validator(fewest, most)(value), passes_luhn(value)
    )


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _iban_pattern() -> str:
    forms = "|".join(
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    return f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{forms})(?![A-Za-z0-9])"


# Kinds that are evident from their form: no context takes them below the default minimum score.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.9,
        support="email mail contact write courriel correo",
        doubt="noreply placeholder",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
        0.6,
        support="ip address host server client login",
        doubt="version release build section",
    ),
    Recognizer(
        "card", "[0-9](?:[ -]?[0-9])++", _card_validator(16, 19), 0.8, _CARD_WORDS
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_validator(8, 15),
        0.7,
        _PHONE_WORDS,
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        _iban_pattern(),
        passes_mod_97,
        0.8,
        "iban account bank konto compte cuenta",
    ),
    Recognizer(
        "short_card",
        r"(?=3)(?<![\w+])(?<![0-9][ .-])3[04678](?:[ -]?[0-9]){12,13}(?!\w|[ .-][0-9])",
        _card_validator(14, 15),
        0.45,
        _CARD_WORDS,
    ),
    # A card number next to other digits, such as its expiry date.
    Recognizer(
        "adjoined_card",
        rf"(?=[2-6])(?<!\w)(?:(?<=[0-9][ -])|(?={_SIXTEEN_DIGIT_CARD_PATTERN}[ -][0-9])){_SIXTEEN_DIGIT_CARD_PATTERN}\b",
        passes_luhn,
        0.45,
        _CARD_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        0.45,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "routing",
        r"[0-9](?<![\w.-].)[0-9]{8}(?![\w-])",
        passes_routing_check,
        0.2,
        "routing aba bank wire",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(])(?<![0-9][ .-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
        lambda value: value.rlike(r"^\(?[2-9]"),
        0.3,
        _PHONE_WORDS,
    ),
)


def _find_validated_candidates(text: Column, recognizer: Recognizer) -> Column:
    kind, pattern, confirm, score, *_ = recognizer
    return find_candidates(
        text, kind, pattern, lambda value: F.when(confirm(value), score)
    )


def _adjust_scores_by_context(
    text: Column, spans: Column, recognizers: Sequence[Recognizer]
) -> Column:
    """The spans, with their scores moved by the words around them."""
    cues = F.str_to_map(
        F.lit(",".join(f"{r.kind}:{r.support};{r.doubt}" for r in recognizers))
    )

    def rescore(pages: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        before = between(pages, F.greatest(start - CONTEXT_BEFORE, F.lit(0)), start)
        context = F.concat_ws(" ", before, between(pages, end, end + CONTEXT_AFTER))
        words = F.split(F.lower(context), r"\P{L}+")
        own_cues = F.split(cues[span["kind"]], ";")
        support, doubt = (
            F.arrays_overlap(words, F.split(own_cues[n], " ")) for n in (0, 1)
        )
        score = (
            span["score"]
            + CONTEXT_BOOST * support.cast("int")
            - CONTEXT_PENALTY * doubt.cast("int")
        )
        return span.withField("score", F.round(F.least(score, F.lit(1.0)), 2))

    pages = F.when(F.size(spans) > 0, split_into_pages(text))
    return let(
        pages, lambda paged: F.transform(spans, lambda span: rescore(paged, span))
    )


def find_pii_spans(
    text: Column | str,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """An array of ``kind``, ``start``, ``end`` and ``score``, by recognizer and then by start.

    Matches of one kind are leftmost and do not overlap, and one that fails its validator is not
    tried again in part. Different kinds may overlap. A null or empty text has no spans, and
    neither has a text without any digit or ``@``, which is not searched further.
    """

    def search(bound: Column) -> Column:
        confirmed = candidates_to_spans(
            (_find_validated_candidates(bound, one) for one in recognizers), "score"
        )
        found = let(
            confirmed,
            lambda spans: _adjust_scores_by_context(bound, spans, recognizers),
        )
        likely = F.filter(found, lambda span: span["score"] >= min_score)
        return F.when(bound.rlike("[0-9@]"), likely).otherwise(F.array())

    return let(sanitize_text(text), search)


def find_personal_data(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id`` and ``spans`` for every row, also a repeated one or one without an id."""
    return select_texts(documents).select(
        "doc_id", find_pii_spans("text", min_score).alias("spans")
    )


def redact_personal_data(
    documents: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Every row, with each span in ``text`` replaced by its kind. Nothing else changes."""
    text = F.col("text")
    return documents.withColumn("text", redact(text, find_pii_spans(text, min_score)))
