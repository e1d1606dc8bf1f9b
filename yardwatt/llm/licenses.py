"""Recognising licences by their sentences, with SQL functions only and without a shuffle.

The method is that of German, Manabe and Inoue (2010). A text is split into sentences. Those with a
legal keyword are normalised and mapped to identifiers of known licence sentences. The sequence of
identifiers is then matched against ordered rules.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardwatt.llm.batches import select_texts
from yardwatt.llm.license_rules import (
    CATEGORIES,
    GRANT_PATTERN,
    GRANT_FILLER_PATTERN,
    KEYWORD_PATTERN,
    NAMED_LICENSES,
    NEGATION_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# A single line break ends nothing, because notices are wrapped. Neither does the dot of "v. 2.0".
_SENTENCE_END_PATTERN = r"""[.!?](?<!\b[Vv]\.)["')]?\s|\n[ \t\r*#/]*+\n"""
_NEXT_LICENSE_NAME_PATTERN = (
    f"(?:^UNDER| or| and) {GRANT_FILLER_PATTERN}(?=(.{{1,200}}))"
)


def _normalise(sentence: Column) -> Column:
    """Lower-case words between single spaces, without comment marks or other punctuation."""
    sentence = F.replace(F.lower(sentence), F.lit("licence"), F.lit("license"))
    sentence = F.replace(sentence, F.lit("©"), F.lit(" copyright "))
    sentence = F.regexp_replace(sentence, r"(?<=[0-9])\+", " or later")
    sentence = F.regexp_replace(sentence, r"(?<![0-9])\.|\.(?![0-9])", " ")
    return F.trim(F.regexp_replace(sentence, r"[^\p{L}0-9.]++", " "))


def _whole_word_pattern(pattern: str) -> str:
    return f"(?<![^ ])(?:{pattern})(?![^ ])"


def _match_license_grant(name: Column) -> Column:
    """The identifier of granting the licence whose name starts the given words, if any does."""
    return F.coalesce(
        *(
            F.when(
                name.rlike(f"^{_whole_word_pattern(pattern)}"), f"UNDER_{known.upper()}"
            )
            for known, (_, pattern) in NAMED_LICENSES.items()
        )
    )


def _identify_sentences(sentence: Column) -> Column:
    """The known sentences in a normalised one: several, if lines without full stops ran together.

    Each pattern replaces its words by an identifier in capitals, which no later pattern matches.
    A grant extends to all names in "under the MIT license or the GPL".
    """
    for identifier, pattern in SENTENCE_PATTERNS.items():
        sentence = F.regexp_replace(
            sentence, _whole_word_pattern(pattern), f"[{identifier}]"
        )
    sentence = F.regexp_replace(
        sentence,
        _whole_word_pattern(f"{NEGATION_PATTERN} (?:{GRANT_PATTERN})"),
        "[DENIAL]",
    )
    sentence = F.regexp_replace(sentence, _whole_word_pattern(GRANT_PATTERN), "[UNDER")

    def identifiers(part: Column) -> Column:
        names = F.regexp_extract_all(part, F.lit(_NEXT_LICENSE_NAME_PATTERN))
        granted = F.filter(
            F.transform(names, _match_license_grant), lambda one: one.isNotNull()
        )
        return F.when(part.startswith("UNDER"), granted).otherwise(F.array(part))

    parts = F.regexp_extract_all(sentence, F.lit(r"\[([^\[\]]++)"))
    return F.array_distinct(F.flatten(F.transform(parts, identifiers)))


def _apply_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Replace each rule's run of identifiers by its licence, and list the licences."""

    def apply(sequence: Column, rule: Column) -> Column:
        # A reservation between the copyright line and a grant is a customary part of the notice.
        with_lead = F.concat(F.lit("[COPYRIGHT][RESERVED]"), rule[0])
        return F.replace(F.replace(sequence, with_lead, rule[1]), rule[0], rule[1])

    table = [
        [f"[{rule.sentences.replace(' ', '][')}]", f"<{rule.license}>"]
        for rule in rules
    ]
    listed = F.from_json(F.lit(json.dumps(table)), "array<array<string>>")
    sequence = F.format_string("[%s]", F.array_join(identifiers, "]["))
    matched = F.when(F.size(identifiers) > 0, F.aggregate(listed, sequence, apply))
    return F.array_distinct(
        F.regexp_extract_all(matched.otherwise(""), F.lit("<([^>]++)>"))
    )


def _strictest_category(licenses: Column, rules: Sequence[LicenseRule]) -> Column:
    return F.coalesce(
        *(
            F.when(
                F.arrays_overlap(licenses, F.split(F.lit("\n".join(names)), "\n")),
                category,
            )
            for category in reversed(CATEGORIES)
            if (names := [rule.license for rule in rules if rule.category == category])
        )
    )


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """The licences that each whole text states.

    Every row, also a repeated one or one without an id, gives ``doc_id``, ``licenses`` (distinct,
    in order of appearance), ``category`` (that of the most restrictive, or null), ``sentence_ids``
    and ``n_unknown``, the sentences with a legal keyword that were not recognised and may deserve
    a look. A null or empty text has no sentences and no licence.
    """
    sentences = F.filter(
        F.split("text", _SENTENCE_END_PATTERN),
        lambda one: one.rlike(f"(?i){KEYWORD_PATTERN}"),
    )
    identified = F.transform(
        sentences, lambda one: _identify_sentences(_normalise(one))
    )
    return (
        select_texts(documents)
        .select("doc_id", identified.alias("identified"))
        .select(
            "doc_id",
            F.flatten("identified").alias("sentence_ids"),
            F.size(F.filter("identified", lambda known: F.size(known) == 0)).alias(
                "n_unknown"
            ),
        )
        .withColumn("licenses", _apply_rules(F.col("sentence_ids"), rules))
        .withColumn("category", _strictest_category(F.col("licenses"), rules))
        .select("doc_id", "licenses", "category", "sentence_ids", "n_unknown")
    )
