"""Column expressions to locate, extract and replace text spans.

A span is a struct with zero-based code point offsets ``start`` (inclusive) and ``end`` (exclusive).
All operations are row-local, and none takes O(span count * text length) time.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAGE_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running totals or maxima of non-negative values. Each pass doubles the stride."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        def get_lagged_value(index: Column) -> Column:
            return F.coalesce(
                F.get(acc, index - F.pow(2, exponent).cast("int")), F.lit(0)
            )

        return F.transform(
            acc, lambda value, index: combine(value, get_lagged_value(index))
        )

    def scan(bound_values: Column) -> Column:
        max_exponent = F.floor(F.log2(F.size(bound_values) + 1))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), bound_values, scan_step)

    return let(values, scan)


def find_candidates(
    text: Column, kind: str, pattern: str, score_fn: Callable[[Column], Column]
) -> Column:
    """Find the leftmost, non-overlapping regex matches, as input for ``candidates_to_spans``.

    ``score_fn`` returns a score for a match, or null to drop it. Matches must not be empty.
    """

    def build_candidates(matches: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            matches.alias("values"),
            F.transform(matches, lambda value: score_fn(value).cast("double")).alias(
                "ratings"
            ),
            F.when(F.size(matches) > 0, F.split(text, pattern)).alias("gaps"),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_candidates)


def candidates_to_spans(candidate_groups: Iterable[Column], score_field: str) -> Column:
    """Convert candidates with non-null scores to spans, preserving their order.

    Each span has ``kind``, ``start``, ``end`` and a score in the field named by ``score_field``.
    """

    def locate_matches(group: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                group["kind"].alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                group["ratings"][index].alias(score_field),
            )

        matches, gaps = group["values"], group["gaps"]
        end_deltas = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(end_deltas, lambda a, b: a + b), build_span)

    matched = F.filter(
        F.array(*candidate_groups), lambda group: group["gaps"].isNotNull()
    )
    return F.filter(
        F.flatten(F.transform(matched, locate_matches)),
        lambda span: span[score_field].isNotNull(),
    )


def split_into_pages(text: Column) -> Column:
    """Split text into short pages, since seeking to a position in UTF-8 requires a linear scan."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)


def between(pages: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of a paged text. ``end`` may exceed the text length."""
    page_indices = F.sequence(
        (start / _PAGE_SIZE).cast("int"), (end / _PAGE_SIZE).cast("int")
    )
    joined_pages = F.array_join(
        F.transform(page_indices, lambda index: F.get(pages, index)), ""
    )
    return F.substring(joined_pages, start % _PAGE_SIZE + 1, end - start)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its ``kind``, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest one. Null text stays null.
    """

    def build_redacted_text(
        sorted_spans: Column, running_max_ends: Column, pages: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            is_disjoint = span["start"] >= previous_end
            return F.when(
                is_disjoint,
                F.concat(between(pages, previous_end, span["start"]), placeholder),
            )

        tail = between(
            pages, F.element_at(running_max_ends, -1), F.size(pages) * _PAGE_SIZE
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), tail
        )

    def replace_spans(sorted_spans: Column) -> Column:
        redacted = let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda ends: let(
                split_into_pages(text),
                lambda pages: build_redacted_text(sorted_spans, ends, pages),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    fields = ("start", "end", "kind")
    sortable_spans = F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )
    return let(F.sort_array(sortable_spans), replace_spans)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )
