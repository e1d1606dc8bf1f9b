"""URL-based page filtering, using only Spark SQL functions.

Explicit rules take precedence. Other pages are classified by a tree of path templates, learned per
host from labelled pages:

1. Numbers and identifiers in a segment are normalised to ``{n}`` and ``{id}``.
2. At each level, rare segments are treated as variables and replaced with ``*``. Frequent branches
   whose bad-page rate does not differ significantly from the sibling median are merged into
   ``{alike}``, along with their subtrees.
3. A template is blocked if its bad-page rate, smoothed towards its host's rate, is high.

The tree is as deep as the paths, but takes one pass per fork along a path rather than per level.
To handle skew, pages only go through partial aggregation and joins whose hot keys Spark splits,
never a window partitioned by host.
"""

import functools
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardwatt.functions.columns import as_column
from yardwatt.llm.spans import let
from yardwatt.operators.skew import join_lookup
from yardwatt.session import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_PATTERN = "://([^/?#]*+)([^?#]*+)"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """Host and path together, such as ``example.net/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for building and classifying path templates.

    A segment needs ``min_pages`` pages to count as frequent, and as many labels to be compared with
    its siblings. Branches within ``max_deviations`` standard deviations of the sibling median are
    merged. A template's purity is its bad-page rate, smoothed with ``smoothing`` pseudo-counts at
    its host's rate. It is blocked at or above ``min_purity``.
    """

    min_pages: int = 5
    max_deviations: float = 2.5
    smoothing: float = 4.0
    min_purity: float = 0.7


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``. Like the host, it is empty for null or no ``://``."""
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, 2), F.lit(""))


def lacks_prose(
    html: Column | str, min_letters: int = 300, min_letter_ratio: float = 0.7
) -> Column:
    """Flag pages whose visible text has too few letters or too low a letter ratio.

    This is a heuristic label for unlabelled crawls. Scripts, styles, navigation and footers are
    ignored. Null HTML gets a null label.
    """
    markup = r"(?is)<(?:(head|script|style|nav|footer)\b.*?(?:</\1>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)"
    visible_text = F.regexp_replace(as_column(html), rf"{markup}|&#?\w++;|\s++", "")

    def has_too_few_letters(text: Column) -> Column:
        letter_count = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]++", ""))
        return letter_count < F.greatest(
            F.lit(min_letters), min_letter_ratio * F.length(text)
        )

    return let(visible_text, has_too_few_letters)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, breaking ties by rule order."""
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matches = (
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))


def _path_shape(path: Column) -> Column:
    id_pattern = (
        r"(?i)(?<![a-z0-9-])(?=[0-9-]*+[a-f])(?=[a-f-]*+[0-9])[0-9a-f-]{12,}+(?![a-z])"
    )
    normalised = F.regexp_replace(
        F.regexp_replace(path, id_pattern, "{id}"), "[0-9]++", "{n}"
    )
    return F.split(F.btrim(normalised, F.lit("/")), "/+")


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _name_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each ``segment`` to its template token, per ``host``, ``template`` and ``level``."""
    parent_keys = ["host", "template", "level"]
    labelled = F.col("labelled")
    median_rate = F.col("typical")
    has_enough_labels = labelled >= settings.min_pages
    # Rounding rates to whole percentages allows an exact median in bounded memory.
    median = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY round(bad / labelled, 2))"
    )
    parents = (
        branches.filter(has_enough_labels)
        .groupBy(parent_keys)
        .agg(F.when(F.count("*") > 1, median).alias("typical"))
    )
    stddev = F.sqrt(labelled * median_rate * (1 - median_rate))
    is_similar = (
        F.abs(F.col("bad") - labelled * median_rate)
        <= settings.max_deviations * stddev + 1
    )
    token = (
        F.when(F.col("segment") == "", "")
        .when(F.col("pages") < settings.min_pages, "*")
        .when(has_enough_labels & is_similar, "{alike}")
        .otherwise(F.col("segment"))
    )
    return join_lookup(branches, parents, parent_keys).select(
        *parent_keys, "segment", token.alias("name")
    )


def _find_first_forks(tokens: DataFrame) -> DataFrame:
    """Return each template's first ``level`` where tokens differ, if any, and its token per level."""
    unique_token = F.when(F.min("name") == F.max("name"), F.min("name"))
    return (
        tokens.groupBy("host", "template", "level")
        .agg(unique_token.alias("name"))
        .groupBy("host", "template")
        .agg(
            F.min(F.when(F.isnull("name"), F.col("level"))).alias("level"),
            F.sort_array(F.collect_list(F.struct("level", "name")))["name"].alias(
                "trunk"
            ),
        )
    )


def _extend_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move segments from each shape's ``rest`` to its ``template``, through the next fork if any.

    Shapes with the same template share a prefix until their tokens differ, so all levels up to and
    including that fork can be resolved in one pass.
    """
    node_keys = ["host", "template"]
    branch_keys = ["host", "template", "level", "segment"]
    segments = shapes.select(
        *node_keys, *_COUNT_COLUMNS, F.posexplode("rest").alias("level", "segment")
    )
    tokens = materialize(_name_branches(_sum_counts(segments, *branch_keys), settings))
    with_forks = join_lookup(shapes, _find_first_forks(tokens), node_keys)
    with_tokens = join_lookup(
        with_forks.withColumn("segment", F.get("rest", "level")), tokens, branch_keys
    )
    prefix_length = F.least("level", F.size("rest"))
    updated_columns = {
        "template": F.concat_ws(
            "/", "template", F.slice("trunk", 1, prefix_length), "name"
        ),
        "rest": F.slice("rest", prefix_length + 2, F.size("rest")),
    }
    return materialize(with_tokens.withColumns(updated_columns).select(shapes.columns))


def _learn_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and its ``purity`` for each ``host`` and ``shape``."""
    shapes = materialize(
        pages.groupBy("host", "shape")
        .agg(
            F.count("*").alias("pages"),
            F.count("bad").alias("labelled"),
            F.count_if("bad").alias("bad"),
        )
        .withColumns({"template": F.lit(""), "rest": F.col("shape")})
    )
    passes = [shapes]
    while not (pending := passes[-1].filter("size(rest) > 0")).isEmpty():
        passes.append(_extend_templates(pending, settings))
    shapes = (
        functools.reduce(DataFrame.unionByName, passes)
        .filter("size(rest) = 0")
        .drop("rest")
    )
    weight = F.col("labelled") + settings.smoothing
    hosts = _sum_counts(shapes, "host").select(
        "host", F.try_divide("bad", weight).alias("host_rate")
    )
    purity = F.try_divide(
        F.col("bad") + settings.smoothing * F.col("host_rate"), weight
    )
    templates = join_lookup(_sum_counts(shapes, "host", "template"), hosts, "host")
    templates = templates.select("host", "template", purity.alias("purity"))
    return materialize(
        join_lookup(shapes.drop(*_COUNT_COLUMNS), templates, ["host", "template"])
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column | str,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) as allowed or blocked.

    ``is_bad`` is the page's label, or null if unlabelled. The result has ``page_id``, ``host``,
    ``path``, ``rule`` (the longest match, or null), ``verdict``, ``template`` and ``purity``.

    Duplicate rows are counted and preserved. Null and malformed URLs get an empty host and path,
    and are classified as one group. Without labels, only explicit rules can block a page.
    """
    parsed = materialize(
        pages.select(
            "page_id",
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
            as_column(is_bad).cast("boolean").alias("bad"),
        ).withColumn("shape", _path_shape(F.col("path")))
    )
    rule = _match_longest_rule(rules)
    learned_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return parsed.join(
        _learn_templates(parsed, settings), ["host", "shape"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        rule[0].alias("rule"),
        F.coalesce(rule[1], learned_verdict).alias("verdict"),
        "template",
        "purity",
    )
