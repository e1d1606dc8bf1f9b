"""Test page classification by URL rules and learned path templates. All URLs are synthetic."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from yardwatt.llm import queries
from yardwatt.llm.urls import classify_urls, lacks_prose


@pytest.fixture(scope="module")
def judged(table_of):
    def classify_pages(pages, rules=()):
        rows = [(page_id, *page) for page_id, page in enumerate(pages)]
        pages_df = table_of(rows, page_id=pa.int64(), url=pa.string(), label=pa.bool_())
        return classify_urls(pages_df, "label", rules).sort("page_id").collect()

    return classify_pages


def make_slug(number):
    return "".join(chr(ord("g") + int(digit)) for digit in str(number))


def test_parses_urls_and_applies_longest_matching_rule(judged):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://a.org/fr/": ("example.net", "", None, "allow"),
        "http://cabinet/": ("cabinet", "/", None, "allow"),
        "://net/\n": ("net", "/\n", "net/", "block"),
        "x://É.org/fr/#": ("É.org", "/fr/", "org/fr/", "allow"),
        "x://a.com" + "/b" * 20_000: ("a.com", "/b" * 20_000, None, "allow"),
    }
    rows = judged([(url, None) for url in cases] * 2, queries.URL_RULES)
    assert [tuple(row[1:5]) for row in rows] == list(cases.values()) * 2


def test_templates_generalise_merge_and_apply_to_unlabelled_pages(judged):
    labelled = [
        *((f"http://a.com/tag/{make_slug(n)}", n > 0) for n in range(30)),
        *(
            (f"http://a.com/{section}/{n}", n == 0)
            for section in ("news", "blog")
            for n in range(30)
        ),
        *((f"http://b.com/tag/{make_slug(n)}", False) for n in range(30)),
        *((f"http://c.com/s/{n:04}abcd9876ef", True) for n in range(30)),
        ("http://d.com/once", True),
    ]
    unlabelled = {
        "http://a.com/tag/unseen": ("block", "/tag/*"),
        "http://a.com/news/777/": ("allow", "/{alike}/{n}"),
        "http://a.com/blog/778": ("allow", "/{alike}/{n}"),
        "http://a.com/": ("allow", "/"),
        "http://b.com/tag/unseen": ("allow", "/tag/*"),
        "http://c.com/s/ffff0000ffff0000": ("block", "/s/{id}"),
        "http://d.com/twice": ("allow", "/*"),
    }
    rows = judged([(url, None) for url in unlabelled] + labelled)
    assert {
        url: (row.verdict, row.template) for url, row in zip(unlabelled, rows)
    } == unlabelled
    assert rows[0].purity == approx((29 + 4 * 31 / 94) / 34)


@pytest.mark.parametrize("variants", [["feed"], ["feed", "print", "share"]])
def test_distinguishes_paths_differing_only_in_seventh_segment(judged, variants):
    article_urls = [
        f"http://a.com/en/blog/2024/01/02/{make_slug(n)}" for n in range(30)
    ]
    variant_urls = [f"{url}/{variant}" for url in article_urls for variant in variants]
    rows = judged(
        [(url, False) for url in article_urls] + [(url, True) for url in variant_urls]
    )
    assert [row.verdict for row in rows] == ["allow"] * len(article_urls) + [
        "block"
    ] * len(variant_urls)


def test_deep_paths_are_not_truncated(judged):
    depth, cases = 500, []
    for n in range(30):
        fixed_path = "/b" * depth
        slug_path = f"/{make_slug(n)}" * depth
        for segment, pattern, verdict in (
            ("text", "{alike}", "allow"),
            ("feed", "feed", "block"),
        ):
            is_bad = segment == "feed"
            cases += [
                (
                    f"http://a.com{fixed_path}/{make_slug(n)}/{segment}",
                    is_bad,
                    verdict,
                    f"{fixed_path}/*/{pattern}",
                ),
                (
                    f"http://b.com{slug_path}/{segment}/x",
                    is_bad,
                    verdict,
                    "/*" * depth + f"/{pattern}/x",
                ),
            ]
        template = "/b" * min(n + 1, 26) + "/*" * (n - 25)
        cases.append(("http://c.com" + "/b" * (n + 1), None, "allow", template))
    rows = judged([case[:2] for case in cases])
    assert [(row.verdict, row.template) for row in rows] == [case[2:] for case in cases]


def test_pages_without_prose_are_labelled_bad(spark):
    prose = "Some words to read. " * 30
    pages = [
        f"<p>{prose}</p>",
        f"<script>{prose}</script>hi",
        prose + "#" * 400,
        "<" * 9999,
        None,
    ]
    labels = (
        spark.range(1).select(*(lacks_prose(F.lit(page)) for page in pages)).first()
    )
    assert list(labels) == [False, True, True, True, None]


def test_url_verdicts_match_reference_on_sample_data(
    result_of, sample_dir, sample_table
):
    pages = sample_table("pages")
    rows = result_of(queries.url_verdicts, sample_dir).sort_by("page_id").to_pylist()
    for row, (_, url) in zip(
        rows, sorted(zip(pages["page_id"], pages["url"])), strict=True
    ):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (rule.name, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        assert list(row.values())[1:5] == [host, path, *longest_match]
