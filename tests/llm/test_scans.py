"""Tests for PII and secret scanning. All addresses, numbers and keys are synthetic."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.llm import plain
from tests.test_scale import get_final_plan
from yardwatt.llm import credentials, queries
from yardwatt.llm.credentials import find_secrets, redact_secrets
from yardwatt.llm.licenses import scan_licenses
from yardwatt.llm.personal_data import find_personal_data, redact_personal_data

CARD_NUMBER = "4111 1111 1111 1111"
SECRET_KEY = "q7Zr2LpX9vKd4TnB8sWc1HyF"
FRAGMENTS = [
    *" \n.-+@=:\"'(é🙂_0",
    *(
        CARD_NUMBER,
        "4111111111111112",
        "a.b@c.de",
        "x@y",
        "10.0.0.1",
        "1.2.3.999",
        "0001.2.3.4",
    ),
    *("+1 (555) 555-0100", "+12", "Token", "API_KEY = ", "secret:", "passwd", "12345"),
    *("AKIA", "ABCDEFGH", "0123456789ab", "deadbeefcafe"),
]


@pytest.fixture(scope="module")
def texts(odd_texts):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)
    ]
    return [*odd_texts, *random_texts, " ".join(random_texts)]


@pytest.fixture(scope="module")
def spans_in(documents_of):
    def collect_spans(scan, texts):
        return [
            row.spans
            for row in scan(documents_of(enumerate(texts))).sort("doc_id").collect()
        ]

    return collect_spans


def by_start(spans):
    return sorted(spans, key=lambda span: span[1])


SCAN_CASES = [
    (find_personal_data, queries.personal_data_report, plain.PII_RULES, list),
    (find_secrets, queries.secret_report, plain.SECRET_RULES, by_start),
]


@pytest.mark.parametrize(
    "scan, query, kinds, order", SCAN_CASES, ids=["personal", "secrets"]
)
class TestAgainstPlainPatterns:
    def test_random_texts(self, spans_in, texts, scan, query, kinds, order):
        expected = [order(plain.spans(text, kinds)) for text in texts]
        assert {span[0] for spans in expected for span in spans} == set(kinds)
        actual = spans_in(scan, texts)
        assert [
            [span[:3] for span in spans if span.kind in kinds] for spans in actual
        ] == expected

    def test_sample_report(
        self, result_of, sample_dir, sample_texts, scan, query, kinds, order
    ):
        rows = result_of(query, sample_dir).to_pylist()
        assert len(rows) == len(sample_texts)
        for row in rows:
            spans = order(plain.spans(sample_texts[row["doc_id"]], kinds))
            serialized_spans = [":".join(map(str, span)) for span in spans]
            assert row["base_sha256"] == plain.sha256(",".join(serialized_spans))
            assert set(serialized_spans) <= set(row["spans"].split(","))
            for kind in kinds:
                assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_handles_long_runs_and_many_spans_without_stack_overflow_or_hanging(spans_in):
    runs = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000,
        "+1" + "-" * 200_000,
        "token" * 40_000,
    ]
    runs += ["a@b" + ".c" * 100_000, "é 1.2.3.4," * 20_000]
    assert [len(spans) for spans in spans_in(find_personal_data, runs)] == [0] * 5 + [
        1,
        20_000,
    ]
    assert [len(spans) for spans in spans_in(find_secrets, runs)] == [
        1,
        0,
        1,
        0,
        0,
        0,
        0,
    ]


def test_pii_detection_uses_checksums_and_context(spans_in):
    cases = {
        "pay to DE89 3704 0044 0532 0130 00 NOW": [("iban", 0.8)],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "Amex 3782 822463 10005": [("short_card", 0.8)],
        "order 378282246310005": [],
        f"{CARD_NUMBER} 1230": [("adjoined_card", 0.45)],
        "routing 123456780": [("routing", 0.55)],
        "routing 123456781, or just\n" + " " * 50 + "123456780": [],
        "SSN 123-45-6789, not 000-12-3456": [("ssn", 0.8)],
        "call (555) 555-0100": [("local_phone", 0.65)],
        "recall 555-555-0100": [],
        "call +1 (555) 555-0100": [("phone", 1.0)],
        "server 10.0.0.1": [("ip", 0.95)],
        "version 10.0.0.1": [("ip", 0.4)],
    }
    actual = spans_in(find_personal_data, cases)
    assert {
        text: [(span.kind, span.score) for span in spans]
        for text, spans in zip(cases, actual)
    } == cases


def test_redaction_replaces_only_detected_spans(documents_of, spans_in, texts):
    documents_df = documents_of(enumerate(texts))
    redacted_df = redact_personal_data(documents_df)
    assert redacted_df.dtypes == documents_df.dtypes
    detected_spans = spans_in(find_personal_data, texts)
    for row, text, spans in zip(
        redacted_df.sort("doc_id").collect(), texts, detected_spans, strict=True
    ):
        parts, cursor = [], 0
        for start, end, kind in sorted(
            (span.start, span.end, span.kind) for span in spans
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        assert row.text == (text and "".join(parts) + text[cursor:])


def test_invalid_utf8_does_not_shift_redaction_offsets(spark):
    # Synthetic input with a deliberately truncated UTF-8 sequence.
    malformed_df = spark.sql(
        "SELECT 1 AS doc_id, concat(string(X'F0'), ' a@b.org end') AS text"
    )
    assert (
        redact_personal_data(malformed_df).first().text
        == "\N{REPLACEMENT CHARACTER} [EMAIL] end"
    )


@pytest.mark.parametrize(
    "characters", credentials.CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_brute_force(documents_of, characters):
    rng = random.Random(1)
    runs = [
        "".join(
            rng.choices(
                characters.alphabet[: rng.randint(1, 66)], k=characters.window + n
            )
        )
        for n in range(150)
    ]
    entropy = credentials.peak_entropy(F.col("text"), characters)
    for text, bits in documents_of(enumerate(runs)).select("text", entropy).collect():
        assert bits == approx(
            plain.max_window_entropy(text, characters.window), abs=1e-6
        )


def test_detects_random_keys_and_ignores_allowlisted_strings(spans_in):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    assert sum(map(bool, spans_in(find_secrets, keys))) >= 295
    cases = {
        f"use {'A' * 300}{SECRET_KEY} here": ["random_base64"],
        "9F86D081884C7D659A2FEAA0C55AD015": ["random_hex"],
        "ABABABABABABABABABABABABABAB": [],
        f"{SECRET_KEY}EXAMPLE sha256-{SECRET_KEY} 123e4567-e89b-12d3-a456-426614174000": [],
        "getQuickBrownFoxJumpsOverLazyDog src/main/java/org/quick_widgets/v2/JUMP_BOX": [],
        "password = example-value": ["assign"],
    }
    actual = spans_in(find_secrets, cases)
    assert {
        text: [span.kind for span in spans] for text, spans in zip(cases, actual)
    } == cases


def test_secrets_are_redacted_in_every_row(documents_of):
    rows = [(1, f"a token={SECRET_KEY} b"), (1, f"{SECRET_KEY}!"), (None, None)]
    texts = [row.text for row in redact_secrets(documents_of(rows)).collect()]
    assert texts == ["a [ASSIGN] b", "[RANDOM_BASE64]!", None]


@pytest.mark.parametrize("scan", [find_personal_data, find_secrets, scan_licenses])
def test_scans_use_no_python_udfs_or_shuffles(spark, scan):
    documents_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_final_plan(scan(documents_df))
    )
