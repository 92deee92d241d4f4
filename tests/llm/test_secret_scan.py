"""Tests for secret scanning and redaction. All keys, passwords and digests in this file are fake."""

import hashlib
import random
import re
import string

import pytest

from glovework.llm import queries
from glovework.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_same_rows, read_input, collect_records, rows

RANDOM_KEY = "q7Zx9LmP2vKd8RtW4yNb6HsJ"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def scanner():
    return queries.build_secret_scanner()


def reference_spans(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, lowercased)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_patterns_match_regex_reference_on_random_fragments(scanner):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "ſecret",
        "toKen",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
    ]
    for _ in range(3000):
        text = "".join(
            rng.choices([*fragments, "AKIA", "AB12CD34", "0123456789ab", "x"], k=14)
        )
        assert [
            span[:3] for span in scanner.spans(text) if span.kind != "random"
        ] == reference_spans(text)


def test_detects_random_keys(scanner):
    rng = random.Random(2)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 64))
        )
        for _ in range(500)
    ]
    detected = [
        scanner.spans(f"use {key}, then") == [("random", 4, 4 + len(key), 4)]
        for key in keys
    ]
    assert sum(detected) >= 0.98 * len(keys)


@pytest.mark.parametrize(
    ("alphabet", "longest"),
    [
        (string.ascii_lowercase, 64),
        (string.ascii_uppercase, 64),
        (string.ascii_letters, 20),
        (string.ascii_uppercase + "234567", 20),
    ],
)
def test_detects_random_keys_from_restricted_alphabets(scanner, alphabet, longest):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, longest))) for _ in range(500)
    ]
    detected = [
        scanner.spans(f"use {key}, then") == [("random", 4, 4 + len(key), 4)]
        for key in keys
    ]
    assert sum(detected) >= 0.95 * len(keys)


@pytest.mark.parametrize(
    "harmless",
    [
        "3f2b8c1e-9a4d-4e7b-8c21-5d6f7a8b9c0d",
        "order-3F2B8C1E-9A4D-4E7B-8C21-5D6F7A8B9C0D",
        hashlib.sha256(b"made up").hexdigest().upper(),
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQlGYl1kPzQho1wx4JwY8wC",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean",
        "convert_utf8_to_base64_string_v2",
        "/usr/lib/x86_64-linux-gnu/python3/dist-packages",
        "Donaudampfschifffahrtsgesellschaft",
        "12345678901234567890123",
        "HAVE_GETHOSTBYNAME_R_3_ARG",
        "INV-2024-0917-5830-6172-94",
        string.ascii_uppercase,
        "zx" * 15,
        "+-" * 15,
    ],
)
def test_does_not_flag_digests_identifiers_or_words(scanner, harmless):
    assert scanner.spans(f"see {harmless} here") == []


def test_reports_code_point_offsets_at_end_of_long_text(spark, scanner):
    text = "😀 " * 200_000 + f"{RANDOM_KEY} token='{'ab12' * 6}'"
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (50, text, "a")]), "secrets"
    )
    result = collect_records(scan_secrets(docs, scanner))
    assert len(result) == len(EDGE_CASE_ROWS) + 1 and {
        row["odd.name"] for row in result
    } == {"mine"}
    assert [tuple(span.values()) for row in result for span in row["secrets"]] == [
        ("random", 400_000, 400_024, 400_000),
        ("assign", 400_025, 400_056, 400_032),
        ("hex", 400_032, 400_056, 400_032),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, scanner):
    row_with_secrets = (50, f"é {RANDOM_KEY} and token={'ab12' * 6}xyz.\n", "a")
    redacted_df = redact_secrets(
        documents(spark, [*EDGE_CASE_ROWS, row_with_secrets]), scanner
    )
    assert_same_rows(
        redacted_df, [*EDGE_CASE_ROWS, (50, "é [SECRET] and token=[SECRET]\n", "a")]
    )
    assert scan_secrets(redacted_df, scanner).filter("size(secrets) > 0").isEmpty()


def test_query_matches_regex_reference(spark, data_dir):
    def build_expected_row(row):
        spans = reference_spans(row["text"] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    assert_same_rows(
        queries.secret_findings(spark, data_dir),
        map(build_expected_row, read_input(data_dir, "documents")),
    )


def test_empty_input_returns_no_rows(spark, scanner):
    assert rows(scan_secrets(documents(spark, []), scanner)) == []
