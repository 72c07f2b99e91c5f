"""Test guess cost estimation and secret span detection. All credentials here are fake."""

import random
import re
import tracemalloc
from collections import Counter
from math import log2

import pytest

from tests.llm.support import (
    digest,
    documents,
    folder,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    stored,
    table,
)
from trendloom.llm.guess_cost import estimate_guess_cost
from trendloom.llm.queries import secret_report
from trendloom.llm.secret_scan import (
    SecretScanner,
    common_words,
    find_secrets,
    redact_secrets,
)

RANKS = {"password": 1, "pass": 2, "word": 4, "summer": 8, "sum": 16, "merchant": 32}
HEX = "0badc0de" * 3
ACCESS = "AKIA" + "MADEUP00" * 2


def expected_strict_matches(doc_id: int | None, text: str | None) -> tuple:
    key_pattern = "(?:password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", rf"""(?ai){key_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in findings)
    return (
        doc_id,
        counts[0],
        counts[1],
        counts[2],
        digest(",".join(finding[2] for finding in findings)),
    )


@pytest.mark.parametrize(
    ("value", "segments", "bits"),
    [
        ("", [], 0),
        ("password", ["word"], 2),
        ("P4ssw0rd", ["word"], 2 + 2 + 2),
        ("Summer1999", ["word", "date"], (2 + 3 + 1) + (2 + log2(200))),
        ("31.12.1999", ["date"], 2 + log2(2 * 366 * 200)),
        ("summerchant", ["word", "word"], (2 + 4) + (2 + 5)),
        ("summersummersummer", ["repeat"], 2 + (2 + 3) + log2(3)),
        ("x" * 1001, ["repeat"], 2 + log2(26) + log2(1001)),
        ("asdfghjk", ["walk"], 2 + log2(90 * 8) + log2(6)),
        ("qwedcx", ["walk"], 2 + log2(90 * 6) + 3 * log2(6)),
        ("mqzsummerpx", ["brute", "word", "brute"], 5 * log2(26) + (2 + 3)),
    ],
)
def test_selects_minimum_cost_segmentation(value, segments, bits):
    assert estimate_guess_cost(value, RANKS) == (pytest.approx(bits), segments)


def test_peak_memory_per_character_is_bounded_for_long_values():
    value = "".join(random.Random(1).choices("abcdef0123456789", k=20_000))
    tracemalloc.start()
    try:
        estimate_guess_cost(value, RANKS)
        assert tracemalloc.get_traced_memory()[1] < 12 * len(value)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pwd: Dragon!1987x.", [("password", "Dragon!1987x")]),
        ("db://me:k9#Vq2zL8!mw4Tp@host", [("random", "k9#Vq2zL8!mw4Tp")]),
        ("Bearer zQ8vLm2Xk9Rw4Tb7", [("random", "zQ8vLm2Xk9Rw4Tb7")]),
        ("run --passphrase 'vok mip zar'", [("random", "vok mip zar")]),
        ('token="abcdef!9Zq"', [("assign", "abcdef"), ("password", "abcdef!9Zq")]),
        (f"token = {HEX}", [("assign", HEX), ("hex", HEX)]),
        ("password: changeme", [("assign", "changeme")]),
        (
            "The password is required. pwd=xxxxxxxx pwd=${DB_PWD} pwd: <your-password>",
            [],
        ),
        ("The secret is patience. The compass is unreliable.", []),
        ("DB_PASS=vokmipzar", [("password", "vokmipzar")]),
    ],
)
def test_guess_cost_classifies_values_outside_strict_patterns(text, expected):
    findings = SecretScanner(["patience"]).find(text)
    assert [(kind, text[start:end]) for kind, start, end, *_ in findings] == expected


def test_report_matches_reference_on_edge_cases_and_long_texts(spark, tmp_path):
    texts = [
        f"😀 API_KEY' : '{ACCESS}",
        ACCESS[:-1],
        HEX[1:],
        f"g{HEX}g{HEX}",
        "token=12345",
    ]
    texts += [
        "secret: token : abcdefg",
        "to\u212aen=abcdefg",
        f"{generate_text(1, 100_000)} passwd=123456",
    ]
    texts += ["apikey=" + "".join(random.Random(1).choices("abcdef0123", k=20_000))]
    rows = [*enumerate(texts), *edge_case_rows(f"token={HEX}")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = secret_report(spark, str(tmp_path)).collect()
    assert Counter(row[:5] for row in report) == Counter(
        expected_strict_matches(*row) for row in rows
    )
    assert {row.spans for row in report if row.doc_id == 0} == {
        "assign:2:34,access:14:34"
    }


def test_assignments_are_reported_and_sorted_by_key_offset(spark, tmp_path):
    rows = [(1, "my token = 'abcdef'"), (2, f"{ACCESS}TOKEN={HEX}")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = {1: "assign:3:18", 2: "access:0:25,assign:20:50,hex:26:50"}
    report = secret_report(spark, str(tmp_path)).collect()
    assert {row.doc_id: (row.spans, row.base_sha256) for row in report} == {
        doc_id: (spans, digest(spans)) for doc_id, spans in expected.items()
    }


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    schema = "doc_id long, text string, n_chars long"
    secret_text = f'é token="{HEX}" {ACCESS}'
    redacted_text = 'é token="[REDACTED]" [REDACTED]'
    input_rows = [(*row, None) for row in edge_case_rows(secret_text)]
    expected_rows = [
        (row[0], redacted_text, 31) if row[1] == secret_text else row
        for row in input_rows
    ]
    result = redact_secrets(table(spark, schema, input_rows), length_column="n_chars")
    assert result.dtypes == table(spark, schema, expected_rows).dtypes
    assert collect_row_counts(result) == collect_row_counts(
        table(spark, schema, expected_rows)
    )
    assert not SecretScanner().find(redacted_text)


def test_common_words_are_ranked_by_frequency_then_alphabetically(spark):
    docs = documents(spark, [(1, "Zebra zebra, ox ox ox yak"), (2, None), (3, "gnu")])
    assert common_words(docs, limit=2) == ["zebra", "gnu"]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert not collect_row_counts(find_secrets(docs, SecretScanner(common_words(docs))))


def test_report_matches_reference_on_stored_corpus(spark):
    expected = Counter(
        expected_strict_matches(*row) for row in stored("documents", "doc_id", "text")
    )
    assert (
        collect_row_counts(
            secret_report(spark, folder()).drop("spans", "max_guess_bits")
        )
        == expected
    )
