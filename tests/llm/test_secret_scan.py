"""Tests for the secret scan against a Python regex reference, and for incremental scans using the ledger."""

import hashlib
import re
from dataclasses import replace

from pyspark.sql import functions as F

from patronmap.llm import queries
from patronmap.llm.secret_scan import (
    GENERIC_RULES,
    read_ledger,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    rows_by_doc_id,
    make_documents,
    rows,
    read_sample_rows,
)

# All credentials in this module are fake test values.
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "EXAMPLE0" * 2
TEXTS = [
    f"😀 é Token = '{HEX}' and API_KEY:\"{ACCESS}\"",
    f"token=secret = {'A' * 16} passwd={'b' * 11} password={'x' * 12}",
    f"{HEX[:15]} {HEX}{HEX} AKIA{'A' * 13} AKIAAKIA{'B' * 10} toKen={'x' * 12}",
    f"é {HEX} token=short " * 20_000,
    *EDGE_CASE_TEXTS,
]
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def generic_findings(text, whole_match=False):
    rules = [
        ("assign", f"(?ia){SECRET_ASSIGNMENT_PATTERN}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    findings = [
        {
            "kind": kind,
            "start": match.start(0 if whole_match else group),
            "end": match.end(group),
        }
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding["start"])


def test_edge_case_and_duplicate_rows_match_brute_force(nothing_is_small, tmp_path):
    texts = TEXTS + TEXTS[:1] * 40
    df = make_documents(nothing_is_small, texts, [*range(len(TEXTS)), *[0, None] * 20])
    actual = rows(scan_secrets(df, str(tmp_path / "ledger"), GENERIC_RULES))
    assert len(actual) == len(texts)
    for row in actual:
        text = texts[row["doc_id"] or 0] or ""
        assert row["findings"] == generic_findings(text)
        assert (row["blob"], row["key"]) == (
            hashlib.sha256(text.encode()).hexdigest(),
            "mine",
        )


def test_query_matches_brute_force(spark, tiny_dir):
    actual = rows_by_doc_id(queries.secret_findings(spark, tiny_dir))
    for document in read_sample_rows(tiny_dir):
        expected, row = generic_findings(
            document["text"], whole_match=True
        ), actual.pop(document["doc_id"])
        expected_spans = ",".join(
            "{kind}:{start}:{end}".format(**finding) for finding in expected
        )
        assert (row["spans"], row["base_sha256"]) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind)
            for kind in ("assign", "access", "hex")
        )
    assert not actual


def test_query_starts_assignment_span_at_name_and_applies_min_length_to_value(
    spark, tmp_path
):
    texts = [f"😀 Token = '{HEX}'", f"password={'x' * 11}"]
    make_documents(spark, texts, [0, 1]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = rows_by_doc_id(queries.secret_findings(spark, str(tmp_path)))
    expected_spans = "assign:2:27,hex:11:27"
    assert (actual[0]["spans"], actual[0]["base_sha256"]) == (
        expected_spans,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
    )
    assert (actual[1]["n_assign"], actual[1]["spans"]) == (0, "")


def test_incremental_scan_processes_only_new_blobs_and_changed_rules(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")

    def run_scan(texts, rules):
        versions = [("a.env", revision, text) for revision, text in enumerate(texts)]
        history_df = spark.createDataFrame(
            versions, "path string, revision int, text string"
        )
        scanned_rows = sorted(
            scan_secrets(history_df, ledger_path, rules, "path").collect()
        )
        return [len(row.findings) for row in scanned_rows], read_ledger(
            spark, ledger_path
        ).agg(F.sum(F.size("rules"))).first()[0]

    assert run_scan([HEX, "plain", HEX], GENERIC_RULES) == ([1, 0, 1], 2 * 3)
    assert run_scan([HEX, "plain", HEX, ACCESS], GENERIC_RULES) == ([1, 0, 1, 1], 3 * 3)
    stricter_rules = (*GENERIC_RULES[:2], replace(GENERIC_RULES[2], min_length=32))
    assert run_scan([HEX, "plain", HEX, ACCESS], stricter_rules) == (
        [0, 0, 0, 1],
        3 * 3 + 3,
    )
    assert run_scan([HEX], GENERIC_RULES) == ([1], 3 * 3 + 3)


def test_redaction_masks_every_secret_format_and_preserves_other_data(spark, tmp_path):
    expected_redactions = {
        f"é token={HEX}, 😀": "é token=[SECRET], 😀",
        "see https://ann:made-up@example.org/x": "see https://ann:[SECRET]@example.org/x",
        "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----\n": "[SECRET]\n",
        f"ghp_{'X' * 36} eyJ{'M' * 9}.eyJ{'N' * 9}.{'O' * 9}": "[SECRET] [SECRET]",
        f"é {HEX} " * 20_000: "é [SECRET] " * 20_000,
    } | {text: text for text in EDGE_CASE_TEXTS}
    df = make_documents(spark, list(expected_redactions))
    redacted_df = redact_secrets(df, str(tmp_path / "ledger"))
    assert_columns_preserved(redacted_df, df)
    assert rows_by_doc_id(redacted_df) == rows_by_doc_id(
        make_documents(spark, list(expected_redactions.values()))
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        scan_secrets(make_documents(spark, []), str(tmp_path / "ledger")).count() == 0
    )
