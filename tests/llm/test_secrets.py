import hashlib
from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from audiloom.llm.queries import SECRET_COUNTS_SQL, secret_findings
from audiloom.llm.secret_ledger import SecretLedger
from audiloom.llm.secret_rules import BASE_RULES
from audiloom.sources.literals import create_local_df
from tests.builders import get_query_plan
from tests.llm.corpora import (
    assert_matches_reference_sql,
    collect_and_check_extra_columns,
    documents,
    with_edge_case_rows,
)

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 16
CASES = {
    f'😀é TOKEN = "{HEX}"': "assign:3:44,hex:12:44",
    f"{ACCESS} {ACCESS[:-1]} {HEX[:23]}": "access:0:20",
    "token:token:abcdefg api_key=short ſecret=abcdefg": "",
    "'Passwd' : hunter22, ApiKey=a/b+c=": "assign:1:19,assign:21:34",
    "db://app:madeup@example.org": "url_password:9:15",
    "eyJaaaaaaaa.eyJbbbbbbbb.cccccccc": "web_token:0:32",
    "-----BEGIN PRIVATE KEY-----\nAAAA\n-----END PRIVATE KEY-----": "private_key:0:58",
    "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\nAAAA\n"
    "-----END RSA PRIVATE KEY-----": "private_key:0:117",
}


def history(spark, rows):
    return create_local_df(
        spark, rows, "path string, revision int, text string"
    ).coalesce(2)


def test_secret_findings_reports_exact_spans_with_edge_case_rows(spark, tmp_path):
    rows = with_edge_case_rows([*enumerate(CASES), (None, next(iter(CASES)))])
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    findings = secret_findings(spark, str(tmp_path)).collect()
    expected = Counter((doc_id, CASES.get(text, "")) for doc_id, text in rows)
    assert Counter((row.doc_id, row.spans) for row in findings) == expected
    findings_by_id = {row.doc_id: row for row in findings}
    assert findings_by_id[0][1:5] == (
        1,
        0,
        1,
        hashlib.sha256(b"assign:3:44,hex:12:44").hexdigest(),
    )
    assert findings_by_id[4][1:5] == (0, 0, 0, hashlib.sha256(b"").hexdigest())


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    # The credentials are fake. The "a" in "api_key" is also the last character of the hex match.
    docs = documents(spark, [(1, f"{HEX}api_key: 'made-up' token=short")])
    ledger_path = str(tmp_path / "ledger")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spans = "hex:0:33,assign:32:49"
    findings = secret_findings(spark, str(tmp_path), ledger_path).collect()
    assert findings == [(1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)]
    assert (
        SecretLedger(spark, ledger_path).redact(docs, mask="#").first().text
        == "#pi_key: '#' token=short"
    )


def test_scans_each_blob_once_per_rule_version_and_reports_all_paths(spark, tmp_path):
    keys = ("path", "revision")
    ledger_path = str(tmp_path)
    secret_text = f"key {HEX}"
    initial_rows = [
        ("a", 1, secret_text),
        ("a", 2, "removed"),
        ("copy", 1, secret_text),
    ]
    ledger = SecretLedger(spark, ledger_path, BASE_RULES)
    ledger.scan(history(spark, initial_rows), keys)
    # Simulate partial output from an interrupted scan.
    (tmp_path / "scan-unfinished").mkdir()
    (tmp_path / "scan-unfinished/part-0.parquet").write_text("made up for the test")

    versions = history(
        spark, [*initial_rows, ("moved", 1, secret_text), ("new", 1, ACCESS)]
    )
    findings = {
        row[:2]: [span.kind for span in row.spans]
        for row in ledger.scan(versions, keys).collect()
        if row.spans
    }
    assert findings == {
        ("a", 1): ["hex"],
        ("copy", 1): ["hex"],
        ("moved", 1): ["hex"],
        ("new", 1): ["access"],
    }

    strict_ledger = SecretLedger(
        spark, ledger_path, [*BASE_RULES[:2], replace(BASE_RULES[2], min_length=40)]
    )
    assert [
        row.path for row in strict_ledger.scan(versions, keys).collect() if row.spans
    ] == ["new"]
    scan_counts = Counter(
        (bytes(row.blob), rule)
        for row in strict_ledger.entries().collect()
        for rule in row.rules
    )
    assert len(scan_counts) == 3 * 4 and set(scan_counts.values()) == {1}


def test_compaction_preserves_scan_state_and_findings_in_one_row_per_blob(
    spark, tmp_path, monkeypatch
):
    keys = ("path", "revision")
    rows = [("a", 1, f"{HEX} {ACCESS}"), ("a", 2, None), ("b", 1, ACCESS)]
    ledger = SecretLedger(spark, str(tmp_path), BASE_RULES)
    assert ledger.compact() == []
    SecretLedger(spark, str(tmp_path), BASE_RULES[:2]).scan(
        history(spark, rows[:2]), keys
    )
    expected = sorted(ledger.scan(history(spark, rows), keys).collect())
    scan_dirs = sorted(map(str, tmp_path.iterdir()))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("audiloom.sources.folders.Folder.mark", Mock(side_effect=OSError))
        ledger.compact()
    assert ledger.entries().count() == 5

    assert ledger.compact() == ledger.compact() == scan_dirs
    for path in (
        path for scan_dir in scan_dirs for path in Path(scan_dir).glob("*.parquet")
    ):
        path.write_text("corrupted for the test")
    assert sorted(ledger.scan(history(spark, rows), keys).collect()) == expected
    assert ledger.entries().count() == 3

    incremental_scan = ledger.scan(history(spark, [("c", 1, HEX), rows[2]]), keys)
    assert "LeftSemi, BuildRight" in get_query_plan(incremental_scan)
    assert {row.path: row.spans[0].kind for row in incremental_scan.collect()} == {
        "b": "access",
        "c": "hex",
    }
    assert len(ledger.compact()) == 4 and ledger.entries().count() == 4


def test_redaction_merges_overlapping_spans_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("audiloom.operators.frames.BROADCAST_BYTES", -1)
    docs = documents(spark, with_edge_case_rows([(1, f'é token="{HEX}" and {ACCESS}')]))
    redacted = SecretLedger(spark, str(tmp_path)).redact(docs, mask="#")
    expected = documents(spark, with_edge_case_rows([(1, 'é token="#" and #')]))
    assert redacted.columns == docs.columns
    assert Counter(collect_and_check_extra_columns(redacted)) == Counter(
        expected.collect()
    )


def test_empty_input_has_no_findings(spark, tmp_path):
    assert SecretLedger(spark, str(tmp_path)).scan(documents(spark, [])).collect() == []


def test_secret_findings_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_reference_sql(
        secret_findings(spark, data_dir), SECRET_COUNTS_SQL, data_dir
    )


def test_scan_renames_key_columns_that_collide_with_output_columns(spark, tmp_path):
    versions = history(spark, [("a", 1, HEX)]).toDF("blob", "spans", "text")
    row = (
        SecretLedger(spark, str(tmp_path))
        .scan(versions, keys=("blob", "spans"))
        .first()
    )
    assert (row.blob_, row.spans_, row.spans) == ("a", 1, [("hex", 0, 32)])
