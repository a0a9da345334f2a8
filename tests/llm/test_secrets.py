"""Test secret detection against Python's regular expressions, and incremental scanning with the ledger."""

import hashlib
import re

from claimloom.llm import queries
from claimloom.llm.secrets import (
    BASE_RULES,
    RULES,
    Rule,
    read_ledger,
    scan_for_secrets,
    update_ledger,
)
from tests.llm.corpus import (
    assert_rows_pass_through,
    documents,
    sample_rows,
    with_edge_case_rows,
    write_documents,
)

# All credentials here are fake test values.
HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP0123456789"
TEXTS = [
    f'\U0001f600é token = "{HEX}" and {ACCESS}, {HEX[:-1]} {ACCESS[:-1]}',
    "PassWord':'abcdef api_key=abcde APIKEY  :  a/b+c=",
    "token:token:abcdefg toKen=abcdefg secret=\nabcdefg",
    "-----BEGIN RSA PRIVATE KEY----- db://me:madeup@host Bearer "
    + "x" * 20
    + " eyJmadeup123.eyJmadeup123.madeup123",
    "passwd=madeup " * 20_000,
]
PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_findings(text):
    findings = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def test_findings_propagate_to_all_rows_sharing_a_blob(spark, tmp_path):
    rows = with_edge_case_rows(list(enumerate(TEXTS)))
    scanned = scan_for_secrets(documents(spark, rows), str(tmp_path / "ledger"))
    actual = scanned.collect()
    assert_rows_pass_through(actual, rows)
    assert all(
        [finding for finding in row.secrets if finding.kind in PATTERNS]
        == reference_findings(row.text)
        for row in actual
    )
    kinds = [
        finding.kind for row in actual if row.doc_id == 3 for finding in row.secrets
    ]
    assert kinds == ["private_key", "url_password", "bearer", "web_token"]


def test_only_new_blobs_and_changed_rules_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    initial_rows = [(1, TEXTS[0]), (2, TEXTS[0]), (3, "clean")]
    assert update_ledger(documents(spark, initial_rows), ledger) == 2 * len(RULES)
    assert update_ledger(documents(spark, [*initial_rows, (4, "clean")]), ledger) == 0
    updated_docs = documents(spark, [*initial_rows, (1, TEXTS[1])])
    assert update_ledger(updated_docs, ledger) == len(RULES)

    updated_rules = [*BASE_RULES[:2], Rule("hex", r"[0-9a-f]{23}\b")]
    assert update_ledger(updated_docs, ledger, updated_rules) == 3
    secrets = (
        scan_for_secrets(updated_docs, ledger, updated_rules)
        .filter("doc_id = 2")
        .first()
        .secrets
    )
    assert [
        finding.end - finding.start for finding in secrets if finding.kind == "hex"
    ] == [23, 23]
    assert read_ledger(spark, ledger).count() == 6 and HEX not in str(
        read_ledger(spark, ledger).collect()
    )


def test_duplicate_ledger_rows_do_not_affect_findings(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    docs = documents(spark, [(1, TEXTS[0])])
    update_ledger(docs, ledger)
    read_ledger(spark, ledger).write.mode("append").parquet(ledger)
    assert scan_for_secrets(docs, ledger).first().secrets == reference_findings(
        TEXTS[0]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.secret_findings(spark, write_documents(tmp_path, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text, *_ in sample_rows(sample_dir):
        findings = reference_findings(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        counts = [sum(finding[0] == kind for finding in findings) for kind in PATTERNS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert sorted(
        row[:5] for row in queries.secret_findings(spark, sample_dir).collect()
    ) == sorted(expected)
