"""Test secret scanning, redaction and the scan cache. All credentials in this file are fake."""

import hashlib
import random
import re
import time
from collections import Counter

from tabforge.llm.__main__ import main
from tabforge.llm.queries import secret_report
from tabforge.llm.secret_rules import GENERIC_RULES, RULES, SecretRule
from tabforge.llm.secret_scan import SecretScanCache
from tabforge.runtime import create_small_df
from tests.llm.support import row_counts, documents, generate_text, with_edge_case_rows

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "EXAMPLE0" * 2
TEXTS = [
    f"é😀 Api_Key\" :  '{HEX}00 and PASSWORD={ACCESS}",
    f"token = short secret=token={HEX[:12]} {HEX[:15]} {ACCESS[:17]} toKen={'z' * 12}",
    f"token=password ={'z' * 20} to\u212aen={'z' * 20}",
    f"{generate_text(1, 200_000)} {HEX * 3}",
]


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_report_matches_reference_scan(any_spark, tmp_path):
    rows = with_edge_case_rows(TEXTS)
    expected = Counter()
    documents(any_spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for key, text in rows:
        serialized_spans = ",".join(reference_spans(text or ""))
        counts = map(serialized_spans.count, ("assign", "access", "hex"))
        expected[
            key,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    report_df = secret_report(any_spark, str(tmp_path))
    assert row_counts(report_df, *report_df.columns) == expected


def test_scans_only_uncached_blob_and_rule_version_pairs(spark, tmp_path):
    def scan(rules, rows):
        cache = SecretScanCache(str(tmp_path / "ledger"), rules)
        findings_df = cache.scan(
            create_small_df(spark, rows, "file string, revision int, text string"),
            ["file", "revision"],
        )
        kinds = {
            (row.file, row.revision): [span.kind for span in row.findings]
            for row in findings_df.collect()
        }
        return kinds, sorted(
            len(entry.rules) for entry in cache.entries(spark).collect()
        )

    initial_rows = [("a", 1, HEX), ("a", 2, "pin 1234"), ("b", 1, HEX)]
    expected_kinds = {("a", 1): ["hex"], ("a", 2): [], ("b", 1): ["hex"]}
    assert (
        scan(GENERIC_RULES, initial_rows)
        == scan(GENERIC_RULES, initial_rows)
        == (expected_kinds, [3, 3])
    )
    new_rows = [("c", 1, HEX), ("c", 2, ACCESS)]
    assert scan(GENERIC_RULES, new_rows) == (
        {("c", 1): ["hex"], ("c", 2): ["access"]},
        [3] * 3,
    )
    updated_rules = [
        *GENERIC_RULES[:2],
        SecretRule("hex", "[0-9a-f]{32,}"),
        SecretRule("pin", r"pin \d+"),
    ]
    assert scan(updated_rules, initial_rows) == (
        {("a", 1): [], ("a", 2): ["pin"], ("b", 1): []},
        [2, 2, 3, 3, 3],
    )


def test_redacts_all_secret_kinds_and_preserves_other_text(any_spark, tmp_path):
    secrets = [
        f"token={HEX}",
        "ghp_" + "Z" * 36,
        "xoxb-" + "Z" * 12,
        "AIza" + "Z" * 35,
        "sk_live_" + "Z" * 24,
        "Bearer " + "Z" * 24,
        f"eyJ{'Z' * 10}.eyJ{'Z' * 10}.{'Z' * 20}",
        "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: made up\nZZZZ\n-----END RSA PRIVATE KEY-----",
        "://user:made-up@",
    ]
    clean_rows = with_edge_case_rows([generate_text(1, 50)])
    docs_df = documents(
        any_spark,
        [*clean_rows, *((7, f"é😀 {secret} and {secret}") for secret in secrets)],
    )
    redacted_df = SecretScanCache(str(tmp_path / "ledger")).redact(docs_df, mark="_")
    assert redacted_df.columns == docs_df.columns
    assert row_counts(redacted_df, "doc_id", "text") == Counter(
        [*clean_rows, *[(7, "é😀 _ and _")] * len(secrets)]
    )


def test_redacts_jwt_regardless_of_header_length(spark, tmp_path):
    # These tokens are fake test data.
    rows = [
        (length, f"see eyJ{'Z' * length}.eyJ{'Z' * 10}.{'Z' * 20} here")
        for length in (1_000, 2_000, 100_000)
    ]
    redacted_df = SecretScanCache(str(tmp_path / "ledger")).redact(
        documents(spark, rows), mark="_"
    )
    assert row_counts(redacted_df, "doc_id", "text") == Counter(
        (key, "see _ here") for key, _ in rows
    )


def test_jwt_rule_matches_reference_regex_without_excessive_backtracking():
    (rule,) = (rule for rule in RULES if rule.kind == "jwt")
    reference_regex = re.compile(r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}", re.ASCII)
    # These token fragments are fake test data.
    rng = random.Random(0)
    fragments = ["eyJ", f"eyJ{'Z' * 8}", f".eyJ{'Z' * 13}", "Z" * 8, ".", "-", " "]
    for text in ("".join(rng.choices(fragments, k=20)) for _ in range(5_000)):
        assert list(rule.spans(text)) == [
            match.span() for match in reference_regex.finditer(text)
        ]
    repeated_prefix = "eyJ-" * 50_000
    start_time = time.process_time()
    assert (
        list(rule.spans(f"{repeated_prefix} {repeated_prefix}.{repeated_prefix}.short"))
        == []
    )
    assert time.process_time() - start_time < 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    cache = SecretScanCache(str(tmp_path / "ledger"))
    assert (
        cache.scan(documents(spark, [])).collect()
        == cache.redact(documents(spark, [])).collect()
        == []
    )


def test_cli_writes_scan_cache_to_ledger_dir(spark, tiny_data, tmp_path):
    main(
        [
            "secrets",
            "--data-dir",
            tiny_data,
            "--output-dir",
            str(tmp_path),
            "--ledger-dir",
            str(tmp_path / "ledger"),
        ]
    )
    num_blobs = SecretScanCache(str(tmp_path / "ledger")).entries(spark).count()
    assert 0 < num_blobs <= spark.read.parquet(str(tmp_path / "secrets")).count()


def test_private_key_span_excludes_trailing_text():
    (rule,) = (rule for rule in RULES if rule.kind == "private_key")
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    base64_line = "bWFkZSB1cA+/" * 5
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{HEX}\n"
    prose = f" starts a key {generate_text(1, 5_000)} {end}"
    for secret, suffix in [
        (begin, prose),
        (f"{begin}\n{base64_line}\n{base64_line}", prose),
        (f"{begin}\r\n{base64_line}\r\n{base64_line[:7]}", ""),
        (f"{begin}\n{headers}\n{base64_line}\nZQ==\n{end}", prose),
        (rf"{begin}\n{base64_line}\nZQ==\n{end}", '"}'),
        (begin, " " * 300_000 + "."),
    ]:
        assert list(rule.spans(secret + suffix)) == [(0, len(secret))]
