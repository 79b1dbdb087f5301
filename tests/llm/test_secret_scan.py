"""Tests for secret scanning and its multi-pattern automaton. All credentials are fake."""

import hashlib
import re
from random import Random

import pytest

from holdfast.llm import jobs
from holdfast.llm.automaton import compile_automaton
from holdfast.llm.secret_scan import Rule, find_secrets, redact_secrets
from tests.llm.support import (
    edge_case_documents,
    write_test_table,
    read_fixture_rows,
    make_df,
)
from tests.support import collect_sorted_rows

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def build_reference_report(doc_id: int, text: str | None) -> tuple:
    spans = sorted(
        (
            match.start(group),
            rule_index,
            f"{kind}:{match.start(group)}:{match.end(group)}",
        )
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span for *_, span in spans)
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_secret_report_matches_per_rule_regex_search(spark, planted):
    expected = [
        build_reference_report(r["doc_id"], r["text"])
        for r in read_fixture_rows(planted, "documents")
    ]
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert collect_sorted_rows(jobs.secret_report(spark, planted)) == sorted(expected)


def test_secret_report_handles_overlaps_partial_matches_and_large_offsets(
    spark, tmp_path
):
    fragments = [
        "token",
        "ApiKey",
        "api_key",
        "paſſword",
        "toKen",
        "AKIA",
        "0123456789",
        "abcdef",
    ]
    fragments += ["ABCDEFGH", *" =:\"'é😀\n-"]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(5000)]
    texts += [
        None,
        "token=token = abcdefgh",
        "a" * 23,
        "a" * 24,
        "secret" + " " * 3000 + "=abcdef",
    ]
    texts += ["é" * 1_500_000 + " token=" + "f" * 2_500_000]
    result = jobs.secret_report(
        spark, write_test_table(tmp_path, "documents", enumerate(texts))
    )
    assert collect_sorted_rows(result) == [
        build_reference_report(*row) for row in enumerate(texts)
    ]


def test_assignment_matches_on_key_and_reports_value_span(spark, tmp_path):
    """The match starts at the key name, but the reported span covers only the value."""
    cases = [
        ("é Token = 'madeup'", "assign:11:17"),
        (f"api_key:{'a' * 24}", "assign:8:32,hex:8:32"),
        ("password=short", ""),
    ]
    data_dir = write_test_table(
        tmp_path, "documents", enumerate(text for text, _ in cases)
    )
    report = jobs.secret_report(spark, data_dir).select(
        "doc_id", "spans", "base_sha256"
    )
    assert collect_sorted_rows(report) == [
        (n, spans, hashlib.sha256(spans.encode()).hexdigest())
        for n, (_, spans) in enumerate(cases)
    ]


def test_report_spans_cover_secret_values_and_break_ties_by_kind(spark, tmp_path):
    access_key = "AKIA" + "MADEUP00" * 2
    hex_secret = "0f" * 12
    text = f"😀 SECRET : '{access_key}', passwd={hex_secret}"
    report = jobs.secret_report(
        spark, write_test_table(tmp_path, "documents", [(1, text)])
    ).first()
    spans = (span.split(":") for span in report.spans.split(","))
    matches = [(kind, text[int(start) : int(end)]) for kind, start, end in spans]
    assert matches == [
        ("assign", access_key),
        ("access", access_key),
        ("assign", hex_secret),
        ("hex", hex_secret),
    ]


def test_automaton_finds_all_match_offsets_for_each_pattern():
    patterns = [
        "ab*c",
        "(ab|ba){2,3}",
        "(?i)a[^a]?C",
        r"(a|bc*)*\d",
        "a.+b",
        "(a*b?)+cc",
        "c{3,}",
    ]
    data = "".join(Random(0).choices("aabbccAC1\n", k=5000)).encode()
    for pattern, starts in zip(
        patterns, compile_automaton(patterns).match_starts(data)
    ):
        matcher = re.compile(pattern.encode())
        assert starts.tolist() == [
            offset for offset in range(len(data)) if matcher.match(data, offset)
        ]


def test_equivalent_patterns_minimize_to_same_state_count():
    for pattern in ("[ab]c", "ac|bc", "(a|b)c+", "ac|bc|acc"):
        assert len(compile_automaton([pattern]).transitions) == 3


@pytest.mark.parametrize("pattern", [r"\bkey", r"(a)\1", "a(?=b)", "a*"])
def test_compile_automaton_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_automaton([pattern])


def test_detects_and_redacts_additional_secret_formats(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    cases = [
        (f"é {private_key}!", ["private_key"], "é #!"),
        ("ghp_" + "X" * 36 + " ghp_short", ["github_token"], "# ghp_short"),
        ("db://me:madeup@host", ["url_password"], "db://me:#@host"),
        (
            f"token={'a' * 30}XY, passwd:madeup",
            ["assign", "hex", "assign"],
            "token=#, passwd:#",
        ),
        ("nothing to hide", [], "nothing to hide"),
        (None, [], None),
    ]
    docs = make_df(spark, enumerate(text for text, _, _ in cases))
    kinds_df = find_secrets(docs).select("doc_id", "secrets.kind")
    assert collect_sorted_rows(kinds_df) == list(
        enumerate(kinds for _, kinds, _ in cases)
    )
    redacted_df = redact_secrets(docs, mask="#").select("doc_id", "text")
    assert collect_sorted_rows(redacted_df) == list(
        enumerate(text for _, _, text in cases)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs = make_df(spark, [(1, "pin 12"), (2, "34 pi"), (3, "n 5")]).coalesce(1)
    result = find_secrets(docs, [Rule("pin", r"pin (\S+)", group=1)]).select(
        "doc_id", "secrets.end"
    )
    assert collect_sorted_rows(result) == [(1, [6]), (2, []), (3, [])]


def test_edge_case_rows_and_empty_input_pass_through_unchanged(odd, nothing):
    assert collect_sorted_rows(find_secrets(odd).select("secrets")) == [([],)] * len(
        edge_case_documents()
    )
    assert collect_sorted_rows(redact_secrets(odd)) == collect_sorted_rows(odd)
    assert find_secrets(nothing).collect() == []
