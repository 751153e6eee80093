import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandwise.errors import SettingError
from strandwise.llm import Rule, find_secrets, queries, redact_secrets
from strandwise.llm.automata import compile_matcher, compile_start_finder
from strandwise.llm.secret_scan import BASE_RULES, DEFAULT_RULES, Scanner
from strandwise.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents

# All credentials in this file are fake test values.
PARTS = [
    *"PassWord passwd token Api_Key apikey ſecret AKIA EXAMPLE0 abcdef012345 ghp_ x é 😀".split(),
    *[
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "://",
        "@",
        "eyJ",
        ".",
        "Authorization: Bearer ",
        "z" * 250,
    ],
]
PATTERNS = [
    r"(a|b)*abb",
    r"a{2,3}(b?c)+",
    r"(?i:A)[^a]\d?c{2,}",
    r"(a*b*)*c|ab.",
    r"(ab?){0,2}c",
]
SCANNER = Scanner(DEFAULT_RULES)


def by_regex(text, rules=DEFAULT_RULES):
    spans = [
        (
            match.start(0 if rule.kind == "assign" else "secret"),
            rule_index,
            rule.kind,
            match.end(),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f"{rule.lead}(?P<secret>{rule.pattern})", text or "", re.ASCII
        )
        if len(match["secret"]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@given(st.text("abc1", max_size=25), st.integers(1, 40))
@settings(deadline=None)
def test_automata_match_regex_reference(unit, repeats):
    text = unit * repeats
    reverse_offsets, accept_masks = compile_start_finder(PATTERNS).scan(
        text.encode()[::-1]
    )
    for pattern_index, pattern in enumerate(PATTERNS):
        ends = [
            end for end in range(len(unit) + 1) if re.fullmatch(pattern, unit[:end])
        ]
        assert compile_matcher(pattern).longest_match(unit.encode(), 0) == max(
            ends, default=0
        )
        simplified_pattern = pattern.replace("(a*b*)*", "[ab]*")
        starts = {
            match.start() for match in re.finditer(f"(?={simplified_pattern})", text)
        }
        assert (
            set(len(text) - 1 - reverse_offsets[accept_masks >> pattern_index & 1 > 0])
            == starts
        )


def test_automata_are_minimal():
    assert len(compile_matcher("(a|b)*abb").transitions) == 5
    assert len(compile_matcher("aa*|a+a|a").transitions) == 3


@pytest.mark.parametrize("pattern", [r"\bx", "x*", "x+?", r"(x)\1"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(SettingError):
        Scanner([Rule("odd", pattern)])


@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=40).map("".join), min_size=1))
@settings(deadline=None, max_examples=300)
def test_spans_match_regex_reference(texts):
    actual = SCANNER.spans(pa.array(texts)).to_pylist()
    assert [[tuple(span.values()) for span in row] for row in actual] == list(
        map(by_regex, texts)
    )


def test_detects_every_secret_kind_and_handles_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "secret=token: abcdefgh",
        "é😀 TOKEN = '" + "0a" * 12 + "' AKIA" + "X" * 16 + " AKIA" + "X" * 15,
        "password=" + "x" * 200_000 + " " + "f" * 1_200_000,
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        " ".join(
            prefix + "x" * 36
            for prefix in ["ghp_", "xoxb-", "sk_live_", "AIza", "eyJa.eyJb."]
        ),
        "authorization: bearer " + "x" * 20 + " https://user:madeup@example.com",
        "f" * 12,
        "f" * 12,
    ]
    rows = find_secrets(
        documents(spark, texts, [None] * len(texts)), output_col="key"
    ).collect()
    assert [row.key for row in rows] == list(map(by_regex, texts))
    assert {span.kind for row in rows for span in row.key} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert find_secrets(documents(spark, [])).collect() == []


def test_assignment_span_includes_name_and_value():
    actual = SCANNER.spans(
        pa.array([f'é Token = "{"0a" * 12}" passwd=short'])
    ).to_pylist()
    assert [tuple(span.values()) for span in actual[0]] == [
        ("assign", 2, 35),
        ("hex", 11, 35),
    ]


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [None, "", "clean", f'é token = "{"0a" * 20}" and passwd:madeup!', "f" * 24]
    actual = [
        row.text for row in redact_secrets(documents(spark, texts), mask="#").collect()
    ]
    assert actual == [None, "", "clean", 'é token = "#" and passwd:#!', "#"]


def test_query_matches_regex_reference(spark, tables):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    result = collect_by_doc_id(queries.secret_spans(spark, tables))
    assert any(row.spans for row in result.values())
    for doc_id, text in read_table(spark, tables, "documents")[
        "doc_id", "text"
    ].collect():
        base_spans = by_regex(text, BASE_RULES)
        counts = [
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        assert result[doc_id][1:] == (*counts, digest, format_spans(by_regex(text)))
