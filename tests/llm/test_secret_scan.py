"""Tests for the indexed secret scan against a brute-force scan. All credentials are fake test data."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import get_executed_plan
from tests.llm.corpus import (
    create_documents_df,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillcast.llm.queries import secret_report
from tillcast.llm.secret_scan import SECRET_RULES, SecretRule, scan_secrets
from tillcast.llm.trigram_index import MATCH_ALL, build_index, search, trigram_query

# Each fake credential is a format's prefix followed by filler.
FAKE_CREDENTIALS = [
    'PassWord" : "' + "x" * 8,
    "AKIA" + "X" * 16,
    "0f" * 16,
    "ASIA" + "X" * 16,
    "AWS_SECRET_ACCESS_KEY=" + "x" * 40,
    "AccountKey=" + "x" * 86 + "==",
    "AIza" + "x" * 35,
    "GOCSPX-" + "x" * 28,
    "ghp_" + "x" * 36,
    "glpat-" + "x" * 20,
    "xoxb-" + "x" * 20,
    "https://hooks.slack.com/services/" + "X" * 40,
    "sk_live_" + "x" * 24,
    "SG." + "x" * 22 + "." + "x" * 43,
    "npm_" + "x" * 36,
    "pypi-AgE" + "x" * 50,
    "hf_" + "x" * 34,
    "AGE-SECRET-KEY-1" + "X" * 58,
    ".".join(["eyJ" + "x" * 16] * 3),
    "\n".join(
        ["-----BEGIN FAKE PRIVATE KEY-----", "x" * 64, "-----END FAKE PRIVATE KEY-----"]
    ),
    "Bearer " + "x" * 24,
    "ftp://nobody:xxxx@example.invalid/",
]
NEAR_MISSES = [
    "token=short",
    "token=secret: abcdefghij",
    "AKIA" + "X" * 11,
    "akia" + "x" * 16,
    "f" * 31,
    "F" * 32,
]
NEAR_MISSES += ["to\u212aen=abcdefghij", "token\t=abcdefghij"]


def holds(query, text):
    term_matches = (
        term in text if isinstance(term, str) else holds(term, text)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def brute_force(text, rules=SECRET_RULES):
    return sorted(
        (
            match.start(0 if rule.whole_match else rule.group),
            rule_index,
            match.end(rule.group),
            rule.kind,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z]+", {"aki", "kia"}),
        ("ab[cd]e", {"abc", "bce", "abd", "bde"}),
        ("(?:ab){2,}|xyz?w", {"aba", "bab", "xyz", "yzw", "xyw"}),
        ("abc|x", set()),
        ("(?:abc)*", set()),
        ("a[^b]c", set()),
        (r"\p{Lu}abc", set()),
    ],
)
def test_extracts_trigrams_from_pattern(pattern, trigrams):
    assert trigram_query(pattern).trigrams() == trigrams and (
        trigram_query(pattern) == MATCH_ALL
    ) == (not trigrams)


ATOMS = st.sampled_from(["a", "B", "ab", "abc", "[ab]", "[a-d]", "[^a]", ".", r"\d"])
PATTERN_TEMPLATES = st.sampled_from(
    ["{}{}", "{}{}c", "(?:{}|{})", "({})?{}", "(?:{})+{}", "{}(?:{}){{2}}"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.builds(str.format, PATTERN_TEMPLATES, inner, inner),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcdB0 "))
    assert holds(trigram_query(pattern), text.lower())


def test_posting_intersection_returns_exactly_the_matching_documents(spark):
    texts = {-1: "aki kia", 0: "aki", 63: "xAKIAx", 64: "kia", 200: "token"}
    index = build_index(create_documents_df(spark, texts.values(), texts))
    bitmaps = dict(
        search(index, [trigram_query("AKIA"), trigram_query("token|kia")]).collect()
    )
    assert bitmaps == {-1: [-(2**63)] * 2, 0: [-(2**63)] * 2, 1: [0, 1], 3: [0, 1 << 8]}


def test_scan_matches_brute_force_on_edge_case_rows(strained):
    assert [
        rule.kind for rule in SECRET_RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    texts = [
        f"\U0001f511é {secret} \U0001f511 {secret}" for secret in FAKE_CREDENTIALS
    ] + NEAR_MISSES
    texts += [
        None,
        "",
        "\n".join(FAKE_CREDENTIALS),
        "x" * 1_000_000 + " token=abcdefgh" * 20_000,
        "a" * 1_000_000,
    ]
    rows = [*enumerate(texts, -9), (None, texts[0]), (None, texts[1])]
    rows += [(0, texts[1]), (0, texts[1]), (2**63 - 1, texts[3])]
    ids, texts = zip(*rows)
    actual = scan_secrets(
        with_conflicting_columns(create_documents_df(strained, texts, ids))
    ).collect()
    expected = [(doc_id, brute_force(text)) for doc_id, text in rows]
    assert sorted(
        ((row.doc_id, [*map(tuple, row.secrets)]) for row in actual), key=repr
    ) == sorted(expected, key=repr)
    assert {span[3] for _, spans in expected for span in spans} == {
        rule.kind for rule in SECRET_RULES
    }
    assert not any(map(brute_force, NEAR_MISSES))


def test_prebuilt_index_supports_new_rules_and_limits_scan_to_candidates(spark):
    docs = create_documents_df(spark, ["pin 1234", "pin 5678"])
    rules = [SecretRule("pin", r"pin (\d+)", 1), SecretRule("n", r"\d+")]
    rows = (
        scan_secrets(docs, rules, build_index(docs.filter("doc_id = 0")))
        .orderBy("doc_id")
        .collect()
    )
    assert [[secret.kind for secret in row.secrets] for row in rows] == [
        ["pin", "n"],
        ["n"],
    ]
    assert (
        scan_secrets(docs, rules[1:]).count() == 2
        and scan_secrets(create_documents_df(spark, [])).isEmpty()
    )


def test_secret_report_matches_brute_force_without_python_udfs(spark, corpus_dir):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    base_rules = [
        SecretRule("assign", assignment_pattern, 2, 8, whole_match=True),
        SecretRule("access", "AKIA[A-Z0-9]+", 0, 16),
    ]
    base_rules.append(SecretRule("hex", "[0-9a-f]+", 0, 32))
    report = secret_report(spark, corpus_dir)
    assert not re.search("Python|Arrow", get_executed_plan(report))
    rows_by_id = {row.doc_id: row for row in report.collect()}
    for doc in read_parquet_rows(corpus_dir):
        spans = brute_force(doc["text"], base_rules)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        assert rows_by_id[doc["doc_id"]][1:] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert any(row.n_assign for row in rows_by_id.values())


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    texts = ["é token = 'abcdefgh' password=abcdefg", "secret:" + "0f" * 16]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = secret_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.n_assign, row.spans) for row in rows] == [
        (1, "assign:2:19"),
        (1, "assign:0:39,hex:7:39"),
    ]
    assert all(
        row.base_sha256 == sha256(row.spans.encode()).hexdigest() for row in rows
    )
