"""Credential scanning backed by a trigram index, using only DataFrame operations.

Each rule's regex is compiled to a Boolean trigram query. The index returns candidate documents, and the regex is run
only on those. Rules with no required trigram are run on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import nested_literal, prefix_sums, text_or_empty
from tillcast.llm.trigram_index import (
    MATCH_ALL,
    doc_bitmask,
    doc_block_id,
    build_index,
    search,
    trigram_query,
    collect_trigrams,
)
from tillcast.operators.joins import Lookup


class SecretRule(NamedTuple):
    """A regex rule that detects one kind of secret.

    ``group`` is the capture group containing the secret and must end where the match ends. The pattern must not match
    the empty string. Matches whose secret is shorter than ``min_length`` are dropped but still consume their input.
    The reported span covers the secret or, with ``whole_match``, the full match including the secret's name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# General-purpose credential patterns.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Published key formats of common services, and contexts where credentials typically appear.
FORMAT_RULES = (
    SecretRule("aws_session_key", r"\bASIA[A-Z0-9]{16}\b"),
    SecretRule(
        "aws_secret_key",
        r"""(?i)aws_secret_access_key["']? *[:=] *["']?([a-z0-9/+]{40})""",
        1,
    ),
    SecretRule("azure_storage_key", r"AccountKey=([A-Za-z0-9+/]{86}==)", 1),
    SecretRule("google_api_key", r"\bAIza[\w-]{35}"),
    SecretRule("google_client_secret", r"\bGOCSPX-[\w-]{28}"),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{82}"),
    SecretRule("gitlab_token", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("slack_webhook", r"hooks\.slack\.com/services/([A-Za-z0-9/]{40,})", 1),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("sendgrid_key", r"\bSG\.[\w-]{22}\.[\w-]{43}"),
    SecretRule("npm_token", r"\bnpm_[A-Za-z0-9]{36}"),
    SecretRule("pypi_token", r"\bpypi-AgE[\w-]{50,}"),
    SecretRule("hugging_face_token", r"\bhf_[A-Za-z]{34}\b"),
    SecretRule("age_key", r"AGE-SECRET-KEY-1[A-Z0-9]{58}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----[\w+/=\s]*(?:-----END [A-Z ]{11,23}-----)?",
    ),
    SecretRule("bearer", r"(?i)\bbearer +([a-z0-9._~+/-]{24,}=*)", 1),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:([^\s:/@]{4,128})(?=@)", 1),
)

SECRET_RULES = (*GENERIC_RULES, *FORMAT_RULES)

_RULE_TABLE_TYPE = (
    "array<struct<kind: string, pattern: string, group: int, min_length: int, whole_match: boolean, rank: int, "
    "query: int>>"
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array of (``start``, ``rank``, ``end``, ``kind``) for each input row.

    Offsets are in code points and ``end`` is exclusive. Each rule's matches are leftmost and non-overlapping. Secrets
    are sorted by ``start``, then by ``rank``, the rule's position in ``rules``. ``index`` may be a precomputed
    ``build_index`` of ``docs``, reusable with any rules. If omitted, one is built for the trigrams the rules need.

    Null or empty texts have no secrets, and long texts are not truncated. Rows with null or duplicate ids are each
    verified against their own text. Other columns are ignored, and empty input returns an empty result.
    """
    rule_queries = [trigram_query(rule.pattern) for rule in rules]
    queries = list(dict.fromkeys(query for query in rule_queries if query != MATCH_ALL))
    rule_records = [
        {
            **rule._asdict(),
            "rank": rank,
            "query": None if query == MATCH_ALL else queries.index(query),
        }
        for rank, (rule, query) in enumerate(zip(rules, rule_queries))
    ]
    candidate_rules = nested_literal(rule_records, _RULE_TABLE_TYPE)
    df = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        doc_block_id(F.col("doc_id")).alias("block"),
    )
    if queries:
        index = build_index(df, collect_trigrams(queries)) if index is None else index
        df = Lookup.of(search(index, queries), ["block"]).attach(df, ["doc_id", "text"])
        candidate_rules = F.filter(
            candidate_rules, lambda rule: rule["query"].isNull() | _is_candidate(rule)
        )
    secrets = F.flatten(
        F.array_compact(
            F.transform(
                candidate_rules, lambda rule: _extract_secrets(F.col("text"), rule)
            )
        )
    )
    return df.select("doc_id", F.sort_array(secrets).alias("secrets"))


def _is_candidate(rule: Column) -> Column:
    return (
        F.get("candidates", rule["query"]).bitwiseAND(doc_bitmask(F.col("doc_id"))) != 0
    )


def _extract_secrets(text: Column, rule: Column) -> Column:
    """Return the spans of the rule's secrets in ``text``, or null if the pattern does not match.

    A match's end offset is the cumulative length of all gaps and matches up to and including it.
    """
    pattern = rule["pattern"]
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, pattern, 0)
    end_offsets = prefix_sums(
        F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
    )

    def build_span(span_text: Column, end: Column) -> Column:
        start = (end - F.length(span_text)).alias("start")
        return F.struct(
            start,
            rule["rank"].alias("rank"),
            end.alias("end"),
            rule["kind"].alias("kind"),
        )

    secrets = F.regexp_extract_all(text, pattern, rule["group"])
    spans = F.zip_with(
        F.when(rule["whole_match"], matches).otherwise(secrets), end_offsets, build_span
    )
    valid_spans = F.zip_with(
        secrets,
        spans,
        lambda secret, span: F.when(F.length(secret) >= rule["min_length"], span),
    )
    return F.when(F.rlike(text, pattern), F.array_compact(valid_spans))
