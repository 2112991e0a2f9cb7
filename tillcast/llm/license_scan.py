"""Detect licence statements with ordered signature rules, using only DataFrame operations and no shuffle.

A single pass over each text's words prefilters the rules by keyword, and only the candidate rules are evaluated.
Overlapping detections are resolved by priority, and a detection contained in another of equal priority is suppressed.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import nested_literal, let, text_or_empty
from tillcast.llm.license_rules import LICENSE_RULES, LicenseRule

# A word is a run of any characters except ASCII punctuation, whitespace and control characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_RULE_TABLE_TYPE = (
    "array<struct<rule: int, label: string, keywords: array<string>, pattern: string, priority: int, "
    "confidence: double>>"
)


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the retained ``detections`` and the ``suppressed`` ones for each input row.

    A detection has zero-based word offsets ``start`` and ``end`` (exclusive), a ``rule`` index into ``rules``, and the
    rule's ``label``, ``priority`` and ``confidence``. It is suppressed if it overlaps a detection that ranks above it,
    ordering by highest priority, then longest span, then earliest rule. Only A to Z are lowercased for matching.

    A null or empty text has no words and no detections, and long texts are not truncated. Rows are scanned
    independently, so ids may be null or duplicated. Other columns are ignored. Empty input returns an empty result.
    """
    entries = [
        {**rule._asdict(), "rule": index, "pattern": _build_positional_pattern(rule)}
        for index, rule in enumerate(rules)
    ]
    rule_table = nested_literal(entries, _RULE_TABLE_TYPE)
    keywords = nested_literal(
        sorted({keyword for rule in rules for keyword in rule.keywords}),
        "array<string>",
    )

    # Unicode lowercasing is faster than ASCII-only and still finds every keyword, which is all the prefilter needs.
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    tokenized = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "words", words
    )
    tokenized = tokenized.withColumn(
        "open_rules",
        let(
            F.array_intersect("words", keywords),
            lambda found: _select_candidate_rules(rule_table, found),
        ),
    )
    detections = _find_detections(F.col("text"), F.col("open_rules"))
    resolved = tokenized.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        let(detections, _resolve_overlaps).alias("found"),
    )
    return resolved.select("doc_id", "n_words", "found.detections", "found.suppressed")


def _select_candidate_rules(rule_table: Column, found: Column) -> Column:
    candidates = F.filter(
        rule_table, lambda rule: F.arrays_overlap(rule["keywords"], found)
    )
    return F.when(F.size(found) > 0, candidates).otherwise(F.array())


def _build_positional_pattern(rule: LicenseRule) -> str:
    """Rewrite the rule's pattern for indexed text such as `` gnu#7 gpl#8``, so matches include their word offsets."""
    return " (?:" + rule.pattern.replace(" ", r"(?:#\d+ )") + r")#\d+"


def _find_detections(text: Column, rules: Column) -> Column:
    words = F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    )
    indexed_text_expr = F.array_join(
        F.transform(
            words, lambda word, index: F.concat(F.lit(" "), word, F.lit("#"), index)
        ),
        "",
    )

    def match_rule(indexed_text: Column, rule: Column) -> Column:
        def build_detection(match: Column) -> Column:
            return F.struct(
                F.regexp_extract(match, r"#(\d+)", 1).cast("int").alias("start"),
                (F.substring_index(match, "#", -1).cast("int") + 1).alias("end"),
                *(
                    rule[name].alias(name)
                    for name in ("rule", "label", "priority", "confidence")
                ),
            )

        return F.transform(
            F.regexp_extract_all(indexed_text, rule["pattern"], 0), build_detection
        )

    def match_all_rules(indexed_text: Column) -> Column:
        return F.sort_array(
            F.flatten(F.transform(rules, lambda rule: match_rule(indexed_text, rule)))
        )

    return let(F.when(F.size(rules) > 0, indexed_text_expr), match_all_rules)


def _resolve_overlaps(found: Column) -> Column:
    """Split detections into retained and suppressed, sorting per-word entries to avoid pairwise comparisons."""

    def build_word_entries(detection: Column, index: Column) -> Column:
        sort_key = (
            -detection["priority"],
            detection["start"] - detection["end"],
            detection["rule"],
        )
        word_offsets = F.sequence(detection["start"], detection["end"] - 1)
        return F.transform(
            word_offsets, lambda offset: F.array(offset, *sort_key, index)
        )

    def find_suppressed_indices(sorted_entries: Column) -> Column:
        suppressed_entries = F.filter(
            sorted_entries,
            lambda entry, index: F.get(sorted_entries, index - 1)[0] == entry[0],
        )
        return F.sort_array(
            F.array_distinct(F.transform(suppressed_entries, lambda entry: entry[4]))
        )

    def split_detections(suppressed_indices: Column) -> Column:
        retained_indices = F.array_except(
            F.transform(found, lambda _, index: index), suppressed_indices
        )
        return F.struct(
            F.transform(retained_indices, lambda index: F.get(found, index)).alias(
                "detections"
            ),
            F.transform(suppressed_indices, lambda index: F.get(found, index)).alias(
                "suppressed"
            ),
        )

    return let(
        let(
            F.sort_array(F.flatten(F.transform(found, build_word_entries))),
            find_suppressed_indices,
        ),
        split_detections,
    )
