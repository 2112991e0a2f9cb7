"""Test the keyword-prefiltered license scan against running every rule on every text. All notices are synthetic."""

import random
import re
from re import _parser as syntax

import pytest

from tests.compare import get_executed_plan
from tests.llm.corpus import (
    create_documents_df,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillcast.llm.license_rules import LICENSE_RULES, LicenseRule
from tillcast.llm.license_scan import scan_licenses
from tillcast.llm.queries import license_report

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_positions(phrase, words):
    return [i for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase]


def reference_license_scan(text):
    """Return the retained and suppressed detections as lists of ``(start, end, rule index)`` tuples."""
    normalised_text = " " + " ".join(words_of(text)) + " "
    detections = []
    for rule_index, rule in enumerate(LICENSE_RULES):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalised_text):
            detections.append(
                (
                    normalised_text.count(" ", 0, match.start()),
                    normalised_text.count(" ", 0, match.end()),
                    rule_index,
                )
            )

    def rank(detection):
        return (
            -LICENSE_RULES[detection[2]].priority,
            detection[0] - detection[1],
            detection[2],
        )

    suppressed = {
        d
        for d in detections
        for other in detections
        if other[0] < d[1] and d[0] < other[1] and rank(other) < rank(d)
    }
    return sorted(set(detections) - suppressed), sorted(suppressed)


def generate_matching_text(parsed_pattern, rng):
    """Generate a random string that matches a parsed regex pattern."""

    def generate_fragment(opcode, argument):
        match str(opcode):
            case "LITERAL":
                return chr(argument)
            case "RANGE":
                return chr(rng.randint(*argument))
            case "IN":
                return generate_fragment(*rng.choice(argument))
            case "BRANCH":
                return generate_matching_text(rng.choice(argument[1]), rng)
            case "MAX_REPEAT" | "MIN_REPEAT":
                return generate_matching_text(
                    list(argument[2]) * rng.randint(argument[0], min(argument[1], 3)),
                    rng,
                )
        return "x"

    return "".join(generate_fragment(*node) for node in parsed_pattern)


def spans(detections):
    return [
        (detection.start, detection.end, detection.rule) for detection in detections
    ]


def test_every_rule_match_contains_a_rule_keyword():
    rng = random.Random(0)
    assert len(LICENSE_RULES) == len({rule.pattern for rule in LICENSE_RULES}) > 200
    for rule in LICENSE_RULES:
        for example in {
            generate_matching_text(syntax.parse(rule.pattern), rng) for _ in range(60)
        }:
            assert words_of(example) == example.split(" ") and set(rule.keywords) & set(
                words_of(example)
            ), example


def test_prefilter_and_suppression_match_brute_force(spark):
    rng = random.Random(1)
    examples = [
        generate_matching_text(syntax.parse(rule.pattern), rng)
        for rule in LICENSE_RULES * 2
    ]
    rng.shuffle(examples)
    texts = [" ".join(examples[i::60]).title() for i in range(60)]
    texts = [
        re.sub(" ", lambda _: rng.choice([" ", " ", "-", ",\n * "]), text)
        for text in texts
    ]
    for row in scan_licenses(create_documents_df(spark, texts)).collect():
        assert (spans(row.detections), spans(row.suppressed)) == reference_license_scan(
            texts[row.doc_id]
        )


def test_prefers_most_specific_license(spark):
    cases = {
        "Under the GNU Lesser General Public License, version 2.1.": ["lgpl-2.1"],
        "GNU Affero General Public License": ["agpl"],
        "Licensed under CC BY-NC-SA 4.0; parts are CC BY.": ["cc-by-nc-sa", "cc-by"],
        "SPDX-License-Identifier: Apache-2.0 OR BSD-3-Clause": [
            "apache-2.0",
            "bsd-3-clause",
        ],
        "Er kommt mit dem Zug. A general public meeting; soccer by day.": [],
    }
    rows = scan_licenses(create_documents_df(spark, cases)).collect()
    assert [[detection.label for detection in row.detections] for row in rows] == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("inner_priority", "standing"), [(1, ["outer"]), (2, ["outer"]), (3, ["inner"])]
)
def test_nested_detection_is_retained_only_with_higher_priority(
    spark, inner_priority, standing
):
    rules = [
        LicenseRule("inner", ("b",), "b c", inner_priority, 1.0),
        LicenseRule("outer", ("a",), "a b c", 2, 1.0),
    ]
    assert [
        detection.label
        for detection in scan_licenses(create_documents_df(spark, ["a b c"]), rules)
        .first()
        .detections
    ] == standing


def test_report_counts_all_occurrences_of_common_phrases(spark, corpus_dir, tmp_path):
    edge_cases = [
        None,
        "",
        "#1 CC_BY cc cc by; by",
        "ccby Écc by cc byÉ",
        "\u0130cc by \u212a ALL rights\nreserved",
    ]
    edge_cases.append("cc by " * 50_000)
    texts = [
        *edge_cases,
        *edge_cases[2:4],
        "lesser general public license",
        *(doc["text"] for doc in read_parquet_rows(corpus_dir)),
    ]
    with_conflicting_columns(create_documents_df(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = license_report(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report_df))
    for row, words in zip(
        report_df.orderBy("doc_id").collect(), map(words_of, texts), strict=True
    ):
        label_by_position = {
            position: label
            for phrase, label in PHRASES.items()
            for position in find_phrase_positions(phrase, words)
        }
        labels = ",".join(sorted(set(label_by_position.values())))
        expected = (
            len(words),
            len(label_by_position),
            min(label_by_position, default=None),
            max(label_by_position, default=None),
            labels,
        )
        assert row[1:6] == expected and set(label_by_position.values()) <= set(
            row.labels.split(",")
        )
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = scan_licenses(
        create_documents_df(spark, ["cc by", "cc by", None], [None, None, 1])
    ).collect()
    assert [(row.doc_id, row.n_words, len(row.detections)) for row in rows] == [
        (None, 2, 1),
        (None, 2, 1),
        (1, 0, 0),
    ]
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
