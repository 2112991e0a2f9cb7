"""Tests for the string kernel against its definition and for the SVM on held-out texts. The insults are fictional."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    has_own_columns,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillcast.llm.linear_fits import fit_squared_hinge
from tillcast.llm.queries import toxicity_report
from tillcast.llm.string_kernel import WORD_ENCODING, Sentences, SubsequenceKernel
from tillcast.llm.toxicity import ToxicityFitConfig, fit_toxicity, score_toxicity
from tillcast.sources.tables import read_table, create_small_df

INSULTS = ["grumwort", "splodger", "fuzzbrain"]
LABELS = "doc_id bigint, toxic int"


def generate_text_with_insults(seed, insults):
    words = generate_text(60, seed).split()
    rng = random.Random(seed)
    for insult in insults:
        words.insert(rng.randrange(60), insult)
    return " ".join(words)


def scores(spark, model, texts):
    return [
        row.toxicity
        for row in score_toxicity(create_documents_df(spark, texts), model).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text_with_insults(
            i, random.Random(i).choices(INSULTS, k=2 * (i % 4 == 0))
        )
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(402)] + [
        (0, 1),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*texts, None, ""])
    ).withColumn("toxic", F.lit(1))
    return fit_toxicity(
        docs,
        with_conflicting_columns(create_small_df(spark, labels, LABELS)),
        ToxicityFitConfig(max_docs=250),
    )


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(length=4, max_gaps=5, decay=0.5, degree=1)],
)
def test_kernel_matches_brute_force_subsequence_enumeration(kernel):
    def compute_weights(word):
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), kernel.length):
            gaps = indices[-1] - indices[0] + 1 - kernel.length
            weights["".join(padded[i] for i in indices)] += kernel.decay**gaps * (
                gaps <= kernel.max_gaps
            )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    def cosine_similarity(first, second):
        return sum(
            weight * compute_weights(second).get(key, 0)
            for key, weight in compute_weights(first).items()
        )

    words = ["a", "cat", "cart", "banana", "bandana", "жажа"]
    expected = [
        [cosine_similarity(first, second) ** kernel.degree for second in words]
        for first in words
    ]
    encoded = [word.encode(WORD_ENCODING) for word in words]
    assert kernel.between(encoded, encoded) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_sentence_splitting_joins_spelled_out_words_and_respects_document_boundaries():
    sentences = Sentences.of(
        pa.array(["You F.o.o, b a r. Then\nnext a", "", "b 12", "go " * 40])
    )
    words = [word.decode(WORD_ENCODING) for word in sentences.words[sentences.word_at]]
    assert words[:7] == ["you", "foo", "bar", "then", "next", "a", "b"]
    assert list(zip(sentences.starts, sentences.text_of)) == [
        (0, 0),
        (3, 0),
        (4, 0),
        (6, 2),
        (7, 3),
        (39, 3),
    ]


def test_svm_fit_minimizes_squared_hinge_objective():
    features = np.random.default_rng(0).normal(size=(300, 5))
    labels = np.sign(features[:, 0] + features[::-1, 1] / 2) * (np.arange(300) % 7 > 0)
    weights = fit_squared_hinge(features, labels, cost=2.0)
    slack = np.maximum(1 - labels * (features @ weights), 0)
    assert weights == pytest.approx(2 * 2.0 * (labels * slack) @ features)


def test_detects_obfuscated_insults_without_flagging_clean_texts(spark, model):
    variants = [
        INSULTS[:2],
        ["g r u m w o r t", "s.p.l.o.d.g.e.r"],
        ["GRUM*WORT", "fuzz\u200bbrain"],
    ]
    variants.append(["gruumwort", "sploxdger"])
    assert (
        min(
            scores(
                spark,
                model,
                [
                    generate_text_with_insults(500 + i, insults)
                    for i, insults in enumerate(variants)
                ],
            )
        )
        > 0.7
    )
    assert (
        max(scores(spark, model, [generate_text(60, seed) for seed in range(600, 700)]))
        < 0.2
    )


def test_scores_edge_case_rows(spark, model):
    clean_text = generate_text(200_000, 1)
    texts = [
        None,
        "",
        "?!",
        clean_text,
        "k" * 500_000,
        clean_text + " grumwort" * 5000,
        "grumwort splodger",
        "grumwort splodger",
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * 8)
    ).withColumn("toxicity", F.lit("stale"))
    rows = score_toxicity(docs, model).collect()
    assert [0 <= row.toxicity < 0.7 for row in rows] == [True] * 5 + [
        False
    ] * 3 and all(map(has_own_columns, rows))
    assert (
        rows[0].toxicity == rows[1].toxicity
        and rows[-1] == rows[-2]
        and scores(spark, model, []) == []
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([0, 0], 0, 0.3), ([1, 1], 0.7, 1)]
)
def test_fit_handles_single_class_or_empty_labels(spark, labels, low, high):
    model = fit_toxicity(
        create_documents_df(spark, ["kata", "teno"]),
        create_small_df(spark, enumerate(labels), LABELS),
    )
    assert all(low <= score <= high for score in scores(spark, model, ["kata", None]))


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    rows = sorted(toxicity_report(spark, corpus_dir).collect())
    ids = sorted(doc["doc_id"] for doc in read_parquet_rows(corpus_dir))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in ids
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    true_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_parquet_rows(corpus_dir, "labels")
    }
    held_out = [row for row in rows if row.held_out]
    false_positive_rate, recall = (
        np.mean(
            [row.predicted for row in held_out if true_labels.get(row.doc_id) == label]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.03 and recall > 0.75

    is_held_out = (
        F.col("doc_id").isin([row.doc_id for row in rows if row.held_out]).cast("int")
    )
    flipped_labels = read_table(spark, corpus_dir, "labels").withColumn(
        "toxic", F.abs(is_held_out - F.col("toxic"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, corpus_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rerun_rows = sorted(toxicity_report(spark, str(tmp_path)).collect())
    assert [row.score for row in rerun_rows] == pytest.approx(
        [row.score for row in rows], abs=1e-3
    )
