"""Test character models against a Kneser-Ney reference, and language ID on held-out texts and unseen languages."""

import math
import re
import zlib
from collections import Counter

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
from tillcast.llm.kneser_ney import (
    CharacterModel,
    cross_entropies,
    estimate_probabilities,
    ngram_probabilities,
    text_ngrams,
)
from tillcast.llm.language_id import (
    LanguageFitConfig,
    drop_unidentified,
    fit_languages,
    identify_languages,
)
from tillcast.llm.queries import language_report
from tillcast.sources.tables import read_table, create_small_df

TRAINING_TEXTS = [generate_text(80, seed) for seed in range(5)]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(60, seed, lang), lang)
        for seed in range(150)
        for lang in ("north", "south")
    ]
    rows += [rows[0], (None, "silent"), ("123", "digits"), ("ka", None)]
    return create_small_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_languages(labelled)


@pytest.fixture(scope="module")
def characters(spark):
    return fit_character_model(spark, quota=10_000)


@pytest.fixture(scope="module")
def pruned(spark):
    """Return a model pruned to under half of its 4-grams, with counts scaled up so that no 4-gram is rare."""
    return fit_character_model(spark, quota=100, repeats=10**9)


def fit_character_model(spark, quota, repeats=1):
    counts = Counter(text_ngrams(pa.array(TRAINING_TEXTS))[0].view(np.int64).tolist())
    rows = [("north", ngram, n * repeats) for ngram, n in counts.items()]
    probabilities_df = estimate_probabilities(
        create_small_df(spark, rows, "lang string, gram bigint, n bigint"),
        ["lang"],
        quota,
    )
    return CharacterModel.of(probabilities_df.toArrow())


def extract_ngrams(text):
    padded = "\0\0 " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_kneser_ney(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2**-16
    lower_order_prob = reference_kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    interpolated = (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    )
    return (
        interpolated / sum(successor_counts) if successor_counts else lower_order_prob
    )


def test_cross_entropy_matches_reference_kneser_ney(characters):
    counts = Counter(ngram for text in TRAINING_TEXTS for ngram in extract_ngrams(text))
    texts = ["Kate, NIKO!", "", "  x", "12", "жа tenta", "a"]
    expected = [
        sum(
            -math.log2(reference_kneser_ney(counts, g)) / len(extract_ngrams(text))
            for g in extract_ngrams(text)
        )
        for text in texts
    ]
    assert cross_entropies([characters], pa.array(texts))[0][:, 0] == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("context", ["kat", "zka", "zzz"])
def test_conditional_probabilities_sum_to_one(characters, pruned, context):
    packed_context = sum(
        ord(character) << 16 * i for i, character in enumerate(context)
    )
    probabilities = ngram_probabilities(
        [characters, pruned],
        np.arange(2**16, dtype=np.uint64) << 48 | np.uint64(packed_context),
    )
    assert [distribution.sum() for distribution in probabilities] == pytest.approx(
        [1, 1], abs=1e-5
    )


def test_pruning_large_corpus_model_adds_little_in_domain_cross_entropy(
    characters, pruned
):
    assert 2 * len(pruned.levels[-1][0].hashes) < len(characters.levels[-1][0].hashes)
    ((unpruned_entropy, pruned_entropy),), _ = cross_entropies(
        [characters, pruned], pa.array([generate_text(500, 77)])
    )
    assert pruned_entropy < unpruned_entropy + 0.5


def test_zero_quota_model_falls_back_to_uniform_distribution(spark):
    assert (
        cross_entropies([fit_character_model(spark, quota=0)], pa.array(["kata"]))[
            0
        ].item()
        == 16
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    rows = sorted(language_report(spark, corpus_dir).collect())
    docs_by_id = {d["doc_id"]: d for d in read_parquet_rows(corpus_dir)}
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id in sorted(docs_by_id)
    ]
    assert (
        np.mean(
            [
                row.lang_pred == docs_by_id[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and np.mean([row.rejected for row in rows]) < 0.005
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    wrong_label = F.when(is_held_out, "xx").otherwise(F.col("lang"))
    mislabelled_df = read_table(spark, corpus_dir, "documents").withColumn(
        "lang", wrong_label
    )
    mislabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(language_report(spark, str(tmp_path)).collect()) == rows


def test_rejects_unknown_languages_and_non_alphabetic_texts(spark, model):
    known = [
        generate_text(5, 900),
        generate_text(400_000, 901, "south").upper(),
        generate_text(5, 900),
    ]
    unknown = [generate_text(30, 902, "east"), "zxqv wrrp hgj", "\U00020000"]
    non_alphabetic = [None, "", " 12 !? \u0301"]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, known + unknown + non_alphabetic, [1, None, *[1] * 8]
        )
    )
    rows = identify_languages(docs.withColumn("language", F.lit(0)), model).collect()
    assert list(model.models) == ["north", "south"] and all(map(has_own_columns, rows))
    assert [(row.language.lang, row.language.score > 0.9) for row in rows[:2]] == [
        ("north", True),
        ("south", True),
    ]
    assert all(
        row.language.lang in model.models and row.language.score < 0.1
        for row in rows[3:6]
    )
    assert {row.language for row in rows[6:]} == {("und", None, 0.0, True)}
    identified_df = drop_unidentified(docs, model)
    assert [
        row.text for row in identified_df.collect()
    ] == known and identified_df.columns == docs.columns


def test_size_limited_model_keeps_frequent_ngrams(spark, labelled):
    small_model = fit_languages(labelled, LanguageFitConfig(max_grams=300))
    assert [
        100 < len(model.levels[-1][0].hashes) <= 150
        for model in small_model.models.values()
    ] == [True, True]
    assert (
        identify_languages(
            create_documents_df(spark, [generate_text(20, 903, "south")]), small_model
        )
        .first()
        .language.lang
        == "south"
    )


def test_ties_break_alphabetically_and_empty_model_rejects_only_non_alphabetic_texts(
    spark, labelled
):
    tied_model = fit_languages(
        create_small_df(
            spark, [("kata", "b"), ("kata", "a")], "text string, lang string"
        )
    )
    assert (
        identify_languages(create_documents_df(spark, ["kata"]), tied_model)
        .first()
        .language.lang
        == "a"
    )
    empty_model = fit_languages(labelled.limit(0))
    rows = identify_languages(
        create_documents_df(spark, ["kata", "1"]), empty_model
    ).collect()
    assert [row.language for row in rows] == [
        ("und", None, 0.0, False),
        ("und", None, 0.0, True),
    ]
    assert (
        identify_languages(create_documents_df(spark, []), tied_model).collect() == []
    )
