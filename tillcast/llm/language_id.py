"""Language identification using one Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy (bits per character), and is rejected if that exceeds
the language's threshold. N-grams are counted over all labelled texts, and thresholds are calibrated on a holdout set
using trial models fitted without it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import map_text_slices, matrix_to_list_array, iter_text_slices
from tillcast.llm.columns import nested_literal, unique_column_name
from tillcast.llm.kneser_ney import (
    SYMBOL_BITS,
    CharacterModel,
    cross_entropies,
    estimate_probabilities,
    text_ngrams,
)
from tillcast.sources.scratch import materialize

UNDETERMINED = "und"

# A task aggregates its buffered counts above this many rows, and flushes them if more than half this many remain.
MAX_COUNTS_PER_TASK = 1_000_000


class LanguageFitConfig(NamedTuple):
    """Model size and calibration settings for ``fit_languages``.

    The model sent to tasks has at most ``max_grams`` n-grams of each order, split equally across languages. One in
    ``calibrate_on`` texts is held out to calibrate the thresholds, which reject at most a ``false_rejections`` fraction
    of the holdout texts.
    """

    max_grams: int = 2_000_000
    calibrate_on: int = 16
    false_rejections: float = 0.001


class LanguageModel(NamedTuple):
    """Per-language character models and rejection thresholds, in bits per character."""

    models: dict[str, CharacterModel]
    limits: dict[str, float]


def fit_languages(
    docs: DataFrame, config: LanguageFitConfig = LanguageFitConfig()
) -> LanguageModel:
    """Fit a language model on all rows with non-null ``text`` and ``lang``.

    Rows are not deduplicated. Empty input produces a model with no languages.
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(config.calibrate_on)) == 0
    labelled = docs.select("lang", "text").dropna().withColumn("held_back", is_holdout)
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, n bigint, n_trial bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(
            F.sum("n").alias("n"), F.sum("n_trial").alias("n_trial")
        )
    )
    probabilities = materialize(
        _estimate_full_and_trial_models(counts, config.max_grams)
    )
    thresholds = _calibrate_thresholds(
        labelled.filter("held_back"),
        _load_character_models(probabilities.filter("is_trial")),
        config.false_rejections,
    )
    models = _load_character_models(probabilities.filter("NOT is_trial"))
    fallback_threshold = max(thresholds.values(), default=SYMBOL_BITS / 2)
    return LanguageModel(
        models,
        {language: thresholds.get(language, fallback_threshold) for language in models},
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct: predicted ``lang``, ``bits`` per character, a ``score`` from 0 to 1, and ``rejected``.

    Only the text is used, without truncation. Ties go to the first language in code point order. A text that is null,
    empty or has no letters is labelled ``und``, scores 0 and is rejected. A model with no languages labels every text
    ``und`` but rejects no additional texts. Rows are scored independently, so ids may be null or duplicated. An
    existing ``language`` column is replaced and all other columns are preserved. Empty input returns an empty result.
    """
    result_schema = "lang string, bits double, score double, rejected boolean"
    return docs.withColumn(
        "language",
        map_text_slices(lambda texts: _predict_languages(model, texts), result_schema),
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving all columns unchanged."""
    rejected_col = unique_column_name(docs, "rejected")
    is_rejected = map_text_slices(
        lambda texts: _predict_languages(model, texts).field("rejected"), "boolean"
    )
    return (
        docs.withColumn(rejected_col, is_rejected)
        .filter(~F.col(rejected_col))
        .drop(rejected_col)
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    language = np.full(len(texts), UNDETERMINED, object)
    best_bits = np.zeros(len(texts))
    score = np.zeros(len(texts))
    is_scorable = has_letter & bool(model.models)
    rejected = ~has_letter
    if is_scorable.any():
        bits, lengths = cross_entropies(
            list(model.models.values()), texts.filter(is_scorable)
        )
        best_index = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        excess_bits = (
            min_bits
            - np.array([model.limits[name] for name in model.models])[best_index]
        )
        # Characters are highly correlated, so scale the evidence between languages by the square root of the length.
        posterior = 1 / np.exp2(
            (min_bits[:, None] - bits) * np.sqrt(lengths)[:, None]
        ).sum(axis=1)
        language[is_scorable], best_bits[is_scorable] = (
            np.array(list(model.models), object)[best_index],
            min_bits,
        )
        score[is_scorable], rejected[is_scorable] = (
            posterior * (1 - np.tanh(excess_bits)) / 2,
            excess_bits > 0,
        )
    fields = [
        pa.array(language, pa.string()),
        pa.array(best_bits, mask=~is_scorable),
        score,
        rejected,
    ]
    return pa.StructArray.from_arrays(fields, ["lang", "bits", "score", "rejected"])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count 4-grams per language within one task: ``n`` over all texts, ``n_trial`` excluding the holdout set."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        by_gram = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        return by_gram.aggregate([("n", "sum"), ("n_trial", "sum")]).rename_columns(
            tables[0].column_names
        )

    pending = []
    for batch in batches:
        for language, is_holdout in set(
            zip(batch["lang"].to_pylist(), batch["held_back"].to_pylist())
        ):
            group_mask = pc.and_(
                pc.equal(batch["lang"], language),
                pc.equal(batch["held_back"], is_holdout),
            )
            for texts in iter_text_slices([batch["text"].filter(group_mask)]):
                ngrams, n = np.unique(
                    text_ngrams(texts)[0].view(np.int64), return_counts=True
                )
                labels = pa.repeat(language, len(n))
                pending.append(
                    pa.table(
                        {
                            "lang": labels,
                            "gram": ngrams,
                            "n": n,
                            "n_trial": n * (not is_holdout),
                        }
                    )
                )
                if sum(map(len, pending)) > MAX_COUNTS_PER_TASK:
                    pending = [merge_counts(pending)]
                    if len(pending[0]) > MAX_COUNTS_PER_TASK // 2:
                        yield from pending.pop().to_batches()
    if pending:
        yield from merge_counts(pending).to_batches()


def _estimate_full_and_trial_models(counts: DataFrame, max_grams: int) -> DataFrame:
    """Estimate n-gram probabilities for each language's full and trial models, flagging the latter ``is_trial``."""
    quota = max_grams // max(counts.select("lang").distinct().count(), 1)
    stacked_counts = counts.selectExpr(
        "lang", "gram", "stack(2, false, n, true, n_trial) AS (is_trial, n)"
    ).filter("n > 0")
    return estimate_probabilities(stacked_counts, ["is_trial", "lang"], quota)


def _load_character_models(probabilities: DataFrame) -> dict[str, CharacterModel]:
    table = probabilities.drop("is_trial").toArrow()
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    return {
        name: CharacterModel.of(table.filter(pc.equal(table["lang"], name)))
        for name in languages
    }


def _calibrate_thresholds(
    holdout: DataFrame, models: dict[str, CharacterModel], false_rejection_rate: float
) -> dict:
    """Return each language's threshold: the midpoint of the median cross-entropies of its own and unknown-language texts.

    Reversed text is the proxy for an unknown language. Another known language would be unsuitable, because corpora
    quote each other. The threshold is raised if it would exceed ``false_rejection_rate`` on the language's own texts.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        forward_bits, _ = cross_entropies(list(models.values()), texts)
        reversed_bits, _ = cross_entropies(
            list(models.values()), pc.utf8_reverse(texts)
        )
        fields = [
            matrix_to_list_array(forward_bits.round(2)),
            reversed_bits.min(axis=1, initial=SYMBOL_BITS).round(2),
        ]
        return pa.StructArray.from_arrays(fields, ["by_language", "unknown"])

    language_index = (
        F.array_position(
            nested_literal(list(models), "array<string>"), F.col("lang")
        ).cast("int")
        - 1
    )
    sanitized = holdout.withColumn("text", F.make_valid_utf8("text"))
    scored = sanitized.select(
        "lang",
        map_text_slices(score_texts, "by_language array<double>, unknown double").alias(
            "bits"
        ),
    )
    label_bits = F.get("bits.by_language", language_index)
    correctly_classified = scored.filter(
        (label_bits > 0) & (label_bits == F.array_min("bits.by_language"))
    )
    # Cross-entropies are rounded, so these exact percentiles buffer few distinct values regardless of the row count.
    threshold = F.greatest(
        (F.median(label_bits) + F.median("bits.unknown")) / 2,
        F.percentile(label_bits, 1 - false_rejection_rate),
    )
    return dict(correctly_classified.groupBy("lang").agg(threshold).collect())
