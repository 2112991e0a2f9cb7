"""Toxicity scoring with a subsequence string-kernel support vector machine (SVM) and Nystrom landmarks.

The SVM is trained on sentences using multiple-instance learning (Andrews et al., 2002). All sentences in a clean
document are clean; labels for those in a toxic document are inferred by alternately fitting and relabelling. The kernel
counts subsequences, and toxic sentences are augmented with a character inserted into their insults, so obfuscated
insults are still detected. Logistic regression maps a document's length and flagged word count to its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import (
    map_text_slices,
    lengths_to_offsets,
    iter_row_slices,
    matrix_to_list_array,
)
from tillcast.llm.linear_fits import sigmoid, fit_logistic, fit_squared_hinge
from tillcast.llm.string_kernel import (
    WORD_ENCODING,
    WORD_BATCH_SIZE,
    Sentences,
    SubsequenceKernel,
)
from tillcast.sources.scratch import materialize, stage_and_measure

MAX_CACHED_WORDS = 400_000
MAX_LANDMARK_LETTERS = 64

# Kernel thresholds for pooling a word's counts with a landmark's, and for treating the word as that landmark.
RELATED, SAME_WORD = 0.3, 0.5
# A landmark is a suspect word if the z-score of its excess frequency in toxic documents is above this threshold.
SUSPECT_THRESHOLD = 2.0
# A word's contribution to the flagged word count rises linearly from 0 at the first margin to 1 at the second.
RELABEL_MARGINS = (-0.5, 0.75)
# For texts with at least this many words, only the fraction of flagged words matters.
MIN_WORDS_FOR_DENSITY = 2000

_EXAMPLE_SCHEMA = "sentence bigint, toxic boolean, is_copy boolean, suspect boolean, features array<float>"
_EXAMPLE_COLUMNS = [field.split()[0] for field in _EXAMPLE_SCHEMA.split(",")]


class ToxicityFitConfig(NamedTuple):
    """Training parameters for the toxicity model.

    At most ``max_docs`` labelled documents per class are sampled by id hash. From these, the SVM is trained on at most
    ``max_sentences`` sentences per class, shortest documents first because their labels are the most informative per
    sentence. Landmarks are up to ``suspects`` words typical of toxic documents, selected from ``candidates`` words,
    plus up to ``suspects`` similar clean words. ``cost`` is the penalty for a margin violation.
    """

    max_docs: int = 3000
    max_sentences: int = 20_000
    suspects: int = 128
    candidates: int = 1024
    cost: float = 1.0
    relabellings: int = 1
    kernel: SubsequenceKernel = SubsequenceKernel()


class SentenceClassifier:
    """A fitted SVM. A sentence's margin is ``bias`` plus its weighted kernel values against the landmarks."""

    def __init__(
        self,
        kernel: SubsequenceKernel,
        landmarks: list[bytes],
        weights: np.ndarray,
        bias: float,
    ):
        self.kernel = kernel
        self.landmarks = landmarks
        self.weights = weights
        self.bias = bias
        self.known_words: dict[bytes, float] = {}

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return calibration features per text: intercept, log flagged word count, log length in hundreds of words."""
        sentences = Sentences.of(texts)
        word_scores = np.interp(self._margins(sentences.words), RELABEL_MARGINS, (0, 1))
        n_flagged = np.bincount(
            sentences.text_of,
            np.add.reduceat(word_scores[sentences.word_at], sentences.starts),
            len(texts),
        )
        n_words = np.bincount(
            sentences.text_of,
            np.diff(sentences.starts, append=len(sentences.word_at)),
            len(texts),
        )
        scale = MIN_WORDS_FOR_DENSITY / np.maximum(n_words, MIN_WORDS_FOR_DENSITY)
        return np.column_stack(
            [
                np.ones(len(texts)),
                np.log1p(scale * n_flagged),
                np.log1p(scale * n_words / 100),
            ]
        )

    def _margins(self, words: np.ndarray) -> np.ndarray:
        """Return the margin of each word when scored as a one-word sentence."""
        cache = self.known_words
        if len(cache) > MAX_CACHED_WORDS:
            cache.clear()
        uncached_words = [word for word in words if word not in cache]
        chunks = (
            (rows @ self.weights).tolist()
            for rows in self.kernel.in_chunks(uncached_words, self.landmarks)
        )
        cache.update(
            zip(uncached_words, (value for chunk in chunks for value in chunk))
        )
        return self.bias + np.fromiter(map(cache.get, words), float, len(words))


class ToxicityModel(NamedTuple):
    """A sentence classifier and the logistic regression coefficients for its document-level features."""

    machine: SentenceClassifier
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityFitConfig = ToxicityFitConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Label rows with nulls are ignored, duplicates count once, and conflicts resolve to toxic. If either class has no
    words, no word is ever flagged. With no labels at all, every text scores 0.5.
    """
    sample_df = materialize(_sample_labelled_documents(docs, labels, config.max_docs))
    classifier = _fit_sentence_classifier(
        materialize(_extract_distinct_sentences(sample_df)), config
    )
    features_expr = map_text_slices(
        lambda texts: matrix_to_list_array(classifier.evidence(texts)), "array<double>"
    )
    examples = sample_df.select("toxic", features_expr.alias("evidence")).toArrow()
    features = examples["evidence"].combine_chunks().flatten().to_numpy().reshape(-1, 3)
    calibration = fit_logistic(features, examples["toxic"].to_numpy())
    if calibration[2] > 0:
        # Refit without length: it may offset a few flagged words, but must never raise the score on its own.
        calibration = fit_logistic(features * [1, 1, 0], examples["toxic"].to_numpy())
    return ToxicityModel(classifier, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the text would be labelled toxic.

    Only the text is used, and it is not truncated. Null or empty texts score as short texts with no flagged words. Rows
    are scored independently, so ids may be null or duplicated and identical texts get the same score. An existing
    ``toxicity`` column is overwritten and all others are preserved. Empty input returns an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(model.machine.evidence(texts) @ model.calibration).round(6)
        )

    return docs.withColumn("toxicity", map_text_slices(score_batch, "double"))


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = _limit_per_class(
        doc_labels, max_docs, F.xxhash64("doc_id"), "doc_id"
    )
    return (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(materialize(sampled_labels)), "doc_id")
        .distinct()
    )


def _limit_per_class(df: DataFrame, n_rows: int, *order_by: Column | str) -> DataFrame:
    toxic_df, clean_df = (
        df.filter(F.col("toxic") == label).orderBy(*order_by).limit(n_rows)
        for label in (True, False)
    )
    return toxic_df.union(clean_df)


def _extract_distinct_sentences(sample_df: DataFrame) -> DataFrame:
    """Return distinct sentences per class as ``words``, with their shortest document's ``length`` and ``doc_id``."""

    def tokenize(texts: pa.Array) -> pa.Array:
        tokenized = Sentences.of(texts)
        words = pa.array(tokenized.words, pa.binary()).take(tokenized.word_at)
        sentences = pa.ListArray.from_arrays(
            np.append(tokenized.starts, len(words)).astype(np.int32), words
        )
        sentence_counts = np.bincount(tokenized.text_of, minlength=len(texts))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sentence_counts).astype(np.int32), sentences
        )

    document = F.struct(F.length("text").alias("length"), "doc_id").alias("document")
    tokenized_df = sample_df.select(
        "toxic",
        document,
        map_text_slices(tokenize, "array<array<binary>>").alias("sentences"),
    )
    sentences_df = tokenized_df.select(
        "toxic", "document", F.explode("sentences").alias("words")
    )
    return (
        sentences_df.groupBy("toxic", "words")
        .agg(F.min("document").alias("first"))
        .select("toxic", "words", "first.*")
    )


def _fit_sentence_classifier(
    sentences_df: DataFrame, config: ToxicityFitConfig
) -> SentenceClassifier:
    suspects, hard_negatives = _select_landmarks(sentences_df, config)
    landmarks = suspects + hard_negatives
    kernel = config.kernel
    if not suspects:
        return SentenceClassifier(kernel, [], np.zeros(0), -1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.between(landmarks, landmarks).astype(float)
    )
    nystrom = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, WORD_BATCH_SIZE):
            yield from _build_training_examples(
                batch, kernel, landmarks, len(suspects), nystrom
            )

    keyed_df = sentences_df.withColumn("sentence", F.xxhash64("toxic", "words"))
    train_df = _limit_per_class(
        keyed_df, config.max_sentences, "length", "sentence"
    ).select("sentence", "toxic", "words")
    coefficients = _fit_with_relabelling(
        train_df.mapInArrow(featurize, _EXAMPLE_SCHEMA).toArrow(), config
    )
    return SentenceClassifier(
        kernel, landmarks, nystrom @ coefficients[:-1], float(coefficients[-1])
    )


def _build_training_examples(
    batch: pa.RecordBatch,
    kernel: SubsequenceKernel,
    landmarks: list[bytes],
    n_suspects: int,
    nystrom: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield Nystrom features for the sentences, then for copies of the toxic ones with suspect words obfuscated."""
    encoded = batch["words"].flatten().dictionary_encode()
    offsets = batch["words"].offsets.to_numpy()
    words = encoded.dictionary.to_numpy(False)
    word_idx = encoded.indices.to_numpy()
    starts = offsets[:-1] - offsets[0]
    original_values = kernel.between(words, landmarks)
    is_suspect = original_values[:, :n_suspects].max(axis=1) > SAME_WORD
    obfuscated_values = original_values.copy()
    obfuscated_values[is_suspect] = kernel.between(
        [_obfuscate_word(word) for word in words[is_suspect]], landmarks
    )
    has_suspect = np.logical_or.reduceat(is_suspect[word_idx], starts)
    for is_copy, kernel_values in ((False, original_values), (True, obfuscated_values)):
        features = np.column_stack(
            [
                np.add.reduceat(kernel_values[word_idx], starts) @ nystrom,
                np.ones(len(batch)),
            ]
        )
        columns = [
            np.full(len(batch), is_copy),
            has_suspect,
            matrix_to_list_array(features.astype(np.float32)),
        ]
        examples = pa.record_batch(
            [batch["sentence"], batch["toxic"], *columns], _EXAMPLE_COLUMNS
        )
        yield examples.filter(batch["toxic"]) if is_copy else examples


def _fit_with_relabelling(examples: pa.Table, config: ToxicityFitConfig) -> np.ndarray:
    """Alternate between fitting the SVM and relabelling sentences from toxic documents.

    Those containing a suspect word start out as positive. Augmented copies inherit the label of their original.
    """
    sentence_ids, in_toxic_doc, is_copy, is_positive = (
        examples[name].to_numpy() for name in _EXAMPLE_COLUMNS[:-1]
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    for _ in range(config.relabellings + 1):
        is_positive = np.isin(sentence_ids, sentence_ids[is_positive & ~is_copy])
        coefficients = fit_squared_hinge(
            features, np.where(in_toxic_doc, is_positive, -1), config.cost
        )
        is_positive = features @ coefficients > 0
    return coefficients


def _select_landmarks(
    sentences_df: DataFrame, config: ToxicityFitConfig
) -> tuple[list[bytes], list[bytes]]:
    """Return the suspect words and the clean words most similar to them (hard negatives)."""
    doc_words_df = sentences_df.select(
        "toxic", "doc_id", F.explode("words").alias("word")
    ).distinct()
    counts_df = doc_words_df.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    words_df, totals = stage_and_measure(
        counts_df, toxic=F.sum("toxic"), clean=F.sum("clean")
    )
    if not (totals["toxic"] and totals["clean"]):
        return [], []
    ratio = totals["toxic"] / totals["clean"]
    kernel = config.kernel
    observed = F.col("toxic")
    expected = F.col("clean") * ratio

    def collect_top_words(df: DataFrame, score: Column, n_words: int) -> list[bytes]:
        eligible_df = df.filter(F.length("word") <= 4 * MAX_LANDMARK_LETTERS)
        return [
            bytes(row.word)
            for row in eligible_df.orderBy(score.desc(), F.xxhash64("word"))
            .limit(n_words)
            .collect()
        ]

    def pool_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pool statistics over similar words, since a rare insult is only significant together with its variants."""
        for batch in iter_row_slices(batches, 4 * WORD_BATCH_SIZE):
            kernel_values = kernel.between(batch["word"].to_pylist(), candidates)
            word_idx, candidate_idx = np.nonzero(kernel_values > RELATED)
            weights = kernel_values[word_idx, candidate_idx].astype(float)
            excess = np.bincount(
                candidate_idx,
                weights * batch["excess"].to_numpy()[word_idx],
                len(candidates),
            )
            variance = np.bincount(
                candidate_idx,
                weights**2 * batch["variance"].to_numpy()[word_idx],
                len(candidates),
            )
            yield pa.record_batch(
                {"word": candidates, "excess": 1.0 * excess, "variance": 1.0 * variance}
            )

    @F.arrow_udf("float")
    def max_suspect_similarity(batch: pa.Array) -> pa.Array:
        return pa.array(
            kernel.between(batch.to_pylist(), suspects).max(axis=1, initial=0)
        )

    candidates = collect_top_words(
        words_df, F.sqrt(observed) - F.sqrt(expected + ratio), config.candidates
    )
    if not candidates:
        return [], []
    moments_df = words_df.withColumns(
        {"excess": observed - expected, "variance": observed + (1 + ratio) * expected}
    )
    pooled = moments_df.mapInArrow(
        pool_moments, "word binary, excess double, variance double"
    ).groupBy("word")
    z_score = F.round(F.sum("excess") / F.sqrt(F.sum("variance")), 6)
    ranked = sorted(
        ((score, bytes(word)) for word, score in pooled.agg(z_score).collect()),
        reverse=True,
    )
    suspects = [
        word
        for score, word in ranked[: config.suspects]
        if score > min(SUSPECT_THRESHOLD, ranked[0][0] / 2)
    ]
    hard_negative_score = max_suspect_similarity("word") ** 2 * F.sqrt(
        expected - observed
    )
    return suspects, collect_top_words(
        words_df.filter(expected > observed),
        hard_negative_score,
        min(2 * len(suspects), config.suspects),
    )


def _obfuscate_word(word: bytes) -> bytes:
    """Insert ``*``, which no token contains, at a hash-derived position. Words under four letters are unchanged."""
    n_letters = len(word) // 4
    if n_letters < 4:
        return word
    byte_offset = 4 * (1 + crc32(word) % (n_letters - 1))
    return word[:byte_offset] + "*".encode(WORD_ENCODING) + word[byte_offset:]
