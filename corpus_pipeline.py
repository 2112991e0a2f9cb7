"""Build a deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, including any extra ones, and all return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.exact_dedup import drop_exact_duplicates
from tillcast.llm.language_id import drop_unidentified, fit_languages
from tillcast.llm.minhash_dedup import drop_near_duplicates
from tillcast.llm.mixing import mix_documents, round_robin_weights
from tillcast.llm.piece_codec import encode_documents
from tillcast.llm.piece_model import PieceModel
from tillcast.llm.queries import SOURCE_WEIGHTS
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the corpus's ``lang`` labels and drop documents that match none of them.

    Texts that are null, empty or contain no letters are dropped. Duplicate rows and rows with a null label or ID are
    classified by their text like any other row.
    """
    return drop_unidentified(docs, fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest ID. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.8 on five-word shingles) and keep the smallest ID per cluster.

    Rows with no words or a null ID are never matched and are retained. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 150% of the word count with round-robin source weights of 3, 1, 2, using each row at most twice.

    A null source forms its own group, null text has zero words, and duplicate rows are counted individually.
    """
    return mix_documents(docs, round_robin_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and an encode/decode ``round_trip`` flag to every row, including duplicates.

    Null or empty text yields no token IDs. Existing columns with these names are overwritten, and ``tokens`` is dropped.
    """
    encoded_df = encode_documents(docs, PieceModel.load())
    token_ids = F.col("tokens.ids")
    token_columns = {
        "token_ids": token_ids,
        "n_tokens": F.size(token_ids).cast("bigint"),
        "round_trip": F.col("tokens.round_trip"),
    }
    return encoded_df.withColumns(token_columns).drop("tokens")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs
