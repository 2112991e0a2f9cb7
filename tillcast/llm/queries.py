"""Reports that run each corpus operator on a full table in a data directory, with one row per document or vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.columns import text_or_empty
from tillcast.llm.embedding_dedup import near_duplicate_vectors
from tillcast.llm.exact_dedup import exact_duplicates
from tillcast.llm.language_id import fit_languages, identify_languages
from tillcast.llm.license_rules import COMMON_PHRASES, LICENSE_RULES
from tillcast.llm.license_scan import scan_licenses
from tillcast.llm.minhash_dedup import MinHashConfig, near_duplicates
from tillcast.llm.mixing import plan_mix, round_robin_weights
from tillcast.llm.piece_codec import encode_documents
from tillcast.llm.piece_model import PieceModel
from tillcast.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, scan_secrets
from tillcast.llm.sharding import write_shards
from tillcast.llm.toxicity import fit_toxicity, score_toxicity
from tillcast.sources.outputs import Output
from tillcast.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
N_SHARDS = 40
RECORD_HEADER_BYTES = 16
NEAR_DUPLICATE_PERCENT = 85
TOXICITY_THRESHOLD = 0.7


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of 150% of the corpus takes from each document, with sources weighing 3, 1, 2 in turn."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's licence labels, and where it says "cc by", "general public license" or "all rights reserved".

    Those three phrases are the base: they keep their labels even inside a more exact detection. ``score`` is the
    confidence of the surest detection, or 0.
    """
    base_rule_ids = [LICENSE_RULES.index(rule) for rule in COMMON_PHRASES]
    base_matches = F.filter(
        F.concat("detections", "suppressed"),
        lambda match: match["rule"].isin(base_rule_ids),
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "detections.label")).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the generic rule matches.

    A generic rule's span covers the whole match, so the span of an assignment starts at the variable name.
    """
    base_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = [
        *(rule._replace(whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    ]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the shuffled corpus as 40 shards of equal row counts, and return each document's location and checksum."""
    with Output(spark, output).commit() as output_dir:
        sharded = write_shards(
            read_table(spark, data_dir, "documents"), f"{output_dir}/shards", N_SHARDS
        )
    return sharded.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained document id and the size of each document's exact-duplicate group."""
    groups = exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using a Jaccard threshold of 0.85 on five-word shingles."""
    config = MinHashConfig(percent=NEAR_DUPLICATE_PERCENT)
    return near_duplicates(read_table(spark, data_dir, "documents"), config).drop(
        "identity"
    )


def embedding_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches and group within its label, using a cosine similarity threshold of 0.98."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def token_report(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token ids and whether decoding them restores the original text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), PieceModel.load(model_path)
    )
    n_tokens = F.size("tokens.ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, F.col("tokens.ids").alias("token_ids"), "tokens.round_trip"
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the four fifths of the corpus that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    scored = identify_languages(docs, fit_languages(docs.filter(~F.col("held_out"))))
    predicted = F.col("language.lang").alias("lang_pred")
    return scored.select(
        "doc_id",
        "held_out",
        predicted,
        "language.score",
        "language.bits",
        "language.rejected",
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labels of the two thirds of the corpus not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    scored = score_toxicity(
        docs,
        fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~is_held_out)),
    )
    predicted = (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
