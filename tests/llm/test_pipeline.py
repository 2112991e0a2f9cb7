"""End-to-end tests for the corpus pipeline, where each stage processes the previous stage's output."""

from collections import Counter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.corpus import has_own_columns, generate_text, with_conflicting_columns
from tillcast.cli import build_parser, discover_jobs, main
from tillcast.llm import queries
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_table, create_small_df

SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_stages_drop_invalid_and_duplicate_documents_and_keep_clean_ones(spark):
    clean = [
        (i, generate_text(120, i, lang), lang, f"s{i % 5}")
        for i, lang in enumerate(["north", "south"] * 100)
    ]
    clean += [
        (200, generate_text(150_000, 200), "north", None),
        (201, generate_text(50, 201), None, "s0"),
    ]
    clean += [(None, generate_text(50, 202), "north", "s1")]
    unknown_lang = [
        (300, None, "north", "s0"),
        (301, "", None, None),
        (302, generate_text(50, 302, "east"), None, "s0"),
    ]
    exact_duplicates = [clean[3], (310, clean[0][1].replace(" ", "\n "), "north", "s1")]
    near_duplicates = [
        (320, clean[1][1] + " bula", "south", "s2"),
        (321, clean[2][1].upper(), "north", "s3"),
    ]
    docs = with_conflicting_columns(
        create_small_df(
            spark, clean + unknown_lang + exact_duplicates + near_duplicates, SCHEMA
        )
    )

    results, columns = [], docs.columns
    for _, apply_stage in STAGES:
        assert docs.columns == columns
        docs = materialize(apply_stage(spark, docs, "unused"))
        results.append(docs.collect())
    lang_filtered, exact_deduped, near_deduped, mixed, tokenized = (
        Counter(row[:4] for row in rows) for rows in results
    )
    assert (lang_filtered, exact_deduped, near_deduped) == (
        Counter(clean + exact_duplicates + near_duplicates),
        Counter(clean + near_duplicates),
        Counter(clean),
    )
    assert set(mixed) <= set(clean) and max(mixed.values()) == 2 and tokenized == mixed
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in results[-1]
    )
    assert all(map(has_own_columns, results[-1]))


def test_pipeline_is_deterministic_under_task_retries(spark, sample_dir):
    @F.arrow_udf("string")
    def fail_on_first_attempt(texts: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")
        return texts

    rows = sorted(run(spark, sample_dir).collect())
    assert (
        len({row.doc_id for row in rows})
        == len({" ".join(row.text.split()) for row in rows})
        > 150
    )
    assert all(row.round_trip for row in rows)

    docs = read_table(spark, sample_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialize(
            apply_stage(
                spark,
                docs.withColumn("text", fail_on_first_attempt("text")),
                sample_dir,
            )
        )
    assert sorted(docs.collect()) == rows


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_small_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).select("doc_id", "token_ids").isEmpty()


def test_reports_are_exposed_as_cli_commands(spark, sample_dir, tmp_path):
    assert len(discover_jobs([queries])) == 10
    assert "150% of the corpus" in " ".join(
        build_parser([queries]).format_help().split()
    )
    assert (
        main(
            ["license_report", sample_dir, "--result", f"{tmp_path}/result"], [queries]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").filter("labels <> ''").count() > 0
