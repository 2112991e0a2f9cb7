"""Small test corpora and brute-force reference helpers. All text here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.tables import create_small_df

SYLLABLES = {
    "north": "ka ke ki ko ta te ti to na ne ni no kat ten nik".split(),
    "south": "ba bu da du la lu ma mu bal dum lam mud bul".split(),
    "east": "жа же зи зо ша шу ща жаз шиз".split(),
}

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "content digest salt keep_id kept identity _identity repeat node hub block load bucket sketch words size "
    "unit copies weight rank position part key rejected held_back found index n_rows check scope a.b `q` "
    "row row_hash fingerprint source_key turn serial position_serial winner _salt"
).split()


def generate_text(n_words: int, seed: int, language: str = "north") -> str:
    """Generate ``n_words`` synthetic words, grouped into ten-word sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    return create_small_df(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id bigint, text string",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def has_own_columns(row) -> bool:
    return all(row[name] == "own" for name in CONFLICTING_COLUMN_NAMES)


def read_parquet_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
