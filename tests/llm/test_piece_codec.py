"""Tests for encoding against SentencePiece and exhaustive search, and for lossless round trips."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.compare import get_executed_plan
from tests.llm.corpus import (
    create_documents_df,
    has_own_columns,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillcast.errors import TillcastError
from tillcast.llm.character_map import CharacterMap
from tillcast.llm.piece_codec import (
    Decoder,
    Encoder,
    decode_documents,
    encode_documents,
)
from tillcast.llm.piece_model import DEFAULT_MODEL_FILE, UNKNOWN, Piece, PieceModel
from tillcast.llm.queries import token_report
from tillcast.sources.tables import create_small_df

ANY_TEXT = st.text(st.characters(codec="utf-8", exclude_characters="▁"))


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def codec(model):
    return Encoder(model), Decoder(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))
    )


def field(number: int, payload: bytes) -> bytes:
    return bytes([number << 3 | 2, len(payload)]) + payload


def write_unigram_model(
    path: Path, scores: dict[str, float], extra_fields: bytes = b""
) -> str:
    """Write a model file containing the unknown piece, the given pieces and any extra protobuf fields."""
    entries = [
        ("<unk>", 0.0, UNKNOWN),
        *((text, score, 1) for text, score in scores.items()),
    ]
    pieces = (
        field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in entries
    )
    path.write_bytes(b"".join(field(1, piece) for piece in pieces) + extra_fields)
    return str(path)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(ANY_TEXT | st.text("  -=aelnst\né", max_size=80), min_size=1))
def test_encoding_matches_sentencepiece_and_round_trips(codec, library, texts):
    encoder, decoder = codec
    ids = encoder.encode(pa.array(texts))
    assert (
        ids.to_pylist() == library.encode(texts, num_threads=1)
        and decoder.decode(ids).to_pylist() == texts
    )


def test_token_report_matches_sentencepiece_without_shuffle(spark, sample_dir, library):
    report = token_report(spark, sample_dir)
    assert (
        "Exchange" not in get_executed_plan(report)
        and get_executed_plan(report).count("ArrowEvalPython") == 1
    )
    expected = {
        doc["doc_id"]: library.encode(doc["text"])
        for doc in read_parquet_rows(sample_dir)
    }
    assert sorted(report.collect()) == [
        (doc_id, len(ids), ids, True) for doc_id, ids in sorted(expected.items())
    ]


def test_viterbi_finds_optimal_segmentation():
    rng = random.Random(0)
    vocab = {
        "a",
        "b",
        "c",
        *("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)),
    }
    scores = {text: -rng.uniform(1, 9) for text in sorted(vocab)}
    model = PieceModel(
        [Piece("<unk>", 0.0, UNKNOWN), *(Piece(*entry) for entry in scores.items())],
        adds_space=False,
    )

    def get_best_score(text):
        return max(
            (
                scores[piece] + get_best_score(text[len(piece) :])
                for piece in scores
                if text.startswith(piece)
            ),
            default=0,
        )

    words = ["".join(rng.choices("abc", k=rng.randint(1, 11))) for _ in range(200)]
    for word, ids in zip(words, Encoder(model).encode(pa.array(words)).to_pylist()):
        assert "".join(model.pieces[piece_id].text for piece_id in ids) == word
        assert sum(model.pieces[piece_id].score for piece_id in ids) == pytest.approx(
            get_best_score(word)
        )


def test_unigram_model_without_byte_fallback_matches_sentencepiece(tmp_path):
    rng = random.Random(1)
    pieces = ["▁", "a", "b", "ab", "▁a", "bab", "a▁b", "abba", "cab"]
    path = write_unigram_model(
        tmp_path / "made_up.model", {piece: -rng.uniform(1, 6) for piece in pieces}
    )
    processor = SentencePieceProcessor(model_file=path)
    model = PieceModel.load(path)
    texts = ["", "  ", " a  b ", "abab cab", "abba bab c", "a??b ?é? a", "?"]
    ids = Encoder(model).encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert Decoder(model).decode(ids).to_pylist() == [
        processor.decode(row) for row in ids.to_pylist()
    ]


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_model_with_normalization_matches_sentencepiece(spark, tmp_path, rules):
    rng = random.Random(2)
    normalizer = SentencePieceNormalizer(rule_name=rules)
    scores = {
        piece: -rng.uniform(1, 6)
        for piece in ["▁", "a", "A", "f", "i", "fi", "é", "▁é", "1", "ガ"]
    }
    path = write_unigram_model(
        tmp_path / "made_up.model", scores, normalizer.serialized_model_proto()
    )
    model = PieceModel.load(path)

    texts = [
        chr(codepoint)
        for codepoint in range(0x30000)
        if not 0xD800 <= codepoint < 0xE000 and chr(codepoint) != "▁"
    ]
    texts += [
        "".join(rng.choices("ae A\u0301\u0323\u0302\u1100\u1161\u11a8ｶﾞ\t\0", k=9))
        for _ in range(3000)
    ]
    normalized_texts = (
        CharacterMap(model.character_map).apply(pa.array(texts)).to_pylist()
    )
    escaped_texts = [
        "".join(f"▁{word}" for word in text.split(" ") if word)
        for text in normalized_texts
    ]
    assert escaped_texts == normalizer.normalize(texts)

    texts = ["a fi", "", "ﬁ e\u0301\u00a0 Ａ①", "\u3000ｶﾞ\ta"]
    rows = encode_documents(create_documents_df(spark, texts), model).collect()
    assert [row.tokens.ids for row in rows] == SentencePieceProcessor(
        model_file=path
    ).encode(texts)
    assert [row.tokens.round_trip for row in rows] == [True, True, False, False]


def test_normalization_rule_can_span_a_space(tmp_path):
    (tmp_path / "rules.tsv").write_text("61 20 62\t63\n")
    rules = SentencePieceNormalizer(
        rule_tsv=str(tmp_path / "rules.tsv")
    ).serialized_model_proto()
    model = PieceModel.load(
        write_unigram_model(tmp_path / "made_up.model", {"c": -1.0}, rules)
    )
    assert CharacterMap(model.character_map).apply(
        pa.array(["a a b b", ""])
    ).to_pylist() == ["a c b", ""]


def test_rejects_word_level_model(tmp_path):
    with pytest.raises(TillcastError, match="neither unigram nor BPE"):
        PieceModel.load(
            write_unigram_model(
                tmp_path / "made_up.model", {"a": -1.0}, field(2, bytes([3 << 3, 3]))
            )
        )


def test_edge_case_rows_round_trip_through_encode_and_decode(spark, model):
    texts = [
        None,
        "",
        " ",
        "a▁b",
        "<s> <0x41>",
        "\x00\U0001f30d",
        "same",
        "same",
        generate_text(300_000, 0),
        "e" * 100_000,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None, None, *[7] * 8])
    ).withColumn("tokens", F.lit(1))
    rows = decode_documents(encode_documents(docs, model).drop("text"), model).collect()
    assert [row.text for row in rows] == [text or "" for text in texts] and rows[
        0
    ].tokens.ids == []
    assert all(row.tokens.round_trip and has_own_columns(row) for row in rows)
    assert (
        decode_documents(
            encode_documents(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_decodes_null_control_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    ids_df = create_small_df(
        spark,
        zip([None, [1, word_id, 2], [word_id, None, 10**6], [invalid_byte_id]]),
        "ids array<int>",
    )
    assert [row.text for row in decode_documents(ids_df, model, "ids").collect()] == [
        "",
        "the",
        "the ⁇  ⁇ ",
        "\ufffd",
    ]
