"""Parse the pieces, scores and normalisation rules from a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

from tillcast.errors import TillcastError

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Field numbers and enum values of SentencePiece's ModelProto.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, WHITESPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACE = 4
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class Piece(NamedTuple):
    """A vocabulary entry. In ``text``, the model file's ``SPACE_MARK`` is replaced with a plain space."""

    text: str
    score: float
    kind: int = NORMAL


class PieceModel(NamedTuple):
    """A SentencePiece model with pieces in id order. Scores are BPE merge priorities or unigram log probabilities."""

    pieces: list[Piece]
    is_bpe: bool = False
    adds_space: bool = True
    squeezes_spaces: bool = False
    character_map: bytes = b""

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file on the driver. Defaults to ``DEFAULT_MODEL_FILE`` in the ``TOKENIZER_DIR`` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise TillcastError(
                "give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        fields = list(
            _fields(
                Path(
                    path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
                ).read_bytes()
            )
        )
        pieces = [
            _parse_piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == PIECES
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec, b"")))
            for spec in (TRAINER_SPEC, NORMALIZER_SPEC)
        )
        model_type = trainer.get(MODEL_TYPE, UNIGRAM)
        unsupported = {
            "is neither unigram nor BPE": model_type not in (UNIGRAM, BPE),
            "puts spaces after words": trainer.get(WHITESPACE_AS_SUFFIX),
            "has user-defined or unused pieces": any(
                p.kind not in (NORMAL, UNKNOWN, CONTROL, BYTE) for p in pieces
            ),
        }
        for reason, is_unsupported in unsupported.items():
            if is_unsupported:
                raise TillcastError(f"cannot use a SentencePiece model that {reason}")
        add_prefix, collapse_spaces = (
            bool(normalizer.get(flag, 1))
            for flag in (ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACE)
        )
        return cls(
            pieces,
            model_type == BPE,
            add_prefix,
            collapse_spaces,
            normalizer.get(CHARACTER_MAP, b""),
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(
        fields[PIECE_TEXT].decode().replace(SPACE_MARK, " "),
        score,
        fields.get(PIECE_KIND, NORMAL),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
