"""SentencePiece encoding and decoding as maps over Arrow batches, without a shuffle.

An Aho-Corasick automaton over the pieces drives a single-pass Viterbi search: at each character, the output links list
the pieces that end there, and each relaxes the best score for that position. This is sufficient for a unigram model.
BPE scores are only merge priorities, so two pieces may be adjacent only if BPE would encode their concatenation as the
same pair. Exactly one path satisfies that constraint: the standard BPE segmentation. For both model types, the ids
match those the model was trained on.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import chain, pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import (
    to_binary_array,
    map_text_slices,
    lengths_to_offsets,
    iter_row_slices,
    to_utf8_bytes,
)
from tillcast.llm.character_map import CharacterMap
from tillcast.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel

# SentencePiece's penalty for an unknown character, relative to the lowest piece score, and its text for an unknown id.
UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " ⁇ "
NO_PIECE = -1

# Per-task size limit for the fragment and piece-pair caches.
MAX_CACHE_ENTRIES = 400_000
DECODE_BATCH_SIZE = 256


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``tokens`` struct with the token ``ids`` and ``round_trip``, which is true if decoding restores the text.

    A null or empty text has no ids, and long texts are not truncated. Out-of-vocabulary characters use byte fallback,
    or one unknown id per run if the model has no byte pieces. This includes a literal U+2581, which SentencePiece
    itself would convert to a space. If the model normalises its input, any text changed by normalisation does not
    round-trip. Rows are encoded independently, so document ids may be null or duplicated. An existing ``tokens``
    column is replaced and all other columns are preserved. Empty input returns an empty result.
    """
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_and_check(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(decoder.decode(ids), texts)], ["ids", "round_trip"]
        )

    return docs.withColumn(
        "tokens",
        map_text_slices(encode_and_check, "ids array<int>, round_trip boolean"),
    )


def decode_documents(
    encoded: DataFrame, model: PieceModel, ids_col: str = "tokens.ids"
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into ``text``, preserving all other columns.

    A null or empty list decodes to an empty string. Control ids are skipped, null and out-of-vocabulary ids are
    treated as unknown, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = Decoder(model)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(decoder.decode, iter_row_slices(batches, DECODE_BATCH_SIZE))

    return encoded.withColumn("text", decode_batches(ids_col))


class AhoCorasickAutomaton:
    """An Aho-Corasick automaton. ``output_link`` points to the state of the longest proper suffix that is a piece."""

    def __init__(self, piece_ids: dict[str, int]):
        self.moves: list[dict[str, int]] = [{}]
        self.piece = [NO_PIECE]
        for text, piece_id in piece_ids.items():
            state = 0
            for character in text:
                state = self.moves[state].setdefault(character, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
                    self.piece.append(NO_PIECE)
            self.piece[state] = piece_id

        self.failure, self.output_link = [0] * len(self.moves), [0] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            state = queue.popleft()
            for character, child in self.moves[state].items():
                suffix = self.failure[child] = self.step(self.failure[state], character)
                self.output_link[child] = (
                    suffix if self.piece[suffix] >= 0 else self.output_link[suffix]
                )
                queue.append(child)

    def step(self, state: int, character: str) -> int:
        """Return the next state after consuming ``character``."""
        while state and character not in self.moves[state]:
            state = self.failure[state]
        return self.moves[state].get(character, 0)


class BpePairValidator(dict):
    """Caches whether BPE encodes two concatenated pieces as the same pair of ids. The first id may be ``NO_PIECE``."""

    def __init__(self, texts: list[str], priorities: dict[str, float]):
        self.texts, self.priorities = texts, priorities

    def __missing__(self, pair: tuple[int, int]) -> bool:
        expected = [self.texts[piece] for piece in pair if piece != NO_PIECE]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            merge_scores = [
                self.priorities.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_idx = merge_scores.index(max(merge_scores))
            if merge_scores[best_idx] == -inf:
                break
            symbols[best_idx] += symbols.pop(best_idx + 1)
        return self.setdefault(pair, symbols == expected)


class Encoder:
    """Splits texts at boundaries that no piece can span, and segments each distinct fragment once."""

    def __init__(self, model: PieceModel):
        self.is_bpe = model.is_bpe
        self.adds_space = model.adds_space
        self.squeezes_spaces = model.squeezes_spaces
        self.character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self.texts, self.scores, kinds = (list(field) for field in zip(*model.pieces))
        self.ids = {
            text: idx for idx, text in enumerate(self.texts) if kinds[idx] == NORMAL
        }
        self.byte_ids = {
            int(text[1:-1], 16): idx
            for idx, text in enumerate(self.texts)
            if kinds[idx] == BYTE
        }
        self.unknown_id = kinds.index(UNKNOWN)
        self.unknown_score = min(self.scores) - UNKNOWN_PENALTY
        self.automaton = AhoCorasickAutomaton(self.ids)
        self.known_fragments: dict[bytes, tuple[int, ...]] = {}
        self.stays_apart = BpePairValidator(
            self.texts, {text: self.scores[idx] for text, idx in self.ids.items()}
        )

        self.is_cut = np.ones((256, 256), bool)
        self.is_cut[:, 0x80:0xC0] = False
        for first, second in {
            pair for raw in map(str.encode, self.ids) for pair in zip(raw, raw[1:])
        }:
            self.is_cut[first, second] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        if self.character_map:
            texts = self.character_map.apply(texts)
        if self.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.ascii_trim(texts, " "), "  +", " ")
        if self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = to_utf8_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.is_cut.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = to_binary_array(data, boundaries).dictionary_encode()
        segmented = self._segment_all(
            fragments.dictionary.to_numpy(zero_copy_only=False)
        ).take(fragments.indices)
        ids = segmented.values.to_numpy()
        starts = segmented.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        if not self.byte_ids:
            ids, starts = self._unknown_runs_merged(ids, starts)
        return pa.ListArray.from_arrays(starts, ids)

    def segment(self, fragment: str) -> tuple[int, ...]:
        """Return the token ids on the Viterbi path through a fragment."""
        automaton = self.automaton
        texts = self.texts
        scores = self.scores
        ids = self.ids
        transitions = automaton.moves
        failure = automaton.failure
        output_link = automaton.output_link
        state_to_piece = automaton.piece
        is_bpe = self.is_bpe
        is_valid_pair = self.stays_apart
        path_scores = [0.0]
        last_piece = [NO_PIECE]
        state = 0
        for character in fragment:
            while state and character not in transitions[state]:
                state = failure[state]
            state = transitions[state].get(character, 0)
            best_score = (
                -inf if character in ids else path_scores[-1] + self.unknown_score
            )
            best_piece = NO_PIECE
            match = state if state_to_piece[state] >= 0 else output_link[state]
            while match:
                piece = state_to_piece[match]
                start = -len(texts[piece])
                if (
                    not is_bpe or is_valid_pair[last_piece[start], piece]
                ) and path_scores[start] + scores[piece] > best_score:
                    best_score = path_scores[start] + scores[piece]
                    best_piece = piece
                    if is_bpe:
                        break
                match = output_link[match]
            path_scores.append(best_score)
            last_piece.append(best_piece)
        return self._traced_back(fragment, last_piece)

    def _segment_all(self, fragments: np.ndarray) -> pa.Array:
        cached = self.known_fragments
        segment = self.segment
        for cache in (cached, self.stays_apart):
            if len(cache) > MAX_CACHE_ENTRIES:
                cache.clear()
        paths = [
            cached.get(raw)
            or cached.setdefault(raw, segment(raw.decode(errors="replace")))
            for raw in fragments
        ]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, paths), np.int32, len(paths))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(paths), np.int32, offsets[-1])
        )

    def _unknown_runs_merged(
        self, ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.unknown_id) | (ids[:-1] != self.unknown_id)
        keep_mask[starts] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[starts].astype(
            np.int32
        )

    def _traced_back(self, fragment: str, last_piece: list[int]) -> tuple[int, ...]:
        reversed_ids, end = [], len(fragment)
        while end:
            piece = last_piece[end]
            end -= len(self.texts[piece]) if piece >= 0 else 1
            if piece >= 0:
                reversed_ids.append(piece)
            elif self.byte_ids:
                reversed_ids.extend(
                    self.byte_ids[byte] for byte in reversed(fragment[end].encode())
                )
            else:
                reversed_ids.append(self.unknown_id)
        return tuple(reversed(reversed_ids))


class Decoder:
    """Decodes token ids to text by concatenating the bytes of their pieces."""

    def __init__(self, model: PieceModel):
        def piece_to_bytes(text: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(text[1:-1], 16)])
            return {UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}.get(kind, text).encode()

        self.spellings = pa.array(
            [piece_to_bytes(piece.text, piece.kind) for piece in model.pieces],
            pa.binary(),
        )
        self.unknown_id = [piece.kind for piece in model.pieces].index(UNKNOWN)
        self.added = b" " if model.adds_space else b""

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        piece_bytes = self.spellings.take(
            np.where((ids >= 0) & (ids < len(self.spellings)), ids, self.unknown_id)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes), b""
        ).to_pylist()
        return pa.array(
            [raw.removeprefix(self.added).decode(errors="replace") for raw in joined],
            pa.string(),
        )
