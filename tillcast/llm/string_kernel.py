"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between sentence words and landmark words.

Sentence similarity is summed over all word pairs, so a sentence's kernel value against a landmark is the sum of its
words' values, and each distinct word only needs to be evaluated once.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillcast.llm.batches import (
    to_binary_array,
    to_code_points,
    map_characters,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Words are byte strings in this encoding, so that they can be read as arrays of code points.
WORD_ENCODING = "utf-32-le"
MAX_SENTENCE_WORDS = 32
WORD_BATCH_SIZE = 1024

_IGNORED, _SPACE, _STOP, _LINE_END = range(4)
_WORD_BOUNDARY = " ".encode(WORD_ENCODING)


class Sentences(NamedTuple):
    """Tokenized texts: ``word_at`` holds each token's index in ``words``, and ``starts`` each sentence's offset."""

    words: np.ndarray
    word_at: np.ndarray
    starts: np.ndarray
    text_of: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Tokenize texts into lowercase, letter-only words and sentences of at most ``MAX_SENTENCE_WORDS`` words.

        Only whitespace separates words, and consecutive single letters are merged, so "f.o.o" and "f o o" become "foo".
        """
        code_points, offsets = to_code_points(texts)
        symbols = map_characters(code_points, _encode_character, np.uint32)
        is_letter = symbols > _LINE_END
        letter_offsets = lengths_to_offsets(is_letter)

        def mark_boundaries(*separators: int) -> np.ndarray:
            mask = np.zeros(letter_offsets[-1] + 1, bool)
            mask[letter_offsets[offsets]] = True
            for separator in separators:
                mask[letter_offsets[:-1][symbols == separator]] = True
            return mask

        word_offsets = np.flatnonzero(mark_boundaries(_SPACE, _LINE_END))
        is_single_letter = np.diff(word_offsets) == 1
        is_merged = np.zeros(len(word_offsets), bool)
        is_merged[1:-1] = is_single_letter[:-1] & is_single_letter[1:]
        word_offsets = word_offsets[
            ~is_merged | mark_boundaries(_LINE_END)[word_offsets]
        ]
        encoded = to_binary_array(symbols[is_letter], word_offsets).dictionary_encode()

        token_idx = np.arange(len(word_offsets) - 1)
        idx_in_sentence = token_idx - np.maximum.accumulate(
            token_idx * mark_boundaries(_STOP, _LINE_END)[word_offsets[:-1]]
        )
        starts = np.flatnonzero(idx_in_sentence % MAX_SENTENCE_WORDS == 0)
        text_idx = (
            np.searchsorted(letter_offsets[offsets], word_offsets[starts], side="right")
            - 1
        )
        return cls(
            encoded.dictionary.to_numpy(zero_copy_only=False),
            encoded.indices.to_numpy(),
            starts,
            text_idx,
        )


class SubsequenceKernel(NamedTuple):
    """Word similarity based on subsequences of ``length`` characters, including both word boundaries.

    An occurrence may skip up to ``max_gaps`` characters, and each skip multiplies its weight by ``decay``. The cosine
    similarity of two words is raised to ``degree`` so that spurious matches do not accumulate over a sentence.
    """

    length: int = 3
    max_gaps: int = 2
    decay: float = 0.7
    degree: int = 2

    def features(
        self, words: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors as (subsequence hash, word index, weight) arrays, for at most 65,536 words."""
        symbols = np.frombuffer(
            b"".join(_WORD_BOUNDARY + word + _WORD_BOUNDARY for word in words),
            np.uint32,
        )
        symbol_to_word = np.repeat(
            np.arange(len(words), dtype=np.uint64),
            [len(word) // 4 + 2 for word in words],
        )
        position_hashes = [
            mix64(symbols + np.uint64(position << 32)) << 20
            for position in range(1, self.length + 1)
        ]
        packed = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            starts = np.flatnonzero(
                symbol_to_word[: -offsets[-1]] == symbol_to_word[offsets[-1] :]
            )
            subsequence_hashes = sum(
                hashes[offset:][starts]
                for hashes, offset in zip(position_hashes, (0, *offsets))
            )
            packed.append(
                subsequence_hashes
                | symbol_to_word[starts] << 4
                | (offsets[-1] + 1 - self.length)
            )
        occurrences = np.sort(np.concatenate(packed).view(np.int64))

        is_first = np.diff(occurrences >> 4, prepend=np.iinfo(np.int64).max) != 0
        weights = np.bincount(
            np.cumsum(is_first) - 1, (self.decay ** np.arange(16))[occurrences & 15]
        )
        subsequence_hashes = occurrences[is_first] >> 20
        word_idx = occurrences[is_first] >> 4 & 0xFFFF
        return (
            subsequence_hashes,
            word_idx,
            weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
        )

    def between(self, words: Sequence[bytes], landmarks: Sequence[bytes]) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix, with values in [0, 1]."""
        return np.vstack(
            [
                np.zeros((0, len(landmarks)), np.float32),
                *self.in_chunks(words, landmarks),
            ]
        )

    def in_chunks(
        self, words: Sequence[bytes], landmarks: Sequence[bytes]
    ) -> Iterator[np.ndarray]:
        """Yield the kernel matrix of ``between`` in chunks of at most ``WORD_BATCH_SIZE`` rows."""
        landmark_hashes, landmark_idx, landmark_weights = self.features(landmarks)
        for start in range(0, len(words), WORD_BATCH_SIZE):
            chunk = words[start : start + WORD_BATCH_SIZE]
            subsequence_hashes, word_idx, weights = self.features(chunk)
            match_starts = np.searchsorted(subsequence_hashes, landmark_hashes)
            n_matches = (
                np.searchsorted(subsequence_hashes, landmark_hashes, side="right")
                - match_starts
            )
            match_idx = concat_ranges(match_starts, n_matches)
            flat_idx = (
                np.repeat(landmark_idx * len(chunk), n_matches) + word_idx[match_idx]
            )
            products = np.repeat(landmark_weights, n_matches) * weights[match_idx]
            cosines = np.bincount(
                flat_idx, products, len(landmarks) * len(chunk)
            ).astype(np.float32)
            yield np.prod([cosines] * self.degree, axis=0).reshape(
                len(landmarks), len(chunk)
            ).T


def _encode_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return ord(character.lower()[0])
    if character in "\n\r。！？":
        return _LINE_END
    return _SPACE if character.isspace() else _STOP if character in ".!?" else _IGNORED
