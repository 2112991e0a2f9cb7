"""Character normalisation, such as NFKC, using the optional precompiled map in a SentencePiece model file."""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bit masks for a unit of the double-array trie that stores the normalisation rules.
LABEL = 0x800000FF
HAS_VALUE = 0x100
HAS_WIDE_OFFSET = 0x200
VALUE = 0x7FFFFFFF


class CharacterMap:
    """Normalises text from left to right, applying the longest matching rule at each position."""

    def __init__(self, charsmap: bytes):
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        bases = np.arange(len(units)) ^ (
            units >> 10 << np.where(units & HAS_WIDE_OFFSET, 8, 0)
        )
        self.units = array("q", units.tobytes())
        self.bases = array("q", bases.tobytes())
        self.replacements = charsmap[trie_end:]
        # Split on spaces to normalise each distinct word once. In the rare case that a rule contains a space, fall
        # back to the NUL byte, which no rule contains.
        self.separator = (
            b"\0" if _any_rule_contains_byte(ord(" "), units, bases) else b" "
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise each text."""
        word_lists = pc.split_pattern(texts.cast(pa.binary()), self.separator)
        words = word_lists.flatten().dictionary_encode()
        normalized = pa.array(
            map(self._rewritten, words.dictionary.to_pylist()), pa.binary()
        ).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, normalized), self.separator
        ).view(pa.string())

    def _rewritten(self, raw: bytes) -> bytes:
        units = self.units
        bases = self.bases
        parts = []
        start = 0
        while start < len(raw):
            node = 0
            part = raw[start : start + 1]
            end = start + 1
            for pos in range(start, len(raw)):
                node = bases[node] ^ raw[pos]
                if units[node] & LABEL != raw[pos]:
                    break
                if units[node] & HAS_VALUE:
                    offset = units[bases[node]] & VALUE
                    part = self.replacements[
                        offset : self.replacements.index(0, offset)
                    ]
                    end = pos + 1
            parts.append(part)
            start = end
        return b"".join(parts)


def _any_rule_contains_byte(byte: int, units: np.ndarray, bases: np.ndarray) -> bool:
    """Check whether any rule's pattern contains ``byte``."""
    labels = np.arange(1, 256)
    nodes = np.zeros(1, np.int64)
    while len(nodes):
        children = np.unique(bases[nodes])[:, None] ^ labels
        exists = units[children] & LABEL == labels
        if exists[:, byte - 1].any():
            return True
        nodes = children[exists]
    return False
