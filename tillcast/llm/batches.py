"""Helpers for vectorised text processing over size-limited Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Peak memory is proportional to the slice size, or to the text size if a single text exceeds the limit.
MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 4096

Rows = TypeVar("Rows", pa.RecordBatch, pa.Array)


def map_text_slices(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to slices of the ``text`` column in an Arrow UDF, treating nulls as empty strings."""

    @F.arrow_udf(result_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_text_slices(batches))

    # Mark the UDF nondeterministic so that Catalyst does not evaluate it again for a filter on its result.
    return process_slices.asNondeterministic()(F.col("text").cast("string"))


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield slices of at most ``MAX_SLICE_BYTES``, with nulls replaced by empty strings.

    Texts are never split, so an oversized text gets its own slice.
    """
    for texts in batches:
        offsets, start = _get_offsets(texts), 0
        while start < len(texts):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + MAX_SLICE_BYTES, side="right")
                - 1
                - start
            )
            n_rows = int(np.clip(rows_within_limit, 1, MAX_SLICE_ROWS))
            yield texts.slice(start, n_rows).cast(pa.string()).fill_null("")
            start += n_rows


def iter_row_slices(batches: Iterable[Rows], max_rows: int) -> Iterator[Rows]:
    """Split record batches or arrays into slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets delimiting each text."""
    offsets = _get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the offsets delimiting each text."""
    strings = [
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    ]
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in strings])


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map characters through a lookup table, calling ``func`` once per distinct character."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), dtype)
    distinct_code_points = np.flatnonzero(counts)
    lookup[distinct_code_points] = [
        func(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup.take(code_points)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of ``data`` delimited by ``offsets``."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a collision-free hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _get_offsets(texts: pa.Array) -> np.ndarray:
    dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
