"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def to_flat_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values``, split at element ``offsets``."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_object_array(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert strings or binaries to a NumPy object array; much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def sliding_int_view(data: np.ndarray | bytes, width: int) -> np.ndarray:
    """Return a zero-copy view of the ``width``-byte little-endian integer at each byte offset."""
    return np.ndarray(max(len(data) - width + 1, 0), f"<u{width}", data, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, int)
    )


def iter_block_ranges(
    offsets: np.ndarray, block_size: int
) -> Iterator[tuple[int, int]]:
    """Iterate over index ranges of about ``block_size`` units each, without splitting items."""
    return pairwise(run_bounds(offsets[:-1] // block_size).tolist())


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric ``key`` so that no group spans two batches.

    Groups are buffered in memory, so the caller must limit their size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_bounds(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches so that all but the last hold at least ``min_bytes`` bytes."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(chunk.nbytes for chunk in pending) >= min_bytes:
            batch, pending = pa.concat_batches(pending), []
            yield batch
    if pending:
        yield pa.concat_batches(pending)


def extract_words(texts: pa.Array) -> Iterator[list[bytes]]:
    """Tokenize each text into lowercase runs of letters, as UTF-8. Nulls yield an empty list."""
    lowercased = pc.utf8_lower(texts.fill_null(""))
    cleaned = pc.replace_substring_regex(lowercased, r"[^\p{L}\p{M}\x00-\x7F]+", " ")
    return (
        text.translate(_LETTERS_ONLY).split()
        for text in to_object_array(cleaned.cast(pa.binary()))
    )
