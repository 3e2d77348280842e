"""Ragged NumPy array utilities for processing batches of texts, words or tokens on executors.

A ragged array is a flat array of values with ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``. Arrow uses the same layout, so conversion is zero-copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def from_arrow(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls become empty rows."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    strings = strings.cast(pa.large_binary())
    if strings.null_count:
        strings = strings.fill_null(b"")
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def iter_row_chunks(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of whole rows with about ``size`` values each, to bound memory usage."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, end)
        start = end


def decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are not continuation bytes."""
    return (data & 0xC0) != 0x80


def build_separable_pair_table(tokens: Iterable[bytes]) -> np.ndarray:
    """Build a lookup table over all byte pairs that is true for pairs not found in any token."""
    pairs = {pair for token in tokens for pair in zip(token, token[1:])}
    table = np.ones(1 << 16, bool)
    table[[first << 8 | second for first, second in pairs]] = False
    return table


def byte_pair_indices(data: np.ndarray) -> np.ndarray:
    """Return each adjacent byte pair's index in a :func:`build_separable_pair_table` table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split ``data`` at ``offsets`` and return the distinct segments and each segment's index."""
    encoded = to_binary(data, offsets).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def find_word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of ``in_word`` bytes, split at row boundaries."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    values = values.astype(np.uint64)
    values += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def pack_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to eight leading bytes of each span into one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    hashes = mix64(pack_leading_bytes(data, starts, lengths)) + lengths.astype(
        np.uint64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_chunks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_chunks)
        byte_offsets = 8 * concat_ranges(1, n_chunks)
        chunks = pack_leading_bytes(
            data, starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks ^ mix64(byte_offsets)), lengths_to_offsets(n_chunks)[:-1]
        )
    return hashes
