"""Build sets of word n-grams as 64-bit hashes and serialize them compactly for shuffles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyreckon.llm import ragged

_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class ShingleSets:
    """A ragged array with the sorted, distinct shingles of each text."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build shingle sets, splitting words on ASCII whitespace and lowercasing A-Z.

        A text with fewer than ``width`` words produces a single shingle of all its words.
        """
        data, offsets = ragged.from_arrow(texts)
        in_word = (data != ord(" ")) & (
            data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
        )
        starts, lengths = ragged.find_word_spans(in_word, offsets)
        word_hashes = ragged.hash_spans(ragged.lower_ascii(data), starts, lengths)

        word_offsets = starts.searchsorted(offsets)
        word_counts = np.diff(word_offsets)
        padding = np.where(word_counts > 0, (width - word_counts).clip(0), 0)
        word_hashes = np.insert(word_hashes, np.repeat(word_offsets[1:], padding), 0)
        hashes = np.zeros(max(0, len(word_hashes) - width + 1), np.uint64)
        for shift in range(width):
            hashes = ragged.mix64(hashes + word_hashes[shift : shift + len(hashes)])

        sizes = (word_counts + padding - width + 1).clip(0)
        shingles = hashes[
            ragged.concat_ranges(
                ragged.lengths_to_offsets(word_counts + padding)[:-1], sizes
            )
        ]
        offsets = ragged.lengths_to_offsets(sizes)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return cls(
            shingles[is_first[:-1]], ragged.lengths_to_offsets(is_first)[offsets]
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def iter_shingle_chunks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    """Yield size-bounded chunks of rows, each with the shingle sets of its ``text`` column."""
    for batch in batches:
        for row_slice in ragged.iter_row_chunks(
            ragged.from_arrow(batch["text"])[1], _CHUNK_BYTES
        ):
            yield batch[row_slice], ShingleSets.of(batch["text"][row_slice], width)


def pack_postings(
    partition_ids: np.ndarray, owners: np.ndarray, **fields: np.ndarray
) -> pa.RecordBatch:
    """Pack the postings' owners and fields into binary arrays, one row per partition ``address``.

    One row per posting would shuffle several times the corpus size. Owners (document ids) are
    delta-encoded: deltas are small or zero for consecutive documents, so they compress very well.
    """
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        stable=True,
    )
    partition_ids = partition_ids[order].astype(np.int32)
    owners = owners[order]
    starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
    deltas = np.diff(owners, prepend=0)
    offsets = np.append(starts, len(order))
    deltas[starts] = owners[starts]
    packed = {
        name: ragged.to_binary(values[order], offsets)
        for name, values in fields.items()
    }
    return pa.record_batch(
        {
            "address": partition_ids[starts],
            "owners": ragged.to_binary(deltas, offsets),
            **packed,
        }
    )


def unpack_arrays(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column of binary arrays into values and offsets."""
    data, offsets = ragged.from_arrow(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def unpack_owners(packed: pa.ChunkedArray) -> np.ndarray:
    deltas, offsets = unpack_arrays(packed, np.int64)
    prefix_sums = ragged.lengths_to_offsets(deltas)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
