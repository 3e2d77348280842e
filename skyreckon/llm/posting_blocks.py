"""Vectorized tokenization, posting block construction and scoring for a bounded index segment."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyreckon.llm import ragged

SEGMENT_SCHEMA = """ids array<long>, lengths array<long>, terms array<string>, holders array<long>,
    sizes binary, postings binary, counts binary"""
BLOCK_SCHEMA = "segment long, term string, members array<int>, summary binary"
# Maximum impact and quantization step. Quantized summaries fit the seven bits ``ascii`` can read.
FULL_IMPACT, IMPACT_STEP = 1_000_000, 8_000
_SKETCH_DIMENSIONS = 128


@dataclass(frozen=True)
class BM25Saturation:
    """Fixed-point BM25 term frequency saturation, with ``k1`` in tenths and ``b`` in percent."""

    documents: int
    terms: int
    k1_tenths: int
    b_percent: int

    def impacts(self, segment: Segment) -> np.ndarray:
        b = self.b_percent
        sizes = np.diff(segment.offsets)
        total_terms = max(self.terms, 1)
        norms = [
            100 - b + b * n * self.documents // total_terms
            for n in segment.lengths.tolist()
        ]
        scaled_tf = 1000 * segment.counts.astype(np.int64)
        damping = self.k1_tenths * np.repeat(norms, sizes)
        return FULL_IMPACT * scaled_tf // (scaled_tf + damping)


@dataclass(frozen=True)
class TermCoordinates:
    """Map the most frequent terms to ordered coordinates; hash the rest into ``shared`` buckets."""

    common: dict[str, int]
    shared: int

    def of(self, term: str) -> int:
        return self.common.get(
            term, len(self.common) + zlib.crc32(term.encode()) % self.shared
        )


@dataclass(frozen=True)
class Segment:
    """A forward index of per-document ``postings`` (indices into ``terms``) and their ``counts``.

    ``lengths`` holds each document's total term count, including terms that are not indexed.
    """

    ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    offsets: np.ndarray
    postings: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, texts: pa.Array, vocabulary: pa.Array | None
    ) -> Segment:
        """Index ASCII-lowercased texts. A term is a run of a-z, digits and non-ASCII characters."""
        data, byte_offsets = ragged.from_arrow(texts)
        data = ragged.lower_ascii(data)
        in_term = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data > 127)
        )
        starts, sizes = ragged.find_word_spans(in_term, byte_offsets)
        words = ragged.to_binary(data[in_term], ragged.lengths_to_offsets(sizes)).view(
            pa.string()
        )
        word_offsets = starts.searchsorted(byte_offsets)
        rows = ragged.offsets_to_row_indices(word_offsets)
        if vocabulary is not None:
            in_vocabulary = pc.is_in(words, vocabulary)
            words = words.filter(in_vocabulary)
            rows = rows[in_vocabulary.to_numpy(False)]

        words = words.dictionary_encode()
        doc_term_keys, counts = np.unique(
            rows << 32 | words.indices.to_numpy(), return_counts=True
        )
        offsets = doc_term_keys.searchsorted(np.arange(len(ids) + 1) << 32)
        postings = doc_term_keys.astype(np.int32)
        counts = counts.astype(np.int32)
        return cls(
            ids, np.diff(word_offsets), words.dictionary, offsets, postings, counts
        )

    def to_row(self) -> pa.RecordBatch:
        """Serialize to one ``SEGMENT_SCHEMA`` row, with document frequencies in ``holders``."""
        doc_freqs = np.bincount(self.postings, minlength=len(self.terms))
        lists = {
            "ids": self.ids,
            "lengths": self.lengths,
            "terms": self.terms,
            "holders": doc_freqs,
        }
        packed = {
            "sizes": np.diff(self.offsets),
            "postings": self.postings,
            "counts": self.counts,
        }
        return pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in lists.items()
            }
            | {
                name: [values.astype(np.int32).tobytes()]
                for name, values in packed.items()
            }
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> Segment:
        ids, lengths, terms = (
            batch[name][row].values for name in ("ids", "lengths", "terms")
        )
        sizes, *posting_arrays = (
            np.frombuffer(batch[name][row].as_py(), np.int32)
            for name in ("sizes", "postings", "counts")
        )
        return cls(
            ids.to_numpy(),
            lengths.to_numpy(),
            terms,
            ragged.lengths_to_offsets(sizes),
            *posting_arrays,
        )

    def scores(
        self, impacts: np.ndarray, queries: pa.ListArray, candidates: pa.ListArray
    ) -> np.ndarray:
        """Return exact scores for each (term, weight) query's candidate rows, concatenated."""
        terms, weights = queries.flatten().flatten()
        term_ids = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        weights = weights.to_numpy()
        term_weights = np.zeros(len(self.terms) + 1, np.int64)
        sizes, scores = np.diff(self.offsets), []
        for (start, end), rows in zip(
            pairwise(ragged.lengths_to_offsets(queries.value_lengths())), candidates
        ):
            term_weights[term_ids[start:end]], rows = (
                weights[start:end],
                rows.values.to_numpy(),
            )
            posting_indices = ragged.concat_ranges(self.offsets[rows], sizes[rows])
            term_scores = (
                term_weights[self.postings[posting_indices]] * impacts[posting_indices]
            )
            scores.append(
                ragged.row_sums(term_scores, ragged.lengths_to_offsets(sizes[rows]))
            )
            term_weights[term_ids[start:end]] = 0
        return np.concatenate(scores)


def build_posting_blocks(
    segment: Segment, impacts: np.ndarray, coordinates: TermCoordinates, block_rows: int
) -> Iterator[tuple[str, np.ndarray, bytes]]:
    """Split posting lists into blocks of similar documents and yield ``(term, members, summary)``.

    A summary is the members' maximum impact per coordinate, quantized by rounding up. It is
    truncated after the term's own coordinate, because a search retrieves a document through its
    rarest matching term.
    """
    terms = segment.terms.to_pylist()
    rows = ragged.offsets_to_row_indices(segment.offsets).astype(np.int32)
    term_coords = np.array(list(map(coordinates.of, terms)), np.int64)
    quantized = np.zeros((len(segment.ids), term_coords.max(initial=0) + 1), np.uint8)
    flat_indices = rows * np.int64(quantized.shape[1]) + term_coords[segment.postings]
    np.maximum.at(
        quantized.ravel(), flat_indices, (-(-impacts // IMPACT_STEP)).astype(np.uint8)
    )

    doc_freqs = np.bincount(segment.postings, minlength=len(terms))
    sketches = _compute_sketches(
        segment, rows, np.log1p(len(segment.ids) / doc_freqs), impacts
    )
    posting_lists = np.split(
        rows[np.argsort(segment.postings, stable=True)], np.cumsum(doc_freqs)
    )
    for term, coord, members in zip(terms, term_coords.tolist(), posting_lists):
        for block in _cluster_members(members, sketches, block_rows):
            yield term, block, quantized[block, : coord + 1].max(axis=0).tobytes()


def _compute_sketches(
    segment: Segment, rows: np.ndarray, idf: np.ndarray, impacts: np.ndarray
) -> np.ndarray:
    """Return low-dimensional unit vectors whose dot products estimate document cosine similarity."""
    term_hashes = ragged.mix64(np.arange(len(idf))).view(np.int64)
    buckets = (
        rows * _SKETCH_DIMENSIONS + (term_hashes % _SKETCH_DIMENSIONS)[segment.postings]
    )
    values = np.copysign(idf, term_hashes)[segment.postings] * impacts
    sums = np.bincount(buckets, values, len(segment.ids) * _SKETCH_DIMENSIONS).astype(
        np.float32
    )
    sums = sums.reshape(len(segment.ids), -1)
    return sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1)


def _cluster_members(
    members: np.ndarray, sketches: np.ndarray, size: int
) -> list[np.ndarray]:
    """Run one k-means assignment step, using every ``size``-th member as a centroid."""
    if len(members) <= size:
        return [members]
    vectors = sketches[members]
    cluster_ids = (vectors @ vectors[::size].T).argmax(axis=1)
    order = np.argsort(cluster_ids, stable=True)
    return np.split(members[order], np.flatnonzero(np.diff(cluster_ids[order])) + 1)
