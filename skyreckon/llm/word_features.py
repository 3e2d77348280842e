"""Feature extraction for the toxicity model: words, character n-grams and their vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skyreckon.llm import ragged

# Character n-gram lengths in bytes; the spaces padding each word count as characters.
_GRAM_LENGTHS = (3, 5, 6, 8)
_BUCKET_BITS = 22
_COMMON_WORDS = 64
_MAX_FEATURES = 1 << 16
_GRAM_BUCKETS = 1 << 15
_SKETCH_SIZE = 8
_CHUNK_BYTES = 1 << 18
# A word's n-grams are correlated, so roughly this many features count as one independent test.
_FEATURES_PER_TEST = 8


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into lower-cased words.

    ``sequence`` holds the word ids of all texts, and ``offsets`` marks the text boundaries. Hashed
    feature ``features[i]`` belongs to word id ``owners[i]``. The first ``count`` features are the
    distinct words themselves, in id order; the rest are character n-grams.
    """

    sequence: np.ndarray
    offsets: np.ndarray
    count: int
    owners: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, offsets = ragged.from_arrow(pc.utf8_lower(texts))
        word_mask = _is_word_byte(data)
        starts, lengths = ragged.find_word_spans(word_mask, offsets)
        sequence, hashes = pd.factorize(ragged.hash_spans(data, starts, lengths))
        span_idx = np.empty(len(hashes), np.int64)
        span_idx[sequence] = np.arange(len(sequence))

        padded = np.pad(np.where(word_mask, data, np.uint8(32)), 1, constant_values=32)
        widths = lengths[span_idx] + 2
        ngrams = ragged.pack_leading_bytes(
            padded, ragged.concat_ranges(starts[span_idx], widths), 8
        )
        word_ids = np.repeat(np.arange(len(hashes)), widths)
        bytes_left = -ragged.concat_ranges(-widths, widths)
        owners = [np.arange(len(hashes))]
        features = [hashes]
        for length in _GRAM_LENGTHS:
            valid_starts = np.flatnonzero(bytes_left >= length)
            owners.append(word_ids[valid_starts])
            features.append(ngrams[valid_starts] << np.uint64(64 - 8 * length))
        text_offsets = starts.searchsorted(offsets)
        return cls(
            sequence,
            text_offsets,
            len(hashes),
            *map(np.concatenate, (owners, features)),
        )

    def by_text(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's word hashes in order, along with the features of its distinct words."""
        order = np.argsort(self.owners, kind="stable")
        features = self.features[order]
        sizes = np.bincount(self.owners, minlength=self.count)
        starts = ragged.lengths_to_offsets(sizes)
        for word_ids in np.split(self.sequence, self.offsets[1:-1]):
            distinct = pd.unique(word_ids)
            yield self.features[word_ids], features[
                ragged.concat_ranges(starts[distinct], sizes[distinct])
            ]


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of the letters, digits, marks and pictographs in lower-cased text."""
    word_mask = (data - np.uint8(ord("a")) < 26) | (data - np.uint8(ord("0")) < 10)
    non_ascii = np.flatnonzero(data >= 0x80)
    char_ids, code_points = pd.factorize(ragged.decode_code_points(data[non_ascii]))
    characters = pa.array([chr(code_point) for code_point in code_points], pa.string())
    is_word = pc.match_substring_regex(characters, r"[\pL\pN\pM\p{So}]").to_numpy(False)
    word_mask[non_ascii] = is_word[char_ids][
        np.cumsum(ragged.is_char_start(data[non_ascii])) - 1
    ]
    return word_mask


@dataclass(frozen=True)
class Vocabulary:
    """Features with a dedicated embedding, each with the log ratio of its per-class frequencies.

    Out-of-vocabulary n-grams are hashed into shared embeddings; such words all use the last one.
    """

    features: pd.Index
    log_ratios: np.ndarray

    def __len__(self) -> int:
        return len(self.features) + _GRAM_BUCKETS + 1

    def vectors_of(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the embedding index of each feature in ``tokens``."""
        oov_ids = len(self.features) + _hash_to_buckets(tokens.features) % _GRAM_BUCKETS
        oov_ids[: tokens.count] = len(self) - 1
        vocab_ids = self.features.get_indexer(tokens.features)
        return np.where(vocab_ids < 0, oov_ids, vocab_ids).astype(np.int32)

    @classmethod
    def select(cls, texts: pa.Array, labels: np.ndarray) -> Vocabulary:
        """Select features significantly over-represented in toxic texts, plus common words.

        Giving every rare word an embedding would overfit, so a feature must pass a likelihood-ratio
        test corrected for multiple comparisons. Near-duplicates of earlier texts are skipped
        because they are not independent evidence.
        """
        counts = np.zeros((2, 1 << _BUCKET_BITS), np.min_scalar_type(len(texts)))
        bucket_features = np.zeros(counts.shape[1], np.uint64)
        is_word = np.zeros(counts.shape[1], bool)
        totals, seen_hashes = np.zeros((2, 1)), set()
        for (words, features), label in zip(
            _features_by_text(texts), labels.astype(int)
        ):
            sketch = _minhash_sketch(words)
            if 2 * len(sketch & seen_hashes) <= len(sketch):
                buckets = _hash_to_buckets(features)
                counts[label, buckets] += 1
                totals[label] += 1
                bucket_features[buckets], is_word[_hash_to_buckets(words)] = (
                    features,
                    True,
                )
            seen_hashes |= sketch

        candidates = np.flatnonzero(counts[0] + counts[1] >= 3)
        counts = counts[:, candidates].astype(float)
        rates = (counts + totals / totals.sum().clip(1)) / (totals + 1)
        log_ratios = np.log(rates[1].clip(1e-9) / rates[0].clip(1e-9))
        llr = np.where(log_ratios > 0, _log_likelihood_ratios(counts, totals), 0)

        significant = np.argsort(-llr, kind="stable")[:_MAX_FEATURES]
        significant = significant[
            llr[significant] > np.log(1 + len(candidates) / _FEATURES_PER_TEST)
        ]
        common = np.argsort(counts.sum(axis=0) * is_word[candidates], kind="stable")[
            -_COMMON_WORDS:
        ]
        selected = np.union1d(significant, common)
        ratios = np.where(
            np.isin(selected, significant), log_ratios[selected], 0
        ).astype(np.float32)
        return cls(pd.Index(bucket_features[candidates[selected]]), ratios)


def _features_by_text(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows in ragged.iter_row_chunks(ragged.from_arrow(texts)[1], _CHUNK_BYTES):
        yield from TokenizedTexts.of(texts[rows]).by_text()


def _hash_to_buckets(features: np.ndarray) -> np.ndarray:
    return (ragged.mix64(features) >> np.uint64(64 - _BUCKET_BITS)).astype(np.intp)


def _minhash_sketch(words: np.ndarray) -> set[int]:
    """Return a bottom-k MinHash sketch of word trigrams; near-duplicates share most hashes."""
    trigrams = ragged.mix64(
        ragged.mix64(ragged.mix64(words[:-2]) + words[1:-1]) + words[2:]
    )
    return set(np.sort(pd.unique(trigrams))[:_SKETCH_SIZE].tolist())


def _log_likelihood_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each feature's log-likelihood ratio of per-class rates versus a single pooled rate."""

    def log_likelihood(hits: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return sum(
            n * np.log(n.clip(1) / trials.clip(1)) for n in (hits, trials - hits)
        )

    return log_likelihood(counts, totals).sum(axis=0) - log_likelihood(
        counts.sum(axis=0), totals.sum()
    )
