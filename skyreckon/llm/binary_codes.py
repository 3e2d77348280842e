"""Binary codes from iterative quantisation (Gong and Lazebnik, 2011) for multi-table Hamming search."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from skyreckon.llm import ragged

SIGNATURE_WORDS = 2
_SIGNATURE_BITS = 64 * SIGNATURE_WORDS
_MAX_COMPONENTS = 128
_ITERATIONS = 30
_ROWS_PER_ROTATION = 2500
_FEWEST_KEY_BITS, _MOST_KEY_BITS = 8, 31
_VECTORS_PER_BUCKET = 256
_CALIBRATION_PAIRS = 4000
_SIGNATURE_BATCH_SIZE = 64


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows, first rescaling exactly by a power of two to avoid overflow."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a vector as a 128-bit signature plus a ``key_bits``-bit bucket key per hash table.

    Two vectors are a candidate pair if they share a bucket key and their signatures are within
    Hamming distance ``radius``. Every bit comes from a learned rotation.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, count: int, threshold: float, recall: float
    ) -> BinaryCoder:
        """Fit the coder on a sample from a dataset of ``count`` unit vectors.

        Key length grows logarithmically with ``count`` to keep buckets small. Tables are added
        until ``recall`` is reached on calibration pairs exactly at the threshold, the worst case.
        """
        rng = np.random.default_rng(0)
        key_bits = math.ceil(math.log2(max(count / _VECTORS_PER_BUCKET, 1)))
        key_bits = min(max(key_bits, _FEWEST_KEY_BITS), _MOST_KEY_BITS)
        centre = _centre(sample)
        components = np.linalg.eigh((sample - centre).T @ (sample - centre))[1][
            :, -_MAX_COMPONENTS:
        ]
        reduced = (sample - centre) @ components
        calibration_pairs = (
            _make_calibration_pairs(sample, threshold, rng) - centre
        ) @ components

        def compute_hamming_distances(projection: np.ndarray) -> np.ndarray:
            return np.not_equal(*(calibration_pairs @ projection > 0)).sum(axis=1)

        signature_proj = learn_projections(reduced, _SIGNATURE_BITS, rng)
        key_projs = []
        is_recalled = np.zeros(_CALIBRATION_PAIRS, bool)
        min_tables = _estimate_num_tables(key_bits, threshold, recall)
        while len(key_projs) < min_tables or is_recalled.mean() < recall:
            key_projs.append(learn_projections(reduced, key_bits, rng))
            is_recalled |= compute_hamming_distances(key_projs[-1]) == 0
        radius = int(compute_hamming_distances(signature_proj).max()) + 1
        return cls(
            centre,
            components @ np.hstack([signature_proj, *key_projs]),
            key_bits,
            len(key_projs),
            radius,
        )

    def signatures(self, units: np.ndarray) -> np.ndarray:
        """Return each unit vector's signature, packed into ``SIGNATURE_WORDS`` integers."""
        return np.packbits(self._bits(units, 0, _SIGNATURE_BITS), axis=1).view(
            np.uint64
        )

    def keys(self, units: np.ndarray, table: int) -> np.ndarray:
        bits = self._bits(units, _SIGNATURE_BITS + table * self.key_bits, self.key_bits)
        return bits @ (1 << np.arange(self.key_bits))

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the signatures within Hamming distance ``radius``."""
        distances = np.zeros((len(left), len(right)), np.uint8)
        for left_words, right_words in zip(left.T, right.T.copy()):
            distances += np.bitwise_count(left_words[:, None] ^ right_words)
        return distances <= self.radius

    def near_groups(
        self,
        signatures: np.ndarray,
        offsets: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs of ragged rows with any signatures within the radius, excluding self-pairs.

        Rows with several signatures are initially compared on their first one. Pairs that match
        are not compared again, which skips nearly all comparisons within a dense cluster.
        """
        (left_idx, left_rows), (right_idx, right_rows) = (
            _ragged_indices(offsets, rows) for rows in (left, right)
        )
        is_match = (is_self_pair := left[:, None] == right).copy()
        has_multiple = [offsets[rows + 1] - offsets[rows] > 1 for rows in (left, right)]
        first_signatures = [
            signatures[offsets[rows[mask]]]
            for rows, mask in zip((left, right), has_multiple)
        ]
        is_match[np.ix_(*has_multiple)] = self.near(*first_signatures)
        for start in range(0, len(left_idx), _SIGNATURE_BATCH_SIZE):
            batch = slice(start, start + _SIGNATURE_BATCH_SIZE)
            pending = np.flatnonzero(
                ~is_match[left_rows[batch]].all(axis=0)[right_rows]
            )
            i, j = np.nonzero(
                self.near(signatures[left_idx[batch]], signatures[right_idx[pending]])
            )
            is_match[left_rows[batch][i], right_rows[pending[j]]] = True
        i, j = np.nonzero(is_match & ~is_self_pair)
        return left[i], right[j]

    def _bits(self, units: np.ndarray, first: int, count: int) -> np.ndarray:
        directions = self.projection[:, first : first + count]
        return units @ directions > self.centre @ directions


def _ragged_indices(
    offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat value indices of the given ragged rows, and each one's index into ``rows``."""
    lengths = offsets[rows + 1] - offsets[rows]
    return ragged.concat_ranges(offsets[rows], lengths), np.repeat(
        np.arange(len(rows)), lengths
    )


def learn_projections(
    points: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Learn a projection matrix for ``count`` bits, concatenating as many rotations as needed.

    Rotations fitted on the same points would be correlated and miss the same pairs, so each uses
    its own random sample and its own random subspace of at most half the dimensions.
    """
    num_dims, projections = points.shape[1], []
    subspace_dims = min(count, -(-num_dims // 2))
    for _ in range(0, count, subspace_dims):
        subspace = np.linalg.qr(rng.normal(size=(num_dims, subspace_dims)))[0]
        sample = points[rng.permutation(len(points))[:_ROWS_PER_ROTATION]]
        projections.append(
            subspace @ learn_rotation(sample @ subspace, rng, _ITERATIONS)
        )
    return np.hstack(projections)[:, :count]


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int
) -> np.ndarray:
    """Fit an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-3 * rotation
        )
        rotation = u @ vt
    return rotation


def _centre(sample: np.ndarray) -> np.ndarray:
    """Return the mean, which balances the bits, shrinking it if centring would leave only noise."""
    mean = sample.mean(axis=0)
    return (
        mean if mean @ mean <= 0.5 else mean * (1 - math.sqrt(1 - 0.5 / (mean @ mean)))
    )


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Pair sampled vectors with copies rotated to similarity ``cosine`` along directions in the data."""
    anchors, a, b = sample[rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))]
    tangents = a - b + rng.normal(0, 1e-3, anchors.shape)
    tangents -= anchors * (tangents * anchors).sum(axis=1, keepdims=True)
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True).clip(1e-12)
    return np.stack([anchors, cosine * anchors + math.sqrt(1 - cosine**2) * tangents])


def _estimate_num_tables(key_bits: int, cosine: float, recall: float) -> float:
    miss_probability = 1 - (1 - math.acos(cosine) / math.pi) ** key_bits
    return math.log(1 - recall) / math.log(miss_probability) if miss_probability else 1
