import numpy as np
import pytest

from skyreckon.llm import binary_codes, queries
from skyreckon.llm.binary_codes import BinaryCoder, learn_rotation, normalize_rows
from skyreckon.llm.embedding_dedup import group_similar_embeddings
from tests.llm.helpers import find_connected_components
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def deduplicate_by_brute_force(vectors: np.ndarray, ids) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = [
        (ids[a], ids[b])
        for a, b in np.argwhere(np.triu(normalized @ normalized.T >= 0.95, 1))
    ]
    return [
        (key, degree, root, key == root)
        for key, (root, degree) in find_connected_components(ids, edges).items()
    ]


def generate_clustered_vectors(dimensions: int, offset: float) -> np.ndarray:
    """Generate clusters with cosine similarities around the threshold.

    One cluster holds a third of the rows; the rest are spread over many small clusters.
    """
    rng = np.random.default_rng(dimensions)
    centroids = normalize_rows(rng.normal(offset, 1, (200, dimensions)))
    cluster_ids = np.concatenate([np.zeros(300, int), rng.integers(200, size=600)])
    noise = (
        rng.normal(size=(900, dimensions))
        * rng.uniform(0, 0.3, (900, 1))
        / dimensions**0.5
    )
    vectors = (centroids[cluster_ids] + noise) * rng.uniform(0.1, 10, (900, 1))
    return np.vstack([vectors, vectors[::20]])


@pytest.mark.parametrize(
    "dimensions, offset, key_bits", [(64, 0, 8), (140, 1, 8), (3, 0, 8), (64, 0, 22)]
)
def test_recall_against_brute_force(
    table, cramped, monkeypatch, dimensions, offset, key_bits
):
    monkeypatch.setattr(binary_codes, "_FEWEST_KEY_BITS", key_bits)
    vectors = generate_clustered_vectors(dimensions, offset)
    embeddings_df = table(
        EMBEDDINGS_SCHEMA, *enumerate(vectors.tolist()), session=cramped
    )
    actual = np.array(
        sorted(group_similar_embeddings(embeddings_df, block_rows=64).collect())
    )
    expected = np.array(deduplicate_by_brute_force(vectors, range(len(vectors))))
    assert (actual[:, 0] == expected[:, 0]).all()
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.99 * expected[:, 1].sum()
    assert (actual[:, 2] == expected[:, 2]).mean() >= 0.99
    assert (expected[actual[:, 2], 2] == expected[:, 2]).all()


@pytest.mark.parametrize("key_bits", [8, 16, 22])
def test_isolated_pairs_match_just_above_threshold_but_not_below(
    table, monkeypatch, key_bits
):
    monkeypatch.setattr(binary_codes, "_FEWEST_KEY_BITS", key_bits)
    rng = np.random.default_rng(0)
    base, orthogonal = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = np.where(np.arange(2000) % 2, 0.95 - 1e-9, 0.95 + 1e-9)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    groups_df = group_similar_embeddings(
        table(EMBEDDINGS_SCHEMA, *enumerate(vectors.tolist())), sample_rows=1000
    )
    link_counts = groups_df.toPandas().sort_values("vec_id").n_links.to_numpy()
    assert link_counts[::2].mean() >= 0.99 and not link_counts[1::2].any()


def test_handles_invalid_and_edge_case_vectors(table):
    inf, nan = float("inf"), float("nan")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        (20, [1.0, 0.0]),
        (21, [1.0, -0.0]),
        (22, [1e300, 1e298]),
        (23, [1e-300, 0.0]),
    ]
    rows += [
        (24, [1.0, 0.0, 0.0]),
        (25, [0.0, 1.0, 0.0]),
        (26, [-1.0, 0.0]),
        (26, [-1.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (27, [1.0] * 50_000), *enumerate(invalid_vectors)]
    embeddings_df = table(
        f"{EMBEDDINGS_SCHEMA}, kept string", *[(*row, "old") for row in rows]
    )
    singletons = [
        (key, 0, key, True) for key in [*range(len(invalid_vectors)), 24, 25, 26, 27]
    ]
    duplicates = [(key, 3, 20, key == 20) for key in range(20, 24)]
    assert_same_rows(group_similar_embeddings(embeddings_df), singletons + duplicates)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_tables_with_at_most_one_distinct_vector(table, count):
    groups_df = group_similar_embeddings(
        table(EMBEDDINGS_SCHEMA, *[(key, [1.0, 2.0]) for key in range(count)])
    )
    assert_same_rows(groups_df, [(key, count - 1, 0, key == 0) for key in range(count)])


def test_learned_rotation_reduces_quantization_error_and_keeps_bits_balanced():
    rng = np.random.default_rng(0)
    sample = normalize_rows(rng.normal(0.5, np.linspace(0.2, 2, 32), (2000, 32)))
    centred = sample - sample.mean(axis=0)
    initial, learned = (
        learn_rotation(centred, np.random.default_rng(1), steps) for steps in (0, 30)
    )
    assert learned.T @ learned == pytest.approx(np.eye(32), abs=1e-9)
    assert np.abs(centred @ learned).sum() > np.abs(centred @ initial).sum()
    coder = BinaryCoder.fit(sample, len(sample), 0.95, 0.99)
    assert (
        np.abs(
            ((sample - coder.centre) @ coder.projection > 0).mean(axis=0) - 0.5
        ).max()
        < 0.1
    )


@pytest.mark.parametrize("count", [10**3, 10**9])
def test_learned_projections_outperform_random_rotations_at_any_scale(count):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 64))[rng.integers(12, size=2000)]
    sample = normalize_rows(centroids + rng.normal(0, 0.5, centroids.shape))
    coder = BinaryCoder.fit(sample, count, 0.95, 0.99)

    def score_quantization(directions: np.ndarray) -> float:
        projected = (sample - coder.centre) @ directions
        return np.abs(projected).mean() / projected.std()

    for directions in np.split(coder.projection[:, 128:], coder.tables, axis=1):
        rotated = directions @ np.linalg.qr(rng.normal(size=(coder.key_bits,) * 2))[0]
        assert score_quantization(directions) > score_quantization(rotated) + 0.02


def test_signature_groups_match_if_any_pair_is_within_hamming_radius():
    rng = np.random.default_rng(0)
    coder = BinaryCoder(None, None, key_bits=8, tables=1, radius=42)
    signatures = rng.integers(2**64, size=(600, 2), dtype=np.uint64)
    offsets = np.array([0, *sorted(rng.choice(range(1, 400), 79, replace=False)), 600])
    groups = np.split(signatures, offsets[1:-1])
    left = np.arange(20, 80)
    right = np.arange(80)
    actual = set(zip(*coder.near_groups(signatures, offsets, left, right)))
    distances = {
        (a, b): np.bitwise_count(groups[a][:, None] ^ groups[b]).sum(axis=2).min()
        for a in left
        for b in right
    }
    assert (
        set()
        < actual
        == {(a, b) for (a, b), dist in distances.items() if dist <= 42 and a != b}
    )


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    embeddings = corpus("embeddings")
    expected = deduplicate_by_brute_force(
        np.stack(embeddings.embedding).astype(float), list(embeddings.vec_id)
    )
    assert_same_rows(queries.similar_embeddings(spark, corpus_dir), expected)
