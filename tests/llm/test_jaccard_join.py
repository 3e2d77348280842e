import random

import pytest

from skyreckon.llm import jaccard_join, prefixes, queries
from skyreckon.llm.components import connected_components
from skyreckon.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from tests.llm.helpers import (
    find_connected_components,
    generate_random_words,
    jaccard_by_brute_force,
)
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string"


def generate_near_duplicates(seed: int) -> dict:
    """Generate documents at varying similarity levels by applying successive random edits.

    Includes shared boilerplate, edge-case texts, and negative and int64 boundary IDs.
    """
    rng = random.Random(seed)
    boilerplate = generate_random_words(25, "shared")
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        " one\x0b",
        "one two",
        "two one",
        "É",
        "é",
    ]
    texts += ["a\xa0b", "a b", "x " * 50, "x " * 7, "x x"]
    for cluster_id in range(14):
        versions = [
            generate_random_words(rng.randint(1, 70), cluster_id)
            + boilerplate * (cluster_id % 2)
        ]
        for _ in range(70 if cluster_id < 2 else rng.randint(0, 12)):
            words = list(rng.choice(versions))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                boilerplate, k=rng.randint(0, 2)
            )
            versions.append(words)
        texts += [" ".join(words) for words in versions]
    long_doc = generate_random_words(60_000, "long")
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:-5000]),
        " ".join(long_doc[:20_000]),
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    return dict(zip(rng.sample(ids, len(ids)), texts))


@pytest.mark.parametrize(
    "width, threshold, fragments, block_rows",
    [(3, 0.9, 4, 256), (5, 0.8, 3, 5), (1, 0.5, 7, 16)],
)
def test_groups_match_brute_force(
    table, cramped, width, threshold, fragments, block_rows
):
    texts = generate_near_duplicates(width)
    documents_df = table(DOCUMENTS_SCHEMA, *texts.items(), session=cramped)
    options = {"fragments": fragments, "block_rows": block_rows}
    groups_df = group_near_duplicates(
        documents_df, width, threshold, count_links=True, **options
    )
    assert_same_rows(groups_df, jaccard_by_brute_force(texts, width, threshold))


def test_hot_shingle_handling_matches_brute_force(table, monkeypatch):
    monkeypatch.setattr(prefixes, "_WITNESS_ODDS", 4)
    texts = generate_near_duplicates(0)
    groups_df = group_near_duplicates(
        table(DOCUMENTS_SCHEMA, *texts.items()), 3, 0.8, count_links=True
    )
    assert_same_rows(groups_df, jaccard_by_brute_force(texts, 3, 0.8))


def test_similarity_threshold_is_inclusive(table):
    words = generate_random_words(10, 0)
    texts = {1: " ".join(words), 2: " ".join(words[:9]), 3: " ".join(words[2:])}
    groups_df = group_near_duplicates(
        table(DOCUMENTS_SCHEMA, *texts.items()), 1, 0.9, count_links=True
    )
    assert_same_rows(groups_df, [(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 3, 0)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(table):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "A  B", "y"),
        (3, "a b", "z"),
        (3, "c", "z"),
    ]
    rows += [(4, None, None), (5, None, None), (None, "d", "w")]
    deduped_df = drop_near_duplicates(
        table(f"{DOCUMENTS_SCHEMA}, component_id string", *rows)
    )
    assert_same_rows(
        deduped_df, [(1, "a b", "x"), (3, "c", "z"), (4, None, None), (5, None, None)]
    )


def test_prelinking_large_clusters_reduces_tile_count_without_changing_results(
    table, monkeypatch
):
    words = generate_random_words(150, "family")
    tile_counts = []
    original_links = jaccard_join._links
    texts = generate_near_duplicates(1) | {
        1000 + i: " ".join([*words, str(i)]) for i in range(400)
    }
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda *args: tile_counts.append(args[0].count()) or original_links(*args),
    )
    deduped_df = drop_near_duplicates(
        table(DOCUMENTS_SCHEMA, *texts.items()), block_rows=4
    ).select("doc_id")
    expected_groups = jaccard_by_brute_force(texts, 5, 0.8)
    assert_same_rows(
        deduped_df, [(key,) for key, _, root, _ in expected_groups if key == root]
    )
    assert sum(tile_counts) < (400 / 4) ** 2 / 4


def test_tile_count_scales_linearly_with_cluster_size(table, monkeypatch):
    words = generate_random_words(150, "family")
    tile_counts = []
    original_links = jaccard_join._links
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda *args: tile_counts[-1].append(args[0].count()) or original_links(*args),
    )
    for size in (500, 2000):
        tile_counts.append([])
        cluster_df = table(
            DOCUMENTS_SCHEMA,
            *[(key, " ".join([*words, str(key)])) for key in range(size)],
        )
        groups_df = group_near_duplicates(cluster_df, 3, 0.9, block_rows=16)
        assert_same_rows(groups_df, [(key, 149, 0) for key in range(size)])
    assert sum(tile_counts[1]) < 4.5 * sum(tile_counts[0])


def test_empty_table_has_no_groups(table):
    assert group_near_duplicates(table(DOCUMENTS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("large", [False, True])
def test_connected_components_on_path_and_star_graphs(table, spark, cramped, large):
    path_nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1000, leaf) for leaf in range(500, 700)),
    ]
    directed_edges = [(max(edge), min(edge)) for edge in edges]
    edges_df = table(
        "node long, root long", *directed_edges, session=cramped if large else spark
    )
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [(node, root) for node, (root, _) in components.items() if node != root]
    assert_same_rows(connected_components(edges_df), expected)


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    texts = dict(corpus("documents")[["doc_id", "text"]].itertuples(index=False))
    expected = [row[:3] for row in jaccard_by_brute_force(texts, 3, 0.9)]
    assert_same_rows(queries.similar_documents(spark, corpus_dir), expected)
