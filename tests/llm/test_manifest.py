import random
from bisect import bisect_left

import pytest

from skyreckon.llm import queries
from skyreckon.llm.manifest import (
    Manifest,
    build_manifest,
    find_missing_rows,
    verify_rows,
)
from skyreckon.llm.rank_index import build_bitmaps, with_ranks
from skyreckon.sources.tables import read_table
from tests.llm.helpers import build_expected_manifest
from tests.support import assert_same_rows, collect_rows

DOCUMENTS = "doc_id long, source string, text string"
FIELDS = ["doc_id", "source", "text"]


def collect_proofs(verified_df) -> list:
    return verified_df.select(
        "doc_id", "leaf", "subroot", "root", "proof", "verified"
    ).collect()


def generate_edge_case_ids(count: int) -> list[int]:
    rng = random.Random(count)
    boundary_ids = {-(2**63), 2**63 - 1, -4097, -4096, -1, 0, 63, 64, 4095, 4096}
    dense_ids = range(100, 100 + count // 2)
    sparse_ids = rng.sample(range(10**5, 10**15), count)
    return rng.sample([*boundary_ids, *dense_ids, *sparse_ids][:count], count)


def test_ranks_match_sorted_positions(table):
    ids = generate_edge_case_ids(900)
    groups = {"a": sorted(ids[:600]), "b": sorted(ids[300:])}
    indexed_rows = [(name, key) for name, keys in groups.items() for key in keys]
    bitmaps = build_bitmaps(
        table("tree string, id long", *indexed_rows, *indexed_rows[:50]), "tree", "id"
    )
    lookup_rows = [(name, key) for name in "abc" for key in ids]
    ranked_df = with_ranks(
        table("tree string, id long", *lookup_rows), bitmaps, "tree", "id", "rank"
    )
    expected_ranks = {
        (name, key): bisect_left(groups[name], key) for name, key in indexed_rows
    }
    assert_same_rows(
        ranked_df.drop("total"),
        [(*row, expected_ranks.get(row)) for row in lookup_rows],
    )


@pytest.mark.parametrize("large, arity, page_slots", [(False, 2, 4), (True, 3, 10)])
def test_proofs_match_reference_merkle_trees(
    table, spark, cramped, large, arity, page_slots
):
    sizes = {None: 2, "": 1, "a": 82, "B": 9, "a\0": 10, "é": 3, "￿": 4, "😀": 27}
    sizes |= {"x": 1, "y": 16, "z": 17}
    sources = [name for name, size in sizes.items() for _ in range(size)]
    texts = [
        None,
        "",
        "-",
        "1:a",
        "飞机\n",
        "long " * 200_000,
        *map(str, range(len(sources))),
    ]
    rows = list(zip(generate_edge_case_ids(len(sources)), sources, texts))
    input_rows = [(*row, "old", 7, 8) for row in [*rows, rows[3]]]
    schema = f"{DOCUMENTS}, leaf string, position int, `a.b` int"
    documents_df = table(schema, *input_rows, session=cramped if large else spark)
    manifest = build_manifest(documents_df, FIELDS, arity=arity, page_slots=page_slots)
    result_df = verify_rows(documents_df, manifest).filter("position = 7 AND `a.b` = 8")
    expected = build_expected_manifest(rows, arity)
    assert_same_rows(
        collect_proofs(result_df), [(r[0], *expected[r[0]], True) for r in input_rows]
    )


def test_saved_manifest_detects_modified_moved_and_unknown_rows(spark, table, tmp_path):
    rows = [(doc_id, "ab"[doc_id % 2], f"text {doc_id}") for doc_id in range(12)]
    build_manifest(table(DOCUMENTS, *rows, (None, "a", "x")), FIELDS).save(
        str(tmp_path)
    )
    # Deliberately corrupted rows.
    corrupted_rows = [
        (1, "b", "text  1"),
        (2, "a", None),
        (3, "a", "text 3"),
        (99, "b", "text 1"),
    ]
    current_df = table(DOCUMENTS, rows[0], *corrupted_rows, (None, "a", "x"))
    result_df = verify_rows(current_df, Manifest.load(spark, str(tmp_path)))
    assert_same_rows(
        result_df.selectExpr("doc_id", "verified", "folded_root IS NOT NULL"),
        [
            (doc_id, doc_id == 0, doc_id in (0, 1, 2))
            for doc_id in (0, 1, 2, 3, 99, None)
        ],
    )


@pytest.mark.parametrize("large", [False, True])
def test_missing_rows_match_set_difference(table, spark, cramped, large):
    session = cramped if large else spark
    sources = ["lone", *[None, "", "+a"] * 70]
    rows = [
        (doc_id, source, f"text {doc_id}")
        for doc_id, source in zip(generate_edge_case_ids(len(sources)), sources)
    ]
    manifest = build_manifest(table(DOCUMENTS, *rows, session=session), FIELDS)
    leaves = {
        doc_id: entry[0] for doc_id, entry in build_expected_manifest(rows, 2).items()
    }
    manifest_keys = [row[:2] for row in rows]
    modified_keys = [
        *manifest_keys[1::2],
        manifest_keys[1],
        (rows[2][0], "moved"),
        (None, ""),
        (7, "+a"),
    ]
    for current_keys in (manifest_keys, modified_keys, []):
        current_df = table("doc_id long, source string", *current_keys, session=session)
        expected = [
            (doc_id, source, leaves[doc_id])
            for doc_id, source in set(manifest_keys) - set(current_keys)
        ]
        assert_same_rows(find_missing_rows(current_df, manifest), expected)


def test_duplicate_ids_share_leaf_and_single_leaf_is_root(table):
    rows = [(1, "a", "one"), (1, "a", "other")]
    min_hash = min(build_expected_manifest([row], 2)[1][0] for row in rows)
    result_df = verify_rows(
        table(DOCUMENTS, *rows), build_manifest(table(DOCUMENTS, *rows), FIELDS)
    )
    expected = [
        (1, min_hash, min_hash, min_hash, [], verified) for verified in (True, False)
    ]
    assert_same_rows(collect_proofs(result_df), expected)


def test_empty_table_has_no_root(table):
    manifest = build_manifest(table(DOCUMENTS), FIELDS)
    assert manifest.root is None
    assert verify_rows(table(DOCUMENTS), manifest).isEmpty()
    assert find_missing_rows(table(DOCUMENTS), manifest).isEmpty()
    assert not verify_rows(table(DOCUMENTS, (1, "a", "x")), manifest).first().verified


def test_documents_manifest_matches_reference(spark, corpus_dir):
    documents_df = read_table(spark, corpus_dir, "documents")
    expected = build_expected_manifest(
        collect_rows(documents_df.select(*queries.MANIFEST_FIELDS)), 3
    )
    proofs = collect_proofs(
        verify_rows(documents_df, queries.build_documents_manifest(documents_df))
    )
    assert_same_rows(
        proofs, [(doc_id, *entry, True) for doc_id, entry in expected.items()]
    )
