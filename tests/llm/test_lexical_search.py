import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from skyreckon.llm import lexical_search, queries, queries_sql
from skyreckon.llm.lexical_search import (
    SearchIndex,
    build_index,
    search,
    build_vocabulary,
)
from skyreckon.llm.posting_blocks import (
    IMPACT_STEP,
    TermCoordinates,
    BM25Saturation,
    Segment,
    build_posting_blocks,
)
from tests.llm.helpers import generate_random_words
from tests.support import assert_same_rows

DOCUMENTS = "doc_id long, text string"
ITEMS = "item_id long, text string"
COMMON_WORDS = generate_random_words(8, "common")
TOPIC_WORDS = [generate_random_words(25, topic) for topic in range(6)]


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def search_by_brute_force(
    documents: list[tuple], items: list[tuple], k: int
) -> list[tuple]:
    doc_terms = [
        (doc_id, tf) for doc_id, text in documents if (tf := count_terms(text))
    ]
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    num_docs = len(doc_terms)
    total_length = sum(tf.total() for _, tf in doc_terms)
    rows = []

    def bm25(query_terms: Counter, tf: Counter) -> int:
        norm = 25 + 75 * tf.total() * num_docs // total_length
        return sum(
            query_freq
            * math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + 8 * norm))
            for term, query_freq in query_terms.items()
        )

    for item_id, text in items:
        query_terms = count_terms(text)
        top_k = sorted((-bm25(query_terms, tf), doc_id) for doc_id, tf in doc_terms)[:k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return rows


def generate_topic_texts(count: int, seed: int, longest: int = 60) -> list[str]:
    rng = random.Random(seed)
    pools = [
        COMMON_WORDS + TOPIC_WORDS[index % len(TOPIC_WORDS)] for index in range(count)
    ]
    return [
        " ".join(rng.choices(pool, k=rng.randint(longest // 3, longest)))
        for pool in pools
    ]


@pytest.mark.parametrize("large, coordinates", [(False, 4096), (True, 16)])
def test_search_matches_brute_force_on_edge_cases(
    table, spark, cramped, large, coordinates
):
    rare_words = generate_random_words(300, "rare")
    texts = [
        *generate_topic_texts(300, 0),
        *generate_topic_texts(1, 1) * 150,
        None,
        "",
        "?! _",
        "É é",
        "A-b_C\x7f9 飞机",
    ]
    texts += [" ".join(rare_words * 400), " ".join(rare_words[:200])]
    ids = [
        -(2**63),
        2**63 - 1,
        *random.Random(0).sample(range(-400, 400), len(texts) - 2),
    ]
    documents = [*zip(ids, texts), (ids[5], texts[5])]
    query_texts = [
        *generate_topic_texts(12, 2, longest=9),
        texts[5],
        texts[300],
        None,
        "",
        "unheard",
        "É",
        "a a c",
    ]
    items = list(
        enumerate(
            [
                *query_texts,
                " ".join(rare_words + COMMON_WORDS),
                f"{rare_words[0]} {COMMON_WORDS[0]}",
            ]
        )
    )

    session = cramped if large else spark
    rows = [(*row, "old") for row in [*documents, (None, texts[0])]]
    documents_df = table(f"{DOCUMENTS}, score string", *rows, session=session)
    index = build_index(
        documents_df, block_rows=4, segment_rows=50, coordinates=coordinates
    )
    result_df = search(
        index, table(ITEMS, *items, items[0], (None, "a"), session=session), k=7
    )
    assert_same_rows(result_df, search_by_brute_force(documents, items, 7))


@pytest.mark.parametrize(
    "documents, items", [([], [(1, "a")]), ([(1, None), (2, "?")], [])]
)
def test_empty_input_returns_no_results(table, documents, items):
    items = table(ITEMS, *items)
    assert search(
        build_index(table(DOCUMENTS, *documents), build_vocabulary(items)), items
    ).isEmpty()


def test_rejects_out_of_vocabulary_term(table):
    index = build_index(table(DOCUMENTS, (1, "a b")), table("term string", "a"))
    with pytest.raises(ValueError, match="'b'"):
        search(index, table(ITEMS, (1, "a b")))


@pytest.mark.parametrize("restricted", [False, True])
def test_saved_index_round_trips_and_rejects_overwrite(
    spark, table, tmp_path, restricted
):
    documents = list(enumerate(generate_topic_texts(80, 4)))
    items = list(enumerate(generate_topic_texts(6, 5, 9)))
    items_df = table(ITEMS, *items)
    vocabulary = build_vocabulary(items_df) if restricted else None
    build_index(table(DOCUMENTS, *documents), vocabulary, block_rows=4).save(
        str(tmp_path)
    )
    index = SearchIndex.load(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(str(tmp_path))
    assert (index.vocabulary is not None) == restricted
    assert_same_rows(
        search(index, items_df, k=5), search_by_brute_force(documents, items, 5)
    )


def test_blocks_cluster_postings_by_topic_and_summaries_upper_bound_impacts():
    texts = generate_topic_texts(600, 3)
    segment = Segment.of(np.arange(600), pa.array(texts), None)
    impacts = BM25Saturation(600, int(segment.lengths.sum()), 8, 75).impacts(segment)
    terms = segment.terms.to_pylist()
    vectors = np.zeros((600, len(terms)), np.int64)
    vectors[np.repeat(segment.ids, np.diff(segment.offsets)), segment.postings] = (
        impacts
    )
    coordinates = TermCoordinates({term: index for index, term in enumerate(terms)}, 1)

    postings = {term: [] for term in terms}
    purity = []
    for term, doc_ids, summary in build_posting_blocks(
        segment, impacts, coordinates, 8
    ):
        postings[term] += doc_ids.tolist()
        max_impacts = vectors[doc_ids, : len(summary)].max(axis=0)
        slack = IMPACT_STEP * np.array(list(summary)) - max_impacts
        assert slack.min() >= 0 and slack.max() < IMPACT_STEP
        if term in COMMON_WORDS:
            purity += [
                np.bincount(doc_ids % len(TOPIC_WORDS)).max() / len(doc_ids)
            ] * len(doc_ids)
    for term, doc_ids in postings.items():
        assert sorted(doc_ids) == [
            row for row, text in enumerate(texts) if term in text.split()
        ]
    assert np.mean(purity) > 0.9


def test_search_query_matches_sql_and_prunes_most_blocks(
    spark, corpus_dir, corpus, monkeypatch
):
    calls, original_best = [], lexical_search._best
    monkeypatch.setattr(
        lexical_search,
        "_best",
        lambda *args: calls.append(args) or original_best(*args),
    )
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.register(name, corpus(name))
    expected = connection.sql(queries_sql.BENCHMARK_SEARCH_RESULTS).fetchall()
    assert_same_rows(queries.benchmark_search_results(spark, corpus_dir), expected)
    index, weighted_terms, scanned_blocks, _ = calls[-1]
    assert (
        scanned_blocks.count()
        < index.blocks.join(weighted_terms.frame, "term").count() / 2
    )
