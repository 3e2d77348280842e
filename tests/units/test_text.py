"""Tests for text cleaning and term counting. All narratives, URLs and addresses are synthetic."""

import os
import re
import unicodedata
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyreckon.operators import sketches, text
from skyreckon.plans import narratives
from skyreckon.queries import wording
from skyreckon.runtime import ROWS_PER_TASK_KEY
from tests.support import assert_same_rows, covers, collect_rows


def apply_step(table, step, cases: dict) -> dict:
    df = table("original string", *cases).withColumn("narr_cause", F.col("original"))
    return dict(collect_rows(step(df)))


def test_cleaning(table):
    cases = {
        "The café’s No. 2 oven: see http://example.invalid": "the cafe no 2 oven see",
        "Stopped for undetermined reasons.": "stopped undetermined",
        "The reason for this occurrence was undetermined.": "",
        "Contributing to the severity was fire": "severity was fire",
        "Ice contributed to it. Contributing factors in the accident were fog": "ice it fog",
        "Contributing factor was ice; contributing factors were fog": "ice fog",
        "Wind, a factor in it. A factor was sun. Also causal were birds": "wind it sun birds",
        "The probable cause of this accident is unknown. Rain causing the accident here. End": (
            "rain end"
        ),
        "Ice. *This report was modified on May 1*\nFog.": "ice fog",
        "Member A. Nobody did not approve this.\nFog": "fog",
        "STRAßE Œuvre Ærø Cafe\u0301 İl": "strasse oeuvre aero cafe il",
        "mail (nobody@example.invalid), @ once@": "mail once",
        "wingжtip 5°C": "wing tip 5 c",
    }
    assert apply_step(table, narratives.clean, cases) == cases


def test_cleaning_does_not_truncate_long_text(table):
    original = "word " * 20_000 + "x" * 50_000 + " @ last"
    assert apply_step(table, narratives.clean, {original: None})[original].endswith(
        "x last"
    )


TRANSLITERATION_CASES = {
    "Łódź Þing İstanbul Việt": "lodz thing istanbul viet",
    "Αθήνα ΟΔΟΣ": "athena odos",
    "Крыло ЩУКИ, Толстой": "krylo shchuki, tolstoy",
    "Љубљана Євген": "ljubljana yevgen",
    "Հայաստան": "hayastan",
    "თბილისი ᲑᲐᲗᲣᲛᲘ": "tbilisi batumi",
    "שָׁלוֹם שלום": "shlvm shlvm",
    "طائرة بغداد": "taira bghdad",
    "नमस्ते भारत हिंदी": "namaste bharat hindi",
    "แม่ ลำปาง": "mae lampang",
    "ジェット きょうと まっちゃ しゃしん ファン": "jetto kyouto matcha shashin fan",
    "서울 부산 한국": "seoul busan hanguk",
    "飞机。北京": "feiji beijing",
    "ＡＢ ٤٢ ﬁn ✈ a\u200eb\ufeff": "ab 42 fin   ab",
    "Plain's AXQ\0": "plain's axq\0",
    "AXQ\0 é": "axq\0 e",
    "": "",
}


def transliterate_texts(table, texts) -> dict:
    return apply_step(
        table, lambda df: text.text_transliterate(df, "narr_cause"), texts
    )


def test_transliterates_composed_and_decomposed_text(table):
    decomposed = {
        unicodedata.normalize("NFD", original): expected
        for original, expected in TRANSLITERATION_CASES.items()
    }
    for cases in (
        TRANSLITERATION_CASES,
        decomposed,
        {None: None, "Only ASCII": "only ascii"},
    ):
        assert transliterate_texts(table, cases) == cases


def test_word_in_unsupported_script_remains_single_token(table):
    assert transliterate_texts(table, ["𐌰𐌱 ᚠᚢ"]) == {"𐌰𐌱 ᚠᚢ": "u10330u10331 u16a0u16a2"}


@covers(wording.transliterated_foreign_narratives)
def test_transliteration_preserves_all_words_without_python_udfs(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    result_df = wording.transliterated_foreign_narratives(spark, data_dir)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    joined_pdf = result_df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/foreign_narratives.parquet")
    )
    for original, transliterated in zip(
        joined_pdf.narr_cause.fillna("missing"), joined_pdf.narr_ascii
    ):
        assert transliterated.isascii() and transliterated == transliterated.lower()
        words = [word for word in original.split() if sum(map(str.isalpha, word)) > 2]
        assert len(re.findall("[a-z]+", transliterated)) >= len(words)


def test_bigrams_span_stop_words_not_documents_and_require_three_documents(table):
    texts = [*["Loss of power"] * 3, "hard landing, " * 3, "missing", None, "x"]
    documents_df = narratives.documents(table("narr_cause string", *texts), ["of"])
    assert_same_rows(text.bigram_counts(documents_df), [("loss power", 3, 3)])


def test_plurals_are_merged_only_when_singular_is_present(table):
    counts = {
        "wing": 2,
        "wings": 6,
        "gusts": 4,
        "glass": 2,
        "glas": 1,
        "10": 9,
        "10s": 1,
    }
    weights_df = text.term_weights(
        table("term string, occurrences bigint", *counts.items()), 4
    )
    expected = [
        ("wing", 8, 1.0),
        ("gusts", 4, 0.5),
        ("glass", 2, 0.25),
        ("10s", 1, 0.125),
    ]
    assert_same_rows(weights_df, expected)


def test_frequent_terms_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    term_expr = (
        "CASE WHEN id % 10 = 0 THEN 'a' WHEN id % 20 = 1 THEN 'b' ELSE string(id) END"
    )
    documents_df = spark.range(0, 60_000, 1, 2).selectExpr(
        f"array({term_expr}) AS terms"
    )
    ((term, estimate, total),) = collect_rows(
        sketches.frequent_terms(documents_df, share=0.1)
    )
    assert (term, total) == ("a", 60_000) and 4500 <= estimate <= 6000


def shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    metric = (
        plan.metrics().apply("shuffleRecordsWritten")
        if plan.nodeName() == "Exchange"
        else None
    )
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    return (metric.value() if metric else 0) + sum(map(shuffled_rows, children))


@pytest.mark.parametrize(
    ("limit", "rows_per_task", "most_shuffled"),
    [
        ("1m", 10_000, 0),
        ("100", 10_000, 100),
        ("100", 20, None),
        ("1", 20, None),
        ("-1", 20, None),
    ],
)
def test_document_term_matrix_shuffles_only_entries_for_non_broadcast_terms(
    spark, table, limit, rows_per_task, most_shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    session.conf.set(ROWS_PER_TASK_KEY, str(rows_per_task))
    rows = [
        (i, ["stall", "wind", "stall", *[f"rare {i % 10}"] * (i < 40)])
        for i in range(200)
    ]
    rows += [
        rows[0],
        (None, ["wind", None, "rare 3"]),
        (7, ["once"]),
        (8, []),
        (9, None),
    ]
    counts_by_doc = [
        (doc_id, Counter(filter(None, terms or []))) for doc_id, terms in rows
    ]
    doc_freq = Counter(term for _, term_counts in counts_by_doc for term in term_counts)
    vocabulary = sorted(
        term for term in doc_freq if doc_freq[term] >= text.MIN_DOCUMENTS
    )
    expected = [
        (doc_id, vocabulary.index(term), term, n)
        for doc_id, term_counts in counts_by_doc
        for term, n in term_counts.items()
        if term in vocabulary
    ]
    documents_df = table("id int, terms array<string>", *rows, session=session)
    matrix_df = text.document_term_matrix(documents_df, "id")
    assert_same_rows(matrix_df.collect(), expected)
    if most_shuffled is not None:
        assert (
            shuffled_rows(matrix_df._jdf.queryExecution().executedPlan())
            <= most_shuffled
        )
    assert not collect_rows(text.document_term_matrix(documents_df.limit(0), "id"))


def test_term_frequencies_match_per_document_counts(table):
    documents = [["b", "a", "b", "b"], ["a"], [], None]
    df = table("id int, terms array<string>", *enumerate(documents))
    expected = [
        (i, *entry)
        for i, terms in enumerate(documents)
        for entry in Counter(terms).items()
    ]
    assert_same_rows(text.term_frequencies(df, ["id"]), expected)
