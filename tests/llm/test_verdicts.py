import pytest
from pyspark.sql import functions as F

from skyreckon.llm import verdicts
from skyreckon.llm.verdicts import join_verdicts
from skyreckon.runtime import ROWS_PER_TASK_KEY
from tests.support import assert_same_rows


def make_skewed_corpus(session):
    """Build a corpus with key 0 in a third of the rows, null keys, and edge-case column names."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN int(id) END AS key"
    return session.range(0, 6000, 1, 4).selectExpr(
        "string(id) AS `a.b`", key_expr, "-id AS _salt"
    )


def make_verdicts(session, first: int = 0):
    return session.range(first, 9000, 20).selectExpr("id AS key", "id + 1 AS verdict")


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
@pytest.mark.parametrize(
    "plan, bits", [("broadcast", 0), ("filter", 1000), ("shuffle", 64)]
)
def test_each_join_strategy_matches_plain_join(
    spark, cramped, monkeypatch, how, plan, bits
):
    monkeypatch.setattr(verdicts, "_MOST_FILTER_BITS", bits)
    session = spark if plan == "broadcast" else cramped
    corpus_df = make_skewed_corpus(session)
    verdicts_df = make_verdicts(session)
    joined_df = join_verdicts(corpus_df, verdicts_df, ["key"], how)
    assert joined_df.columns == corpus_df.columns + ["verdict"] * (how != "anti")
    expected_df = corpus_df.join(verdicts_df, "key", how).select(
        *[f"`{name}`" for name in joined_df.columns]
    )
    assert_same_rows(joined_df, expected_df)


def test_anti_join_with_empty_verdicts_keeps_all_rows(cramped):
    empty_df = make_verdicts(cramped).where("key < 0")
    assert (
        join_verdicts(make_skewed_corpus(cramped), empty_df, ["key"], "anti").count()
        == 6000
    )


def test_unmatched_rows_bypass_shuffle(cramped, monkeypatch):
    shuffled_counts = []
    original_lookup = verdicts.lookup

    def lookup_spy(df, *args, **kwargs):
        shuffled_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(verdicts, "lookup", lookup_spy)
    joined_df = join_verdicts(
        make_skewed_corpus(cramped), make_verdicts(cramped, first=20), ["key"], "left"
    )
    matched_count = joined_df.where("verdict IS NOT NULL").count()
    assert 0 < matched_count <= sum(shuffled_counts) <= matched_count + 60


def test_hot_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(ROWS_PER_TASK_KEY, "200")
    joined_df = join_verdicts(
        make_skewed_corpus(session), make_verdicts(session), ["key"], "inner"
    )
    partition_ids = (
        joined_df.select(F.spark_partition_id().alias("task")).toPandas().task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.3
