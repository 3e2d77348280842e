"""Scalability tests: data skew, predicate pushdown, and bounded query plans."""

import os
import re
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon import runtime
from skyreckon.operators import joins, neighbours, ordering, ranktests
from skyreckon.queries import cleaning, profiling, wording
from tests import brute_force
from tests.support import assert_same_rows, collect_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.select(F.spark_partition_id().alias("task")).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Return a session with partition coalescing disabled, to mimic large shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(runtime.ROWS_PER_TASK_KEY, "200")
    return session


@pytest.fixture
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def make_skewed_df(spark) -> DataFrame:
    """Build a DataFrame where a third of the rows have key 0 and another third a null key."""
    return spark.range(0, 6000, 1, 4).selectExpr(
        "id", "elt(int(id % 3) + 1, 0, NULL, id) AS key"
    )


def test_lookup_balances_hot_and_null_keys(uncoalesced):
    lookup_df = uncoalesced.range(3000).selectExpr("string(id) AS key", "-id AS name")
    joined_df = joins.lookup(make_skewed_df(uncoalesced), lookup_df, ["key"])
    assert largest_task_share(joined_df) < 0.25
    assert_same_rows(
        joined_df,
        make_skewed_df(uncoalesced).join(lookup_df, "key", "left")["id", "key", "name"],
    )


def test_lookup_broadcasts_by_measured_size_not_by_estimate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")

    def get_join_plan(width: int) -> str:
        lookup_df = session.range(100).selectExpr(
            "id", f"repeat(string(id), {width}) AS text"
        )
        return get_executed_plan(joins.lookup(session.range(10**7), lookup_df, ["id"]))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "BroadcastHashJoin" not in get_join_plan(100_000)


def test_join_fanout_balances_hot_parent_key(uncoalesced):
    parents_df = uncoalesced.range(3000).selectExpr("string(id) AS key")
    joined_df = joins.join_fanout(parents_df, make_skewed_df(uncoalesced), ["key"])
    assert largest_task_share(joined_df) < 0.25
    assert_same_rows(
        joined_df, parents_df.join(make_skewed_df(uncoalesced), "key", "left")
    )


def test_running_totals_splits_large_group_across_tasks(uncoalesced):
    df = uncoalesced.range(0, 6000, 1, 4).selectExpr(
        "if(id < 5990, NULL, 1) AS g", "id"
    )
    totals_df = ordering.running_totals(df, ["g"], ["id"], "id")
    assert largest_task_share(totals_df) < 1 / 3
    expected = [
        (g, i, preceding_sum, i, sum(ids))
        for g, ids in ((None, range(5990)), (1, range(5990, 6000)))
        for i, preceding_sum in zip(ids, accumulate(ids, initial=0))
    ]
    assert_same_rows(totals_df, expected)


def test_running_maximum_propagates_across_partitions(uncoalesced):
    df = uncoalesced.range(0, 3000, 1, 4).selectExpr(
        "if(id < 2990, NULL, 1) AS g", "id"
    )
    max_df = ordering.running_maximum(df, ["g"], ["id"], F.expr("id % 1000"), "most")
    assert largest_task_share(max_df) < 1 / 3
    expected = [
        (None, i, min(i, 999)) if i < 2990 else (1, i, i % 1000) for i in range(3000)
    ]
    assert_same_rows(max_df, expected)


@pytest.mark.parametrize("family", [[], ["family"]])
def test_partitioned_holm_adjust_matches_window_implementation(cramped, family):
    p_raw = "CASE WHEN id % 3 = 0 THEN 1e-5 WHEN id % 50 > 0 THEN pow(id / 3000, 9) / 99 END p_raw"
    tests_df = cramped.range(3000).selectExpr(
        "id", "if(id % 7 = 0, 'b', NULL) AS family", p_raw
    )
    adjusted_df = ranktests.holm_adjust(runtime.materialize_with_size(tests_df), family)
    assert "Window" not in get_executed_plan(adjusted_df)
    assert_same_rows(adjusted_df, ranktests.holm_adjust(tests_df, family))


def test_row_numbers_are_consecutive_across_partitions_with_hot_key(uncoalesced):
    df = uncoalesced.range(0, 3000, 1, 4).selectExpr("if(id % 3 = 0, 7, id) AS value")
    values = sorted(7 if i % 3 == 0 else i for i in range(3000))
    assert_same_rows(
        ordering.sort_and_number(df, ["value"], "n"), zip(values, range(3000))
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(
        ordering.top_per_group(make_skewed_df(spark), ["key"], ["id"], 5)
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_knn_join_is_exact_when_queries_are_skewed_to_one_cell(cramped):
    train_df = cramped.range(400).selectExpr(
        "id AS record_no", "id % 20 AS x", "id div 20 AS y"
    )
    query_df = cramped.range(1000, 2000).selectExpr(
        "id AS record_no", "9 + id / 5000 AS x", "4.5D y"
    )
    expected = brute_force.find_nearest_neighbours(
        query_df.toPandas(), train_df.toPandas(), ["x", "y"], 3
    )
    assert_same_rows(
        neighbours.knn_join(query_df, train_df, ["x", "y"], "record_no", 3), expected
    )


def make_scattered_points(spark, count: int) -> DataFrame:
    return spark.range(count).selectExpr(
        "id AS key", "pow(sin(id), 9) AS x", "cos(id * id) AS y"
    )


@pytest.mark.parametrize("cells_per_cut", [3, 512])
def test_partition_space_produces_balanced_cells(spark, monkeypatch, cells_per_cut):
    monkeypatch.setattr(neighbours, "_CELLS_PER_CUT", cells_per_cut)
    points = runtime.materialize_with_size(make_scattered_points(spark, 20_000))
    partitioner = neighbours.partition_space(points, ["x", "y"], 5, fewest=8)
    cell_sizes = Counter(
        partitioner.home(points.frame.toPandas()[["x", "y"]].to_numpy())
    )
    assert 8 <= len(cell_sizes) <= 16 and max(cell_sizes.values()) < 1.4 * 20_000 / 8


def test_approximate_neighbours_are_independent_of_partitioning(spark):
    def collect_neighbours(df: DataFrame, recall: float) -> list:
        knn_df = neighbours.with_neighbours_excluding_self(
            df, ["x", "y"], "key", 5, recall=recall
        )
        return sorted(collect_rows(neighbours.explode_neighbours(knn_df, "key")))

    df = spark.range(30_000).selectExpr(
        "id AS key", "hash(id) AS x", "hash(id, 1) AS y"
    )
    assert (
        collect_neighbours(df, 0.9)
        == collect_neighbours(df.repartition(5), 0.9)
        != collect_neighbours(df, 1)
    )


def test_top_per_group_uses_two_stages_for_large_limit_on_hot_key(spark):
    top_df = ordering.top_per_group(
        make_skewed_df(spark).where("key = 0"), ["key"], ["id"], 1001
    )
    assert get_executed_plan(top_df).count("Exchange hashpartitioning") == 2
    assert_same_rows(top_df, [(i, "0") for i in range(0, 3003, 3)])


def test_filters_do_not_duplicate_parsing_expressions(spark, data_dir):
    def count_regex_calls(query) -> int:
        return len(
            re.findall(
                r"(?i)regexp_\w+\(|rlike\(", get_executed_plan(query(spark, data_dir))
            )
        )

    lat_calls, lon_calls = map(
        count_regex_calls, (cleaning.event_latitudes, cleaning.event_longitudes)
    )
    assert count_regex_calls(cleaning.located_events) == lat_calls + lon_calls
    assert count_regex_calls(cleaning.events_in_scope) == count_regex_calls(
        cleaning.event_dates
    )


def test_multilevel_partitioning_returns_exact_neighbours(cramped, monkeypatch):
    monkeypatch.setattr(neighbours, "_CELLS_PER_CUT", 3)
    df = cramped.range(1500).selectExpr(
        "id AS record_no", "sin(id) AS x", "cos(id * id) AS y"
    )
    knn_df = neighbours.with_neighbours_excluding_self(df, ["x", "y"], "record_no", 3)
    expected = brute_force.find_nearest_neighbours(
        df.toPandas(), df.toPandas(), ["x", "y"], 3
    )
    assert_same_rows(neighbours.explode_neighbours(knn_df, "record_no"), expected)


def test_filters_and_projections_are_pushed_down(spark, data_dir, capsys):
    cleaning.plausible_records(spark, data_dir).explain("formatted")
    assert "LessThanOrEqual(wx_temp,100.0)" in capsys.readouterr().out
    profiling.injury_by_damage(spark, data_dir).explain("formatted")
    assert (
        "ReadSchema: struct<damage:string,inj_total:bigint>" in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "query", [wording.word_counts, wording.bigram_counts, wording.top_words]
)
def test_narratives_are_cleaned_once_without_python_udfs(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("this report was modified") == 1
    assert "Python" not in plan


def test_materialize_uses_reliable_checkpoint_not_executor_storage(spark):
    random_df = spark.range(0, 40, 1, 4).repartition(3)
    random_df = random_df.selectExpr(
        "id", "java_method('java.lang.Math', 'random') AS never_the_same"
    )
    materialized_df = runtime.materialize(random_df)
    rdd = materialized_df._jdf.queryExecution().logical().rdd()
    assert runtime.get_checkpoint_dir(spark) in rdd.getCheckpointFile().get()
    assert not rdd.getStorageLevel().isValid()
    assert_same_rows(materialized_df.where("id >= 0"), materialized_df.where("id < 40"))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_materialized_steps_delete_intermediate_outputs_and_keep_input(spark):
    input_df = runtime.materialize_as_parquet(spark.range(3))
    read_paths = []

    def double_ids(df: DataFrame) -> DataFrame:
        read_paths.append(urlparse(df.inputFiles()[0]).path)
        return df.selectExpr("2 * id AS id")

    assert_same_rows(
        runtime.apply_materialized_steps(input_df, [double_ids] * 3),
        [(0,), (8,), (16,)],
    )
    assert list(map(os.path.exists, read_paths)) == [True, False, False]
