import random

import duckdb
import pytest
from pyspark.sql import functions as F

from skyreckon.llm import queries, queries_sql
from skyreckon.llm.bloom import BloomCascade
from skyreckon.llm.url_filter import apply_url_rules
from tests.support import assert_same_rows

RULES_SCHEMA = "host string, path string, verdict string"


def test_url_query_matches_sql_without_joins_shuffles_or_udfs(
    spark, corpus_dir, corpus
):
    result_df = queries.url_verdicts(spark, corpus_dir)
    connection = duckdb.connect().register("pages", corpus("pages"))
    assert_same_rows(result_df, connection.sql(queries_sql.URL_VERDICTS).fetchall())
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Join", "Exchange", "Python", "Arrow")
    )


def test_verdicts_match_brute_force_on_random_urls(table):
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int, max_segments: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "net"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/X"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*generate_host_and_path(3, 2), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    expected = []
    for host, path in (generate_host_and_path(4, 3) for _ in range(2000)):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((f"https://{host.upper()}{path}?to=/x", rule, verdict))
    result_df = apply_url_rules(
        table("url string", *[row[0] for row in expected]), table(RULES_SCHEMA, *rules)
    )
    assert_same_rows(result_df.select("url", "rule", "verdict"), expected)


def test_handles_edge_case_urls_and_column_name_collisions(table):
    long_host = "a." * 9000 + "net"
    long_path = "/" * 9000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "HTTP://É.Example.NET/en/X#/y",
            "É.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        (
            "x://a.org/fr/http://b.net/",
            "a.org",
            "/fr/http://b.net/",
            "org/fr/",
            "allow",
        ),
        (f"x://{long_host}{long_path}", long_host, long_path, "net/", "block"),
    ]
    pages_df = table(
        "url string, host int, key int", *[(case[0], 1, 2) for case in cases]
    )
    result_df = apply_url_rules(pages_df, table(RULES_SCHEMA, *queries.URL_RULES))
    assert_same_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert result_df.filter("key = 2").count() == len(cases)


def test_ties_prefer_longer_host_then_block_verdict(table):
    rules = [
        ("b.c", "/", "allow"),
        ("c", "/xy", "block"),
        ("D", None, "allow"),
        ("d", "", "block"),
    ]
    urls_df = table("url string", "x://b.c/xy", "x://d", "x://e")
    result_df = apply_url_rules(
        urls_df, table(RULES_SCHEMA, *rules, (None, "/", "block")), default="block"
    )
    expected = [("b.c/", "allow"), ("d", "block"), (None, "block")]
    assert_same_rows(result_df.select("rule", "verdict"), expected)


def test_handles_empty_tables_and_rejects_invalid_rules(table):
    assert apply_url_rules(
        table("url string"), table(RULES_SCHEMA, *queries.URL_RULES)
    ).isEmpty()
    assert (
        apply_url_rules(table("url string", "x://a.net/"), table(RULES_SCHEMA))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="Each rule"):
        apply_url_rules(table("url string"), table(RULES_SCHEMA, ("net", "/", "maybe")))


def test_multilevel_bloom_cascade_is_exact_over_its_universe(spark, table):
    member_keys = set(random.Random(1).sample(range(300_000), 5000))
    universe_df = spark.range(200_000).toDF("key")
    cascade = BloomCascade.build(table("key long", *member_keys), universe_df)
    matched_keys = {
        row.key for row in universe_df.filter(cascade.contains(F.col("key"))).collect()
    }
    assert matched_keys == {key for key in member_keys if key < 200_000}
    assert len(cascade.levels) >= 3
    assert sum(level.size for level in cascade.levels) < 24 * len(member_keys)
