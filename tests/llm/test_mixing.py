import random
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from skyreckon.llm import queries
from skyreckon.llm.mixing import plan_mix, cyclic_weights
from tests.support import assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
CYCLE = (5, 2, 1)
SMALL_BLOCKS = {"block_tokens": 8, "min_blocks": 1, "shard_blocks": 50}


def count_tokens(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0d]+", text or ""))


def compute_expected_targets(rows: list[tuple]) -> tuple[Counter, dict]:
    """Return the available and target token counts per source, with targets ordered by source."""
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += count_tokens(text)
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(CYCLE))
    )
    targets, uncapped_weights = dict.fromkeys(weights, 0), dict(weights)
    while uncapped_weights and (unallocated := sizes.total() - sum(targets.values())):
        for name, weight in uncapped_weights.items():
            share = Fraction(weight, sum(uncapped_weights.values()))
            targets[name] = min(targets[name] + unallocated * share, 3 * sizes[name])
        uncapped_weights = {
            name: weights[name]
            for name in uncapped_weights
            if targets[name] < 3 * sizes[name]
        }
    return sizes, targets


def make_numbered_documents() -> list[tuple]:
    """Generate documents made of `doc_id:position` tokens, with most rows in one source."""
    rng = random.Random(0)
    sources = (
        ["b"] * 400 + ["A"] * 6 + ["é"] * 40 + ["￿", "😀"] * 30 + [None] * 25 + [""] * 9
    )
    sizes = [5000, *(rng.randint(0, 30) for _ in sources[1:])]
    return [
        (doc_id, source, " ".join(f"{doc_id}:{position}" for position in range(size)))
        for doc_id, (source, size) in enumerate(zip(sources, sizes), -5)
    ]


ROWS = [
    *make_numbered_documents(),
    (900, "void", None),
    (901, "void", " \t"),
    (902, "b", "902:\xa00"),
]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA),
        cyclic_weights(CYCLE),
        **SMALL_BLOCKS,
    )


def assert_meets_targets(usage, rows: list[tuple], block_tokens: int) -> None:
    (sizes, targets), usage = compute_expected_targets(rows), collect_rows(usage)
    expected = [
        (doc_id, count_tokens(text), sizes[s], float(targets[s]), s)
        for doc_id, s, text in rows
    ]
    assert_same_rows([row[:-1] for row in usage], expected)
    assert all(0 <= sampled_tokens <= 3 * size for _, size, *_, sampled_tokens in usage)
    for name, target in targets.items():
        assert (
            abs(sum(row[-1] for row in usage if row[-2] == name) - target)
            <= block_tokens
        )


def test_source_usage_is_within_one_block_of_target(mix):
    usage_df = mix.usage().select(
        "id", "size", "source_size", "target", "source", "taken"
    )
    assert_meets_targets(usage_df, ROWS, 8)


def test_quotas_match_sequential_sainte_lague_allocation(mix):
    sizes, targets = compute_expected_targets(ROWS)
    budgets = [
        min(int(target + 0.5), 3 * sizes[name] // 8 * 8)
        for name, target in targets.items()
    ]
    allocated, quotas = [0] * len(budgets), Counter()
    for block_index in range((sum(budgets) + 4) // 8):
        eligible = [
            stream
            for stream, budget in enumerate(budgets)
            if 8 * allocated[stream] < budget
        ]
        selected = max(
            eligible,
            key=lambda stream: Fraction(budgets[stream], 2 * allocated[stream] + 1),
        )
        allocated[selected] += 1
        quotas[block_index // 50, selected] += 1
    expected = [(*key, quota) for key, quota in quotas.items()]
    assert_same_rows(mix.quotas.select("shard", "stream", "quota"), expected)
    assert_same_rows(mix.blocks.distinct().groupBy("shard", "stream").count(), expected)


def test_blocks_have_fixed_length_and_exhaust_source_before_repeating_tokens(
    mix, table
):
    blocks = mix.texts(table(DOCUMENTS_SCHEMA, *ROWS)).collect()
    assert {count_tokens(block.text) for block in blocks} == {8}
    token_counts = Counter(
        token for block in blocks for token in re.split("[ \n]", block.text)
    )
    tokens_per_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert_same_rows(
        mix.usage().where("taken > 0").select("id", "taken"), tokens_per_doc.items()
    )
    for name in ("b", "é", None):
        texts = [text for _, source, text in ROWS if source == name and text]
        frequencies = sorted(
            token_counts[token] for text in texts for token in text.split(" ")
        )
        # Allow for the block that spans an epoch boundary; only it may repeat tokens early.
        assert frequencies[-8] - frequencies[7] <= 1


def test_plan_depends_on_seed_but_not_input_layout(mix, table, cramped):
    rows = [
        (*row, "old")
        for row in [*ROWS[::-1], ROWS[7], (3, "b", ""), (None, "b", "no id")]
    ]
    reordered_df = table(f"{DOCUMENTS_SCHEMA}, size string", *rows, session=cramped)
    reordered_mix = plan_mix(reordered_df, cyclic_weights(CYCLE), **SMALL_BLOCKS)
    assert_same_rows(reordered_mix.usage(), mix.usage())
    reseeded_mix = plan_mix(
        table(DOCUMENTS_SCHEMA, *ROWS), cyclic_weights(CYCLE), seed=1, **SMALL_BLOCKS
    )
    assert_same_rows(reseeded_mix.quotas, mix.quotas)
    assert set(collect_rows(reseeded_mix.blocks)) != set(collect_rows(mix.blocks))


def test_ties_prefer_first_source_and_invalid_weights_count_as_zero(table):
    documents_df = table(
        DOCUMENTS_SCHEMA,
        *[(doc_id, name, "w " * 4) for doc_id, name in enumerate("abcde")],
    )
    weight = F.expr("map('a', 1D, 'b', 1D, 'c', -1D, 'd', double('nan'))[source]")
    usage_df = plan_mix(
        documents_df, weight, share=0.2, block_tokens=4, min_blocks=1
    ).usage()
    expected = [("a", 2.0, 4), ("b", 2.0, 0), *[(name, 0.0, 0) for name in "cde"]]
    assert_same_rows(usage_df.select("source", "target", "taken"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "a", "")]])
def test_table_without_tokens_produces_empty_mix(table, rows):
    usage_df = plan_mix(table(DOCUMENTS_SCHEMA, *rows), F.lit(1)).usage()
    assert_same_rows(
        usage_df, [(doc_id, 0, source, 0, 0.0, 0) for doc_id, source, _ in rows]
    )


def test_mix_query_meets_targets_using_only_builtin_functions(
    spark, corpus_dir, corpus, monkeypatch, capsys
):
    monkeypatch.setattr(type(spark.range(0)), "rdd", None)
    usage_df = queries.source_mix(spark, corpus_dir)
    usage_df.explain("formatted")
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    rows = collect_rows(corpus("documents")[["doc_id", "source", "text"]])
    assert_meets_targets(
        usage_df.select(*usage_df.drop("taken").columns, "taken"), rows, 32
    )
