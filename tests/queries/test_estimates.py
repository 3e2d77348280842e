"""Tests for queries whose results are checked against bounds rather than exact values."""

import math

import numpy as np

from skyreckon.aviation import NUMERIC_COLUMNS
from skyreckon.queries import profiling, wording
from skyreckon.queries.wording_sql import term_ctes
from tests.support import checks, collect_rows


@checks(profiling.approx_quartiles_by_type)
def test_approx_quantiles_are_within_rank_error_bound(tables):
    long_df = tables.records.melt("ev_type", NUMERIC_COLUMNS).dropna()
    groups = {
        key: np.sort(df.value) for key, df in long_df.groupby(["variable", "ev_type"])
    }
    actual = collect_rows(tables.arrow(profiling.approx_quartiles_by_type))
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for variable, ev_type, n, *estimates in actual:
        values = groups[variable, ev_type]
        assert n == len(values) and estimates == sorted(estimates)
        for p, estimate in zip((0.25, 0.5, 0.75, 0.99), estimates):
            ranks = np.clip(
                [math.floor((p - 0.001) * n), math.ceil((p + 0.001) * n + 1)], 1, n
            )
            assert values[ranks[0] - 1] <= estimate <= values[ranks[1] - 1]


@checks(profiling.approx_distinct_by_year)
def test_approx_distinct_counts_are_within_five_percent(tables):
    by_year = tables.records.groupby(tables.records.ev_date.dt.year)
    periods = {"all": tables.records} | {str(int(year)): df for year, df in by_year}
    actual = collect_rows(tables.arrow(profiling.approx_distinct_by_year))
    assert len({row[:2] for row in actual}) == len(actual) == 4 * len(periods)
    for column, period, non_null_count, estimate in actual:
        values = periods[period][column]
        assert non_null_count == values.count()
        assert abs(estimate - values.nunique()) <= 0.05 * values.nunique()


@checks(wording.approx_frequent_bigrams)
def test_frequent_bigrams_include_all_heavy_hitters_and_exclude_rare_terms(tables):
    exact = dict(
        collect_rows(
            tables.sql(f"{term_ctes()} SELECT term, count(*) FROM pairs GROUP BY 1")
        )
    )
    total = sum(exact.values())
    actual = collect_rows(tables.arrow(wording.approx_frequent_bigrams))
    assert {bigram for bigram, n in exact.items() if n >= total / 1000} <= {
        row[0] for row in actual
    }
    for bigram, estimate, reported_total in actual:
        assert reported_total == total and exact[bigram] >= total / 2000
        assert 0 <= exact[bigram] - estimate <= total / 4000


@checks(wording.transliterated_narratives, wording.clean_narratives)
def test_transliteration_preserves_words_dropped_by_ascii_folding(tables):
    transliterated = tables.result(wording.transliterated_narratives).sort_values(
        "record_no"
    )
    folded = tables.result(wording.clean_narratives).sort_values("record_no")
    assert list(transliterated.record_no) == list(tables.records.record_no)
    assert all(
        text.isascii() and text == text.lower() for text in transliterated.narr_ascii
    )
    originals = tables.records.narr_cause.fillna("").str.lower()
    for original, transliterated_text, folded_text in zip(
        originals, transliterated.narr_clean, folded.narr_clean
    ):
        latin_words = [
            word
            for word in transliterated_text.split()
            if word not in ("zholvir", "ruvoku")
        ]
        assert latin_words == folded_text.split()
        assert transliterated_text.count("zholvir") <= original.count("жолвир")
    assert (
        transliterated.narr_clean.str.contains("zholvir").any()
        == originals.str.contains("жолв").any()
    )
