"""Join a narrow table of verdicts to the corpus, shuffling as little text as possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon.llm.bloom import BloomFilter
from skyreckon.llm.frames import column, fits_broadcast, temp_column_name
from skyreckon.operators.joins import lookup
from skyreckon.runtime import SizedTable, materialize_with_size

_BITS_PER_VERDICT = 16
_MOST_FILTER_BITS = 1 << 26
_MOST_HASHES = 4


def join_verdicts(
    corpus: DataFrame, verdicts: DataFrame | SizedTable, on: Sequence[str], how: str
) -> DataFrame:
    """Run an ``inner``, ``left`` or ``anti`` join, choosing a strategy by the size of ``verdicts``.

    A small table is broadcast. For a larger one, a Bloom filter of at most 10 MB pre-filters the
    corpus so that only candidate matches are shuffled. If there are more verdicts than filter bits,
    the whole corpus is shuffled. Every strategy returns the same rows, with the corpus columns
    first, and hot keys are salted.
    """
    verdicts, on = materialize_with_size(verdicts), list(on)
    added_cols = [
        name for name in verdicts.frame.columns if name not in on and how != "anti"
    ]
    # Temporarily rename non-key corpus columns to avoid collisions with internal columns.
    temp_cols = [name if name in on else temp_column_name() for name in corpus.columns]
    joined = _join(corpus.toDF(*temp_cols), verdicts, on, how)
    return joined.select(*map(column, [*temp_cols, *added_cols])).toDF(
        *corpus.columns, *added_cols
    )


def _join(
    corpus: DataFrame, verdicts: SizedTable, on: list[str], how: str
) -> DataFrame:
    if fits_broadcast(verdicts) or not verdicts.rows:
        return corpus.join(F.broadcast(verdicts.frame), on, how)
    if verdicts.rows > _MOST_FILTER_BITS:
        return lookup(corpus, verdicts, on, how)

    key_hash = F.xxhash64(*[column(name).cast("string") for name in on])
    num_bits = min(_BITS_PER_VERDICT * verdicts.rows, _MOST_FILTER_BITS)
    num_hashes = min(max(1, num_bits // verdicts.rows // 2), _MOST_HASHES)
    bloom = BloomFilter.build(
        verdicts.frame.select(key_hash.alias("key")), num_bits, num_hashes
    )
    might_match = bloom.might_contain(key_hash)
    joined = lookup(corpus.filter(might_match), verdicts, on, how, like=corpus)
    if how == "inner":
        return joined
    return joined.unionByName(corpus.filter(~might_match), allowMissingColumns=True)
