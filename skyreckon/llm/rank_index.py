"""Compressed bitmap index for looking up an id's rank within its group without sorting rows.

A container covers 4,096 consecutive ids as 64 words of 64 bits. It stores only the nonzero words,
a ``mask`` of their positions, and a rank directory counting the group's ids before each word.
An id's rank is then one directory entry plus two population counts (Jacobson, 1989).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon.operators.joins import lookup
from skyreckon.operators.ordering import running_totals
from skyreckon.runtime import SizedTable


def build_bitmaps(ids: DataFrame, group: str, key: str) -> DataFrame:
    """Build one bitmap row per ``group`` and ``container``, with the group's ``total`` id count.

    ``group`` and ``key`` must be non-null, and duplicate ids count once. Words are merged before
    the shuffle, a container has at most 64 words, and only the per-container counts are sorted.
    """
    containers = (
        _build_bitmap_words(ids, group, key)
        .groupBy(group, F.shiftright("word", 6).alias("container"))
        .agg(
            F.expr(f"bit_or({_bit_mask_sql('word')}) AS mask"),
            F.expr("map_from_entries(collect_list(struct(word & 63, bits))) AS words"),
            F.expr("sum(bit_count(bits)) AS ids"),
        )
        .withColumn(
            "words",
            F.expr("array_compact(transform(sequence(0L, 63L), i -> words[i]))"),
        )
    )
    rank_directory = """aggregate(words, array(before),
        (ranks, bits) -> array_append(ranks, element_at(ranks, -1) + bit_count(bits))) AS ranks"""
    with_totals = running_totals(containers, [group], ["container"], "ids")
    return with_totals.selectExpr(
        group, "container", "mask", "words", rank_directory, "total"
    )


def with_ranks(
    df: DataFrame, bitmaps: DataFrame | SizedTable, group: str, key: str, into: str
) -> DataFrame:
    """Add each id's zero-based rank in its group (null if not indexed) and the group ``total``."""
    keyed = df.withColumn("container", F.shiftright(key, 12))
    word = f"shiftright({key}, 6)"
    word_offset = _count_bits_below_sql("mask", word)
    bits = f"get(words, {word_offset})"
    is_indexed = (
        f"mask & {_bit_mask_sql(word)} != 0 AND {bits} & {_bit_mask_sql(key)} != 0"
    )
    rank = F.expr(
        f"if({is_indexed}, get(ranks, {word_offset}) + {_count_bits_below_sql(bits, key)}, NULL)"
    )
    joined = lookup(keyed, bitmaps, [group, "container"])
    return joined.withColumn(into, rank).drop("container", "mask", "words", "ranks")


def find_missing_ids(
    bitmaps: DataFrame, ids: DataFrame, group: str, key: str
) -> DataFrame:
    """Return each group's ids that are in ``bitmaps`` but not ``ids``, comparing word by word."""
    words = f"inline(arrays_zip({_decode_ids_sql('container', 'mask')}, words)) AS (word, held)"
    return (
        bitmaps.selectExpr(group, words)
        .join(_build_bitmap_words(ids, group, key), [group, "word"], "left")
        .withColumn("lost", F.expr("held & ~nvl(bits, 0L)"))
        .filter("lost != 0")
        .selectExpr(group, f"explode({_decode_ids_sql('word', 'lost')}) AS {key}")
    )


def _build_bitmap_words(ids: DataFrame, group: str, key: str) -> DataFrame:
    bits = F.expr(f"bit_or({_bit_mask_sql(key)}) AS bits")
    return ids.groupBy(group, F.shiftright(key, 6).alias("word")).agg(bits)


def _decode_ids_sql(block_index: str, bits: str) -> str:
    bit_positions = (
        f"filter(sequence(0L, 63L), i -> {bits} & {_bit_mask_sql('i')} != 0)"
    )
    return f"transform({bit_positions}, i -> shiftleft({block_index}, 6) + i)"


def _bit_mask_sql(position: str) -> str:
    return f"shiftleft(1L, int({position} & 63))"


def _count_bits_below_sql(bits: str, position: str) -> str:
    return f"bit_count({bits} & ~shiftleft(-1L, int({position} & 63)))"
