"""Bloom filters and filter cascades, built by aggregation and probed with column expressions."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import all_of
from skyreckon.runtime import materialize

# False positive probability of each cascade level after the first.
_LATER_LEVEL_FPP = 1 / 64
# The high bit of each byte is left unset so that ``ascii`` can read the byte as a number.
_BITS_PER_BYTE = 7
# Log2 of the size in bytes of a filter page and of a ``bitmap_construct_agg`` bitmap.
_PAGE_SHIFT, _BITMAP_SHIFT = 20, 12


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` bits, stored as a literal array of binary pages plus hash seeds.

    All probes in a plan share the pages, and physical plans do not print their contents. A numeric
    array would be boxed, copied and printed once per probe.
    """

    pages: Column
    size: int
    seeds: range

    @classmethod
    def build(
        cls, keys_df: DataFrame, num_bits: int, hashes: int, level: int = 0
    ) -> BloomFilter:
        """Build a filter on ``key``, collecting only the final bitmaps (``num_bits / 7`` bytes)."""
        num_bytes = num_bits // _BITS_PER_BYTE + 8
        size = _BITS_PER_BYTE * num_bytes
        seeds = range(level << 8, (level << 8) + hashes)
        positions = F.array(
            *[_bit_position(F.col("key"), seed, size) for seed in seeds]
        )
        bitmap_idx, byte_idx, bit_idx = _locate_bit(F.col("position"), _BITMAP_SHIFT)
        bitmaps_df = (
            keys_df.select(F.explode(positions).alias("position"))
            .groupBy(bitmap_idx)
            .agg(F.bitmap_construct_agg(8 * byte_idx + bit_idx))
        )
        bitmaps = dict(bitmaps_df.collect())
        empty_bitmap = bytes(1 << _BITMAP_SHIFT)
        data = b"".join(
            bitmaps.get(i, empty_bitmap)
            for i in range((num_bytes >> _BITMAP_SHIFT) + 1)
        )[:num_bytes]
        page_size = 1 << _PAGE_SHIFT
        pages = [
            F.lit(data[start : start + page_size])
            for start in range(0, num_bytes, page_size)
        ]
        return cls(F.array(*pages), size, seeds)

    def might_contain(self, key: Column) -> Column:
        return all_of(
            self._is_set(_bit_position(key, seed, self.size)) for seed in self.seeds
        )

    def _is_set(self, position: Column) -> Column:
        page_idx, byte_idx, bit_idx = _locate_bit(position, _PAGE_SHIFT)
        byte_value = F.substring(F.get(self.pages, page_idx), byte_idx + 1, 1)
        return F.getbit(F.ascii(byte_value.cast("string")), bit_idx) == 1


def _bit_position(key: Column, seed: int, size: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(size))


def _locate_bit(position: Column, shift: int) -> tuple[Column, ...]:
    """Split a bit position into block, byte and bit indices, for blocks of ``2 ** shift`` bytes."""
    byte_idx = F.call_function("div", position, F.lit(_BITS_PER_BYTE))
    indices = (
        F.shiftright(byte_idx, shift),
        byte_idx.bitwiseAND((1 << shift) - 1),
        position % _BITS_PER_BYTE,
    )
    return tuple(index.cast("int") for index in indices)


@dataclass(frozen=True)
class BloomCascade:
    """Exact set membership for all keys in a known universe (Larisch et al., 2017).

    Level 0 encodes the members, level 1 the non-members that pass level 0, level 2 the members
    that pass level 1, and so on until a level has no false positives. Level 0 is sized to yield
    about as many false positives as there are members, so ``n`` members in a universe of ``u``
    take about ``n * (1.44 * log2(u / n) + 9)`` bits, which is logarithmic in the corpus size.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
        """Build a cascade from DataFrames with a single ``key`` column. Members must be distinct."""
        num_keys = members_df.count()
        if not num_keys:
            return cls(())
        universe_size = universe_df.agg(F.approx_count_distinct("key")).first()[0]
        levels = [
            _level(members_df, num_keys, min(0.25, num_keys / max(universe_size, 1)), 0)
        ]

        candidates_df = universe_df.filter(levels[0].might_contain(F.col("key")))
        unresolved_df = materialize(
            candidates_df.withColumn("listed", F.lit(False))
            .unionByName(members_df.withColumn("listed", F.lit(True)))
            .groupBy("key")
            .agg(F.max("listed").alias("listed"))
        )
        while True:
            false_positives_df = unresolved_df.filter(
                F.col("listed") == (len(levels) % 2 == 0)
            )
            if not (num_keys := false_positives_df.count()):
                return cls(tuple(levels))
            levels.append(
                _level(false_positives_df, num_keys, _LATER_LEVEL_FPP, len(levels))
            )
            unresolved_df = unresolved_df.filter(levels[-1].might_contain(F.col("key")))

    def contains(self, key: Column) -> Column:
        """Test whether a key is a member. Keys outside the universe may be false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def _level(keys_df: DataFrame, num_keys: int, fpp: float, level: int) -> BloomFilter:
    num_hashes = math.ceil(-math.log2(fpp))
    return BloomFilter.build(
        keys_df, math.ceil(num_keys * num_hashes / math.log(2)), num_hashes, level
    )
