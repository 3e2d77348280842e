"""Prefix filtering for Jaccard similarity joins, using each document's rarest shingles.

If all sets are sorted in one global order, two sets with a Jaccard similarity of ``t`` share one of
their first ``size - ceil(t * size) + 1`` shingles. Sorting by ascending frequency keeps boilerplate
out of that prefix. Most documents have only unique shingles in their prefix and can be pruned.

The hash space is partitioned into slices. Each slice counts its shingles over the whole corpus and
emits the frequency rank of each shared shingle for the documents that contain it (its owners).
Within a slice, a shingle is identified by 32 bits of its hash; collisions can only add candidates,
never drop them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from skyreckon.llm import ragged
from skyreckon.llm.shingles import (
    ShingleSets,
    pack_postings,
    iter_shingle_chunks,
    unpack_arrays,
    unpack_owners,
)

_MIN_SLICES = 251
_POSTINGS_PER_SLICE = 1 << 20
# One in ``_WITNESS_ODDS`` postings is sampled. A shingle is hot if it has at least
# ``_HOT_WITNESSES`` samples and ``1 / _MAX_HOT_SHINGLES`` of all samples, which caps the hot set.
_WITNESS_ODDS, _HOT_WITNESSES = 1024, 8
_MAX_HOT_SHINGLES = 1 << 20
_RANKS_PER_DOUBLING = 4
# Number of low id bits ignored when partitioning, so consecutive documents stay co-located.
_RUN_BITS = 4


def witnesses(ids: np.ndarray, sets: ShingleSets) -> pa.ListArray:
    """Return a small sample of each set, used only to partition and order the shingles."""
    hashes = ragged.mix64(sets.shingles + np.repeat(ids, sets.sizes).view(np.uint64))
    sample_indices = np.flatnonzero(hashes < (1 << 64) // _WITNESS_ODDS)
    shingles = sets.shingles[sample_indices].view(np.int64)
    return pa.ListArray.from_arrays(sample_indices.searchsorted(sets.offsets), shingles)


def find_shared_prefixes(
    documents: DataFrame,
    profiles: DataFrame,
    nodes: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the ``nodes`` that pass the prefix filter, with their ``prefix`` and ``family``.

    ``documents`` has ``id`` and ``text``, ``profiles`` has each set's ``size`` and ``witnesses``
    (sampled shingles), and ``nodes`` has the ``node``, ``size`` and ``copies`` of each distinct
    set. Near-duplicates tend to get the same family, which is only a co-location hint.
    """
    n_postings, n_samples = (
        profiles.selectExpr("sum(size)", "sum(size(witnesses))").fillna(0).first()
    )
    n_slices = max(
        min(_MIN_SLICES, n_postings >> 14), n_postings // _POSTINGS_PER_SLICE, 2
    )
    sample_counts = (
        profiles.select(F.explode("witnesses").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot_shingles = sample_counts.where(
        F.col("count") >= max(_HOT_WITNESSES, n_samples / _MAX_HOT_SHINGLES)
    )
    hot_hashes, hot_counts = (
        values.to_numpy()
        for values in hot_shingles.toArrow().sort_by("shingle").columns
    )
    order = _FrequencyOrder(
        width,
        threshold,
        _next_prime(n_slices),
        pd.Index(hot_hashes.view(np.uint64)),
        hot_counts * _WITNESS_ODDS,
    )
    n_partitions = min(
        order.slices,
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def repartition_and_group(df: DataFrame, partition_col: str) -> GroupedData:
        # Slices are few and equally sized, so assign them round-robin; hashing would cause skew.
        return df.repartitionById(n_partitions, partition_col).groupBy(partition_col)

    packed_schema = "address int, owners binary, codes binary"
    postings = documents.mapInArrow(order.send, f"{packed_schema}, hot boolean")
    ranked = repartition_and_group(postings, "address").applyInArrow(
        lambda table: order.rank(table), f"{packed_schema}, ranks binary, slice long"
    )
    node_slice = (
        F.pmod(F.shiftright("node", _RUN_BITS), F.lit(order.slices))
        .cast("int")
        .alias("home")
    )
    grouped_nodes = repartition_and_group(
        nodes.select(node_slice, "node", "size", "copies"), "home"
    )
    return (
        repartition_and_group(ranked, "address")
        .cogroup(grouped_nodes)
        .applyInArrow(
            lambda ranked_postings, owners: order.select(ranked_postings, owners),
            "node long, size long, copies long, family long, prefix array<long>",
        )
    )


def _next_prime(number: int) -> int:
    """Return the smallest prime >= ``number``, so evenly spaced ids still spread across slices."""
    while any(number % divisor == 0 for divisor in range(2, math.isqrt(number) + 1)):
        number += 1
    return number


@dataclass(frozen=True)
class _FrequencyOrder:
    """The three executor-side steps of prefix filtering. Shingles sort by rank, slice, then code.

    To avoid skew, a hot shingle's postings are partitioned across all slices by document id.
    Its code is its index in ``hot``, its slice is -1, and its count is estimated in ``hot_counts``.
    """

    width: int
    threshold: Fraction
    slices: int
    hot: pd.Index
    hot_counts: np.ndarray

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, sets in iter_shingle_chunks(batches, self.width):
            owners = np.repeat(chunk["id"].to_numpy(), sets.sizes)
            hot_indices = self.hot.get_indexer(sets.shingles)
            is_hot = hot_indices >= 0
            cold_shingles = sets.shingles[hot_indices < 0]
            slices = (cold_shingles >> np.uint64(32)) * np.uint64(
                self.slices
            ) >> np.uint64(32)
            yield _with_constant_columns(
                pack_postings(
                    slices, owners[~is_hot], codes=cold_shingles.astype(np.uint32)
                ),
                hot=False,
            )
            owner_slices = self._home(owners[is_hot])
            codes = hot_indices[is_hot].astype(np.uint32)
            yield _with_constant_columns(
                pack_postings(owner_slices, owners[is_hot], codes=codes), hot=True
            )

    def rank(self, table: pa.Table) -> pa.Table:
        owners, (codes, offsets) = unpack_owners(table["owners"]), unpack_arrays(
            table["codes"], np.uint32
        )
        is_hot = np.repeat(table["hot"].to_numpy(), np.diff(offsets))
        counts = np.empty(len(codes), np.int64)
        inverse = pd.factorize(codes[~is_hot])[0]
        counts[is_hot], counts[~is_hot] = (
            self.hot_counts[codes[is_hot]],
            np.bincount(inverse)[inverse],
        )

        def pack_ranked_postings(
            indices: np.ndarray, source_slice: int
        ) -> pa.RecordBatch:
            ranks = (_RANKS_PER_DOUBLING * np.log2(counts[indices])).astype(np.uint8)
            packed = pack_postings(
                self._home(owners[indices]),
                owners[indices],
                codes=codes[indices],
                ranks=ranks,
            )
            return _with_constant_columns(packed, slice=source_slice)

        shared_batch = pack_ranked_postings(
            np.flatnonzero(~is_hot & (counts > 1)), table["address"][0].as_py()
        )
        return pa.Table.from_batches(
            [shared_batch, pack_ranked_postings(np.flatnonzero(is_hot), -1)]
        )

    def select(self, postings: pa.Table, nodes: pa.Table) -> pa.Table:
        """Apply the prefix filter. Shingles absent from ``postings`` are unique and sort first."""
        (codes, offsets), sizes = (
            unpack_arrays(postings["codes"], np.uint32),
            nodes["size"].to_numpy(),
        )
        tokens = np.repeat(postings["slice"].to_numpy(), np.diff(offsets)) << 32 | codes
        ranks = unpack_arrays(postings["ranks"], np.uint8)[0].astype(np.int16)
        rows = pd.Index(nodes["node"].to_numpy()).get_indexer(
            unpack_owners(postings["owners"])
        )

        n_shared = np.bincount(rows[rows >= 0], minlength=len(sizes))
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        is_candidate = n_shared >= min_overlap
        indices = np.flatnonzero(np.append(is_candidate, False)[rows])
        indices = indices[np.lexsort((tokens[indices], ranks[indices], rows[indices]))]
        tokens, ranks = tokens[indices], ranks[indices]
        starts = ragged.lengths_to_offsets(n_shared[is_candidate])[:-1]
        lengths = (n_shared - min_overlap + 1)[is_candidate]
        prefixes = tokens[ragged.concat_ranges(starts, lengths)]

        # Shingles just past the prefix are the ones a document shares with all its near-duplicates.
        reference_ranks = np.repeat(
            ranks[starts + lengths - 1 + min_overlap[is_candidate] // 8],
            n_shared[is_candidate],
        )
        outlier_penalty = (
            np.abs(ranks - reference_ranks) > _RANKS_PER_DOUBLING
        ).astype(np.uint64) << np.uint64(63)
        families = np.minimum.reduceat(
            outlier_penalty | ragged.mix64(tokens) >> np.uint64(1), starts
        )
        return (
            nodes.select(["node", "size", "copies"])
            .filter(is_candidate)
            .append_column("family", pa.array(families.view(np.int64)))
            .append_column(
                "prefix",
                pa.ListArray.from_arrays(ragged.lengths_to_offsets(lengths), prefixes),
            )
        )

    def _home(self, owners: np.ndarray) -> np.ndarray:
        return (owners >> _RUN_BITS) % self.slices


def _with_constant_columns(batch: pa.RecordBatch, **constants) -> pa.RecordBatch:
    for name, value in constants.items():
        batch = batch.append_column(name, pa.repeat(value, len(batch)))
    return batch
