"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

Based on Rong et al. (2017): the globally ordered n-grams are split into fragments, partial overlaps
are counted independently per fragment, and the counts are summed per pair. Pairs are represented
as tiles rather than individual rows:

1. Deduplicate identical sets into one node.
2. Assign nodes that pass the prefix filter to bounded blocks, keeping near duplicates together.
3. Form a tile from each pair of blocks whose prefixes overlap.
4. For each tile and fragment, compute all pairwise partial overlaps with one matrix product.
5. Sum over the fragments to find the links, which each tile emits as counts and groups.

A large family of near duplicates is therefore spread evenly over many tasks and never exploded into
one row per pair. It is first connected using two tiles per block, and connected nodes are not
compared again, so the work is linear in its size. Only counting its links requires a tile for every
pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import require_columns
from skyreckon.llm import ragged
from skyreckon.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    label_members,
    summarise_links,
)
from skyreckon.llm.frames import (
    skew_safe_left_join,
    column,
    deduplicate_by_id,
    temp_column_name,
)
from skyreckon.llm.prefixes import find_shared_prefixes, witnesses
from skyreckon.llm.shingles import iter_shingle_chunks, unpack_arrays
from skyreckon.llm.verdicts import join_verdicts
from skyreckon.runtime import materialize_with_size, materialize

_SHINGLES_PER_BLOCK = 1 << 19
_MAX_PAIRED_BLOCKS = 4
_TREE_FANOUT = 16
_COLUMN_BATCH_SIZE = 8192
_SEGMENTS_SCHEMA = (
    "block long, fragment long, members binary, shingles binary, bits binary"
)
_OVERLAPS_SCHEMA = "first long, second long, left binary, right binary, overlaps binary"


def group_near_duplicates(
    df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    fragments: int = 4,
    block_rows: int = 256,
    count_links: bool = False,
) -> DataFrame:
    """Group near duplicates, returning ``n_shingles`` and ``component_id`` for each integer id.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``threshold``. The comparison uses integer arithmetic, so pairs exactly at the threshold
    are linked. ``component_id`` is the smallest id in the connected component. ``count_links`` adds
    ``n_links``, the number of directly linked documents including exact duplicates; this takes time
    quadratic in the size of a family of distinct near duplicates. ``fragments`` and ``block_rows``
    only affect performance. Shingles are compared by their 64-bit hashes.

    Null texts and texts without words are never linked. Very long texts are compared in full, in
    blocks with fewer rows. Rows with a null id are dropped, and duplicate ids are deduplicated by
    keeping the maximum text. Empty input returns no rows.
    """
    require_columns(df, [key, text])
    df = deduplicate_by_id(df, key, text)
    groups = _compute_groups(
        df, key, text, width, threshold, fragments, block_rows, count_links
    )
    count_cols = ["n_links"] if count_links else []
    return groups.select(
        F.col("id").alias(key), "n_shingles", "component_id", *count_cols
    )


def drop_near_duplicates(
    df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    fragments: int = 4,
    block_rows: int = 256,
) -> DataFrame:
    """Keep the row with the smallest id in each group found by :func:`group_near_duplicates`."""
    require_columns(df, [key, text])
    df = deduplicate_by_id(df, key, text)
    join_key = temp_column_name()
    duplicates = _compute_groups(
        df, key, text, width, threshold, fragments, block_rows, count_links=False
    )
    duplicates = duplicates.filter("id != component_id").select(
        F.col("id").alias(join_key)
    )
    keyed_df = df.withColumn(join_key, column(key).cast("long"))
    return join_verdicts(keyed_df, duplicates, [join_key], "anti").drop(join_key)


def _compute_groups(
    df: DataFrame,
    key: str,
    text: str,
    width: int,
    threshold: float,
    fragments: int,
    block_rows: int,
    count_links: bool,
) -> DataFrame:
    if not 0 < threshold <= 1 or min(width, fragments, block_rows) < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and all sizes must be positive"
        )
    threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = column(text).cast("string").cast("binary")
    documents = df.select(column(key).cast("long").alias("id"), texts.alias("text"))

    schema = "id long, size long, digest binary, witnesses array<long>"
    profiles = materialize(
        documents.mapInArrow(partial(_profile_shingle_sets, width), schema)
    )
    grouped_sets = profiles.filter("size > 0").groupBy("digest", "size")
    nodes = materialize(
        grouped_sets.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )

    candidates = materialize(
        find_shared_prefixes(documents, profiles, nodes, width, threshold)
    )
    block_assignments = materialize(_assign_blocks(candidates, block_rows))

    def find_links(members: DataFrame, tiles: DataFrame) -> DataFrame:
        segments = materialize(
            _build_block_segments(documents, members, width, fragments)
        )
        return _links(tiles, segments, threshold)

    large_families = block_assignments.filter(f"parts > {_MAX_PAIRED_BLOCKS}")
    if count_links or large_families.isEmpty():
        links = find_links(
            block_assignments,
            _find_candidate_tiles(
                block_assignments.withColumn("party", F.col("block")), threshold
            ),
        )
    else:
        tree_links = materialize_with_size(
            find_links(large_families, _build_tree_tiles(large_families))
        )
        component_blocks = materialize(
            _assign_component_blocks(
                candidates, connected_components(tree_links), block_rows
            )
        )
        links = tree_links.frame.unionByName(
            find_links(
                component_blocks, _find_candidate_tiles(component_blocks, threshold)
            )
        )

    members = skew_safe_left_join(
        profiles.drop("witnesses"), nodes.filter("copies > 1"), ["digest", "size"]
    )
    return label_members(members.drop("digest"), links).withColumnRenamed(
        "size", "n_shingles"
    )


def _profile_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each shingle set's size, witnesses and a 128-bit digest for finding identical sets."""
    for rows, sets in iter_shingle_chunks(batches, width):
        digest_halves = [sets.shingles, ragged.mix64(sets.shingles)]
        sums = np.stack(
            [ragged.row_sums(half.view("i8"), sets.offsets) for half in digest_halves],
            axis=1,
        )
        digests = ragged.to_binary(sums.ravel(), 2 * np.arange(len(rows) + 1))
        columns = [
            rows["id"],
            sets.sizes,
            digests,
            witnesses(rows["id"].to_numpy(), sets),
        ]
        yield pa.record_batch(columns, ["id", "size", "digest", "witnesses"])


def _assign_blocks(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each family into blocks with bounded row and shingle counts."""
    blocks_needed = F.greatest(
        F.count("*") / block_rows, F.sum("size") / _SHINGLES_PER_BLOCK
    )
    split_families = (
        candidates.groupBy("family")
        .agg(F.ceil(blocks_needed).alias("parts"))
        .filter("parts > 1")
    )
    return (
        skew_safe_left_join(candidates, split_families, ["family"])
        .withColumn("part", F.expr("pmod(xxhash64(node), nvl(parts, 1))"))
        .withColumn("block", F.xxhash64("family", "part"))
    )


def _build_tree_tiles(block_assignments: DataFrame) -> DataFrame:
    """Pair each block with itself and its parent in a per-family tree, which avoids hot blocks."""
    paired_blocks_sql = (
        f"explode(array(block, xxhash64(family, part div {_TREE_FANOUT}))) AS second"
    )
    return block_assignments.selectExpr("block AS first", paired_blocks_sql).distinct()


def _assign_component_blocks(
    candidates: DataFrame, roots: DataFrame, block_rows: int
) -> DataFrame:
    """Assign each large connected component to dedicated blocks that share one ``party`` value."""
    large_components = roots.groupBy("root").count().filter(f"count > {block_rows}")
    component_nodes = (
        skew_safe_left_join(roots, large_components, ["root"]).dropna().drop("count")
    )
    family = F.expr("nvl2(root, xxhash64(root), family)")
    reassigned = candidates.join(component_nodes, "node", "left").withColumn(
        "family", family
    )
    return _assign_blocks(reassigned, block_rows).withColumn(
        "party", F.expr("nvl2(root, family, block)")
    )


def _find_candidate_tiles(
    block_assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find block pairs in which two nodes of compatible sizes may share a prefix shingle.

    Different blocks with the same ``party`` are not paired. Each block is joined to the other
    ``party`` values first and only then to their blocks, so those pairs are never generated.
    """
    prefix_index = materialize(
        block_assignments.select(
            "party", "block", "size", F.explode("prefix").alias("token")
        )
        .groupBy("token", "party", "block")
        .agg(
            F.count("*").alias("nodes"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
        )
    )
    other_blocks = prefix_index.selectExpr(
        "token", "party AS other", "block AS second", "least AS lower", "most AS upper"
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    cross_tiles = (
        prefix_index.join(other_blocks.select("token", "other").distinct(), "token")
        .filter("party < other")
        .join(other_blocks, ["token", "other"])
        .filter(
            f"{numerator} * greatest(least, lower) <= {denominator} * least(most, upper)"
        )
    )
    self_tiles = prefix_index.filter("nodes > 1").selectExpr(
        "block AS first", "block AS second"
    )
    return self_tiles.unionByName(
        cross_tiles.selectExpr("block AS first", "second")
    ).distinct()


def _build_block_segments(
    documents: DataFrame, block_assignments: DataFrame, width: int, fragments: int
) -> DataFrame:
    """Build the members, distinct shingles and membership bitmap for each block and fragment."""

    def split_into_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, sets in iter_shingle_chunks(batches, width):
            fragment_ids = (
                (sets.shingles >> np.uint64(32)).astype(np.int64) * fragments
            ) >> 32
            segment_ids = (
                ragged.offsets_to_row_indices(sets.offsets) * fragments + fragment_ids
            )
            offsets = segment_ids.searchsorted(np.arange(len(rows) * fragments + 1))
            row_indices, fragment_ids = np.divmod(
                np.arange(len(rows) * fragments), fragments
            )
            yield (
                rows.drop_columns("text")
                .take(row_indices)
                .append_column("fragment", pa.array(fragment_ids))
                .append_column("shingles", ragged.to_binary(sets.shingles, offsets))
            )

    block_members = block_assignments.selectExpr(
        "node AS id", "block", "size", "copies"
    )
    schema = (
        "id long, block long, size long, copies long, fragment long, shingles binary"
    )
    return (
        join_verdicts(documents, block_members, ["id"], "inner")
        .mapInArrow(split_into_fragments, schema)
        .repartition("block", "fragment")
        .groupBy("block", "fragment")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(id, size, copies, shingles))) AS members"
            )
        )
        .mapInArrow(_index_blocks, _SEGMENTS_SCHEMA)
    )


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *member_fields, packed = batch["members"].flatten().flatten()
        members, (shingles, offsets) = np.stack(member_fields, axis=1), unpack_arrays(
            packed, np.uint64
        )
        member_indices = ragged.offsets_to_row_indices(offsets)
        rows = []
        for start, end in pairwise(
            ragged.lengths_to_offsets(batch["members"].value_lengths())
        ):
            postings = slice(offsets[start], offsets[end])
            unique_shingles, shingle_indices = np.unique(
                shingles[postings], return_inverse=True
            )
            byte, bit = np.divmod(member_indices[postings] - start, 8)
            bitmap = np.zeros((len(unique_shingles), -(-(end - start) // 8)), np.uint8)
            np.add.at(
                bitmap.ravel(),
                shingle_indices * bitmap.shape[1] + byte,
                (128 >> bit).astype(np.uint8),
            )
            rows.append(
                (
                    members[start:end].tobytes(),
                    unique_shingles.tobytes(),
                    bitmap.tobytes(),
                )
            )
        columns = [batch["block"], batch["fragment"], *map(list, zip(*rows))]
        yield pa.record_batch(
            columns, ["block", "fragment", "members", "shingles", "bits"]
        )


def _links(tiles: DataFrame, segments: DataFrame, threshold: Fraction) -> DataFrame:
    def alias_segments(side: str) -> DataFrame:
        segment_sql = f"struct(members, shingles, bits) AS {side}_segment"
        return segments.selectExpr(f"block AS {side}", "fragment", segment_sql)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summarise_links(
            _link_similar_pairs(threshold, **tile) for tile in _rows(batches)
        )

    return (
        tiles.join(alias_segments("first"), "first")
        .join(alias_segments("second"), ["second", "fragment"])
        .mapInArrow(_compute_tile_overlaps, _OVERLAPS_SCHEMA)
        .repartition("first", "second")
        .groupBy("first", "second", "left", "right")
        .agg(F.collect_list("overlaps").alias("overlaps"))
        .select("left", "right", "overlaps")
        .mapInArrow(verify_pairs, LINKS_SCHEMA)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch[start : start + 64].to_pylist()


def _unpack_members(packed: bytes) -> np.ndarray:
    """Decode a block's members into rows of (node id, set size, copy count)."""
    return np.frombuffer(packed, np.int64).reshape(-1, 3)


def _compute_tile_overlaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for tiles in batched(_rows(batches), 64):
        rows = [
            {
                "first": tile["first"],
                "second": tile["second"],
                "left": tile["first_segment"]["members"],
                "right": tile["second_segment"]["members"],
                "overlaps": _count_partial_overlaps(
                    tile["first_segment"], tile["second_segment"]
                ),
            }
            for tile in tiles
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _count_partial_overlaps(left: dict, right: dict) -> bytes:
    """Count the shingles shared by each pair of members from two blocks, within one fragment."""

    def unpack_bitmap(segment: dict, shingle_indices: np.ndarray) -> np.ndarray:
        num_members = len(_unpack_members(segment["members"]))
        bitmap = np.frombuffer(segment["bits"], np.uint8).reshape(
            -1, -(-num_members // 8)
        )
        return np.unpackbits(bitmap[shingle_indices], axis=1, count=num_members).astype(
            np.float32
        )

    shingle_sets = [
        np.frombuffer(segment["shingles"], np.uint64) for segment in (left, right)
    ]
    _, left_indices, right_indices = np.intersect1d(
        *shingle_sets, assume_unique=True, return_indices=True
    )
    overlaps = np.zeros(
        [len(_unpack_members(segment["members"])) for segment in (left, right)],
        np.int32,
    )
    for start in range(0, len(left_indices), _COLUMN_BATCH_SIZE):
        chunk = slice(start, start + _COLUMN_BATCH_SIZE)
        product = unpack_bitmap(left, left_indices[chunk]).T @ unpack_bitmap(
            right, right_indices[chunk]
        )
        overlaps += product.astype(np.int32)
    return overlaps.tobytes()


def _link_similar_pairs(
    threshold: Fraction, left: bytes, right: bytes, overlaps: list[bytes]
) -> tuple[np.ndarray, ...]:
    """Sum a tile's partial overlaps per pair, and link the pairs that meet the threshold."""
    left_members = _unpack_members(left)
    right_members = _unpack_members(right)
    intersection = np.sum(
        [np.frombuffer(part, np.int32) for part in overlaps], axis=0, dtype=np.int64
    )
    intersection = intersection.reshape(len(left_members), len(right_members))
    union = left_members[:, 1, None] + right_members[:, 1] - intersection
    is_linked = threshold.denominator * intersection >= threshold.numerator * union
    left_indices, right_indices = np.nonzero(
        np.triu(is_linked, 1) if left == right else is_linked
    )
    members = np.vstack([left_members, right_members])
    return members[:, 0], members[:, 2], left_indices, len(left_members) + right_indices
