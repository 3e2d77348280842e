"""Near-duplicate embedding detection using Hamming search over learned codes and exact reranking.

1. Identical vectors are deduplicated into one node.
2. Rotations learned on a sample give every node a signature and a key for each hash table.
3. Nodes that are close in the first table form a bounded block. Most blocks hold a single node.
4. Each table buckets the blocks by their members' keys. Entries hold 16-byte signatures and no
   vectors, regardless of the number of tables. Two blocks with close signatures in a bucket form a
   candidate pair, and pairs are deduplicated across tables.
5. The vectors of each pair's smaller block are shuffled to the larger one. Exact cosine similarity
   determines the links, which each task emits as counts and components.

A dense cluster therefore costs the tables one comparison per pair of blocks, and its vectors are
compared only once. Skewed buckets are salted to bound the work per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyreckon.functions.columns import require_columns
from skyreckon.llm import ragged
from skyreckon.llm.binary_codes import SIGNATURE_WORDS, BinaryCoder, normalize_rows
from skyreckon.llm.components import LINKS_SCHEMA, label_members, summarise_links
from skyreckon.llm.frames import (
    skew_safe_left_join,
    column,
    hash_uniform,
    deduplicate_by_id,
)
from skyreckon.llm.shingles import unpack_arrays
from skyreckon.runtime import create_local_dataframe, materialize

_VALID_VECTOR_SQL = """exists(vector, x -> x != 0)
    AND forall(vector, x -> coalesce(abs(x) < double('infinity'), false))"""
_SIGNATURE_BYTES_PER_PARTITION = 1 << 20
_MEMBER_BATCH_SIZE = 8192


def group_similar_embeddings(
    df: DataFrame,
    threshold: float = 0.95,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.998,
    sample_rows: int = 10_000,
    block_rows: int = 1024,
) -> DataFrame:
    """Return one row per integer id, with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they are retrieved as candidates and their double-precision cosine
    similarity is at least ``threshold``. ``recall`` is the target recall for pairs exactly at the
    threshold; it is higher for closer pairs. Codes are fitted on about ``sample_rows`` vectors, but
    all vectors are indexed. ``component_id`` is the component's smallest id, and that row is kept.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors
    of different lengths are never linked. Rows with a null id are dropped, and rows that share an
    id are deduplicated, keeping the greatest vector. Empty input produces empty output.
    """
    require_columns(df, [key, vector])
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    embeddings = deduplicate_by_id(df, key, vector).select(
        column(key).cast("long").alias("id"), column(vector).alias("vector")
    )
    digest_sql = "struct(xxhash64(0, vector) AS high, xxhash64(1, vector) AS low)"
    embeddings = embeddings.withColumn(
        "digest", F.expr(f"if({_VALID_VECTOR_SQL}, {digest_sql}, null)")
    )
    agg_exprs = map(
        F.expr, ("min(id) AS node", "count(*) AS copies", "first(vector) AS vector")
    )
    nodes = materialize(
        embeddings.filter("digest IS NOT NULL").groupBy("digest").agg(*agg_exprs)
    )

    coder = _fit_coder(nodes, threshold, recall, sample_rows)
    if coder is None:
        links = create_local_dataframe(df.sparkSession, [], LINKS_SCHEMA)
    else:
        blocks = materialize(_group_into_blocks(nodes, coder, block_rows))
        candidates = _batch_candidate_blocks(
            blocks, _find_candidate_pairs(blocks, coder, block_rows), block_rows
        )
        rerank = partial(_rerank_candidates, coder, threshold)
        links = candidates.mapInArrow(
            lambda batches: summarise_links(rerank(batches)), LINKS_SCHEMA
        )
    members = skew_safe_left_join(
        embeddings.drop("vector"), nodes.filter("copies > 1").drop("vector"), ["digest"]
    )
    return label_members(members.drop("digest"), links).select(
        F.col("id").alias(key),
        "n_links",
        "component_id",
        F.expr("id = component_id AS kept"),
    )


def _fit_coder(
    nodes: DataFrame, threshold: float, recall: float, sample_rows: int
) -> BinaryCoder | None:
    """Fit a coder on a sample of nodes, zero-padding shorter vectors.

    Return None if no two vectors have the same length.
    """
    length_counts = (
        nodes.groupBy(F.size("vector").alias("length")).count().filter("count > 1")
    )
    dimensions, num_nodes = length_counts.agg(F.max("length"), F.sum("count")).first()
    if not num_nodes:
        return None
    sampled_nodes = nodes.filter(hash_uniform(F.col("node")) < sample_rows / num_nodes)
    sample = (
        sampled_nodes.filter(F.size("vector") <= dimensions)
        .select("node", "vector")
        .toArrow()
    )
    vectors = sample.sort_by("node")["vector"].combine_chunks()
    unit_vectors = (
        _to_normalized_matrix(vectors, dimensions)
        if len(vectors)
        else np.eye(dimensions)
    )
    return BinaryCoder.fit(unit_vectors, num_nodes, threshold, recall)


def _group_into_blocks(
    nodes: DataFrame, coder: BinaryCoder, block_rows: int
) -> DataFrame:
    """Return one row per ``block``, with its ``members`` as (node, copies, vector) structs."""

    def compute_first_table_keys(vectors: pa.Array) -> pa.Array:
        return pa.array(
            coder.keys(_to_normalized_matrix(vectors, len(coder.centre)), table=0)
        )

    bucketed = nodes.filter(F.size("vector") <= len(coder.centre)).select(
        "node",
        "copies",
        "vector",
        F.arrow_udf(compute_first_table_keys, "long")("vector").alias("bucket"),
    )
    members_sql = "collect_list(struct(node, copies, vector)) AS members"
    sub_buckets = _salt_buckets(bucketed, "node", F.count("*") / block_rows)
    sub_buckets = _collect_after_shuffle(
        sub_buckets, ["bucket", "part"], members_sql
    ).select("members")
    schema = (
        f"block long, members {sub_buckets.schema['members'].dataType.simpleString()}"
    )
    return sub_buckets.mapInArrow(partial(_assign_blocks, coder), schema)


def _find_candidate_pairs(
    blocks: DataFrame, coder: BinaryCoder, block_rows: int
) -> DataFrame:
    """Return distinct candidate pairs: the larger ``host`` block, the ``guest`` and its ``size``."""
    schema = "bucket long, block long, size int, signatures binary"
    entries = blocks.mapInArrow(partial(_emit_bucket_entries, coder), schema)
    splits_by_bytes = F.sum(F.length("signatures")) / _SIGNATURE_BYTES_PER_PARTITION
    tiles = (
        _salt_buckets(
            entries, "block", F.greatest(F.count("*") / block_rows, splits_by_bytes)
        )
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS other")
        .selectExpr(
            "*", "least(part, other) AS first", "greatest(part, other) AS second"
        )
    )
    entries_sql = "collect_list(struct(part, block, size, signatures)) AS entries"
    return (
        _collect_after_shuffle(tiles, ["bucket", "first", "second"], entries_sql)
        .filter("size(entries) > 1")
        .mapInArrow(
            partial(_retrieve_candidates, coder), "host long, guest long, size int"
        )
        .distinct()
    )


def _batch_candidate_blocks(
    blocks: DataFrame, candidates: DataFrame, block_rows: int
) -> DataFrame:
    """Group each ``host`` block with bounded batches of its candidates, numbered by ``turn``.

    The first ``hosts`` entries of ``members`` belong to the host block.
    """
    self_pairs = blocks.filter("size(members) > 1").selectExpr(
        "block AS host", "block AS guest", "0"
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("host").orderBy("guest")
    ) - F.col("size")
    batched_blocks = (
        candidates.union(self_pairs)
        .withColumn("turn", F.floor(preceding_size / block_rows))
        .selectExpr("host", "turn", "explode(array(host, guest)) AS block")
        .distinct()
        .join(blocks, "block")
    )
    host_members_sql, guest_members_sql = (
        f"flatten(collect_list(if(block {op} host, members, null)))"
        for op in ("=", "!=")
    )
    members_sql = f"concat({host_members_sql}, {guest_members_sql}) AS members"
    return _collect_after_shuffle(
        batched_blocks,
        ["host", "turn"],
        f"size({host_members_sql}) AS hosts",
        members_sql,
    )


def _salt_buckets(df: DataFrame, hash_col: str, num_splits: Column) -> DataFrame:
    """Split each bucket into ``ceil(num_splits)`` sub-buckets by the hash of ``hash_col``."""
    skewed_buckets = (
        df.groupBy("bucket")
        .agg(F.ceil(num_splits).cast("int").alias("parts"))
        .filter("parts > 1")
    )
    with_splits = skew_safe_left_join(df, skewed_buckets, ["bucket"]).fillna(
        {"parts": 1}
    )
    return with_splits.withColumn("part", F.pmod(F.hash(hash_col), "parts"))


def _collect_after_shuffle(
    df: DataFrame, group_cols: list[str], *agg_exprs: str
) -> DataFrame:
    """Repartition before aggregating, since map-side ``collect_list`` does not shrink a shuffle."""
    return df.repartition(*group_cols).groupBy(*group_cols).agg(*map(F.expr, agg_exprs))


def _to_normalized_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return normalize_rows(matrix)


def _iter_chunks(
    coder: BinaryCoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield bounded chunks of rows with their flattened members, offsets and unit vectors."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for chunk in ragged.iter_row_chunks(
            ragged.lengths_to_offsets(sizes), _MEMBER_BATCH_SIZE
        ):
            members = batch["members"][chunk].flatten()
            unit_vectors = _to_normalized_matrix(
                members.field("vector"), len(coder.centre)
            )
            yield batch[chunk], members, ragged.lengths_to_offsets(
                sizes[chunk]
            ), unit_vectors


def _assign_blocks(
    coder: BinaryCoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Set each node's block id to the smallest node in its sub-bucket with a close signature."""
    for _, members, offsets, unit_vectors in _iter_chunks(coder, batches):
        nodes = members.field("node").to_numpy()
        signatures = coder.signatures(unit_vectors)
        block_ids = np.empty_like(nodes)
        for start, end in pairwise(offsets):
            indices = start + np.argsort(nodes[start:end])
            is_near = coder.near(signatures[indices], signatures[indices])
            block_ids[indices] = nodes[indices[is_near.argmax(axis=1)]]
        unique_ids, sizes = np.unique(block_ids, return_counts=True)
        sorted_members = members.take(np.lexsort((nodes, block_ids)))
        block_members = pa.ListArray.from_arrays(
            ragged.lengths_to_offsets(sizes), sorted_members
        )
        yield pa.record_batch([unique_ids, block_members], ["block", "members"])


def _emit_bucket_entries(
    coder: BinaryCoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one entry per block and bucket, with the signatures of its members in that bucket."""
    for blocks, _, offsets, unit_vectors in _iter_chunks(coder, batches):
        signatures = coder.signatures(unit_vectors)
        block_indices = ragged.offsets_to_row_indices(offsets)
        for table in range(coder.tables):
            packed_keys = block_indices << 32 | coder.keys(unit_vectors, table)
            unique_keys, counts = np.unique(packed_keys, return_counts=True)
            words = signatures[np.argsort(packed_keys, stable=True)].ravel()
            entries = {
                "bucket": table << 32 | unique_keys & 0xFFFFFFFF,
                "block": blocks["block"].take(unique_keys >> 32),
                "size": blocks["members"].value_lengths().take(unique_keys >> 32),
                "signatures": ragged.to_binary(
                    words, SIGNATURE_WORDS * ragged.lengths_to_offsets(counts)
                ),
            }
            yield pa.record_batch(entries)


def _retrieve_candidates(
    coder: BinaryCoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate block pairs for each pair of sub-buckets within a bucket."""
    for tiles in batches:
        *fields, packed_signatures = tiles["entries"].flatten().flatten()
        salts, blocks, sizes = (field.to_numpy() for field in fields)
        words, offsets = unpack_arrays(packed_signatures, np.uint64)
        signatures = words.reshape(-1, SIGNATURE_WORDS)
        offsets = offsets // SIGNATURE_WORDS
        bounds = pairwise(ragged.lengths_to_offsets(tiles["entries"].value_lengths()))
        for (start, end), tile in zip(
            bounds, tiles.select(["first", "second"]).to_pylist()
        ):
            sides = [
                start + np.flatnonzero(salts[start:end] == salt)
                for salt in tile.values()
            ]
            left, right = coder.near_groups(signatures, offsets, *sides)
            if len(left):
                same_size = sizes[left] == sizes[right]
                has_lower_id = blocks[left] < blocks[right]
                left_is_host = (sizes[left] > sizes[right]) | same_size & has_lower_id
                host, guest = np.where(left_is_host, [left, right], [right, left])
                pairs = {
                    "host": blocks[host],
                    "guest": blocks[guest],
                    "size": sizes[guest],
                }
                yield pa.record_batch(pairs)


def _rerank_candidates(
    coder: BinaryCoder, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the links between each host block and its candidates, using exact cosine similarity.

    Links within the host block are emitted only for its first batch (``turn`` 0).
    """
    for chunk, members, offsets, unit_vectors in _iter_chunks(coder, batches):
        nodes, row_counts = (
            members.field(name).to_numpy() for name in ("node", "copies")
        )
        lengths = members.field("vector").value_lengths().to_numpy()
        rows = chunk.select(["hosts", "turn"]).to_pylist()
        for (start, end), row in zip(pairwise(offsets), rows):
            host_slice = slice(start, start + row["hosts"])
            member_slice = slice(start, end)
            adjacency = np.triu(
                unit_vectors[host_slice] @ unit_vectors[member_slice].T >= threshold, 1
            )
            adjacency &= lengths[host_slice, None] == lengths[member_slice]
            adjacency[:, : row["hosts"]] &= row["turn"] == 0
            yield nodes[member_slice], row_counts[member_slice], *np.nonzero(adjacency)
