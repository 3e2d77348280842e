"""Exact BM25 search over posting lists partitioned into blocks of similar documents.

Based on Bruch et al. (2024), but without lossy pruning, so skipping a block never loses a result:

1. Each task builds forward-index segments from bounded chunks of its documents.
2. Each posting list in a segment is clustered by document similarity. A block is stored with the
   coordinatewise maximum of its document vectors, which bounds their scores for any query.
3. Queries are joined to blocks on term. The blocks with the highest bounds are scored first, and
   the k-th best score among them becomes the query's threshold.
4. Every block whose upper bound meets the threshold is scored exactly; the others are skipped.

Building the index shuffles neither texts nor postings, and a frequent term simply has a posting
list in every segment. Query work is distributed by segment and by bounded batches of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from skyreckon.functions.columns import require_columns
from skyreckon.llm import ragged
from skyreckon.llm.frames import column, fits_broadcast, sanitize_text
from skyreckon.llm.posting_blocks import (
    BLOCK_SCHEMA,
    FULL_IMPACT,
    IMPACT_STEP,
    SEGMENT_SCHEMA,
    TermCoordinates,
    BM25Saturation,
    Segment,
    build_posting_blocks,
)
from skyreckon.llm.verdicts import join_verdicts
from skyreckon.operators.joins import lookup
from skyreckon.operators.ordering import top_per_group
from skyreckon.runtime import (
    SizedTable,
    materialize_with_size,
    create_local_dataframe,
    materialize,
    materialize_as_parquet,
)
from skyreckon.sources import files

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEGMENT_BYTES = 8 << 20
_QUERY_BATCH_BYTES = 1 << 18
# Number of posting lists used to compute each query's score threshold.
_SEED_LISTS = 3
# Only this many top-weighted query terms are looked up in summaries; the rest assume full impact.
_CHECKED_TERMS = 128
_UPPER_BOUND_SQL = f"""reach - aggregate(checked, 0L, (lost, x) -> lost + x.weight
    * ({FULL_IMPACT} - {IMPACT_STEP} * ascii(string(substr(summary, x.coordinate + 1, 1)))))"""


@dataclass(frozen=True)
class SearchIndex:
    """The stored tables of a BM25 index. ``terms`` has each term's ``weight`` and ``coordinate``."""

    segments: DataFrame
    blocks: DataFrame
    terms: SizedTable
    saturation: BM25Saturation
    vocabulary: DataFrame | None

    def save(self, folder: str) -> None:
        """Write the index to a folder with no existing index. The source texts are no longer needed."""
        tables = {
            "segments": self.segments,
            "blocks": self.blocks,
            "terms": self.terms.frame,
        }
        if self.vocabulary is not None:
            tables["vocabulary"] = self.vocabulary
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")
        metadata = {"tables": list(tables), "saturation": asdict(self.saturation)}
        metadata["terms"] = [self.terms.rows, self.terms.size]
        files.write_json(self.blocks.sparkSession, f"{folder}/_index.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SearchIndex:
        metadata = files.read_json(spark, f"{folder}/_index.json")
        tables = {
            name: spark.read.parquet(f"{folder}/{name}") for name in metadata["tables"]
        }
        tables["terms"] = SizedTable(tables["terms"], *metadata["terms"])
        return cls(
            **({"vocabulary": None} | tables),
            saturation=BM25Saturation(**metadata["saturation"]),
        )


def build_vocabulary(df: DataFrame, text: str = "text") -> DataFrame:
    """Return the distinct terms in a text column, as a vocabulary for :func:`build_index`."""
    require_columns(df, [text])
    return df.select(_explode_terms(sanitize_text(text))).distinct()


def build_index(
    df: DataFrame,
    vocabulary: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    k1_tenths: int = 8,
    b_percent: int = 75,
    block_rows: int = 32,
    segment_rows: int = 4096,
    coordinates: int = 4096,
) -> SearchIndex:
    """Index the full text of every row that has an integer id.

    Text is tokenized on non-alphanumeric ASCII characters, and A-Z is lowercased. Block summaries
    make an index several times larger than its postings, so pass the query terms as ``vocabulary``
    if they are known in advance. A vocabulary too large to broadcast is ignored. Document lengths
    always include all terms. The last three parameters only affect performance.

    Null texts and texts without terms are excluded from corpus statistics and never match. Rows
    with a null id are dropped, and duplicate rows are indexed as separate documents. A very long
    text gets its own segment. Empty input produces an index that returns no results.
    """
    require_columns(df, [key, text])
    if (
        min(block_rows, segment_rows, coordinates) < 1
        or k1_tenths < 0
        or not 0 <= b_percent <= 100
    ):
        raise ValueError(
            "Sizes must be positive, k1 not negative, and b between 0 and 100 percent"
        )
    vocab_terms = None
    if vocabulary is not None and fits_broadcast(
        vocab_table := materialize_with_size(vocabulary.select("term"))
    ):
        vocab_terms = vocab_table.frame.toArrow()["term"].combine_chunks()

    texts = df.select(
        column(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    ).dropna()
    segments = texts.mapInArrow(
        partial(_build_segments, vocab_terms, segment_rows), SEGMENT_SCHEMA
    )
    corpus_stats = Observation()
    doc_count = F.expr("nvl(sum(size(array_remove(lengths, 0L))), 0) AS documents")
    total_length = F.expr(
        "nvl(sum(aggregate(lengths, 0L, (sum, one) -> sum + one)), 0) AS terms"
    )
    segments_with_ids = segments.withColumn("segment", F.monotonically_increasing_id())
    segments = materialize(
        segments_with_ids.observe(corpus_stats, doc_count, total_length)
    )
    saturation = BM25Saturation(
        **corpus_stats.get, k1_tenths=k1_tenths, b_percent=b_percent
    )

    terms, term_coordinates = _compute_term_weights(
        segments, saturation.documents, coordinates
    )
    blocks = segments.mapInArrow(
        partial(_build_blocks, saturation, term_coordinates, block_rows), BLOCK_SCHEMA
    )
    vocabulary = None if vocab_terms is None else vocab_table.frame
    return SearchIndex(
        segments, materialize_as_parquet(blocks), terms, saturation, vocabulary
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` positive-scoring documents.

    Terms are weighted by their frequency in the query, and ties are broken by ascending document
    id. Queries that are null, empty, unmatched or have a null id return no rows. Duplicate query ids
    are deduplicated by keeping the maximum text. Very long queries are still exact, but skip fewer
    blocks.
    """
    require_columns(queries, [key, text], "The table of queries")
    texts = queries.groupBy(column(key).alias("query")).agg(
        F.max(sanitize_text(text)).alias("text")
    )
    query_terms = texts.dropna().select("query", _explode_terms(F.col("text")))
    query_terms = query_terms.groupBy("query", "term").count()
    if index.vocabulary is not None:
        if unknown := query_terms.join(
            F.broadcast(index.vocabulary), "term", "anti"
        ).first():
            raise ValueError(f"The index was built without the term {unknown.term!r}")
    weighted = lookup(query_terms, index.terms, ["term"], "inner").filter("weight > 0")
    weighted = materialize_with_size(
        weighted.withColumn("weight", F.expr("weight * count")).drop("count")
    )

    probes = _build_probes(weighted.frame, k)
    seed_blocks = _compute_block_bounds(index, probes.filter("seed"))
    seed_blocks = top_per_group(
        seed_blocks, ["query", "term"], [F.desc("bound"), "segment", "members"], k
    )
    thresholds = _best(index, weighted, seed_blocks, k).filter(f"rank = {k}")
    probes = probes.join(
        thresholds.selectExpr("query", "score AS threshold"), "query", "left"
    )
    # Skip posting lists that miss the threshold even at full impact, as none of their blocks qualify.
    probes = probes.fillna({"threshold": 1}).filter("reach >= threshold")
    candidate_blocks = _compute_block_bounds(index, probes).filter("bound >= threshold")
    return _best(index, weighted, candidate_blocks, k).select(
        F.col("query").alias(key), "rank", "doc_id", "score"
    )


def _explode_terms(text: Column) -> Column:
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.explode(F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0)).alias(
        "term"
    )


def _compute_term_weights(
    segments: DataFrame, documents: int, width: int
) -> tuple[SizedTable, TermCoordinates]:
    """Compute IDF weights and coordinates, collecting only the terms with a dedicated coordinate."""
    doc_frequencies = materialize_with_size(
        segments.selectExpr("inline(arrays_zip(terms, holders)) AS (term, holders)")
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"))
    )
    num_hash_buckets = -(-width // 4)
    top_terms = doc_frequencies.frame.orderBy(F.desc("holders"), "term").head(
        width - num_hash_buckets
    )
    coordinate_by_term = {
        row.term: coordinate for coordinate, row in enumerate(top_terms)
    }
    coordinates_df = create_local_dataframe(
        segments.sparkSession, coordinate_by_term.items(), "term string, coordinate int"
    )
    terms = doc_frequencies.frame.join(
        F.broadcast(coordinates_df), "term", "left"
    ).selectExpr(
        "term",
        "holders",
        f"floor(1000 * ln({2 * documents + 2}D / (2 * holders + 1))) AS weight",
        f"coalesce(coordinate, int({len(coordinate_by_term)} + crc32(term) % {num_hash_buckets})) AS coordinate",
    )
    return doc_frequencies.reduced(terms), TermCoordinates(
        coordinate_by_term, num_hash_buckets
    )


def _build_probes(weighted: DataFrame, k: int) -> DataFrame:
    """Build one probe per query term, to bound the scores of documents whose rarest match is that term.

    ``reach`` is their score at full impact, and ``checked`` lists the terms to look up in summaries.
    """
    query_window = Window.partitionBy("query")
    cumulative_window = query_window.orderBy("coordinate")
    weight_rank = F.row_number().over(query_window.orderBy(F.desc("weight"), "term"))
    rarity_rank = F.row_number().over(
        query_window.orderBy(F.col("holders") < k, "holders", "term")
    )
    entry = F.when(weight_rank <= _CHECKED_TERMS, F.struct("coordinate", "weight"))
    return weighted.withColumn("entry", entry).select(
        "query",
        "term",
        (rarity_rank <= _SEED_LISTS).alias("seed"),
        (F.sum("weight").over(cumulative_window) * FULL_IMPACT).alias("reach"),
        F.collect_list("entry").over(cumulative_window).alias("checked"),
    )


def _compute_block_bounds(index: SearchIndex, probes: DataFrame) -> DataFrame:
    matched_blocks = join_verdicts(index.blocks, probes, ["term"], "inner")
    return matched_blocks.withColumn("bound", F.expr(_UPPER_BOUND_SQL)).drop(
        "summary", "checked"
    )


def _best(
    index: SearchIndex, weighted: SizedTable, blocks: DataFrame, k: int
) -> DataFrame:
    """Score the documents in ``blocks`` and return the ranked top ``k`` for each query."""
    rows = F.expr("array_distinct(flatten(collect_list(members))) AS rows")
    vector = F.expr("collect_list(struct(term, weight)) AS vector")
    query_vectors = weighted.reduced(weighted.frame.groupBy("query").agg(vector))
    batch_id = F.pmod(
        F.xxhash64("query"), F.lit(weighted.size // _QUERY_BATCH_BYTES + 1)
    )
    query_batches = materialize_with_size(
        lookup(
            blocks.groupBy("segment", "query").agg(rows),
            query_vectors,
            ["query"],
            "inner",
        )
        .groupBy("segment", batch_id.alias("batch"))
        .agg(F.expr("collect_list(struct(query, vector, rows)) AS visits"))
    )
    schema = f"query {blocks.schema['query'].dataType.simpleString()}, doc_id long, score long"
    matched_segments = lookup(index.segments, query_batches, ["segment"], "inner")
    scored = matched_segments.mapInArrow(
        partial(_score_segments, index.saturation, k), schema
    )
    return top_per_group(scored, ["query"], [F.desc("score"), "doc_id"], k, into="rank")


def _build_segments(
    vocabulary: pa.Array | None, most_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ragged.iter_row_chunks(
            ragged.from_arrow(batch["text"])[1], _SEGMENT_BYTES
        ):
            for start in range(chunk.start, chunk.stop, most_rows):
                rows = batch[start : min(start + most_rows, chunk.stop)]
                yield Segment.of(
                    rows["id"].to_numpy(), rows["text"], vocabulary
                ).to_row()


def _build_blocks(
    saturation: BM25Saturation,
    places: TermCoordinates,
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, segment_id in enumerate(batch["segment"]):
            segment = Segment.from_row(batch, row_index)
            blocks = build_posting_blocks(
                segment, saturation.impacts(segment), places, size
            )
            for chunk in batched(blocks, 4096):
                columns = [
                    pa.repeat(segment_id, len(chunk)),
                    *map(pa.array, zip(*chunk)),
                ]
                yield pa.record_batch(
                    columns, ["segment", "term", "members", "summary"]
                )


def _score_segments(
    saturation: BM25Saturation, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` documents for each query and segment."""
    for batch in batches:
        for row_index, query_batch in enumerate(batch["visits"]):
            segment = Segment.from_row(batch, row_index)
            query_ids, query_vectors, candidate_rows = query_batch.values.flatten()
            scores = segment.scores(
                saturation.impacts(segment), query_vectors, candidate_rows
            )
            doc_ids = segment.ids[candidate_rows.flatten()]
            query_indices = candidate_rows.value_parent_indices().to_numpy()
            top_k = np.lexsort((doc_ids, -scores, query_indices))[
                ragged.concat_ranges(0, candidate_rows.value_lengths()) < k
            ]
            columns = [
                query_ids.take(query_indices[top_k]),
                doc_ids[top_k],
                scores[top_k],
            ]
            yield pa.record_batch(columns, ["query", "doc_id", "score"])
