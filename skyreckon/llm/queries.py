"""Queries that run each corpus operator on its full input table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    jaccard_join,
    language,
    lexical_search,
    main_text,
    manifest,
    mixing,
    token_counts,
    toxicity,
    url_filter,
    warc,
    warc_files,
)
from skyreckon.llm.frames import rebalance_parquet_scan
from skyreckon.operators.joins import lookup
from skyreckon.runtime import new_scratch_path, spread, materialize
from skyreckon.sources.tables import read_table

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
TOXICITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 4096
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SOURCE_WEIGHTS = (5, 2, 1)


def tokenizer_path(filename: str) -> str:
    """Return the path of a file under the ``TOKENIZER_DIR`` environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    verdicts = url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity_model(documents, train_labels)
    scored = toxicity.score_toxicity(spread(documents), model)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = language.fit_language_model(documents.filter(~held_out))
    predictions = language.identify_language(spread(documents), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document contains, verbatim or with other values."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        rebalance_parquet_scan(documents), benchmark
    ).drop("text")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = spread(read_table(spark, data_dir, "pages"))
    extracted = main_text.extract_main_text(pages, main_text.fit_token_weights(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with a word trigram Jaccard similarity of at least 0.9."""
    documents = read_table(spark, data_dir, "documents")
    return jaccard_join.group_near_duplicates(spread(documents), width=3, threshold=0.9)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through a WARC archive and return each page's capture metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_pages_to_warc(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    captures = warc.assemble_captures(
        warc_files.read_records(spark, archive_dir, payloads=False)
    )
    page_id = warc.metadata_field("page-id").cast("long").alias("page_id")
    response_cols = ["payload_bytes", "payload_digest", "record_type"]
    pages = materialize(
        captures.select(
            "capture_id",
            page_id,
            *[f"response.{name}" for name in response_cols],
            F.coalesce("response.refers_to", "capture_id").alias("stored_in"),
        )
    )
    originals = pages.filter("record_type = 'response'")
    originals = originals.selectExpr("capture_id AS stored_in", "page_id AS original")
    refers_to = "if(record_type = 'revisit', original, null) AS refers_to"
    return lookup(pages, originals, ["stored_in"]).selectExpr(
        "page_id", *response_cols, refers_to
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document and flag those over the context length."""
    documents = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        spread(documents), tokenizer_path(SENTENCEPIECE_MODEL)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity of at least 0.95 and pick one to keep per group."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.group_similar_embeddings(embeddings, threshold=0.95)


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    documents = spread(read_table(spark, data_dir, "documents"))
    return bpe.encode_and_decode(documents, tokenizer_path(BYTE_TOKENIZER)).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    index = lexical_search.build_index(
        spread(documents), lexical_search.build_vocabulary(items)
    )
    return lexical_search.search(index, items, k=10)


def build_documents_manifest(documents: DataFrame) -> manifest.Manifest:
    """Build a manifest of the documents, with one ternary tree per source."""
    return manifest.build_manifest(documents, MANIFEST_FIELDS, arity=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized weighted mix."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    mix = mixing.plan_mix(
        rebalance_parquet_scan(documents), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    usage = mix.usage().withColumnRenamed("id", "doc_id")
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
