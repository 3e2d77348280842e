"""Text analysis queries on the accident cause narratives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.operators import sketches, text
from skyreckon.operators.filters import drop_nulls
from skyreckon.plans import fatal_causes, narratives
from skyreckon.plans.narratives import TEXT_COLUMN, TOP_TERMS
from skyreckon.runtime import new_scratch_path, materialize
from skyreckon.sources.tables import read_records, read_stop_words, read_table

WORDS_PER_MAKE = 10
DOMINANT_SHARE = 0.001


def _load_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    return narratives.select_narratives(read_records(spark, data_dir), "record_no")


def _load_documents(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    records = read_records(spark, data_dir)
    records = drop_nulls(records, required_columns) if required_columns else records
    return narratives.documents(
        records, read_stop_words(spark, data_dir), "record_no", *required_columns
    )


def narrative_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the narrative job and return the 200 most frequent words and bigrams."""
    records = read_records(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    return narratives.run(
        spark, records, new_scratch_path(spark, "narratives"), stop_words
    ).table


def folded_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each narrative to lowercase ASCII, preserving punctuation."""
    return text.text_fold(_load_narratives(spark, data_dir), TEXT_COLUMN)


def narratives_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove editorial notes and boilerplate phrases from each ASCII-folded narrative."""
    folded = folded_narratives(spark, data_dir)
    return text.text_strip_boilerplate(
        folded, TEXT_COLUMN, aviation.BOILERPLATE_PATTERNS
    )


def canonical_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize possessives, numbering and "undetermined" variants after boilerplate removal."""
    stripped = narratives_without_boilerplate(spark, data_dir)
    return text.text_canonicalize(stripped, TEXT_COLUMN, aviation.NORMALIZATION_RULES)


def scrubbed_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs, emails and punctuation from ASCII-folded narratives, keeping boilerplate."""
    return text.text_scrub(folded_narratives(spark, data_dir), TEXT_COLUMN)


def clean_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full text cleaning pipeline to each narrative."""
    return narratives.clean(_load_narratives(spark, data_dir)).withColumnRenamed(
        TEXT_COLUMN, "narr_clean"
    )


def transliterated_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate narratives from any script and return both the ASCII and the cleaned text."""
    return _transliterate(_load_narratives(spark, data_dir))


def transliterated_foreign_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate and clean the narratives that were filed in non-Latin scripts."""
    foreign_narratives = read_table(spark, data_dir, "foreign_narratives")
    return _transliterate(narratives.select_narratives(foreign_narratives, "record_no"))


def _transliterate(df: DataFrame) -> DataFrame:
    transliterated = text.text_transliterate(df, TEXT_COLUMN)
    cleaned = narratives.clean(
        transliterated.withColumn("narr_ascii", F.col(TEXT_COLUMN))
    )
    return cleaned.selectExpr("record_no", "narr_ascii", f"{TEXT_COLUMN} AS narr_clean")


def narrative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each narrative's filtered tokens with their zero-based positions."""
    documents = _load_documents(spark, data_dir)
    return documents.selectExpr(
        "record_no", "posexplode_outer(terms) AS (position, word)"
    ).dropna()


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count, document count and first record of every vocabulary word."""
    counts = text.term_counts(_load_documents(spark, data_dir), "record_no")
    return counts.withColumnsRenamed({"term": "word", "first_seen": "first_record_no"})


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent words."""
    counts = text.occurrence_counts(_load_documents(spark, data_dir), "record_no")
    return text.top_unigrams(counts, TOP_TERMS)


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for every bigram that appears in at least three narratives."""
    return text.bigram_counts(_load_documents(spark, data_dir)).withColumnRenamed(
        "term", "bigram"
    )


def top_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent bigrams that appear in at least three narratives."""
    return text.top_bigrams(
        text.bigram_counts(_load_documents(spark, data_dir)), TOP_TERMS
    )


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams that make up at least 0.1% of all bigrams, using a fixed-memory sketch."""
    bigrams = text.to_bigrams(_load_documents(spark, data_dir))
    return sketches.frequent_terms(bigrams, DOMINANT_SHARE).withColumnRenamed(
        "term", "bigram"
    )


def document_bigram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse document-term matrix of bigram counts over an alphabetical vocabulary."""
    matrix = text.document_term_matrix(
        text.to_bigrams(_load_documents(spark, data_dir)), "record_no"
    )
    return matrix.withColumnsRenamed({"term": "bigram", "term_index": "bigram_index"})


def word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud weights for single words."""
    return text.term_weights(
        text.term_counts(_load_documents(spark, data_dir)), TOP_TERMS
    )


def cloud_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud weights for single words and for underscore-joined bigrams."""
    documents = materialize(_load_documents(spark, data_dir).select("terms"))
    word_weights = text.term_weights(text.term_counts(documents), TOP_TERMS)
    bigram_weights = text.term_weights(
        text.bigram_counts(documents, separator="_"), TOP_TERMS
    )
    return word_weights.selectExpr("'word' AS kind", "*").union(
        bigram_weights.selectExpr("'bigram' AS kind", "*")
    )


def top_words_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per aircraft make, with their share of its word count."""
    documents = _load_documents(spark, data_dir, "acft_make")
    top_terms = text.top_terms_by_group(
        documents, "record_no", "acft_make", WORDS_PER_MAKE
    )
    return top_terms.withColumnRenamed("term", "word")


def word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly trend in the share of narratives that contain each word."""
    documents = _load_documents(spark, data_dir, "ev_date").withColumn(
        "ev_year", F.year("ev_date")
    )
    return text.term_trends(documents, "ev_year").withColumnRenamed("term", "word")


def fatal_cause_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that tests which words and bigrams are associated with fatal events."""
    records = read_records(spark, data_dir)
    out_dir = new_scratch_path(spark, "fatal-causes")
    return fatal_causes.run(
        spark, records, out_dir, read_stop_words(spark, data_dir)
    ).table
