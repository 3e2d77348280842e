"""Clean the cause narratives and find their most frequent unigrams and bigrams."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.operators import text
from skyreckon.operators.impute import impute_constant
from skyreckon.plans.outputs import JobResult, write_outputs
from skyreckon.runtime import run_concurrently, spread, materialize
from skyreckon.sources.tables import Source, load_records

TEXT_COLUMN = "narr_cause"
TOP_TERMS = 200
# Words that appear in nearly every narrative and carry no information about the cause.
DOMAIN_STOP_WORDS = (
    "accident contributing contribute was resulting causing contributor contributed part due to "
    "the a an missing contributingto"
).split()


def run(
    spark: SparkSession,
    source: Source,
    out_dir: str,
    stop_words: Iterable[str] | None = None,
) -> JobResult:
    """Write the top unigrams and bigrams, and the word cloud weights for each."""
    records = load_records(
        spark, source, typed=["record_no"], single_pass=True, numbered=True
    )
    if TEXT_COLUMN not in records.columns:
        records = records.withColumn(TEXT_COLUMN, F.lit(aviation.MISSING_NARRATIVE))
    cleaned = clean(select_narratives(records, "record_no"))
    flagged = cleaned.withColumn(
        "has_text", F.col(TEXT_COLUMN) != aviation.MISSING_NARRATIVE
    )
    tokenized = materialize(_tokenize(flagged, resolve_stop_words(stop_words)))

    def write_term_report(
        term_type: str, counts: DataFrame, get_top_terms: Callable
    ) -> DataFrame:
        counts = materialize(counts)
        cloud_terms = counts.withColumn("term", F.expr("replace(term, ' ', '_')"))
        outputs = {
            f"top_{term_type}s": get_top_terms(counts, TOP_TERMS),
            f"{term_type}_cloud": text.term_weights(cloud_terms, TOP_TERMS),
        }
        top_terms = write_outputs(spark, out_dir, outputs)(f"top_{term_type}s")
        return top_terms.selectExpr(f"'{term_type}' AS kind", "*")

    top_unigrams, top_bigrams = run_concurrently(
        spark,
        [
            lambda: write_term_report(
                "word",
                text.occurrence_counts(tokenized, "record_no"),
                text.top_unigrams,
            ),
            lambda: write_term_report(
                "bigram", text.bigram_counts(tokenized), text.top_bigrams
            ),
        ],
    )
    return JobResult(
        top_unigrams.unionByName(top_bigrams), tokenized.filter("has_text")
    )


def resolve_stop_words(stop_words: Iterable[str] | None = None) -> list[str]:
    """Return ``stop_words``, defaulting to Spark's English list plus ``DOMAIN_STOP_WORDS``."""
    if stop_words is not None:
        return list(stop_words)
    return [*StopWordsRemover.loadDefaultStopWords("english"), *DOMAIN_STOP_WORDS]


def select_narratives(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and the narrative, replacing null narratives with the placeholder."""
    return impute_constant(
        spread(records.select(*extra_columns, TEXT_COLUMN)),
        {TEXT_COLUMN: aviation.MISSING_NARRATIVE},
    )


def clean(narratives: DataFrame) -> DataFrame:
    """Normalize narratives to lowercase ASCII words, removing editorial notes and boilerplate."""
    return (
        text.text_fold(narratives, TEXT_COLUMN)
        .transform(
            text.text_strip_boilerplate, TEXT_COLUMN, aviation.BOILERPLATE_PATTERNS
        )
        .transform(text.text_canonicalize, TEXT_COLUMN, aviation.NORMALIZATION_RULES)
        .transform(text.text_scrub, TEXT_COLUMN)
    )


def documents(
    records: DataFrame, stop_words: Iterable[str], *extra_columns: str
) -> DataFrame:
    """Clean and tokenize each narrative into ``terms``, keeping ``extra_columns``."""
    return _tokenize(clean(select_narratives(records, *extra_columns)), stop_words)


def _tokenize(cleaned: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    return text.text_tokens(
        cleaned, TEXT_COLUMN, stop_words, placeholder=aviation.MISSING_NARRATIVE
    )
