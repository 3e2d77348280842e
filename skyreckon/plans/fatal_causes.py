"""Find narrative terms that are associated with fatal events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skyreckon.functions.columns import require_columns
from skyreckon.operators.enrichment import term_enrichment
from skyreckon.plans import narratives
from skyreckon.plans.outputs import JobResult, write_outputs
from skyreckon.sources.tables import Source, load_records

OUTCOME, FATAL = "ev_highest_injury", "FATL"


def run(
    spark: SparkSession,
    source: Source,
    out_dir: str,
    stop_words: Iterable[str] | None = None,
) -> JobResult:
    """Write ``fatal_terms``: enrichment tests for unigrams and bigrams in at least three records.

    Only records with a non-null highest injury and at least one narrative token are included.
    ``reject`` is true if fatal records are significantly overrepresented among those containing
    the term, after correcting for multiple testing.
    """
    records = load_records(spark, source, typed=[], single_pass=True)
    require_columns(records, [OUTCOME, narratives.TEXT_COLUMN])
    labelled_records = records.filter(F.isnotnull(OUTCOME)).withColumn(
        "fatal", F.col(OUTCOME) == FATAL
    )
    documents = narratives.documents(
        labelled_records, narratives.resolve_stop_words(stop_words), "fatal"
    )
    column_renames = {"documents": "records", "marked": "fatal_records"}
    outputs = {
        "fatal_terms": term_enrichment(documents, "fatal").withColumnsRenamed(
            column_renames
        )
    }
    read_output = write_outputs(spark, out_dir, outputs)
    return JobResult(read_output("fatal_terms"), documents.filter("size(terms) > 0"))
