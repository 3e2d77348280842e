"""Find terms that are significantly over-represented in flagged documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from skyreckon.functions import tails, text
from skyreckon.functions.columns import let
from skyreckon.operators.joins import lookup
from skyreckon.operators.ranktests import ALPHA, holm_adjust
from skyreckon.operators.text import MIN_DOCUMENTS
from skyreckon.runtime import materialize_with_size


def term_enrichment(
    documents: DataFrame,
    flag_column: str,
    min_documents: int = MIN_DOCUMENTS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Fisher's one-sided exact test on every unigram and bigram, Holm-corrected across all.

    Only documents with ``terms`` and a non-null boolean ``flag_column`` are counted. Each ``term``
    in at least ``min_documents`` of them gets its document frequency (``documents``), the number
    of those that are flagged (``marked``), the ``lift`` of that rate over the overall flagged
    rate, ``p_raw``, ``p_holm`` and ``reject``.

    Many terms share the same pair of counts, so each distinct test is computed only once.
    """
    # Add an empty sentinel term to each document so that the same scan gives both overall totals.
    distinct_terms = let(
        F.col("terms"),
        lambda words: F.when(
            F.size(words) > 0,
            F.array_union(F.array_append(words, ""), text.make_bigrams(words, " ")),
        ),
    )
    counts = materialize_with_size(
        documents.where(F.isnotnull(flag_column))
        .select(
            F.col(flag_column).alias("marked"),
            F.explode_outer(distinct_terms).alias("term"),
        )
        .where("term IS NOT NULL")
        .groupBy("term")
        .agg(F.expr("count(1) AS documents"), F.expr("count_if(marked) AS marked"))
        .where(f"documents >= {min_documents}")
    )
    total_documents, total_marked = counts.frame.where("term = ''").drop(
        "term"
    ).first() or (0, 0)

    def compute_p_values(
        marked_counts: pd.Series, document_counts: pd.Series
    ) -> pd.Series:
        pairs = zip(marked_counts, document_counts)
        p_values = [
            tails.hypergeometric_sf(*pair, total_marked, total_documents)
            for pair in pairs
        ]
        return pd.Series(p_values, dtype=float)

    terms = counts.frame.where("term != ''")
    count_cols = ["marked", "documents"]
    metrics = {
        "lift": F.expr(
            f"try_divide(marked / documents * {total_documents}, {total_marked})"
        ),
        "p_raw": F.pandas_udf(compute_p_values, DoubleType())(*count_cols),
    }
    results = lookup(
        terms,
        terms.select(*count_cols).distinct().withColumns(metrics),
        count_cols,
        "inner",
    )
    return holm_adjust(counts.reduced(results), alpha=alpha)
