"""Clean text and count unigrams and bigrams.

Per-document values, such as term counts, are computed within the row. Only per-term totals are
shuffled, after map-side aggregation, so frequent terms cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon.functions import text
from skyreckon.functions.columns import let, quoted
from skyreckon.functions.transliteration import build_transliteration_map, transliterate
from skyreckon.operators.joins import lookup
from skyreckon.operators.ordering import number_rows, running_totals, top_per_group
from skyreckon.runtime import (
    SizedTable,
    get_broadcast_threshold,
    materialize_with_size,
    materialize,
)

MIN_DOCUMENTS = 3


def text_fold(df: DataFrame, column: str) -> DataFrame:
    """Fold to lower-case ASCII; letters of other scripts become spaces."""
    return df.withColumn(column, text.fold_to_ascii(F.col(column)))


def text_transliterate(df: DataFrame, column: str) -> DataFrame:
    """Fold to lower-case ASCII, transliterating letters of other scripts.

    An initial scan collects the distinct non-ASCII characters, bounded by the size of Unicode.
    """
    non_ascii = F.regexp_extract_all(F.lower(column), F.lit(r"[^\x00-\x7f]"), 0)
    chars = df.filter(~text.is_ascii(F.col(column))).select(
        F.explode(F.array_distinct(non_ascii))
    )
    mapping = build_transliteration_map(
        df.sparkSession, [char for (char,) in chars.distinct().collect()]
    )
    return df.withColumn(column, transliterate(F.lower(column), mapping))


def text_strip_boilerplate(
    df: DataFrame, column: str, patterns: Sequence[str]
) -> DataFrame:
    """Blank out the matches of each pattern, applying the patterns in order."""
    return df.withColumn(column, reduce(text.rewrite, patterns, F.col(column)))


def text_canonicalize(df: DataFrame, column: str, rules: Sequence[tuple]) -> DataFrame:
    """Apply ``(pattern, replacement)`` or ``(pattern, replacement, prefilter)`` rules in order."""
    rewritten = reduce(
        lambda value, rule: text.rewrite(value, *rule), rules, F.col(column)
    )
    return df.withColumn(column, rewritten)


def text_scrub(df: DataFrame, column: str) -> DataFrame:
    """Remove URLs, email addresses and punctuation, and collapse whitespace."""
    return df.withColumn(column, text.scrub_text(F.col(column)))


def text_tokens(
    df: DataFrame,
    column: str,
    stop_words: Iterable[str],
    placeholder: str | None = None,
) -> DataFrame:
    """Replace scrubbed text with a ``terms`` token array; ``placeholder`` text yields no tokens."""
    if placeholder is not None:
        body = let(
            F.col(column),
            lambda value: F.when(value != placeholder, value).otherwise(""),
        )
        df = df.withColumn(column, body)
    return df.withColumn("terms", text.split_words(column, stop_words)).drop(column)


def to_bigrams(documents: DataFrame, separator: str = " ") -> DataFrame:
    """Replace ``terms`` with its bigrams."""
    return documents.withColumn("terms", text.make_bigrams(F.col("terms"), separator))


def term_frequencies(
    documents: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``term`` per document, without a shuffle."""
    # An inner explode would make Spark test the array for emptiness first, computing it twice.
    counts = documents.select(
        *keep_columns, F.inline_outer(text.count_term_occurrences(F.col("terms")))
    )
    return counts.filter("term IS NOT NULL")


def term_counts(
    documents: DataFrame, key: str | None = None, min_documents: int = 1
) -> DataFrame:
    """Return each term's ``occurrences`` and ``document_count``. Supports streaming input.

    Given a document ``key``, ``first_seen`` is the minimum key among the term's documents.
    """
    keys = [quoted(key)] if key else []
    # In a sorted document, only the last occurrence of a term differs from the next term.
    pairs_expr = (
        "inline_outer(arrays_zip(terms, slice(terms, 2, size(terms)))) AS (term, next)"
    )
    counts = (
        documents.selectExpr(*keys, "sort_array(terms) AS terms")
        .selectExpr(*keys, pairs_expr)
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(
            F.expr("count(1) AS occurrences"),
            F.expr("count_if(term IS DISTINCT FROM next) AS document_count"),
            *[F.min(name).alias("first_seen") for name in keys],
        )
    )
    return (
        counts.filter(f"document_count >= {min_documents}")
        if min_documents > 1
        else counts
    )


def bigram_counts(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, separator: str = " "
) -> DataFrame:
    """Return :func:`term_counts` for bigrams found in at least ``min_documents`` documents."""
    return term_counts(to_bigrams(documents, separator), min_documents=min_documents)


def top_bigrams(counts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent terms with ``term_rank``, breaking ties alphabetically."""
    top = top_per_group(
        counts, [], [F.desc("occurrences"), "term"], n, into="term_rank"
    )
    return top.select("term_rank", "term", "occurrences")


def occurrence_counts(
    documents: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each term's ``occurrences`` and ``first_seen`` (integer key and position) per group.

    Key and position are packed into one number, as a struct would force a sort-based aggregation.
    """
    tokens = documents.selectExpr(
        *map(quoted, by),
        f"CAST({quoted(key)} AS decimal(19)) * {2**31} AS start",
        "terms",
    ).selectExpr(
        *map(quoted, by), "start", "posexplode_outer(terms) AS (position, term)"
    )
    return (
        tokens.filter("term IS NOT NULL")
        .groupBy(*by, "term")
        .agg(
            F.expr("count(1) AS occurrences"),
            F.expr("min(start + position) AS first_seen"),
        )
    )


def top_unigrams(counts: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` terms of :func:`occurrence_counts`, breaking ties by ``first_seen``."""
    top = top_per_group(
        counts, by, [F.desc("occurrences"), "first_seen"], n, into="term_rank"
    )
    return top.select(*by, "term_rank", "term", "occurrences")


def top_terms_by_group(documents: DataFrame, key: str, group: str, n: int) -> DataFrame:
    """Return :func:`top_unigrams` per group, with each term's ``share`` of the group's tokens."""
    counts = materialize(occurrence_counts(documents, key, [group]))
    totals = counts.groupBy(group).agg(F.expr("sum(occurrences) AS total"))
    top = top_unigrams(counts, n, [group]).join(totals.hint("merge"), group)
    return top.withColumn("share", F.expr("occurrences / total")).drop("total")


def term_weights(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` terms for a word cloud, weighted relative to the most frequent one.

    Numeric tokens are dropped, and a plural is merged with its singular if both occur.
    """
    top = (
        counts.filter("term NOT RLIKE '^[0-9]+$'")
        .groupBy(F.regexp_replace("term", "(?<!s)s$", "").alias("singular"))
        .agg(
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("min(length(term)) AS shortest"),
        )
        .selectExpr("rpad(singular, shortest, 's') AS term", "occurrences")
        .orderBy(F.desc("occurrences"), "term")
        .limit(n)
    )
    return top.withColumn("weight", F.expr("occurrences / max(occurrences) OVER ()"))


def document_term_matrix(
    documents: DataFrame, key: str, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return a sparse document-term count matrix, with ``term_index`` assigned alphabetically.

    The vocabulary grows with the corpus, but its most frequent terms account for many cells. If it
    is too large to broadcast, broadcast as many of those as fit and shuffle only the other cells.
    """
    documents = materialize(documents.select(key, F.sort_array("terms").alias("terms")))
    doc_freqs = term_counts(documents, min_documents=min_documents).select(
        "term", "document_count"
    )
    vocabulary = materialize_with_size(
        number_rows(doc_freqs, ["term"], into="term_index")
    )
    cells = term_frequencies(documents, [key])
    if vocabulary.broadcastable or (cutoff := _broadcast_cutoff(vocabulary)) is None:
        term_indices = vocabulary.reduced(vocabulary.frame.drop("document_count"))
        matrix = lookup(cells, term_indices, ["term"], "inner")
    else:
        frequent, rare = (
            materialize_with_size(
                vocabulary.frame.filter(f"document_count {op} {cutoff}").drop(
                    "document_count"
                )
            )
            for op in (">=", "<")
        )
        # Detect hot keys among the rare terms from raw tokens, which are cheaper than cells.
        tokens = documents.selectExpr("explode(terms) AS term")
        rare_cells, rare_tokens = (
            lookup(df, frequent, ["term"], "anti") for df in (cells, tokens)
        )
        matrix = lookup(cells, frequent, ["term"], "inner").unionByName(
            lookup(rare_cells, rare, ["term"], "inner", like=rare_tokens)
        )
    return matrix.selectExpr(
        quoted(key), "term_index", "term", "bigint(occurrences) occurrences"
    )


def _broadcast_cutoff(vocabulary: SizedTable) -> int | None:
    """Return the lowest ``document_count`` cutoff whose terms fit in one broadcast, or None."""
    # Measured size per term: its text, 16 bytes of overhead and 8 bytes for the index.
    size_bytes = F.expr("sum(24 + octet_length(term)) AS size")
    sizes = vocabulary.frame.groupBy("document_count").agg(size_bytes)
    cumulative = running_totals(sizes, [], [F.desc("document_count")], "size")
    within_limit = cumulative.filter(
        f"before + tied <= {get_broadcast_threshold(cumulative.sparkSession)}"
    )
    return within_limit.selectExpr("min(document_count)").first()[0]


def term_trends(
    documents: DataFrame, year: str, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return the least-squares ``slope`` of each term's yearly share of documents.

    Documents without terms are ignored. Years in which a term is absent contribute zero to the
    slope's weighted sum, so no term-by-year grid is built.
    """
    # Append an empty-string sentinel to each document so the same scan counts documents per year.
    terms = let(
        F.array_distinct("terms"),
        lambda t: F.when(F.size(t) > 0, F.array_append(t, "")),
    )
    exploded = documents.select(
        F.col(year).alias("year"), F.explode_outer(terms).alias("term")
    )
    counts = materialize_with_size(exploded.dropna().groupBy("term", "year").count())
    year_weights = (
        counts.frame.filter("term = ''")
        .selectExpr("year", "count AS documents", "year - min(year) OVER () AS elapsed")
        .withColumn("gap", F.expr("elapsed - avg(elapsed) OVER ()"))
        .selectExpr(
            "year", "try_divide(gap, sum(gap * gap) OVER ()) / documents AS pull"
        )
    )
    return (
        lookup(
            counts.frame.filter("term != ''"), counts.reduced(year_weights), ["year"]
        )
        .groupBy("term")
        .agg(
            F.expr("sum(count) AS document_count"),
            F.expr("min(year) AS first_year"),
            F.expr("max(year) AS last_year"),
            F.expr("sum(count * pull) AS slope"),
        )
        .filter(f"document_count >= {min_documents}")
    )
