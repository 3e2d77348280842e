"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate, encode.

Each stage takes a Spark session, the previous stage's output, and the table directory from which
it reads its labels or benchmark. Every stage except the last preserves its input columns,
regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon.llm import bpe, decontamination, jaccard_join, language, toxicity
from skyreckon.llm.frames import filter_by_operator
from skyreckon.llm.queries import BYTE_TOKENIZER, TOXICITY_THRESHOLD, tokenizer_path
from skyreckon.runtime import apply_materialized_steps
from skyreckon.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    Null and empty texts score 0 and are kept. A very long text is dropped if any of its windows is
    toxic. Duplicate rows are either all kept or all dropped.
    """
    training_dfs = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    score = partial(
        toxicity.score_toxicity, model=toxicity.fit_toxicity_model(*training_dfs)
    )
    return filter_by_operator(docs, score, F.col("score") < TOXICITY_THRESHOLD)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least two thirds of the text matches no language in the corpus.

    Null texts, empty texts and texts without letters are also dropped. Text that is ambiguous
    between known languages is kept, and very long texts are classified without truncation.
    Duplicate rows are either all kept or all dropped.
    """
    model = language.fit_language_model(
        read_table(spark, sf_dir, "documents"), background=True
    )
    identify = partial(language.identify_language, model=model)
    return filter_by_operator(
        docs, identify, F.col("lang_pred") != language.UNDETERMINED
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8), keeping the smallest ID in each group.

    Null and empty texts never match and are kept, and very long texts are compared in full. Rows
    are deduplicated by ID, and rows with a null ID are dropped.
    """
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or overlap one by at least 13 words.

    Null and empty texts are kept, and very long texts are searched in full. Duplicate rows are
    either all kept or all dropped.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flag_contamination = partial(
        decontamination.find_contamination, benchmark=benchmark_df
    )
    return filter_by_operator(docs, flag_contamination, ~F.col("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and whether they decode back to the original text.

    Null and empty texts produce no tokens. Long texts are not truncated, and duplicates are kept.
    """
    encoded_df = bpe.encode(docs, tokenizer_path(BYTE_TOKENIZER), verify=True)
    return encoded_df.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "lossless"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each reads a temporary Parquet copy, deleted after use."""
    steps = [partial(apply_stage, spark, sf_dir=sf_dir) for _, apply_stage in STAGES]
    return apply_materialized_steps(read_table(spark, sf_dir, "documents"), steps)
