"""Bounded, deterministic samples of labelled texts for training classifiers."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreckon.llm.frames import column, hash_uniform, sanitize_text
from skyreckon.runtime import materialize


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts with their labels, and the row count per label before sampling."""

    texts: list[str]
    labels: list
    totals: dict


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    rows: int,
    size: int,
) -> LabelledSample:
    """Sample at most ``rows`` texts and ``size`` bytes in total, with an equal budget per label.

    Ids are sampled by hash before any text is read, so the corpus is scanned once and not shuffled,
    and the sample does not depend on row order or partitioning. Rows with a null id or label, empty
    texts and texts larger than half of their label's byte budget are excluded. Ids and texts are
    deduplicated within each label.
    """
    labelled_ids = labels.select(
        column(id_col).alias("id"), column(label_col).alias("label")
    ).dropna()
    label_counts = dict(labelled_ids.groupBy("label").count().collect())
    if not label_counts:
        return LabelledSample([], [], {})
    rows_per_label = max(1, rows // len(label_counts))
    bytes_per_label = size // len(label_counts)

    fractions = {label: rows_per_label / total for label, total in label_counts.items()}
    sampled_ids = labelled_ids.withColumn("draw", hash_uniform(F.col("id")))
    sampled_ids = sampled_ids.filter(
        F.col("draw") < _lookup_by_label(fractions)
    ).distinct()
    texts = documents.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    candidates = materialize(
        texts.join(F.broadcast(sampled_ids), "id")
        .groupBy("label", "draw")
        .agg(F.max("text").alias("text"))
        .groupBy("label", "text")
        .agg(F.min("draw").alias("draw"), F.max(F.octet_length("text")).alias("size"))
        .filter(F.col("size").between(1, bytes_per_label // 2))
    )

    row_counts = Counter()
    byte_counts = Counter()
    cutoffs = dict.fromkeys(label_counts, -1.0)
    for draw, num_bytes, label in sorted(
        candidates.select("draw", "size", "label").collect()
    ):
        row_counts[label], byte_counts[label] = (
            row_counts[label] + 1,
            byte_counts[label] + num_bytes,
        )
        if (
            row_counts[label] <= rows_per_label
            and byte_counts[label] <= bytes_per_label
        ):
            cutoffs[label] = draw
    sample_df = candidates.filter(F.col("draw") <= _lookup_by_label(cutoffs))
    examples = sorted(sample_df.select("draw", "text", "label").collect())
    return LabelledSample(
        [row.text for row in examples], [row.label for row in examples], label_counts
    )


def _lookup_by_label(values_by_label: dict) -> Column:
    literals = [
        F.lit(element) for entry in values_by_label.items() for element in entry
    ]
    return F.try_element_at(F.create_map(*literals), F.col("label"))
