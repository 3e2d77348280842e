"""k-nearest-neighbour classification and evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import quoted
from skyreckon.operators.filters import filter_finite
from skyreckon.operators.joins import lookup
from skyreckon.operators.neighbours import (
    neighbours_by_point,
    with_neighbours_excluding_self,
)
from skyreckon.runtime import materialize


def _majority_vote(labels_column: str) -> Column:
    """Return an array's most frequent ``code`` (lowest on a tie) and its negated vote count."""
    votes = f"size(filter({labels_column}, other -> other = code))"
    vote_struct = f"named_struct('against', -{votes}, 'code', code)"
    return F.expr(
        f"array_min(transform(array_distinct({labels_column}), code -> {vote_struct}))"
    )


def knn_classify(
    queries: DataFrame,
    train: DataFrame,
    features: Sequence[str],
    key: str,
    label: str,
    k: int,
) -> DataFrame:
    """Add the label ``predicted`` by the ``k`` nearest training rows, and its ``votes``.

    The vote is unweighted and ties go to the lowest label. With no training rows, ``predicted`` is
    null and ``votes`` is 0. The vote is computed once per distinct feature vector.
    """
    neighbours = neighbours_by_point(queries, train, features, key, k, carry=[label])
    predictions = (
        neighbours.withColumn("_labels", F.col("neighbours")[label])
        .withColumn("_winner", _majority_vote("_labels"))
        .selectExpr(
            *map(quoted, features), "_winner.code predicted", "-_winner.against votes"
        )
    )
    return lookup(filter_finite(queries, features), predictions, features).fillna(
        {"votes": 0}
    )


def leave_one_out(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    label: str,
    k_values: Sequence[int],
) -> DataFrame:
    """Run leave-one-out validation, counting ``records`` per ``k``, ``actual`` and ``predicted``.

    All ``k_values`` share one neighbour search. Rows with the same actual and neighbour labels are
    grouped so that their vote is computed once.
    """
    neighbours = with_neighbours_excluding_self(
        df, features, key, max(k_values), carry=[label]
    )
    grouped = neighbours.groupBy(
        F.col(label).alias("actual"), F.col("neighbours")[label].alias("labels")
    )
    return (
        grouped.count()
        .withColumn("k", F.explode(F.lit(list(k_values))))
        .withColumn("voters", F.expr("slice(labels, 1, k)"))
        .groupBy("k", "actual", _majority_vote("voters")["code"].alias("predicted"))
        .agg(F.expr("sum(if(size(voters) > 0, count, 0)) AS records"))
        .filter("records > 0")
    )


def confusion_matrix(
    predictions: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count ``records`` for every pair of ``actual`` and ``predicted`` classes, including zeros.

    ``weight`` names a column of counts if the predictions are already aggregated.
    """
    keys = [quoted(name) for name in by]
    records = F.expr(f"sum({quoted(weight) if weight else 1}) AS records")
    cells = materialize(
        predictions.groupBy(*by, "actual", "predicted").agg(records).dropna()
    )
    # The matrix has one cell per pair of classes, so the class list is small by comparison.
    zeros = (
        cells.selectExpr(*keys, "explode(array(actual, predicted)) AS label")
        .groupBy(*by)
        .agg(F.collect_set("label").alias("labels"))
        .selectExpr(*keys, "labels", "explode(labels) AS actual")
        .selectExpr(*keys, "actual", "explode(labels) AS predicted", "0L AS records")
    )
    matrix = cells.unionByName(zeros).groupBy(*by, "actual", "predicted")
    return matrix.agg(F.sum("records").alias("records"))


def accuracy(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the total ``records`` and the ``accuracy`` of a confusion matrix."""
    return matrix.groupBy(*by).agg(
        F.expr("coalesce(sum(records), 0) AS records"),
        F.expr(
            "try_divide(sum(if(actual = predicted, records, 0)), sum(records)) AS accuracy"
        ),
    )


def classification_report(matrix: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages.

    Division by zero gives 0. Every row includes the overall accuracy.
    """
    stack_expr = "stack(2, actual, records, 0L, predicted, 0L, records) AS (label, support, called)"
    class_counts = (
        matrix.withColumn("records", F.expr("bigint(records)"))
        .selectExpr("actual = predicted AS correct", stack_expr)
        .groupBy("label")
        .agg(
            F.expr("sum(if(correct, support, 0)) AS hits"),
            F.expr("sum(support) AS support"),
            F.expr("sum(called) AS called"),
        )
    )
    class_counts = materialize(class_counts)
    scores = {
        "class_precision": "try_divide(hits, called)",
        "class_recall": "try_divide(hits, support)",
        "f1": "try_divide(2 * hits, called + support)",
    }
    scopes = (
        "stack(3, 'class', string(label), 1L, 'macro', '', 1L, 'weighted', '', support)"
    )
    means = [
        F.expr(f"try_divide(sum(weight * coalesce({score}, 0)), sum(weight)) AS {name}")
        for name, score in scores.items()
    ]
    return (
        class_counts.selectExpr(
            "hits", "support", "called", f"{scopes} AS (scope, label, weight)"
        )
        .groupBy("scope", "label")
        .agg(*means, F.expr("sum(support) AS support"))
        .withColumn(
            "accuracy",
            class_counts.selectExpr("try_divide(sum(hits), sum(support))").scalar(),
        )
    )
