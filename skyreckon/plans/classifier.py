"""Classify events as accidents or incidents with k-NN on light, damage, make and country."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyreckon import aviation
from skyreckon.functions.draws import random_bits
from skyreckon.operators import classify
from skyreckon.operators.encoding import (
    CategoryDictionary,
    code_column_name,
    encode_first_seen,
    jitter,
)
from skyreckon.operators.filters import drop_nulls
from skyreckon.operators.sampling import stratified_split
from skyreckon.plans.outputs import JobResult, write_outputs
from skyreckon.runtime import run_concurrently, materialize
from skyreckon.sources.tables import Source, load_records

NEIGHBOURS = 5
EXAMPLES = 20
SEED = 42
# Fallback label in the examples output for codes missing from the dictionary.
UNKNOWN_LABEL = "DESCONOCIDO"
FEATURE_CODES = tuple(code_column_name(name) for name in aviation.CATEGORICAL_FEATURES)
TYPE_CODE = code_column_name("ev_type")


@dataclass(frozen=True)
class EncodedRecords:
    """Label-encoded records and the dictionary that maps their codes to labels."""

    dictionary: CategoryDictionary
    rows: DataFrame

    def name_types(self, df: DataFrame, *columns: str) -> DataFrame:
        """Decode the event type codes in ``columns`` to their labels."""
        for column in columns:
            df = self.dictionary.decode(df, "ev_type", codes=column, into=column)
        return df


def run(
    spark: SparkSession, source: Source, out_dir: str, k: int = NEIGHBOURS
) -> JobResult:
    """Evaluate the classifier on a 25% holdout of the complete records and write the results."""
    encoded = split(encode(load_records(spark, source, numbered=True)))
    predictions = predict_test_rows(encoded, k)

    def write_metrics() -> None:
        matrix = classify.confusion_matrix(predictions)
        metrics = {
            "confusion_matrix": matrix,
            "accuracy": lambda: classify.accuracy(matrix),
            "class_report": lambda: classify.classification_report(matrix),
        }
        write_outputs(spark, out_dir, metrics)

    event_types = encoded.dictionary.entries.frame.filter("column_name = 'ev_type'")
    display_outputs = {
        "class_legend": event_types.select("code", "label"),
        "examples": lambda: sample_predictions(encoded, predictions),
        "jittered_categories": lambda: jittered_points(encoded),
    }
    run_concurrently(
        spark, [write_metrics, lambda: write_outputs(spark, out_dir, display_outputs)]
    )

    train_df = encoded.rows.filter("NOT is_test").selectExpr(
        "record_no", "ev_type actual", "is_test"
    )
    test_df = predictions.select(*train_df.columns, "predicted")
    return JobResult(
        test_df.unionByName(train_df, allowMissingColumns=True), encoded.rows
    )


def encode(
    records: DataFrame, required: Sequence[str] = aviation.CATEGORICAL_COLUMNS
) -> EncodedRecords:
    """Drop records with nulls in ``required`` columns and label-encode the categorical columns."""
    complete_records = drop_nulls(records, required).select(
        "record_no", *aviation.CATEGORICAL_COLUMNS
    )
    dictionary = encode_first_seen(
        complete_records, aviation.CATEGORICAL_COLUMNS, "record_no"
    )
    return EncodedRecords(
        dictionary,
        materialize(dictionary.encode(complete_records, aviation.CATEGORICAL_COLUMNS)),
    )


def split(encoded: EncodedRecords) -> EncodedRecords:
    """Add an ``is_test`` flag using a train/test split stratified by event type."""
    split_df = stratified_split(encoded.rows, "record_no", "ev_type", seed=SEED)
    return EncodedRecords(encoded.dictionary, split_df)


def predict(
    encoded: EncodedRecords, query_df: DataFrame, train_df: DataFrame, k: int
) -> DataFrame:
    """Add the ``predicted`` event type and its ``votes`` to the query rows."""
    predictions = classify.knn_classify(
        query_df, train_df, FEATURE_CODES, "record_no", TYPE_CODE, k
    )
    return encoded.name_types(predictions, "predicted")


def predict_test_rows(encoded: EncodedRecords, k: int = NEIGHBOURS) -> DataFrame:
    """Return the test rows from :func:`split` with their ``actual`` and ``predicted`` types."""
    test_df = encoded.rows.filter("is_test")
    train_df = encoded.rows.filter("NOT is_test")
    return predict(encoded, test_df, train_df, k).withColumnRenamed("ev_type", "actual")


def leave_one_out(encoded: EncodedRecords, k_values: Sequence[int]) -> DataFrame:
    """Return confusion matrix counts from leave-one-out cross-validation for each k."""
    confusion_counts = classify.leave_one_out(
        encoded.rows, FEATURE_CODES, "record_no", TYPE_CODE, k_values
    )
    return encoded.name_types(confusion_counts, "actual", "predicted")


def sample_predictions(
    encoded: EncodedRecords, predictions: DataFrame, n: int = EXAMPLES
) -> DataFrame:
    """Return ``n`` random test predictions with their features decoded to labels."""
    # Materialize so that each lookup in a large dictionary does not recompute all predictions.
    sample_df = materialize(
        predictions.orderBy(random_bits("record_no", SEED, "split")).limit(n)
    )
    for feature in aviation.CATEGORICAL_FEATURES:
        sample_df = encoded.dictionary.decode(sample_df, feature, unknown=UNKNOWN_LABEL)
    return sample_df.select(
        "record_no", *aviation.CATEGORICAL_FEATURES, "actual", "predicted"
    )


def jittered_points(encoded: EncodedRecords) -> DataFrame:
    """Return jittered coordinates for a scatter plot of light condition against damage."""
    codes = encoded.rows.selectExpr(
        "record_no", "ev_type", "light_cond_code AS light_code", "damage_code"
    )
    return jitter(codes, "record_no", "light_code", "damage_code")
