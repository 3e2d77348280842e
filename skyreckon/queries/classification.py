"""Queries that encode categories, find nearest neighbours and classify event types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyreckon import aviation
from skyreckon.operators import classify, neighbours
from skyreckon.operators.filters import drop_nulls
from skyreckon.operators.sampling import stratified_split
from skyreckon.plans import classifier
from skyreckon.plans.classifier import FEATURE_CODES, NEIGHBOURS, TYPE_CODE
from skyreckon.plans.clusters import with_aircraft_age
from skyreckon.plans.outputs import write_outputs
from skyreckon.runtime import new_scratch_path
from skyreckon.sources.tables import read_records

CANDIDATE_NEIGHBOUR_COUNTS = range(1, 16)
SIMILARITY_SEARCH_RECALL = 0.9


def _load_encoded_records(
    spark: SparkSession, data_dir: str
) -> classifier.EncodedRecords:
    return classifier.encode(read_records(spark, data_dir))


def _find_nearest_neighbours(
    records: DataFrame, features: tuple[str, ...], recall: float = 1
) -> DataFrame:
    features_df = records.select("record_no", *features)
    knn_df = neighbours.with_neighbours_excluding_self(
        features_df, features, "record_no", NEIGHBOURS, recall=recall
    )
    return neighbours.explode_neighbours(knn_df, "record_no")


def event_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classifier job; return each complete record's train/test assignment and prediction."""
    out_dir = new_scratch_path(spark, "classifier")
    return classifier.run(spark, read_records(spark, data_dir), out_dir).table


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category dictionary and the encoded records, and return the dictionary."""
    encoded = _load_encoded_records(spark, data_dir)
    dictionary_df = encoded.dictionary.entries.frame.withColumnRenamed(
        "first_seen", "first_record_no"
    )
    codes_df = encoded.rows.select("record_no", *FEATURE_CODES, TYPE_CODE)
    write_outputs(
        spark,
        new_scratch_path(spark, "codes"),
        {"dictionary": dictionary_df, "records": codes_df},
    )
    return dictionary_df


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five category codes for each complete record."""
    return _load_encoded_records(spark, data_dir).rows.select(
        "record_no", *FEATURE_CODES, TYPE_CODE
    )


def jittered_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jittered scatter plot points of light condition against damage for complete records."""
    return classifier.jittered_points(_load_encoded_records(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete records to a 75/25 train/test split, stratified by event type."""
    complete_df = drop_nulls(
        read_records(spark, data_dir), aviation.CATEGORICAL_COLUMNS
    )
    labels_df = complete_df.select("record_no", "ev_type")
    return stratified_split(labels_df, "record_no", "ev_type", seed=classifier.SEED)


def category_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each complete record's five nearest neighbours by category codes, excluding itself."""
    return _find_nearest_neighbours(
        _load_encoded_records(spark, data_dir).rows, FEATURE_CODES
    )


def nearest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each geolocated record's five exact nearest neighbours by location, excluding itself."""
    return _find_nearest_neighbours(
        read_records(spark, data_dir), aviation.LOCATION_COLUMNS
    )


def similar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each record's five approximate nearest neighbours by location and aircraft age.

    Recall is at least 90%.
    """
    records = with_aircraft_age(read_records(spark, data_dir))
    return _find_nearest_neighbours(
        records, aviation.LOCATION_AND_AGE_COLUMNS, recall=SIMILARITY_SEARCH_RECALL
    )


def accidents_nearest_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five accidents nearest to each incident by location."""
    records = read_records(spark, data_dir).select(
        "record_no", "ev_type", *aviation.LOCATION_COLUMNS
    )
    incidents = records.filter("ev_type = 'INC'")
    accidents = records.filter("ev_type = 'ACC'")
    return neighbours.knn_join(
        incidents, accidents, aviation.LOCATION_COLUMNS, "record_no", NEIGHBOURS
    )


def labelled_untyped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted event type and votes for unlabelled records that have all four features."""
    encoded = classifier.encode(
        read_records(spark, data_dir), required=aviation.CATEGORICAL_FEATURES
    )
    unlabelled_df = encoded.rows.filter("ev_type IS NULL")
    train_df = encoded.rows.filter("ev_type IS NOT NULL")
    predictions = classifier.predict(encoded, unlabelled_df, train_df, NEIGHBOURS)
    return predictions.select(
        "record_no", *aviation.CATEGORICAL_FEATURES, "predicted", "votes"
    )


def leave_one_out_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy using leave-one-out cross-validation."""
    cv_results = classifier.leave_one_out(
        _load_encoded_records(spark, data_dir), [NEIGHBOURS]
    )
    return classify.classification_report(cv_results)


def confusion_by_neighbour_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out confusion matrices for 1 to 15 neighbours, for tuning ``k``."""
    cv_results = classifier.leave_one_out(
        _load_encoded_records(spark, data_dir), CANDIDATE_NEIGHBOUR_COUNTS
    )
    return classify.confusion_matrix(cv_results, by=["k"], weight="records")


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual type, predicted type and neighbour votes for each test record."""
    predictions = classifier.predict_test_rows(
        classifier.split(_load_encoded_records(spark, data_dir))
    )
    return predictions.select("record_no", "actual", "predicted", "votes")


def held_out_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix on the test set."""
    return classify.confusion_matrix(held_out_predictions(spark, data_dir))


def held_out_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification accuracy on the test set."""
    return classify.accuracy(held_out_confusion_matrix(spark, data_dir))


def held_out_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 on the test set."""
    return classify.classification_report(held_out_confusion_matrix(spark, data_dir))


def prediction_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 random test records with their decoded features, actual type and prediction."""
    encoded = classifier.split(_load_encoded_records(spark, data_dir))
    return classifier.sample_predictions(encoded, classifier.predict_test_rows(encoded))
