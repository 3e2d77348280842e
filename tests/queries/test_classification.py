import math

import numpy as np
import pandas as pd

from skyreckon.aviation import (
    CATEGORICAL_FEATURES,
    LOCATION_COLUMNS,
    LOCATION_AND_AGE_COLUMNS,
)
from skyreckon.plans.classifier import FEATURE_CODES
from skyreckon.queries import classification as queries
from tests.brute_force import (
    class_report,
    build_confusion_matrix,
    encode_categories,
    find_nearest_neighbours,
    predict_by_majority_vote,
    with_aircraft_age,
)
from tests.support import assert_same_rows, checks, collect_rows


@checks(queries.train_test_split)
def test_split_is_exactly_stratified_and_shuffled(tables):
    split = tables.result(queries.train_test_split).sort_values("record_no")
    assert_same_rows(
        split.iloc[:, :2], encode_categories(tables.records)[["record_no", "ev_type"]]
    )
    test_size = math.ceil(len(split) / 4)
    assert split.is_test.sum() == test_size

    class_counts = split.groupby("ev_type").is_test.agg(["size", "sum"])
    base_quota, remainder = divmod(test_size * class_counts["size"], len(split))
    extra = class_counts["sum"] - base_quota
    assert set(extra) <= {0, 1}
    assert not (remainder[extra == 0].max() > remainder[extra == 1].min())
    for chunk in np.array_split(split.is_test.to_numpy(), 4):
        assert abs(chunk.mean() - 0.25) < 1.5 / math.sqrt(len(chunk))


@checks(queries.jittered_categories)
def test_jitter_adds_independent_gaussian_noise_to_category_codes(tables):
    points = tables.result(queries.jittered_categories)
    codes = encode_categories(tables.records)[
        ["record_no", "ev_type", "light_cond_code", "damage_code"]
    ]
    assert_same_rows(points.iloc[:, :4], codes)
    jitter = [points.x - points.light_code, points.y - points.damage_code]
    sqrt_n = len(points) ** 0.5
    for noise in jitter:
        assert noise.is_unique
        assert abs(noise.mean()) < 0.6 / sqrt_n
        assert abs(noise.std() - 0.12) < 0.45 / sqrt_n
        assert abs((noise.abs() < 0.12).mean() - 0.6827) < 2.5 / sqrt_n
    assert abs(np.corrcoef(*jitter)[0, 1]) < 5 / sqrt_n


@checks(
    queries.train_test_split,
    queries.event_type_classifier,
    queries.held_out_predictions,
    queries.held_out_confusion_matrix,
    queries.held_out_accuracy,
    queries.held_out_report,
    queries.prediction_examples,
)
def test_predictions_and_metrics_match_reference_on_same_split(tables):
    split = tables.result(queries.train_test_split)[["record_no", "is_test"]]
    df = (
        encode_categories(tables.records)
        .merge(split)
        .assign(actual=lambda r: r.ev_type)
    )
    test, train = df[df.is_test], df[~df.is_test]
    predictions = predict_by_majority_vote(
        find_nearest_neighbours(test, train, FEATURE_CODES, 5), train
    )
    scored = test.merge(predictions)

    for query, expected in (
        (queries.event_type_classifier, df.merge(predictions, how="left")),
        (queries.held_out_predictions, scored),
    ):
        assert_same_rows(
            tables.arrow(query), expected[tables.arrow(query).column_names]
        )
    labels = scored.actual, scored.predicted
    assert_same_rows(
        tables.arrow(queries.held_out_confusion_matrix), build_confusion_matrix(*labels)
    )
    assert_same_rows(tables.arrow(queries.held_out_report), class_report(*labels))
    accuracy = (scored.actual == scored.predicted).mean()
    assert_same_rows(tables.arrow(queries.held_out_accuracy), [(len(scored), accuracy)])
    examples = tables.arrow(queries.prediction_examples)
    assert (
        len(
            set(collect_rows(examples))
            & set(collect_rows(scored[examples.column_names]))
        )
        == 20
    )


@checks(queries.labelled_untyped_events)
def test_null_event_types_are_predicted_from_nearest_neighbours(tables):
    df = encode_categories(tables.records, required=CATEGORICAL_FEATURES)
    unlabelled = df[df.ev_type.isna()]
    labelled = df[df.ev_type.notna()]
    expected = unlabelled.merge(
        predict_by_majority_vote(
            find_nearest_neighbours(unlabelled, labelled, FEATURE_CODES, 5), labelled
        )
    )
    actual = tables.arrow(queries.labelled_untyped_events)
    assert_same_rows(actual, expected[actual.column_names])


@checks(
    queries.category_neighbours,
    queries.leave_one_out_report,
    queries.confusion_by_neighbour_count,
)
def test_leave_one_out_cross_validation(tables):
    df = encode_categories(tables.records)
    pairs = find_nearest_neighbours(df, df, FEATURE_CODES, 15)
    assert_same_rows(
        tables.arrow(queries.category_neighbours), pairs.query("neighbour_rank <= 5")
    )
    predictions_by_k = {
        k: predict_by_majority_vote(pairs[pairs.neighbour_rank <= k], df).predicted
        for k in range(1, 16)
    }
    report = class_report(df.ev_type, predictions_by_k[5])
    assert_same_rows(tables.arrow(queries.leave_one_out_report), report)
    matrices = [
        (k, *cell)
        for k in predictions_by_k
        for cell in build_confusion_matrix(df.ev_type, predictions_by_k[k])
    ]
    assert_same_rows(tables.arrow(queries.confusion_by_neighbour_count), matrices)


@checks(queries.nearest_events, queries.accidents_nearest_to_incidents)
def test_spatial_nearest_neighbours_match_brute_force(tables):
    df = tables.records.dropna(subset=list(LOCATION_COLUMNS))
    assert_same_rows(
        tables.arrow(queries.nearest_events),
        find_nearest_neighbours(df, df, LOCATION_COLUMNS, 5),
    )
    expected = find_nearest_neighbours(
        df[df.ev_type == "INC"], df[df.ev_type == "ACC"], LOCATION_COLUMNS, 5
    )
    assert_same_rows(tables.arrow(queries.accidents_nearest_to_incidents), expected)


@checks(queries.similar_events)
def test_similar_events_returns_valid_neighbours_with_high_recall(tables):
    df = with_aircraft_age(tables.records).dropna(subset=list(LOCATION_AND_AGE_COLUMNS))
    actual = tables.result(queries.similar_events).sort_values(
        ["record_no", "neighbour_rank"]
    )
    exact = find_nearest_neighbours(df, df, LOCATION_AND_AGE_COLUMNS, 5)
    assert_same_rows(actual.iloc[:, :2], exact.iloc[:, :2])
    assert not actual.duplicated(["record_no", "neighbour_no"]).any()
    assert (actual.record_no != actual.neighbour_no).all()
    assert not (actual.groupby("record_no").distance.diff() < 0).any()

    points = df.set_index("record_no")[list(LOCATION_AND_AGE_COLUMNS)]
    deltas = (
        points.loc[actual.record_no].to_numpy()
        - points.loc[actual.neighbour_no].to_numpy()
    )
    assert np.allclose(actual.distance, np.linalg.norm(deltas, axis=1))
    kth_distance = pd.Series(exact.groupby("record_no").distance.max())
    assert (actual.distance <= actual.record_no.map(kth_distance) + 1e-12).mean() >= 0.9
