"""Test that subtracting a user-movie pair from the aggregates matches refitting without that pair."""

import pytest

from ratewright.models.leave_one_out import (
    evaluate_leave_one_out,
    leave_one_out_predictions,
)
from ratewright.sizing import create_local_df
from ratewright.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.plain import ReferenceQueries, ReferenceModel, group_rows, mean, rmse
from tests.samples import make_edge_case_tables
from tests.support import (
    assert_close_rows,
    every_key_hot,
    shuffle_keys_above_scan,
    physical_plan,
    session_settings,
)

INPUT_TABLES = make_edge_case_tables(size=400)


@pytest.fixture(scope="module")
def tables(spark):
    return create_local_df(
        spark, INPUT_TABLES["ratings"], RATINGS_SCHEMA
    ), create_local_df(spark, INPUT_TABLES["movies"], MOVIES_SCHEMA)


@pytest.fixture(scope="module")
def rated():
    return ReferenceQueries(INPUT_TABLES).rated


@pytest.fixture(scope="module")
def refits(rated):
    return {
        pair: ReferenceModel([row for row in rated if row[:2] != pair])
        for pair in group_rows(rated, "user", "movie")
    }


@pytest.mark.parametrize("with_hot_keys", [False, True])
def test_predictions_match_refit_without_each_pair(
    spark, tables, rated, refits, with_hot_keys
):
    expected = [
        (
            *pair,
            len(pair_rows),
            mean(pair_rows),
            (
                refits[pair].final(pair_rows[0])
                if refits[pair].knowing_movie(pair_rows)
                else None
            ),
        )
        for pair, pair_rows in group_rows(rated, "user", "movie").items()
    ]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"} if with_hot_keys else {}
    with every_key_hot(with_hot_keys), session_settings(spark, settings):
        assert_close_rows(leave_one_out_predictions(*tables).collect(), expected)


def test_error_metrics_match_refits(tables, rated, refits):
    def compute_metrics(filter_scorable, predict):
        full_model = ReferenceModel(rated)
        scorable_rows = [
            row for row in rated if filter_scorable(refits[row[:2]], [row])
        ]
        loo_rmse = rmse(scorable_rows, lambda row: predict(refits[row[:2]], row))
        training_rmse = rmse(scorable_rows, lambda row: predict(full_model, row))
        return (
            len(rated),
            len(rated) - len(scorable_rows),
            loo_rmse,
            training_rmse,
            loo_rmse - training_rmse,
        )

    reference_methods = {
        "movie+user": (ReferenceModel.knowing_both, ReferenceModel.baseline),
        "movie+taste_mean": (ReferenceModel.knowing_movie, ReferenceModel.final),
    }
    expected = [
        (model, *compute_metrics(*methods))
        for model, methods in reference_methods.items()
    ]
    assert_close_rows(
        evaluate_leave_one_out(*tables, list(reference_methods)).collect(), expected
    )


def test_duplicate_ratings_do_not_leak_into_prediction(spark, tables):
    ratings = create_local_df(
        spark,
        [(1, 1, 4.0, 0), (1, 1, 4.0, 0), (1, 1, 2.5, 9), (2, 1, None, 0)],
        RATINGS_SCHEMA,
    )
    assert leave_one_out_predictions(ratings, tables[1], "mean").collect() == [
        (1, 1, 3, 3.5, None)
    ]


def test_only_hot_pairs_are_pre_aggregated_before_shuffle(spark):
    ratings = spark.range(300).selectExpr(
        "IF(id < 298, 1, id) AS user_id",
        "1 + id DIV 300 AS movie_id",
        "2D + id % 2 AS rating",
    )
    with every_key_hot():
        predictions = leave_one_out_predictions(
            ratings, create_local_df(spark, [(1, "Film", "A")], MOVIES_SCHEMA), "movie"
        )
    assert sorted(predictions.collect()) == [
        (1, 1, 298, 2.5, 2.5),
        (298, 1, 1, 2, 748 / 299),
        (299, 1, 1, 3, 747 / 299),
    ]
    regular_shuffles, hot_shuffles = shuffle_keys_above_scan(
        physical_plan(predictions), "Range (0, 300"
    )[:2]
    assert (
        regular_shuffles.count("user_id,movie_id"),
        hot_shuffles.count("user_id,movie_id"),
    ) == (1, 2)


def test_rejects_model_with_unsupported_terms(tables):
    with pytest.raises(ValueError, match="has terms beside"):
        evaluate_leave_one_out(*tables, ["movie+user+age"])
