"""Test the additive models against hand-computed values to catch errors shared by the code and its reference SQL.

The global mean is 3. Movies 1 to 3 have effects +1, 0 and -2, and users 1 to 4 have +2, -0.5, -2 and +1.
The genre effects are +1 for Action, +0.5 for Comedy and -2 for Drama.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit

from ratewright.models.additive import ALL_MODELS, fit, term_column
from ratewright.models.evaluation import compare_models, rank_models
from ratewright.models.explain import explode_genre_slot_effects
from ratewright.models.store import load_model, save_model
from ratewright.operators.features import with_features
from ratewright.sizing import create_local_df
from ratewright.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.support import assert_same_rows, to_multiset, stopped_before_publishing


@pytest.fixture(scope="module")
def movies(spark):
    rows = [
        (1, "Alpha (1990)", "Action|Comedy"),
        (2, "Beta, The: Part 2 (2000)", "Comedy"),
        (3, 'Gamma (a.k.a. "G") (2005)', "Drama"),
        (4, "Unrated (1950)", "Western"),
    ]
    return create_local_df(spark, rows, MOVIES_SCHEMA)


@pytest.fixture(scope="module")
def training(spark):
    return create_local_df(
        spark,
        [
            (1, 2, 5.0, 0),
            (2, 1, 4.0, 0),
            (2, 3, 1.0, 0),
            (3, 2, 1.0, 0),
            (4, 1, 4.0, 0),
        ],
        RATINGS_SCHEMA,
    )


@pytest.fixture(scope="module")
def validation(spark):
    return create_local_df(
        spark,
        [(1, 1, 4.0, 0), (3, 1, 2.0, 0), (3, 3, 1.0, 0), (4, 2, 5.0, 0)],
        RATINGS_SCHEMA,
    )


@pytest.mark.parametrize(
    ("model", "expected"),
    [
        ("mean", [3, 3, 3, 3]),
        ("movie+user", [5, 2, -1, 4]),
        ("movie+user+genre_sum", [5, 3.5, -3, 4.5]),
        ("movie+user+genre_mean", [5, 2.75, -3, 4.5]),
        ("movie+taste_mean", [5, 2, 1, 4]),
    ],
)
def test_predictions(training, validation, movies, model, expected):
    predictions = fit(training, movies, [model]).predict(validation, model, movies)
    assert [row.pred for row in sorted(predictions.collect())] == expected


def test_leaderboard(training, validation, movies):
    ranked = rank_models(
        compare_models(
            training, validation, movies, ["mean", "movie+user", "movie+taste_mean"]
        )
    )
    assert [(row.place, row.model, round(row.rmse, 6)) for row in ranked.collect()] == [
        (1, "movie+taste_mean", 0.707107),
        (2, "movie+user", 1.224745),
        (3, "mean", 1.581139),
    ]


def test_rmse_is_null_when_any_term_is_missing(spark, training, movies):
    validation = create_local_df(
        spark, [(1, 1, 4.0, 0), (1, 4, 3.0, 0)], RATINGS_SCHEMA
    )
    metrics = compare_models(
        training,
        validation,
        movies,
        ["release", "genre_sum", "genre_mean", "taste_mean"],
    )
    assert {
        row.model: (row.n_missing, row.rmse is None) for row in metrics.collect()
    } == {
        "release": (1, True),
        "genre_sum": (0, False),
        "genre_mean": (1, True),
        "taste_mean": (0, False),
    }


def test_duplicate_pair_does_not_double_count_taste_sum(spark, training, movies):
    duplicates = create_local_df(spark, [(2, 1, None, None)] * 2, RATINGS_SCHEMA)
    scored = fit(training, movies, ["taste_sum"]).attach(duplicates, movies)
    assert [row.taste_sum_term for row in scored.collect()] == [2, 2]


def test_predict_accepts_precomputed_features(training, validation, movies):
    effects = fit(training, movies, ["age"])
    features_df = with_features(validation, movies)
    predictions = effects.predict(features_df, "age", movies)
    assert predictions.columns == [*features_df.columns, "pred"]
    assert to_multiset(predictions.select(*validation.columns, "pred")) == to_multiset(
        effects.predict(validation, "age", movies)
    )


def test_genre_slot_effects_aggregate_to_model_terms(training, validation, movies):
    effects = fit(training, movies, ["genre_sum", "taste_mean"])
    slot_aggregates = (
        explode_genre_slot_effects(effects, validation, movies)
        .groupBy("user_id", "movie_id")
        .agg(F.sum("genre_effect"), coalesce(avg("user_genre_effect"), lit(0.0)))
    )
    terms = effects.attach(validation, movies).select(
        "user_id", "movie_id", term_column("genre_sum"), term_column("taste_mean")
    )
    assert to_multiset(slot_aggregates) == to_multiset(terms)


def test_fit_rejects_unknown_terms_and_missing_catalogue(training):
    with pytest.raises(ValueError, match="unknown terms"):
        fit(training, models=["movie+weather"])
    with pytest.raises(ValueError, match="catalogue"):
        fit(training, models=["age"])


def test_saved_model_round_trips_and_survives_interrupted_save(
    spark, training, validation, movies, tmp_path
):
    def predict_all_models(effects):
        columns = effects.predictions({model: model for model in ALL_MODELS})
        return (
            effects.attach(validation, movies)
            .select("user_id", "movie_id", *columns)
            .toArrow()
        )

    effects = fit(training, movies)
    save_model(spark, effects, str(tmp_path))
    with stopped_before_publishing():
        save_model(spark, fit(validation, movies), str(tmp_path))
    assert_same_rows(
        predict_all_models(load_model(spark, str(tmp_path))),
        predict_all_models(effects),
    )
