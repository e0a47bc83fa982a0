"""Test that pooling recovers known variances, outperforms the unpooled models and does not shuffle the taste maps."""

import numpy as np
import pytest

from ratewright.functions.metrics import rmse
from ratewright.models.additive import BASELINE_MODEL, FINAL_MODEL, fit
from ratewright.models.pooling import POOLED_MODEL, fit_pooled, taste_variances
from ratewright.models.store import load_model, save_model
from ratewright.operators.profiles import explode_tastes
from ratewright.sizing import create_local_df
from ratewright.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, read_tables
from tests.support import assert_close_rows, shuffle_keys_above_scan, physical_plan

# Synthetic data parameters: the variance of user tastes per tag, and the noise variance of a single rating.
TASTE_VARIANCES = {"Horror": 0.64, "Drama": 0.0, "Comedy": 0.0, "Western": 0.0}
NOISE_VARIANCE = 0.25


@pytest.fixture(scope="module")
def movies(spark):
    return create_local_df(
        spark,
        [
            (movie_id, "A film (1999)", tag)
            for movie_id, tag in enumerate(TASTE_VARIANCES)
        ],
        MOVIES_SCHEMA,
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Generate three training ratings and one test rating per tag for each of 2,000 synthetic users."""
    rng = np.random.default_rng(0)
    tastes = rng.normal(size=(2000, len(TASTE_VARIANCES))) * np.sqrt(
        list(TASTE_VARIANCES.values())
    )
    means = rng.normal(2.5, 0.4, (2000, 1)) + [-0.4, 0.4, 0, 0] + tastes

    def sample_ratings(ratings_per_pair):
        values = rng.normal(
            means, NOISE_VARIANCE**0.5, (ratings_per_pair, *means.shape)
        )
        return create_local_df(
            spark,
            [
                (user, movie, rating, 0)
                for (_, user, movie), rating in np.ndenumerate(values)
            ],
            RATINGS_SCHEMA,
        )

    return sample_ratings(3), sample_ratings(1)


def test_recovers_known_variances_from_synthetic_data(planted, movies):
    estimates = {
        row.genre: row for row in taste_variances(planted[0], movies).collect()
    }
    assert [estimates[tag].noise_variance for tag in TASTE_VARIANCES] == pytest.approx(
        [NOISE_VARIANCE] * 4, abs=0.02
    )
    assert [estimates[tag].mean_gap for tag in TASTE_VARIANCES] == pytest.approx(
        [-0.4, 0.4, 0, 0], abs=0.04
    )
    # The user mean absorbs a quarter of the only nonzero taste (Horror), which shifts the other tags' deviations.
    assert estimates["Horror"].taste_variance == pytest.approx(
        0.64 * (3 / 4) ** 2, abs=0.04
    )
    assert estimates["Drama"].taste_variance == pytest.approx(
        0.64 * (1 / 4) ** 2, abs=0.01
    )


def test_pooling_reduces_holdout_rmse(planted, movies):
    training, test_ratings = planted

    def compute_rmse(effects, model):
        return effects.predict(test_ratings, model, movies).agg(rmse("pred")).first()[0]

    unpooled = fit(training, movies, [BASELINE_MODEL, FINAL_MODEL])
    best_unpooled_rmse = min(
        compute_rmse(unpooled, BASELINE_MODEL), compute_rmse(unpooled, FINAL_MODEL)
    )
    assert (
        compute_rmse(fit_pooled(training, movies), POOLED_MODEL)
        < 0.95 * best_unpooled_rmse
    )


def test_pooling_matches_hand_computed_values(spark, movies):
    # Users 1 and 2 have per-tag deviations of 1 and -1 from their means. User 3 rated only one tag,
    # user 4 rated a movie missing from the catalogue, and user 5 has a single rating.
    ratings_by_pair = {
        (1, 0): [4.5, 3.5],
        (1, 1): [2.5, 1.5],
        (2, 0): [2.5, 1.5],
        (2, 1): [4.5, 3.5, None],
    }
    ratings_by_pair |= {(3, 0): [5.0, 4.0], (4, 99): [3.0], (5, 2): [1.0]}
    ratings = create_local_df(
        spark,
        [
            (*pair, value, 0)
            for pair, values in ratings_by_pair.items()
            for value in values
        ],
        RATINGS_SCHEMA,
    )
    taste_variance = 2 - 0.5 * (1 / 2 - 1 / 4)
    expected_variances = [
        (tag, 2, 0.0, 0.5, taste_variance, 0.5 / taste_variance)
        for tag in ("Horror", "Drama")
    ]
    assert_close_rows(
        taste_variances(ratings, movies).collect(),
        [*expected_variances, ("Comedy", 0, None, None, None, None)],
    )

    taste_maps = fit_pooled(ratings, movies).tables["taste"]
    pooled_effect = taste_variance / 2
    expected = [
        (1, "Horror", 2, pooled_effect),
        (1, "Drama", 2, -pooled_effect),
        (2, "Horror", 2, -pooled_effect),
        (2, "Drama", 2, pooled_effect),
    ]
    assert_close_rows(
        explode_tastes(taste_maps).collect(),
        [*expected, (3, "Horror", 2, 0.0), (5, "Comedy", 1, 0.0)],
    )
    assert taste_maps.filter("user_id = 4").first().tastes == {}


def test_taste_maps_are_pooled_without_shuffle_and_model_round_trips(
    spark, awkward_dir, tmp_path
):
    ratings, movies, test_ratings = read_tables(
        spark, awkward_dir, "ratings", "movies", "test_ratings"
    )
    effects = fit_pooled(ratings, movies)
    assert not any(
        shuffle_keys_above_scan(physical_plan(effects.tables["taste"]), "FileScan")
    )
    save_model(spark, effects, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert_close_rows(
        *(
            model.predict(test_ratings, POOLED_MODEL, movies).collect()
            for model in (loaded, effects)
        )
    )
