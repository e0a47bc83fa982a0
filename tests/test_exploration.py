import numpy as np
import pytest

from ratewright.operators.cohorts import (
    CohortRules,
    filter_k_core,
    filter_informative_users,
)
from ratewright.operators.histogram import histogram
from ratewright.operators.smoothing import smooth
from ratewright.sizing import create_local_df
from ratewright.sources.tables import RATINGS_SCHEMA, read_table
from tests.support import (
    to_multiset,
    recorded_plans,
    list_scratch_tables,
    write_data_dir,
)


def collect_histogram(spark, counts, bins):
    return sorted(
        histogram(
            create_local_df(spark, list(counts.items()), "rating double, n bigint"),
            bins,
        ).collect()
    )


def test_histogram_bins_are_right_closed_and_may_be_empty(spark):
    assert collect_histogram(spark, {1.0: 1, 1.5: 10, 4.5: 100, 5.0: 1000}, bins=5) == [
        (1, 1.0, 11),
        (2, 2.0, 0),
        (3, 3.0, 0),
        (4, 4.0, 100),
        (5, 5.0, 1000),
    ]


def test_identical_ratings_produce_single_bin(spark):
    assert collect_histogram(spark, {3.5: 4}, bins=10) == [(0, 3.5, 4)]


def smooth_points(spark, points):
    df = create_local_df(spark, points, "series string, year int, mean double")
    return smooth(df, "year", "mean", by=["series"]).toPandas()


def test_smoothing_recovers_quadratic_and_skips_short_series(spark):
    years = [1900, 1901, 1905, 1930, 1931, 1960, 1975, 1990, 1999, 2000, 2900]
    curve = np.poly1d([1e-5, -0.04, 43])
    points = [("long", year, curve(year)) for year in years] + [
        ("short", year, 3.0) for year in [*years[:9], None]
    ]
    trend = smooth_points(spark, points)
    assert set(trend.series) == {"long"}
    np.testing.assert_allclose(sorted(trend.x), np.linspace(1900, 2900, 80))
    np.testing.assert_allclose(trend.trend, curve(trend.x), atol=1e-9)


def test_smoothing_matches_weighted_polynomial_fit_at_each_grid_point(spark):
    rng = np.random.default_rng(0)
    years = rng.choice(np.arange(1900, 2010), 37, replace=False)
    means = rng.uniform(2, 5, 37)
    for row in smooth_points(
        spark, [("all", *point) for point in zip(years, means, strict=True)]
    ).itertuples():
        distances = np.abs(years - row.x)
        weights = np.clip(1 - (distances / np.sort(distances)[26]) ** 3, 0, None) ** 3
        assert row.trend == pytest.approx(
            np.polyfit(years - row.x, means, 2, w=np.sqrt(weights))[-1], abs=1e-9
        )


def test_filter_informative_users_is_idempotent(spark, awkward_dir):
    filtered = filter_informative_users(read_table(spark, awkward_dir, "ratings"))
    assert to_multiset(filter_informative_users(filtered)) == to_multiset(filtered)


def test_k_core_iteratively_prunes_chain(spark):
    core = [
        (user, movie, 1.0 + 3 * movie, None) for user in (-1, -2) for movie in (0, 1)
    ]
    chain = [
        (user, user + offset, 1.0 + 3 * offset, 0)
        for user in range(1, 9)
        for offset in (0, 1)
    ]
    filtered = filter_k_core(
        create_local_df(spark, core + chain, RATINGS_SCHEMA),
        CohortRules(min_ratings=2),
        min_movie_ratings=2,
    )
    assert sorted(filtered.collect()) == sorted(core)


def test_k_core_drops_user_with_low_rating_spread_after_pruning_sparse_movie(spark):
    rows = [(1, 1, 3.0, 0), (1, 1, 3.5, 0), (1, 2, 5.0, 0)]
    assert filter_k_core(
        create_local_df(spark, rows, RATINGS_SCHEMA),
        CohortRules(min_ratings=2),
        min_movie_ratings=2,
    ).isEmpty()


def test_k_core_prunes_long_chain_without_extra_scans_or_scratch_tables(
    spark, tmp_path
):
    # Every user and movie needs two ratings. The first movie in the chain has only one, so pruning cascades from it.
    chain = [
        (user, user + offset, rating, 0)
        for user in range(100, 112)
        for offset, rating in [(0, 1.0), (1, 5.0)]
    ]
    core = [
        (user, movie, rating, 0)
        for user in (1, 2)
        for movie, rating in [(1, 1.0), (112, 5.0)]
    ]
    ratings = read_table(
        spark, write_data_dir(tmp_path, ratings=chain + core), "ratings"
    )
    tables_before = list_scratch_tables(spark)
    with recorded_plans(spark) as plans:
        filtered_rows = filter_k_core(
            ratings, CohortRules(min_ratings=2), min_movie_ratings=2
        ).collect()
    assert sorted(filtered_rows) == core
    assert (
        "".join(plans).count("/ratings.parquet") == 2
        and len(list_scratch_tables(spark) - tables_before) == 2
    )
