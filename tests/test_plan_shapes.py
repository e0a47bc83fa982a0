"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from ratewright.operators import holdout
from ratewright.operators.profiles import user_tag_stats
from ratewright.queries.index import all_queries
from tests.support import (
    physical_plan,
    recorded_plans,
    list_scratch_tables,
    session_settings,
)


@pytest.fixture
def steps_of(spark, data_root):
    """Return a helper that captures each query step's plan. Auto-broadcast is off by default to simulate large tables."""

    def explain(name, broadcast_threshold="-1"):
        settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        with session_settings(spark, settings), recorded_plans(spark) as plans:
            plans.append(
                physical_plan(all_queries()[name](spark, f"{data_root}/sf0.001"))
            )
        return plans

    return explain


@pytest.fixture
def plan_of(steps_of):
    """Return a helper that captures the physical plan of a query's final step."""
    return lambda name: steps_of(name)[-1]


def last_plan_scanning_ratings(plans):
    return [plan for plan in plans if "/ratings.parquet" in plan][-1]


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("rating_distribution", "rating", "rating"),
        ("review_year_counts", "ts", "ts"),
        ("effect_user", "user_id,rating", "rating"),
        ("mean_by_release_year", "movie_id,rating", "rating"),
        ("user_genre_means", "user_id,movie_id,rating", "rating"),
    ],
)
def test_ratings_scan_uses_column_pruning_and_predicate_pushdown(
    steps_of, name, columns, pushed
):
    (scan,) = [
        line
        for line in last_plan_scanning_ratings(steps_of(name)).splitlines()
        if "/ratings.parquet" in line
    ]
    assert (
        re.sub(r":\w+", "", scan.partition("ReadSchema: ")[2]) == f"struct<{columns}>"
    )
    assert f"IsNotNull({pushed})" in scan.partition("PushedFilters")[2]


@pytest.mark.parametrize(
    "name",
    [
        "genre_counts_and_means",
        "genre_combination_counts",
        "mean_by_movie_age",
        "table_profile",
    ],
)
def test_ratings_are_aggregated_before_joining_movies(steps_of, name):
    between_join_and_scan = (
        last_plan_scanning_ratings(steps_of(name))
        .partition("Join")[2]
        .partition("/ratings.parquet")[0]
    )
    assert "HashAggregate" in between_join_and_scan


@pytest.mark.parametrize(
    "name",
    [
        "compare_all_models",
        "dataset_summary",
        "genre_release_trends",
        "rating_histogram",
    ],
)
def test_no_cross_joins_or_python_udfs(steps_of, name):
    assert not re.search("Cartesian|NestedLoop|Python", "".join(steps_of(name)))


@pytest.mark.parametrize(
    "name", ["movie_popularity_ranking", "genre_counts_and_means", "stratified_holdout"]
)
def test_rankings_use_range_partitioning_and_window_only_over_partition_sizes(
    steps_of, name, monkeypatch
):
    monkeypatch.setattr(holdout, "MAX_WINDOW_ROWS", 0)
    plans = steps_of(name)
    assert any("rangepartitioning" in plan for plan in plans)
    assert all(
        "Window [sum(_size" in plan
        for plan in plans
        if re.search("Window|SinglePartition", plan)
    )


def test_ratings_are_partitioned_by_user_before_explode_and_hot_users_are_pre_aggregated(
    spark,
):
    ratings = spark.range(0, 120_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, -1, id % 100) AS user_id",
        "pmod(hash(id), 50) AS movie_id",
        "(1 + id % 10) / 2 AS rating",
    )
    movies = spark.range(50).selectExpr(
        "id AS movie_id", "concat('All|', id) AS genres"
    )
    stats = user_tag_stats(ratings, movies)
    regular_plan, hot_plan, _ = (
        physical_plan(stats).partition("Generate explode")[2].split("Range (0, 120000")
    )
    assert (
        "Exchange hashpartitioning(user_id" in regular_plan
        and "Aggregate" not in regular_plan
    )
    # The hot user's ratings are partially aggregated in all twelve map tasks.
    assert "partial_sum" in hot_plan.rpartition("Exchange hashpartitioning")[2]
    counts = {(row.user_id, row.genre): row.n for row in stats.collect()}
    assert counts[-1, "All"] == 40_000 and sum(counts.values()) == 240_000


def test_taste_profile_avoids_single_partition_exchange(plan_of):
    assert "SinglePartition" not in plan_of("user_vs_genre_profile")


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("compare_all_models", 3),
        ("training_set_questions", 2),
        ("prune_to_core", 2),
        ("exploration_summary", 1),
        ("effect_movie", 1),
        ("effect_user", 1),
        ("effect_time", 1),
        ("effect_genre", 1),
    ],
)
def test_ratings_scan_count(steps_of, name, scans):
    assert "".join(steps_of(name, "10m")).count("/ratings.parquet") == scans


@pytest.mark.parametrize(
    "name",
    ["prepare_submission_set", "train_and_export_predictions", "analysis_report"],
)
def test_job_scans_raw_ratings_once_and_leaves_no_scratch_tables(spark, steps_of, name):
    tables_before = list_scratch_tables(spark)
    assert "".join(steps_of(name, "10m")).count("/rating_lines.parquet") == 1
    assert list_scratch_tables(spark) == tables_before


def test_cross_validation_does_not_shuffle_movie_means_array(plan_of):
    plan = plan_of("cross_validate_models")
    assert "movie_means" not in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "fold",
        "user_id",
        "user_id",
    ]


def test_model_selection_hashes_ratings_once(steps_of):
    assert (
        "".join(steps_of("select_and_publish_model", "10m")).count("substring(md5") == 1
    )
