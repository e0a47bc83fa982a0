"""Verify that task counts for building preference maps scale with ratings size, regardless of session partitions."""

import re

import pytest

from ratewright import sizing
from ratewright.operators.salting import Salting
from ratewright.queries.index import all_queries, get_reference_sql
from ratewright.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    every_key_hot,
    shuffle_keys_above_scan,
    physical_plan,
    recorded_plans,
    run_sql,
    session_settings,
)


@pytest.fixture
def assert_tasks_follow_the_log(spark, awkward_dir, monkeypatch):
    """Return a check that simulated large input gets more tasks than cores, with shuffle partitions set to two."""
    num_cores = spark.sparkContext.defaultParallelism
    ratings_bytes = sizing.estimated_bytes(read_table(spark, awkward_dir, "ratings"))
    monkeypatch.setattr(
        sizing, "SCANNED_BYTES_PER_TASK", ratings_bytes // (num_cores + 1)
    )

    def check_task_counts(name):
        query = all_queries()[name]
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": "2"}
        ), recorded_plans(spark) as plans:
            result = query(spark, awkward_dir).toArrow()
        assert_same_rows(result, run_sql(get_reference_sql(query), awkward_dir))
        preferences_plan = next(plan for plan in plans if "Generate posexplode" in plan)
        task_counts = [
            int(n)
            for n in re.findall(
                r"hashpartitioning\(user_id#\w+, (\d+)\), REPARTITION", preferences_plan
            )
        ]
        assert task_counts and min(task_counts) > num_cores

    return check_task_counts


def test_model_refresh_tasks_scale_with_input_size(assert_tasks_follow_the_log):
    assert_tasks_follow_the_log("refresh_final_model")


def test_model_revision_tasks_scale_with_input_size(assert_tasks_follow_the_log):
    assert_tasks_follow_the_log("revise_final_model")


def test_interval_calibration_tasks_scale_with_input_size(assert_tasks_follow_the_log):
    assert_tasks_follow_the_log("prediction_intervals")


def test_taste_reliability_tasks_scale_with_input_size(assert_tasks_follow_the_log):
    assert_tasks_follow_the_log("taste_reliability")


@pytest.fixture(params=[False, True], ids=["even", "hot"])
def plans_without_broadcasts(request, spark, awkward_dir, monkeypatch):
    """Validate a query against its SQL and return its plans, simulating large tables with two shuffle partitions."""
    min_bytes = min(
        sizing.estimated_bytes(read_table(spark, awkward_dir, name))
        for name in ("ratings", "test_ratings")
    )
    monkeypatch.setattr(
        sizing,
        "SCANNED_BYTES_PER_TASK",
        min_bytes // (spark.sparkContext.defaultParallelism + 1),
    )
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    def run_and_capture_plans(name):
        query = all_queries()[name]
        with every_key_hot(request.param), session_settings(
            spark, settings
        ), recorded_plans(spark) as plans:
            result = query(spark, awkward_dir)
            plans.append(physical_plan(result))
            assert_same_rows(
                result.toArrow(), run_sql(get_reference_sql(query), awkward_dir)
            )
        return plans

    return run_and_capture_plans


def min_shuffle_partitions(plan, *keys):
    """Return the minimum partition count among salted and unsalted shuffles on the given keys."""
    key_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return min(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\({key_pattern}(?:_salt#\w+, )?(\d+)\)",
                plan,
            ),
        )
    )


def test_large_catalogue_join_tasks_scale_with_input_size(
    spark, plans_without_broadcasts
):
    preferences_plan = next(
        plan
        for plan in plans_without_broadcasts("taste_reliability")
        if "Generate posexplode" in plan
    )
    assert (
        min_shuffle_partitions(preferences_plan, "movie_id")
        > spark.sparkContext.defaultParallelism
    )
    assert len(shuffle_keys_above_scan(preferences_plan, "/ratings.parquet")[0]) == 2


def test_hot_key_salt_count_scales_with_shuffle_partitions(spark):
    df = spark.range(5000).selectExpr("7 AS movie_id")
    with every_key_hot(), session_settings(
        spark, {"spark.sql.shuffle.partitions": "2"}
    ):
        assert [
            Salting.measure(df, ["movie_id"], partitions).salts
            for partitions in (None, 100)
        ] == [16, 100]


def test_pair_aggregation_and_leave_one_out_tasks_scale_with_input_size(
    spark, plans_without_broadcasts
):
    calibration_plan = next(
        plan
        for plan in plans_without_broadcasts("prediction_intervals")
        if "of_movie" in plan
    )
    agg_partitions = re.findall(
        r"hashpartitioning\(user_id#\w+, movie_id#\w+, (\d+)\), REPARTITION",
        calibration_plan,
    )
    join_partitions = [
        min_shuffle_partitions(calibration_plan, key) for key in ("movie_id", "user_id")
    ]
    assert (
        agg_partitions
        and min(*map(int, agg_partitions), *join_partitions)
        > spark.sparkContext.defaultParallelism
    )
