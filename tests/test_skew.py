"""Verify that a hot key with a third of the rows is distributed across tasks without changing any result."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, lit, row_number, spark_partition_id

from ratewright.operators import ranking
from ratewright.operators.lookup import lookup, lookup_all, pinned
from ratewright.operators.ranking import with_row_number, top_with_ties
from ratewright.sizing import is_small, create_local_df
from ratewright.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    to_multiset,
    shuffle_keys_above_scan,
    physical_plan,
    session_settings,
)

NUM_ROWS = 900_000


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows are duplicates of one row."""
    return spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        "IF(id % 3 = 0, 7, nullif(id % 5000, 1)) AS movie_id",
        "IF(id % 3 = 0, 5, id % 9001) AS user_id",
    )


@pytest.fixture
def titles(spark):
    return spark.range(4000).selectExpr(
        "CAST(id AS INT) AS movie_id", "id * 2 AS title"
    )


def largest_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(facts, titles, how):
    assert_same_rows(
        lookup(facts, titles, "movie_id", how).toArrow(),
        facts.join(titles, "movie_id", how).toArrow(),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_in_place_lookup_matches_plain_join(facts, titles, how):
    joined = lookup_all(facts, [(titles, "movie_id")], how, in_place="movie_id")
    assert_same_rows(joined.toArrow(), facts.join(titles, "movie_id", how).toArrow())


def test_in_place_lookup_distributes_hot_key_and_shuffles_only_its_lookup_row(
    facts, titles
):
    bucketed = materialize(
        titles.selectExpr("CAST(movie_id AS BIGINT) AS movie_id", "title"), "movie_id"
    )
    joined = lookup_all(facts, [(bucketed, "movie_id")], in_place="movie_id")
    assert shuffle_keys_above_scan(physical_plan(joined), "FileScan") == [
        [],
        ["movie_id,_salt"],
    ]
    assert largest_partition_fraction(joined) < 0.15


def test_lookup_distributes_duplicate_rows(facts, titles):
    assert largest_partition_fraction(facts.join(titles, "movie_id", "left")) > 1 / 3
    assert largest_partition_fraction(lookup(facts, titles, "movie_id")) < 0.15


def test_lookup_distributes_duplicate_rows_from_single_file(facts, titles):
    assert (
        largest_partition_fraction(
            lookup(materialize(facts.coalesce(1)), titles, "movie_id")
        )
        < 0.15
    )


def test_chained_lookups_handle_skew_on_each_join_key(spark, facts, titles):
    names = spark.range(8000).selectExpr("id AS user_id", "-id AS name")
    joined = lookup_all(facts, [(titles, "movie_id"), (names, "user_id")])
    expected = (
        facts.join(titles, "movie_id", "left")
        .join(names, "user_id", "left")
        .select(joined.columns)
    )
    assert_same_rows(joined.toArrow(), expected.toArrow())
    assert largest_partition_fraction(joined) < 0.15


def test_small_input_prefilters_large_lookup_table_before_shuffle(spark, capsys):
    df = create_local_df(spark, [(7,), (7,), (None,), (-1,)], "movie_id bigint")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined = lookup(
            df,
            spark.range(100_000).selectExpr("id AS movie_id", "id * 2 AS title"),
            "movie_id",
        )
        joined.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
    assert to_multiset(joined) == {(7, 14): 2, (None, None): 1, (-1, None): 1}


def test_lookup_distributes_hot_key_in_highly_compressed_input(spark, facts):
    stored = materialize(facts.select("user_id"))
    names = spark.range(10**7).selectExpr("id AS user_id", "-id AS name")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert is_small(stored) and not is_small(names)
        assert largest_partition_fraction(lookup(stored, names, "user_id")) < 0.15


def test_pinned_rows_are_distributed_and_unpersisted_on_exit(facts, titles):
    with pinned(facts, "movie_id") as by_movie:
        assert largest_partition_fraction(by_movie.rows) < 0.15
        assert by_movie.lookup(titles).count() == facts.join(titles, "movie_id").count()
    assert not by_movie.rows.is_cached


def test_with_row_number_matches_window_function(spark):
    df = spark.range(30_000, numPartitions=5).selectExpr(
        "IF(id % 3 = 0, 0, id % 40) AS team", "id * id % 11 AS goals"
    )
    expected = df.withColumn(
        "place", row_number().over(Window.partitionBy("team").orderBy(desc("goals")))
    )
    assert to_multiset(
        with_row_number(df, [desc("goals")], within=["team"])
    ) == to_multiset(expected)


def test_with_row_number_distributes_duplicate_rows(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        ranking, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    duplicates = materialize(
        spark.range(20_000, numPartitions=1).select(lit(1).alias("value"))
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "true", "spark.sql.shuffle.partitions": "2"},
    ):
        assert sorted(
            with_row_number(duplicates, ["value"]).toArrow()["place"].to_pylist()
        ) == list(range(1, 20_001))
        assert largest_partition_fraction(captured_dfs[0]) < 0.7


def test_top_with_ties_keeps_all_ties_at_cutoff(spark):
    counts = create_local_df(
        spark, [("a", 5), ("b", 3), ("c", 3), ("d", 1)], "user string, n bigint"
    )
    assert sorted(top_with_ties(counts, "n", k=2).collect()) == [
        ("a", 5, 1),
        ("b", 3, 2),
        ("c", 3, 2),
    ]
    assert (
        top_with_ties(spark.range(5000).withColumn("n", lit(1)), "n", k=2).count()
        == 5000
    )
