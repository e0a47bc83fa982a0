"""Verify that the pruned search matches scoring every user-movie pair, however small the candidate pool is."""

import random

import pytest

from ratewright.models.recommend import recommend
from ratewright.operators.reshape import union_all
from ratewright.sizing import create_local_df
from ratewright.sources.tables import MOVIES_SCHEMA


def test_breaks_ties_by_movie_id_when_rounded_means_are_equal(spark):
    # Each movie has one 4.5 rating and about 50,000 ratings of 5. Movie 1 has the lowest mean, but only by 4e-10.
    ratings = union_all(
        spark.range(count).selectExpr(
            "1L AS user_id",
            f"{movie_id}L AS movie_id",
            "IF(id = 0, 4.5D, 5D) AS rating",
        )
        for movie_id, count in {1: 49_999, 2: 50_001, 3: 50_000}.items()
    ).unionByName(spark.sql("SELECT 2L AS user_id, 9L AS movie_id, 3D AS rating"))
    recommendations = recommend(
        ratings, create_local_df(spark, [], MOVIES_SCHEMA), k=1, showcase_size=1
    )
    assert recommendations.select("user_id", "movie_id").collect() == [(2, 1)]
