import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratewright.operators.holdout import (
    assign_holdout,
    inner_quantile_breaks,
    repair_holdout,
    split_ratings,
)
from ratewright.sizing import create_local_df
from ratewright.sources.tables import RATINGS_SCHEMA, read_table
from tests.samples import RATING_VALUES
from tests.support import to_multiset, list_scratch_tables


@given(st.lists(st.sampled_from(RATING_VALUES), min_size=1, max_size=30))
def test_breaks_are_distinct_interpolated_quartiles(ratings):
    assert (
        inner_quantile_breaks(Counter(ratings))
        == sorted(set(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1])))[1:-1]
    )


def reference_holdout(rows, percent, seed):
    breaks = sorted(set(np.quantile([row[2] for row in rows], [0, 0.25, 0.5, 0.75, 1])))
    strata = {}
    for row in rows:
        strata.setdefault(max(1, sum(value < row[2] for value in breaks)), []).append(
            row
        )
    holdout = Counter()
    for stratum, stratum_rows in strata.items():
        stratum_rows.sort(
            key=lambda row: (
                hashlib.md5(f"{seed}:{row[0]}:{row[1]}".encode()).hexdigest(),
                row,
            )
        )
        holdout.update(
            (*row, stratum)
            for row in stratum_rows[: math.ceil(len(stratum_rows) * percent / 100)]
        )
    return holdout


def random_rows(num_rows, num_ids, rating_values):
    rng = random.Random(num_rows)
    return [
        (
            rng.randrange(num_ids),
            rng.randrange(num_ids),
            rng.choice(rating_values),
            rng.randrange(2),
        )
        for _ in range(num_rows)
    ]


@pytest.mark.parametrize(
    ("rows", "percent", "seed"),
    [
        pytest.param(
            random_rows(3000, 500, RATING_VALUES), 25, 7, id="other fraction and seed"
        ),
        pytest.param(
            random_rows(100, 50, [3.0]), 7, 1, id="one stratum, quota inexact in floats"
        ),
        pytest.param(
            random_rows(400, 2, RATING_VALUES),
            10,
            1,
            id="copies on both sides of the cut",
        ),
        pytest.param(
            [(1, 1, 1.0, 0), (2, 2, 5.0, 0)],
            10,
            1,
            id="empty strata between two ratings",
        ),
        pytest.param(random_rows(50, 50, RATING_VALUES), 100, 1, id="everything"),
        pytest.param(random_rows(50, 50, RATING_VALUES), 0, 1, id="nothing"),
    ],
)
def test_holdout_matches_sort_based_reference(spark, rows, percent, seed):
    assigned = assign_holdout(
        create_local_df(spark, rows, RATINGS_SCHEMA), fraction=percent / 100, seed=seed
    )
    assert to_multiset(
        assigned.filter("held_out").drop("held_out")
    ) == reference_holdout(rows, percent, seed)
    assert to_multiset(assigned.drop("stratum", "held_out")) == Counter(rows)


def test_only_boundary_buckets_are_materialized(spark):
    tables_before = list_scratch_tables(spark)
    assign_holdout(
        create_local_df(spark, random_rows(20_000, 500, RATING_VALUES), RATINGS_SCHEMA)
    )
    assert (
        sum(
            pq.read_table(table / "rows").num_rows
            for table in list_scratch_tables(spark) - tables_before
        )
        < 200
    )


def test_split_is_independent_of_partitioning_and_row_order(spark, awkward_dir):
    ratings = read_table(spark, awkward_dir, "ratings")
    shuffled = ratings.repartition(7, "ts").sortWithinPartitions("rating")
    assert to_multiset(split_ratings(shuffled).validation) == to_multiset(
        split_ratings(ratings).validation
    )


def test_repair_is_single_pass_and_ignores_unrated_training_rows(spark):
    training = create_local_df(
        spark, [(1, 1, 4.0, 0), (2, 2, 3.0, 0), (3, 1, None, 0)], RATINGS_SCHEMA
    )
    holdout = create_local_df(
        spark,
        [(1, 2, 5.0, 0), (3, 1, 2.0, 0), (9, 1, 1.0, 0), (9, 2, 1.0, 0)],
        RATINGS_SCHEMA,
    )
    split = repair_holdout(training, holdout)
    assert split.validation.collect() == [(1, 2, 5.0, 0)]
    assert to_multiset(split.training) + to_multiset(split.validation) == to_multiset(
        training
    ) + to_multiset(holdout)
