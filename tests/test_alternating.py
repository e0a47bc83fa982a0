"""Test the alternating fits, using multiple blocks and hot keys, against the same sweeps on in-memory arrays."""

import numpy as np
import pytest
from ratewright.models.backfit import backfit
from ratewright.sizing import create_local_df
from ratewright.sources.tables import RATINGS_SCHEMA


def test_packing_preserves_min_and_max_int64_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    ratings = create_local_df(
        spark, [(min_id, max_id, 1.0, 0), (max_id, min_id, 4.0, 0)], RATINGS_SCHEMA
    )
    assert sorted(backfit(ratings, sweeps=1).collect()) == [
        ("movie", min_id, 1, 1.5),
        ("movie", max_id, 1, -1.5),
        ("user", min_id, 1, 0.0),
        ("user", max_id, 1, 0.0),
    ]
