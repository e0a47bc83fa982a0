"""Deterministic hash-based sampling. Results depend on the ids and a seed, never on row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

DEFAULT_SEED = 1


def pair_hash(seed: int = DEFAULT_SEED) -> Column:
    """Return the hex MD5 of `seed:user_id:movie_id`. All ratings of a user-movie pair get the same hash."""
    return md5(concat_ws(":", lit(str(seed)), "user_id", "movie_id"))


def pair_hash_prefix(n_digits: int, seed: int = DEFAULT_SEED) -> Column:
    """Return the first `n_digits` hex digits of the pair hash as a long."""
    return conv(substring(pair_hash(seed), 1, n_digits), 16, 10).cast("long")


def pair_fold(n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign the pair to a fold from 0 to `n_folds` - 1, using the first eight hex digits of its hash."""
    return (pair_hash_prefix(8, seed) % n_folds).cast("int")
