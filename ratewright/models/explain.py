"""Explain a prediction by listing the tag effects that contribute to it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode, try_element_at

from ratewright.functions.genres import slots
from ratewright.models.additive import FittedEffects
from ratewright.operators.lookup import lookup, lookup_all
from ratewright.storage.scratch import materialize


def explode_genre_slot_effects(
    effects: FittedEffects, df: DataFrame, movies: DataFrame
) -> DataFrame:
    """Explode each row into one row per genre `slot`, with its `genre`, `genre_effect` and `user_genre_effect`.

    `effects` must contain the genre and taste tables. An effect is null if none was fitted for that genre value.
    """
    joined = lookup_all(
        df,
        [
            (movies.select("movie_id", "genres"), "movie_id"),
            (effects.tables["taste"], "user_id"),
        ],
    )
    exploded = joined.select(
        *df.columns, "tastes", posexplode(array(*slots())).alias("position", "genre")
    ).select(
        *df.columns,
        (col("position") + 1).alias("slot"),
        "genre",
        try_element_at("tastes", col("genre")).effect.alias("user_genre_effect"),
    )
    tag_effects = materialize(
        effects.tables["genre"].select("genre", col("effect").alias("genre_effect"))
    )
    explained = lookup(exploded, tag_effects, "genre")
    return explained.select(
        *df.columns, "slot", "genre", "genre_effect", "user_genre_effect"
    )
