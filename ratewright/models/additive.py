"""Additive rating models: the global mean plus selected terms, capped at five stars.

A model's name lists its terms, joined with `+`:

    movie, user               the effect of the row's movie or user
    release, review, age      the effect of its release year, review year or movie age
    genre_sum, genre_mean     the sum or mean of the effects of the movie's tags
    taste_sum, taste_mean     the sum or mean of the per-user effects for those tags

The `mean` model has no terms. For a group not seen in training, both the term and the prediction are null.
Tags without an effect are skipped; if no tags remain, `genre_mean` is null and the other three tag terms are 0.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct

from ratewright.concurrency import run_concurrently
from ratewright.functions.ages import movie_age
from ratewright.functions.arrays import array_sum
from ratewright.functions.dates import review_year
from ratewright.functions.genres import tags
from ratewright.functions.stars import clip
from ratewright.functions.titles import release_year
from ratewright.models.effects import (
    TIME_LEVELS,
    totals_to_effects,
    totals_to_user_tag_effects,
    genre_terms,
    matched_taste_entries,
    mean_taste_effect,
    compute_pooled_mean,
    time_level_stats,
)
from ratewright.operators.lookup import lookup_all
from ratewright.operators.profiles import user_profiles
from ratewright.operators.tallies import (
    TrainingStats,
    merge_tallies,
    aggregate_by_movie_year,
    embedded_movie_columns,
    aggregate_by_tag,
    aggregate_ratings,
)
from ratewright.storage.scratch import materialize

BASELINE_MODEL = "movie+user"
FINAL_MODEL = "movie+taste_mean"
ALL_MODELS = (
    "mean",
    "movie",
    "user",
    "release",
    "review",
    "age",
    "movie+user",
    "movie+user+release",
    "movie+user+review",
    "movie+user+age",
    "movie+user+release+review+age",
    "movie+user+genre_sum",
    "movie+user+genre_mean",
    "movie+taste_sum",
    "movie+taste_mean",
)

# Maps each term to the effect table it is computed from.
TERM_TABLES = {
    "movie": "movie",
    "user": "user",
    "release": "time",
    "review": "time",
    "age": "time",
    "genre_sum": "genre",
    "genre_mean": "genre",
    "taste_sum": "taste",
    "taste_mean": "taste",
}


def parse_model_terms(model: str) -> list[str]:
    """Parse a model name into its terms."""
    terms = [] if model == "mean" else model.split("+")
    unknown = [name for name in terms if name not in TERM_TABLES]
    if unknown:
        raise ValueError(f"unknown terms {unknown}; choose from {list(TERM_TABLES)}")
    return terms


def term_column(name: str) -> Column:
    """Return the column that `FittedEffects.attach` adds for a term."""
    return col(f"{name}_term")


@dataclass(frozen=True)
class FittedEffects:
    """The global mean and the effect tables required by a set of models."""

    mu: Column
    tables: Mapping[str, DataFrame]

    def only(self, model: str) -> "FittedEffects":
        """Return a copy with only the tables that `model` requires."""
        return FittedEffects(
            self.mu, {name: self.tables[name] for name in _get_required_tables([model])}
        )

    def predict(
        self, df: DataFrame, model: str, movies_df: DataFrame | None = None
    ) -> DataFrame:
        """Add a `pred` column with the model's prediction for each row."""
        return self.attach(df, movies_df).select(
            *df.columns, self.prediction(model).alias("pred")
        )

    def prediction(self, model: str) -> Column:
        """Return the prediction column for the output of `attach`, capped at five stars with no lower bound or rounding."""
        return clip(self.raw_prediction(model))

    def predictions(self, models: Mapping[str, str]) -> list[Column]:
        """Return one prediction column per entry of `models`, which maps column names to model names."""
        return [self.prediction(model).alias(name) for name, model in models.items()]

    def raw_prediction(self, model: str) -> Column:
        """Return the uncapped prediction."""
        return sum((term_column(name) for name in parse_model_terms(model)), self.mu)

    def attach(self, df: DataFrame, movies_df: DataFrame | None = None) -> DataFrame:
        """Join all fitted terms onto `df`, shuffling it at most once by movie and once by user.

        Also adds the training rating counts `movie_n` and `user_n`, the user's per-tag effects (`tastes`),
        and the subset of those that match the movie's tags (`matched`). Time and tag terms require either
        `movies_df` or title and genres columns in `df`.
        """
        _require_movie_metadata(df, movies_df, self.tables)
        if embedded_movie_columns(df, movies_df) == ["title", "genres"]:
            df = df.withColumns({"tags": tags(), "release_yr": release_year()})
        lookups = self._movie_lookups(df, movies_df) + self._user_lookups()
        joined_df = lookup_all(df, lookups, in_place="user_id", bounded=True)
        if "time" in self.tables:
            joined_df = self._with_time_terms(joined_df)
        if "genre" in self.tables:
            joined_df = joined_df.fillna(0.0, ["genre_sum_term"])
        if "taste" in self.tables:
            joined_df = (
                joined_df.withColumn("matched", matched_taste_entries())
                .withColumn(
                    "taste_sum_term", array_sum("matched", lambda taste: taste.effect)
                )
                .withColumn("taste_mean_term", mean_taste_effect("matched"))
            )
        return joined_df

    def _movie_lookups(
        self, df: DataFrame, movies_df: DataFrame | None
    ) -> list[tuple[DataFrame, str]]:
        lookups = self._id_lookup("movie", "movie")
        if movies_df is not None and {"time", "taste"} & set(self.tables):
            features_df = movies_df.select(
                "movie_id", tags().alias("tags"), release_year().alias("release_yr")
            )
            lookups.append((features_df.drop(*df.drop("movie_id").columns), "movie_id"))
        if "genre" in self.tables:
            genres_df, join_key = (
                (df.select("genres").distinct(), "genres")
                if movies_df is None
                else (movies_df, "movie_id")
            )
            terms_df = genre_terms(genres_df, self.tables["genre"], join_key)
            lookups.append(
                (
                    terms_df.selectExpr(
                        join_key,
                        "genre_sum AS genre_sum_term",
                        "genre_mean AS genre_mean_term",
                    ),
                    join_key,
                )
            )
        return lookups

    def _user_lookups(self) -> list[tuple[DataFrame, str]]:
        taste_lookups = self._id_lookup("taste", "user")
        # A freshly fitted taste table already includes the user effect, so it needs no separate join.
        has_user_effect = taste_lookups and "effect" in self.tables["taste"].columns
        return (
            taste_lookups
            if has_user_effect
            else self._id_lookup("user", "user") + taste_lookups
        )

    def _id_lookup(self, table_name: str, entity: str) -> list[tuple[DataFrame, str]]:
        if table_name not in self.tables:
            return []
        renamed_df = self.tables[table_name].withColumnsRenamed(
            {"n": f"{entity}_n", "effect": f"{entity}_term"}
        )
        return [(renamed_df, f"{entity}_id")]

    def _with_time_terms(self, df: DataFrame) -> DataFrame:
        # Safe to broadcast: four-digit years limit this table to 10,001 levels per kind. The struct key makes the join null-safe.
        levels_df = broadcast(
            self.tables["time"].select(
                struct("kind", "level").alias("_level"), "effect"
            )
        )
        df = df.withColumn("review_yr", review_year()).withColumn(
            "movie_age", movie_age()
        )
        for kind, feature in TIME_LEVELS.items():
            keyed_df = df.withColumn(
                "_level", struct(lit(kind).alias("kind"), col(feature).alias("level"))
            )
            df = (
                keyed_df.join(levels_df, "_level", "left")
                .withColumnRenamed("effect", f"{kind}_term")
                .drop("_level")
            )
        return df


def fit(
    ratings_df: DataFrame,
    movies_df: DataFrame | None = None,
    models: Collection[str] = ALL_MODELS,
) -> FittedEffects:
    """Fit the effects required by `models` on the non-null ratings.

    One pass aggregates the ratings by movie, from which `mu` and the movie, time and tag effects are derived.
    User and taste effects share a second pass, which is evaluated lazily.
    """
    required_tables = _get_required_tables(models)
    _require_movie_metadata(ratings_df, movies_df, required_tables)
    metadata_cols = (
        embedded_movie_columns(ratings_df, movies_df)
        if required_tables & {"time", "genre"}
        else []
    )
    movie_stats_df = (
        aggregate_by_movie_year(ratings_df, *metadata_cols)
        if "time" in required_tables
        else aggregate_ratings(ratings_df, "movie_id", *metadata_cols)
    )
    stats = run_concurrently(
        ratings_df.sparkSession,
        lambda: materialize(movie_stats_df),
        lambda: (
            user_profiles(ratings_df, movies_df)
            if "taste" in required_tables
            else aggregate_ratings(ratings_df, "user_id")
        ),
    )
    return fit_from_aggregates(TrainingStats(*stats), movies_df, models)


def fit_from_aggregates(
    stats: TrainingStats, movies_df: DataFrame | None, models: Collection[str]
) -> FittedEffects:
    """Fit the same effects as `fit` from pre-aggregated ratings."""
    movie_stats_df, user_stats_df = stats
    mu = compute_pooled_mean(movie_stats_df)
    needs_rollup = movie_stats_df.columns != ["movie_id", "n", "total"]
    builders = {
        "movie": lambda: totals_to_effects(
            (
                merge_tallies(movie_stats_df, "movie_id")
                if needs_rollup
                else movie_stats_df
            ),
            mu,
        ),
        "user": lambda: totals_to_effects(user_stats_df, mu),
        "time": lambda: totals_to_effects(
            time_level_stats(movie_stats_df, movies_df), mu
        ),
        "genre": lambda: totals_to_effects(
            aggregate_by_tag(movie_stats_df, movies_df), mu
        ),
        "taste": lambda: totals_to_user_tag_effects(user_stats_df, mu),
    }
    return FittedEffects(
        mu,
        {
            name: build()
            for name, build in builders.items()
            if name in _get_required_tables(models)
        },
    )


def _get_required_tables(models: Collection[str]) -> set[str]:
    return {TERM_TABLES[name] for model in models for name in parse_model_terms(model)}


def _require_movie_metadata(
    df: DataFrame, movies_df: DataFrame | None, table_names: Collection[str]
) -> None:
    if (
        movies_df is None
        and set(table_names) - {"movie", "user"}
        and not {"title", "genres"} <= set(df.columns)
    ):
        raise ValueError(
            "time and tag terms need the catalogue, or rows with title and genres"
        )
