"""Build the analysis report tables from raw files or stored splits."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ratewright.concurrency import run_concurrently
from ratewright.functions.dates import review_year
from ratewright.functions.draws import DEFAULT_SEED
from ratewright.functions.metrics import rmse
from ratewright.models.additive import FINAL_MODEL, FittedEffects, fit_from_aggregates
from ratewright.models.evaluation import rank_models, score_models
from ratewright.operators.holdout import (
    HOLDOUT_FRACTION,
    Split,
    split_holdout,
    repair_and_aggregate,
)
from ratewright.operators.profiles import user_profiles
from ratewright.operators.reshape import union_labelled
from ratewright.operators.smoothing import smooth
from ratewright.operators.summaries import (
    first_genre_star_counts,
    headline_numbers,
    whole_star_counts,
)
from ratewright.operators.tallies import (
    TrainingStats,
    as_means,
    merge_counts,
    merge_tallies,
    aggregate_by_movie_year,
    aggregate_by_tag,
    aggregate_ratings,
    with_ages,
    with_movie_details,
)
from ratewright.operators.tastes import taste_profile_from_stats
from ratewright.plans.ingest import write_raw_inputs
from ratewright.storage.parquet import write_table, write_tables
from ratewright.storage.scratch import materialize, materialize_all
from ratewright.storage.versions import VersionedDirectory

# Review years below this fraction of the mean yearly rating count are flagged `is_thin`: too sparse for a stable mean.
SPARSE_YEAR_SHARE = 0.25

# The models in the report, mapped to their display names.
REPORT_MODELS = {
    "mean": "Population Mean",
    "movie": "Movie Effect",
    "user": "User Effect only",
    "movie+user": "Movie Effect + User Effect",
    "age": "Nostalgia Index Bias",
    "movie+user+age": "Movie + User + Nostalgia",
    "movie+user+genre_sum": "Movie + User + Total Genre",
    "movie+user+genre_mean": "Movie + User + Mean Genre",
    "movie+taste_mean": "Movie + Mean User/Genre",
}


class FittedTraining(NamedTuple):
    """The materialized stats of a training set, and the report models' effects, which are views over those stats."""

    tallies: TrainingStats
    effects: FittedEffects


def build_report(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    out_dir: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Ingest and split the raw lines, and publish the exploration tables, summary metrics and leaderboard."""
    with VersionedDirectory(
        rating_lines.sparkSession, out_dir
    ).publish() as version_dir:
        ratings, movies = write_raw_inputs(rating_lines, movie_lines, version_dir, seed)
        training, holdout = split_holdout(ratings, ["line_id"], fraction, seed)
        stats, validation = repair_and_aggregate(
            training, holdout, movies, review_year().alias("review_yr"), "rating"
        )
        stats = stats._replace(by_user=materialize(stats.by_user))
        fitted = FittedTraining(
            stats, fit_from_aggregates(stats, movies, REPORT_MODELS)
        )
        return _write_report(
            fitted,
            validation,
            movies,
            {"training": headline_numbers(*stats, movies)},
            version_dir,
        )


def fit_training_set(training: DataFrame) -> FittedTraining:
    """Aggregate a stored training set that includes title and genres, and fit the report's models."""
    stats = TrainingStats(
        *run_concurrently(
            training.sparkSession,
            lambda: materialize(
                aggregate_by_movie_year(training, "rating", "title", "genres")
            ),
            lambda: materialize(user_profiles(training, None)),
        )
    )
    return FittedTraining(stats, fit_from_aggregates(stats, None, REPORT_MODELS))


def report_on_sets(
    sets: Split, out_dir: str, fitted: FittedTraining | None = None
) -> dict[str, DataFrame]:
    """Publish the report from stored splits. Summary metrics cover both splits and include the final model's RMSE."""
    training, validation = sets
    with VersionedDirectory(training.sparkSession, out_dir).publish() as version_dir:
        fitted = fitted or fit_training_set(training)

        def summarize_split(
            df: DataFrame, by_movie: DataFrame, by_user: DataFrame
        ) -> DataFrame:
            final_rmse = (
                fitted.effects.only(FINAL_MODEL)
                .predict(df, FINAL_MODEL)
                .agg(rmse("pred"))
                .scalar()
            )
            return headline_numbers(by_movie, by_user, None).withColumn(
                "rmse_final", final_rmse
            )

        metrics_by_split = {
            "training": summarize_split(training, *fitted.tallies),
            "validation": summarize_split(
                validation,
                aggregate_ratings(validation, "movie_id", "title", "genres"),
                aggregate_ratings(validation, "user_id"),
            ),
        }
        return _write_report(fitted, validation, None, metrics_by_split, version_dir)


def _write_report(
    fitted: FittedTraining,
    validation: DataFrame,
    movies: DataFrame | None,
    metrics_by_split: dict[str, DataFrame],
    version_dir: str,
) -> dict[str, DataFrame]:
    """Write all report tables and return them by name, reusing the existing training aggregates."""
    tables, metrics, leaderboard = run_concurrently(
        validation.sparkSession,
        lambda: write_tables(_exploration_tables(fitted.tallies, movies), version_dir),
        lambda: write_table(
            union_labelled(metrics_by_split, "split"), f"{version_dir}/headline_numbers"
        ),
        lambda: write_table(
            _leaderboard(fitted.effects, validation, movies),
            f"{version_dir}/leaderboard",
        ),
    )
    return {**tables, "headline_numbers": metrics, "leaderboard": leaderboard}


def _exploration_tables(
    stats: TrainingStats, movies: DataFrame | None
) -> dict[str, DataFrame]:
    """Build the data for each chart in the report from two small rollups of the per-movie stats."""
    by_years, by_genres = materialize_all(
        merge_tallies(
            with_ages(stats.by_movie, movies),
            "review_yr",
            "release_yr",
            "movie_age",
            "rating",
        ),
        merge_tallies(
            with_movie_details(stats.by_movie, movies, genres=col("genres")),
            "genres",
            "rating",
        ),
    )
    by_review_year = merge_tallies(by_years, "review_yr")
    known_years = by_review_year.filter("review_yr IS NOT NULL")
    is_sparse = expr(f"n < {SPARSE_YEAR_SHARE} * avg(n) OVER ()")
    release_year_means = as_means(merge_tallies(by_years, "release_yr"))
    return {
        "counts_by_rating": merge_counts(by_years, "rating"),
        "counts_by_whole_star": whole_star_counts(by_years),
        "counts_by_first_genre": first_genre_star_counts(by_genres, None),
        "counts_by_review_year": by_review_year.drop("total"),
        "means_by_review_year": as_means(known_years).withColumn("is_thin", is_sparse),
        "means_by_release_year": release_year_means,
        "release_year_trend": smooth(release_year_means, "release_yr", "mean_rating"),
        "means_by_age": as_means(merge_tallies(by_years, "movie_age")),
        "means_by_tag": as_means(aggregate_by_tag(by_genres, None)),
        "user_tag_means": taste_profile_from_stats(
            stats._replace(by_movie=by_genres), None
        ),
    }


def _leaderboard(
    effects: FittedEffects, validation: DataFrame, movies: DataFrame | None
) -> DataFrame:
    """Rank the report's models by validation error, best first.

    The best model is selected and evaluated on the same rows, so its error is slightly optimistic.
    """
    comparison = score_models(effects, validation, movies, list(REPORT_MODELS))
    return rank_models(comparison.drop("n").replace(REPORT_MODELS, subset=["model"]))
