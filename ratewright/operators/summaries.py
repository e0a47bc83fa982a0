"""Summary statistics for a training set. Ratings are aggregated per movie before joining the movie catalogue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    struct,
    when,
)

from ratewright.functions import ColumnOrName, as_column
from ratewright.functions.ages import AGE_BUCKETS, age_bucket
from ratewright.functions.genres import first_genre, split_genres, tags
from ratewright.functions.stars import whole_star
from ratewright.functions.titles import release_year
from ratewright.operators.ranking import with_row_number
from ratewright.operators.reshape import stack, union_all
from ratewright.operators.tallies import (
    as_means,
    count_by,
    merge_counts,
    merge_tallies,
    aggregate_by_movie_year,
    sum_counts_where,
    aggregate_by_tag,
    aggregate_ratings,
    with_ages,
    with_movie_details,
)
from ratewright.storage.scratch import materialize

# The rating values and genres that the standard questions ask about.
QUESTION_RATINGS = (0, 3)
QUESTION_GENRES = ("Drama", "Comedy", "Thriller", "Romance")
# The first and last years of the log, which have too few ratings for a stable mean.
SPARSE_REVIEW_YEARS = (1995, 2009)


def profile_enriched(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the name, position, type, row count and null count of each ratings column, plus title and genres."""
    non_key_cols = [name for name in ratings.columns if name != "movie_id"]
    not_null_flags = [when(isnotnull(name), True).alias(name) for name in non_key_cols]
    fields = [*ratings.schema, movies.schema["title"], movies.schema["genres"]]
    counts = (
        count_by(ratings, "movie_id", *not_null_flags)
        .join(movies, "movie_id", "left")
        .agg(
            sum_counts_where().alias("n_rows"),
            *[
                sum_counts_where(isnull(field.name)).alias(field.name)
                for field in fields
            ],
        )
    )
    column_stats = {
        field.name: [
            lit(ordinal),
            lit(field.dataType.simpleString()),
            "n_rows",
            field.name,
        ]
        for ordinal, field in enumerate(fields, start=1)
    }
    return counts.select(
        stack(column_stats, "column_name", "ordinal", "data_type", "n_rows", "n_null")
    )


def headline_numbers(
    movie_stats: DataFrame, user_stats: DataFrame, movies: DataFrame | None
) -> DataFrame:
    """Return one row with the rating count and mean, distinct counts, longest genre string and release year range."""
    user_count = user_stats.agg(count("*"))
    longest = F.min(when(isnotnull("genres"), struct(-length("genres"), "genres")))[
        "genres"
    ]
    totals = with_movie_details(
        movie_stats, movies, genres=col("genres"), release_yr=release_year()
    ).agg(
        sum_counts_where().alias("n"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
        count_distinct("movie_id").alias("n_movies"),
        count_distinct("genres").alias("n_genre_combinations"),
        longest.alias("longest_genres"),
        F.min("release_yr").alias("first_release_yr"),
        F.max("release_yr").alias("last_release_yr"),
    )
    return totals.select(
        *totals.columns[:2], user_count.scalar().alias("n_users"), *totals.columns[2:]
    )


def answer_questions(
    ratings: DataFrame,
    movies: DataFrame,
    rating_values: Sequence[float] = QUESTION_RATINGS,
    genres: Sequence[str] = QUESTION_GENRES,
) -> DataFrame:
    """Answer the standard exploratory questions about a training set, as rows of `question`, `label` and `n`."""

    def build_answer(question: str, label: str | Column, n: Column) -> Column:
        return struct(
            lit(question).alias("question"),
            lit(label).alias("label"),
            n.cast("long").alias("n"),
        )

    def most_frequent(question: str, key: str, condition: Column) -> Column:
        top = F.min(when(condition, struct(-col("n"), key, "n")))
        return build_answer(question, top[key].cast("string"), top.n)

    counts = materialize(count_by(ratings, "movie_id", "rating"))
    title_counts = (
        merge_counts(counts, "movie_id")
        .join(movies, "movie_id", "left")
        .groupBy("title")
        .agg(
            sum_counts_where().alias("n"),
            count("*").alias("n_movies"),
            array(
                *[sum_counts_where(col("genres").contains(genre)) for genre in genres]
            ).alias("per_genre"),
        )
    )
    movie_aggs = [
        build_answer("size", "rows", sum_counts_where()),
        build_answer("size", "columns", lit(len({*ratings.columns, *movies.columns}))),
        build_answer("distinct", "movies", F.sum("n_movies")),
        *[
            build_answer("genre_contains", genre, F.sum(get("per_genre", index)))
            for index, genre in enumerate(genres)
        ],
        most_frequent("top_title", "title", col("title") != ""),
    ]
    rating_aggs = [
        *[
            build_answer(
                "rating_equals", str(value), sum_counts_where(col("rating") == value)
            )
            for value in rating_values
        ],
        most_frequent("top_rating", "rating", isnotnull("rating")),
    ]
    user_aggs = [build_answer("distinct", "users", count_distinct("user_id"))]
    sources = [
        (title_counts, movie_aggs),
        (merge_counts(counts, "rating"), rating_aggs),
        (ratings, user_aggs),
    ]
    answers = union_all(
        source.agg(array(*aggs).alias("answers")) for source, aggs in sources
    )
    return answers.select(inline("answers")).dropna(subset=["label"]).fillna(0, ["n"])


def means_by_dimension(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return count and mean rating per `dimension` and `label`: overall, whole star, tag, review/release year and age."""

    def unpivot_dimensions(stats: DataFrame, **dimensions: ColumnOrName) -> DataFrame:
        labels = {
            name: [as_column(value).cast("string")]
            for name, value in dimensions.items()
        }
        return stats.select(stack(labels, "dimension", "label"), "n", "total")

    movie_stats = materialize(
        aggregate_by_movie_year(ratings, whole_star().alias("whole_star"))
    )
    year_stats = merge_tallies(
        with_ages(movie_stats, movies), "review_yr", "release_yr", "movie_age"
    )
    dimension_dfs = [
        unpivot_dimensions(
            merge_tallies(movie_stats, "whole_star"),
            all=lit("all"),
            whole_star="whole_star",
        ),
        unpivot_dimensions(
            aggregate_by_tag(merge_tallies(movie_stats, "movie_id"), movies),
            tag="genre",
        ),
        unpivot_dimensions(
            year_stats, review_yr="review_yr", release_yr="release_yr", age="movie_age"
        ),
    ]
    return as_means(merge_tallies(union_all(dimension_dfs), "dimension", "label"))


def movies_with_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the movies referenced by at least one row of `ratings`."""
    return movies.join(ratings.select("movie_id").distinct(), "movie_id", "left_semi")


def distinct_tags(movies: DataFrame) -> DataFrame:
    """Return the distinct movie tags as `genre`."""
    return movies.select(explode(tags()).alias("genre")).distinct()


def longest_genres(movies: DataFrame) -> DataFrame:
    """Return the longest genre string with `n_chars` and `n_pieces`, breaking ties lexicographically."""
    return (
        movies.filter("genres IS NOT NULL")
        .select("genres", length("genres").alias("n_chars"))
        .orderBy(desc("n_chars"), "genres")
        .limit(1)
        .withColumn("n_pieces", size(split_genres()))
    )


def combination_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the row count `n` per full `genres` string. Movies missing from the catalogue are grouped under null."""
    return merge_counts(
        count_by(ratings, "movie_id").join(movies, "movie_id", "left"), "genres"
    )


def rank_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank every movie in `ratings` by descending row count, returning its title, `n` and `place`."""
    ranked_df = with_row_number(count_by(ratings, "movie_id"), [desc("n"), "movie_id"])
    return ranked_df.join(movies, "movie_id", "left").select(
        "movie_id", "title", "n", "place"
    )


def rank_tags(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank tags by descending rating count, returning `n`, `mean_rating` and `place`. Scales to any vocabulary size."""
    ranked_df = with_row_number(
        as_means(aggregate_by_tag(aggregate_ratings(ratings, "movie_id"), movies)),
        [desc("n"), "genre"],
    )
    return ranked_df.withColumn("place", col("place").cast("int"))


def whole_star_counts(counts: DataFrame) -> DataFrame:
    """Roll up per-rating counts to `n` per `whole_star`."""
    return merge_counts(counts, whole_star().alias("whole_star"))


def first_genre_star_counts(counts: DataFrame, movies: DataFrame | None) -> DataFrame:
    """Roll up counts by movie and rating to `n` per `first_genre` and `whole_star`."""
    counts_with_genre = with_movie_details(counts, movies, first_genre=first_genre())
    return merge_counts(
        counts_with_genre, "first_genre", whole_star().alias("whole_star")
    )


def review_year_means(
    yearly_stats: DataFrame, excluded_years: Sequence[int] = SPARSE_REVIEW_YEARS
) -> DataFrame:
    """Return count and mean rating from one stats row per `review_yr`, skipping null years and `excluded_years`."""
    return as_means(
        yearly_stats.filter(
            isnotnull("review_yr") & ~col("review_yr").isin(list(excluded_years))
        )
    )


def age_bucket_means(age_stats: DataFrame) -> DataFrame:
    """Roll up stats by `movie_age` to count and mean rating per bucketing `scheme` and `age_bucket`."""
    buckets = stack(
        {scheme: [age_bucket(scheme=scheme)] for scheme in AGE_BUCKETS},
        "scheme",
        "age_bucket",
    )
    return as_means(
        merge_tallies(age_stats.select(buckets, "n", "total"), "scheme", "age_bucket")
    )
