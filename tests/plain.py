"""Pure-Python reference implementations of selected queries, independent of the library and its SQL."""

import hashlib
import math
import re
from collections import Counter, defaultdict, namedtuple
from datetime import datetime, timedelta, timezone
from itertools import accumulate, permutations
from statistics import fmean, quantiles, stdev

Rating = namedtuple(
    "Rating", "user movie stars ts title genres tags review release age"
)


def group_rows(rows, *keys):
    """Group rows by a tuple of the given fields. The key `tag` puts a row in one group for each of its tags."""
    groups = defaultdict(list)
    for row in rows:
        for tag in row.tags if "tag" in keys else [None]:
            groups[
                tuple(tag if key == "tag" else getattr(row, key) for key in keys)
            ].append(row)
    return groups


def mean(rows):
    return fmean(row.stars for row in rows)


def rmse(rows, predict):
    return (
        math.sqrt(fmean((predict(row) - row.stars) ** 2 for row in rows))
        if rows
        else None
    )


def release_year(title):
    return (
        int(title[-5:-1]) if re.fullmatch(r"[0-9]{4}\)", (title or "")[-5:]) else None
    )


def rank_by_count(counts):
    """Return (rank, key, count) tuples by descending count, breaking ties by key with nulls last."""
    sorted_keys = sorted(counts, key=lambda key: (-counts[key], key is None, key))
    return [(rank, key, counts[key]) for rank, key in enumerate(sorted_keys, 1)]


def filter_informative_users(rows):
    groups = [group for group in group_rows(rows, "user").values() if len(group) >= 10]
    return [
        row
        for group in groups
        if max(r.stars for r in group) - min(r.stars for r in group) > 1
        for row in group
    ]


def parse_raw_files(rating_lines, movie_lines):
    """Parse raw lines into the `ratings` table (in line order) and the `movies` table."""

    def split_fields(lines, maxsplit):
        return [
            (line or "").removesuffix("\r").split("::", maxsplit) + [""] * maxsplit
            for _, line in sorted(lines)
        ]

    def is_unsigned_int(text, max_digits=18):
        return text.isascii() and text.isdigit() and len(text) <= max_digits

    valid_ratings = {
        text for step in range(1, 11) for text in (f"{step / 2:g}", f"{step / 2:.1f}")
    }
    ratings = [
        (int(user), int(movie), float(stars), int(ts))
        for user, movie, stars, ts, *_ in split_fields(rating_lines, 3)
        if is_unsigned_int(user)
        and is_unsigned_int(movie)
        and stars in valid_ratings
        and is_unsigned_int(ts, 10)
    ]
    first_by_id = {
        int(movie): fields[:2]
        for movie, *fields in reversed(split_fields(movie_lines, 2))
        if is_unsigned_int(movie)
    }
    return {
        "ratings": ratings,
        "movies": [(movie, *fields) for movie, fields in first_by_id.items()],
    }


def train_validation_split(rows):
    """Return (training, validation) rows using a stratified 10% holdout.

    Holdout rows whose user or movie is missing from the training set are moved back into it.
    """
    stars, strata, training, holdout = (
        [row.stars for row in rows],
        defaultdict(list),
        [],
        [],
    )
    boundaries = set(quantiles(stars, method="inclusive")) - {min(stars)}
    for row in sorted(
        rows,
        key=lambda row: hashlib.md5(f"1:{row.user}:{row.movie}".encode()).hexdigest(),
    ):
        strata[sum(row.stars > boundary for boundary in boundaries)].append(row)
    for stratum in strata.values():
        holdout += stratum[: math.ceil(len(stratum) / 10)]
        training += stratum[math.ceil(len(stratum) / 10) :]
    validation = ReferenceModel(training).knowing_both(holdout)
    return training + [row for row in holdout if row not in validation], validation


class ReferenceModel:
    """Rating model with movie, user and user-genre effects fitted on the given rows."""

    def __init__(self, rows, penalty=0):
        self.mu = mean(rows) if rows else None
        self.movie, self.user, self.taste = (
            {
                key: sum(row.stars - self.mu for row in group) / (len(group) + penalty)
                for key, group in group_rows(rows, *keys).items()
            }
            for keys in (["movie"], ["user"], ["user", "tag"])
        )

    def knowing_movie(self, rows):
        return [row for row in rows if (row.movie,) in self.movie]

    def knowing_both(self, rows):
        return [row for row in self.knowing_movie(rows) if (row.user,) in self.user]

    def movie_mean(self, row):
        return self.mu + self.movie[row.movie,]

    def raw_baseline(self, row):
        return self.movie_mean(row) + self.user[row.user,]

    def raw_final(self, row):
        return self.movie_mean(row) + fmean(
            [self.taste[row.user, t] for t in row.tags if (row.user, t) in self.taste]
            or [0]
        )

    def baseline(self, row):
        return min(self.raw_baseline(row), 5)

    def final(self, row):
        return min(self.raw_final(row), 5)


class ReferenceQueries:
    """Compute expected result rows, with one method per query."""

    def __init__(self, tables):
        self.tables = tables
        self.catalogue = {
            movie: (title, genres) for movie, title, genres in tables["movies"]
        }
        self.rows = [self._describe(*row) for row in tables["ratings"]]
        self.rated = [row for row in self.rows if row.stars is not None]
        self.test = [
            self._describe(*row[1:])
            for row in tables["test_ratings"]
            if row[3] is not None
        ]
        self.model = ReferenceModel(self.rated)

    def _describe(self, user, movie, stars, ts):
        title, genres = self.catalogue.get(movie, (None, None))
        review_yr = (
            None if ts is None else datetime.fromtimestamp(ts, timezone.utc).year
        )
        release_yr = release_year(title)
        age = (
            None if None in (review_yr, release_yr) else max(review_yr - release_yr, 0)
        )
        return Rating(
            user,
            movie,
            stars,
            ts,
            title,
            genres,
            set((genres or "").split("|")) - {""},
            review_yr,
            release_yr,
            age,
        )

    def _means(self, key):
        return [
            (*value, len(group), mean(group))
            for value, group in group_rows(self.rated, key).items()
        ]

    def cross_validate_models(self):
        folds = [
            int(hashlib.md5(f"1:{row.user}:{row.movie}".encode()).hexdigest()[:8], 16)
            % 10
            for row in self.rated
        ]
        for fold in set(folds):
            holdout, training = (
                [
                    r
                    for r, f in zip(self.rated, folds, strict=True)
                    if (f == fold) == in_fold
                ]
                for in_fold in (True, False)
            )
            model = ReferenceModel(training)
            scored = model.knowing_both(holdout)
            yield fold, len(holdout), len(scored), rmse(scored, model.baseline), rmse(
                scored, model.final
            )

    def yearly_backtest(self):
        timestamped = [row for row in self.rated if row.ts is not None]
        for (year,), holdout in group_rows(timestamped, "review").items():
            training = [row for row in timestamped if row.review < year]
            model = ReferenceModel(training)
            yield year, len(training), len(holdout), len(
                model.knowing_both(holdout)
            ), rmse(model.knowing_both(holdout), model.baseline)

    def backfit_effects(self):
        effects = {"movie": {}, "user": defaultdict(float)}
        for entity, other_entity in [("movie", "user"), ("user", "movie")] * 10:
            for (key,), group in group_rows(self.rated, entity).items():
                effects[entity][key] = fmean(
                    row.stars
                    - self.model.mu
                    - effects[other_entity][getattr(row, other_entity)]
                    for row in group
                )
        return [
            (entity, key, len(group), effects[entity][key])
            for entity in effects
            for (key,), group in group_rows(self.rated, entity).items()
        ]

    def tune_effect_shrinkage(self):
        rows = self.model.knowing_movie(self.test)
        errors = {
            penalty: rmse(rows, ReferenceModel(self.rated, penalty).final)
            for penalty in (0, 1, 2, 5, 10, 20)
        }
        return [
            (penalty, len(rows), error, penalty == min(errors, key=errors.get))
            for penalty, error in errors.items()
        ]

    def rmse_gain_uncertainty(self):
        rows = self.model.knowing_both(self.test)
        models = [self.model.baseline, self.model.final]
        errors = [rmse(rows, predict) for predict in models]
        baseline_terms, final_terms = (
            [(f(row) - row.stars) ** 2 / (2 * error) for row in rows]
            for f, error in zip(models, errors, strict=True)
        )
        gain = (
            errors[0] - errors[1],
            [x - y for x, y in zip(baseline_terms, final_terms, strict=True)],
        )
        for metric, (estimate, terms) in {
            "movie+user": (errors[0], baseline_terms),
            "final": (errors[1], final_terms),
            "gain": gain,
        }.items():
            yield metric, len(rows), estimate, stdev(terms) / math.sqrt(len(rows))

    def pruning_impact(self):
        pruned = filter_informative_users(self.rated)
        common_test_rows = ReferenceModel(pruned).knowing_both(self.test)
        for name, rows in {"all": self.rated, "pruned": pruned}.items():
            model = ReferenceModel(rows)
            yield name, len(rows), len(self.test) - len(
                model.knowing_both(self.test)
            ), len(common_test_rows), rmse(common_test_rows, model.baseline)

    def prediction_range_audit(self):
        def audit(rows, predict_raw):
            out_of_range = sum(predict_raw(row) > 5 + 1e-9 for row in rows), sum(
                predict_raw(row) < -1e-9 for row in rows
            )
            predictors = (
                predict_raw,
                lambda row: min(predict_raw(row), 5),
                lambda row: max(min(predict_raw(row), 5), 0),
            )
            return (
                len(rows),
                *out_of_range,
                *[rmse(rows, predict) for predict in predictors],
            )

        yield "movie+user", *audit(
            self.model.knowing_both(self.test), self.model.raw_baseline
        )
        yield "final", *audit(self.model.knowing_movie(self.test), self.model.raw_final)

    def error_by_genre(self):
        for (tag,), rows in group_rows(
            self.model.knowing_movie(self.test), "tag"
        ).items():
            yield tag, len(rows), rmse(rows, self.model.final), fmean(
                map(self.model.final, rows)
            ) - mean(rows)

    def error_by_user_activity(self):
        user_counts = Counter(row.user for row in self.rated)
        buckets = defaultdict(list)
        for row in self.model.knowing_movie(self.test):
            buckets[
                ["0", "1-9", "10-99", "100+"][
                    sum(user_counts[row.user] >= low for low in (1, 10, 100))
                ]
            ].append(row)
        return [
            (
                bucket,
                len(rows),
                rmse(rows, self.model.final),
                rmse(rows, self.model.movie_mean),
            )
            for bucket, rows in buckets.items()
        ]

    def ratings_quality_audit(self):
        yield "rows", len(self.rows)
        yield "null_rating", len(self.rows) - len(self.rated)
        yield "null_ts", sum(row.ts is None for row in self.rows)
        yield "repeated_row", len(self.rows) - len(set(self.tables["ratings"]))
        yield "repeated_pair", len(self.rows) - len(
            group_rows(self.rows, "user", "movie")
        )
        yield "unlisted_movie", sum(
            row.movie not in self.catalogue for row in self.rows
        )
        yield "before_release", sum(
            row.age is not None and row.review < row.release for row in self.rows
        )

    def catalogue_audit(self):
        title_counts = Counter(title for title, _ in self.catalogue.values())
        for movie, (title, genres) in self.catalogue.items():
            tags = [tag for tag in (genres or "").split("|") if tag]
            findings = {
                "no_year": release_year(title) is None,
                "shared_title": title and title_counts[title] > 1,
                "no_tags": not tags,
                "repeated_tag": len(set(tags)) < len(tags),
                "over_eight_tags": len(set(tags)) > 8,
                "unsorted_tags": tags != sorted(tags),
            }
            yield from (
                (movie, finding) for finding, applies in findings.items() if applies
            )

    def training_set_questions(self):
        yield from [("size", "rows", len(self.rows)), ("size", "columns", 6)]
        yield from [
            ("rating_equals", str(stars), sum(row.stars == stars for row in self.rows))
            for stars in (0, 3)
        ]
        yield from [
            ("distinct", f"{entity}s", len(group_rows(self.rows, entity)))
            for entity in ("movie", "user")
        ]
        for genre in ("Drama", "Comedy", "Thriller", "Romance"):
            yield "genre_contains", genre, sum(
                genre in (row.genres or "") for row in self.rows
            )
        yield "top_title", *rank_by_count(
            Counter(row.title for row in self.rows if row.title)
        )[0][1:]
        yield "top_rating", *rank_by_count(
            Counter(f"{row.stars:.1f}" for row in self.rated)
        )[0][1:]

    def exploration_summary(self):
        yield "all", "all", len(self.rated), mean(self.rated)
        for star in range(6):
            group = [row for row in self.rated if int(row.stars) == star]
            yield "whole_star", str(star), len(group), mean(group)
        for dimension, key in {
            "tag": "tag",
            "review_yr": "review",
            "release_yr": "release",
            "age": "age",
        }.items():
            yield from (
                (dimension, None if label is None else str(label), *rest)
                for label, *rest in self._means(key)
            )

    def dataset_summary(self):
        users, movies, genres, years = (
            {getattr(row, key) for row in self.rated} - {None}
            for key in ("user", "movie", "genres", "release")
        )
        yield len(self.rated), mean(self.rated), len(users), len(movies), len(
            genres
        ), min(years), max(years)

    def table_profile(self):
        schema = "user_id bigint, movie_id bigint, rating double, ts bigint, title string, genres string"
        for index, (name, dtype) in enumerate(map(str.split, schema.split(","))):
            yield name, index + 1, dtype, len(self.rows), sum(
                row[index] is None for row in self.rows
            )

    def movie_age_pareto(self):
        ages = rank_by_count(Counter(row.age for row in self.rows))
        for (rank, age, n), running_total in zip(
            ages, accumulate(n for *_, n in ages), strict=True
        ):
            yield age, rank, n, running_total, 100 * n / len(
                self.rows
            ), 100 * running_total / len(self.rows)

    def user_genre_spread(self):
        user_counts = Counter(row.user for row in self.rated)
        means = defaultdict(list)
        for (user, tag), group in group_rows(self.rated, "user", "tag").items():
            is_top = sum(n > user_counts[user] for n in user_counts.values()) < 100
            for cohort in ["all", "top"][: 1 + is_top]:
                means[tag, cohort].append(mean(group))
        return [
            (*key, len(values), fmean(values), stdev(values) if values[1:] else None)
            for key, values in means.items()
        ]

    def rows_absent_from_training(self):
        return [
            row
            for row in self.tables["test_ratings"]
            if row[1:] not in self.tables["ratings"]
        ]

    def prune_users_and_check(self):
        retained = {row.user for row in filter_informative_users(self.rated)}
        train_counts = Counter(row.user for row in self.rated)
        return [
            (user, n, train_counts[user])
            for user, n in Counter(row.user for row in self.test).items()
            if user not in retained
        ]

    def genre_counts_and_means(self):
        ranks = {
            tag: rank
            for rank, tag, _ in rank_by_count(
                {tag: n for tag, n, _ in self._means("tag")}
            )
        }
        return [(*row, ranks[row[0]]) for row in self._means("tag")]

    def mean_by_review_year(self):
        return [
            row for row in self._means("review") if row[0] not in (None, 1995, 2009)
        ]

    def mean_by_release_year(self):
        return self._means("release")

    def mean_by_movie_age(self):
        return self._means("age")

    def user_genre_means(self):
        return [
            (*key, len(group), mean(group))
            for key, group in group_rows(self.rated, "user", "tag").items()
        ]

    def review_year_counts(self):
        return [
            (year, n, rank)
            for rank, year, n in rank_by_count(
                Counter(row.review for row in self.rows if row.review)
            )
        ]

    def rating_distribution(self):
        return [
            (stars, n, rank)
            for rank, stars, n in rank_by_count(
                Counter(row.stars for row in self.rated)
            )
        ]

    def whole_star_distribution(self):
        return Counter(int(row.stars) for row in self.rated).items()

    def stars_by_first_genre(self):
        counts = Counter(
            (row.genres and row.genres.split("|")[0], int(row.stars))
            for row in self.rated
        )
        return [(*key, n) for key, n in counts.items()]

    def genre_combination_counts(self):
        return Counter(row.genres for row in self.rows).items()

    def user_range_distribution(self):
        user_ratings = [
            [row.stars for row in group]
            for group in group_rows(self.rated, "user").values()
        ]
        return Counter(
            max(stars) - min(stars) for stars in user_ratings if len(stars) >= 10
        ).items()

    def movie_popularity_ranking(self):
        for rank, movie, n in rank_by_count(Counter(row.movie for row in self.rows)):
            yield movie, self.catalogue.get(movie, [None])[0], n, rank

    def _partners(self):
        rows_by_user = group_rows(self.rated, "user")
        deviations = defaultdict(dict)
        neighbours = defaultdict(list)
        for (user, movie), group in group_rows(self.rated, "user", "movie").items():
            deviations[movie][user] = mean(group) - mean(rows_by_user[user,])
        for (movie, x), (other, y) in permutations(deviations.items(), 2):
            common_users = x.keys() & y.keys()
            xy, xx, yy = (
                sum(a[user] * b[user] for user in common_users)
                for a, b in [(x, y), (x, x), (y, y)]
            )
            if (
                len(common_users) >= 10
                and min(xx, yy) > 1e-9
                and round(cosine := xy / math.sqrt(xx * yy), 9) > 0
            ):
                neighbours[movie].append(
                    (-round(cosine, 9), other, len(common_users), cosine)
                )
        return neighbours

    def similar_movies(self):
        return [
            (movie, rank, *row[1:])
            for movie, rows in self._partners().items()
            for rank, row in enumerate(sorted(rows)[:10], 1)
        ]

    def neighbourhood_predictions(self):
        neighbours = self._partners()
        seen = group_rows(self.rated, "user", "movie")
        for test_id, *fields in self.tables["test_ratings"]:
            row = self._describe(*fields)
            rated_neighbours = [
                (group, cosine)
                for _, other, _, cosine in neighbours[row.movie]
                if (group := seen[row.user, other])
            ]
            residuals = [
                mean(group) - self.model.raw_baseline(group[0])
                for group, _ in rated_neighbours
            ]
            adjustment = (
                fmean(residuals, [cosine for _, cosine in rated_neighbours])
                if rated_neighbours
                else 0
            )
            is_known = self.model.knowing_both([row])
            yield test_id, len(rated_neighbours), (
                min(self.model.raw_baseline(row) + adjustment, 5.0)
                if is_known
                else None
            )

    def point_in_time_training_set(self):
        timestamped = [row for row in self.rated if row.ts is not None]
        for row in timestamped:
            history = [other for other in timestamped if other.ts < row.ts]
            movie_history = [other for other in history if other.movie == row.movie]
            user_history = [other for other in history if other.user == row.user]
            mu, movie_mean, user_mean = (
                mean(rows) if rows else None
                for rows in (history, movie_history, user_history)
            )
            genre_effect = fmean(
                [
                    mean(group) - mu
                    for (tag,), group in group_rows(user_history, "tag").items()
                    if tag in row.tags
                ]
                or [0]
            )
            pred = min(movie_mean + genre_effect, 5.0) if movie_history else None
            yield *row[:4], mu, len(movie_history), movie_mean, len(
                user_history
            ), user_mean, genre_effect, pred

    def feed_drift_report(self):
        def entropy(probabilities):
            return -sum(prob * math.log2(prob) for prob in probabilities if prob)

        rows_by_week = defaultdict(list)
        for _, *fields, received_ts in {
            event for event in self.tables["rating_feed"] if event[3] is not None
        }:
            day = datetime.fromtimestamp(received_ts, timezone.utc).date()
            rows_by_week[day - timedelta(day.weekday())].append(self._describe(*fields))
        for week, rows in rows_by_week.items():
            for dimension, key in {
                "rating": "stars",
                "movie": "movie",
                "age": "age",
                "tag": "tag",
            }.items():
                current, baseline = (
                    Counter({k: len(v) for k, v in group_rows(dataset, key).items()})
                    for dataset in (rows, self.rated)
                )
                p, q = (
                    [counts[label] / counts.total() for label in current | baseline]
                    for counts in (current, baseline)
                )
                divergence = (
                    entropy(map(fmean, zip(p, q, strict=True)))
                    - (entropy(p) + entropy(q)) / 2
                )
                yield week, dimension, current.total(), sum(
                    current[label] for label in current.keys() - baseline.keys()
                ), divergence

    def effect_user_genre(self):
        return [
            (*key, len(group), self.model.taste[key])
            for key, group in group_rows(self.rated, "user", "tag").items()
        ]

    def predict_user_genre_models(self):
        for test_id, *fields in self.tables["test_ratings"]:
            row = self._describe(*fields)
            effects = [
                self.model.taste[row.user, tag]
                for tag in row.tags
                if (row.user, tag) in self.model.taste
            ]
            terms, is_known = (
                math.fsum(effects),
                fmean(effects or [0]),
            ), self.model.knowing_movie([row])
            preds = [
                min(self.model.movie_mean(row) + term, 5.0) if is_known else None
                for term in terms
            ]
            yield test_id, len(effects), *terms, *preds

    def study_from_stored_split(self):
        parsed = parse_raw_files(
            self.tables["rating_lines"], self.tables["movie_lines"]
        )
        training, validation = train_validation_split(
            ReferenceQueries(self.tables | parsed).rated
        )
        model = ReferenceModel(training)
        for name, rows in {"training": training, "validation": validation}.items():
            users, movies, genres, years = (
                {getattr(row, key) for row in rows} - {None}
                for key in ("user", "movie", "genres", "release")
            )
            distinct_counts = (len(users), len(movies), len(genres))
            longest_genres = max(sorted(genres), key=len)
            yield name, len(rows), mean(rows), *distinct_counts, longest_genres, min(
                years
            ), max(years), rmse(rows, model.final)

    def evaluate_recommendations(self):
        seen = group_rows(self.rated, "user", "movie")
        popularity = Counter(row.movie for row in self.rated)
        relevant_rows = [
            row
            for row in self.test
            if row.stars >= 4 and (row.user,) in self.model.user and row[:2] not in seen
        ]
        scorers = {
            "final": lambda row: round(self.model.raw_final(row), 9),
            "popular": lambda row: popularity[row.movie],
        }
        for method, score in scorers.items():
            recommended_movies, user_metrics = set(), []
            for (user,), group in group_rows(relevant_rows, "user").items():
                candidates = [
                    movie
                    for movie, n in popularity.items()
                    if n >= 10 and (user, movie) not in seen
                ]
                top_k = rank_by_count(
                    {
                        movie: score(self._describe(user, movie, None, None))
                        for movie in candidates
                    }
                )[:10]
                recommended_movies.update(movie for _, movie, _ in top_k)
                relevant_movies = {row.movie for row in group}
                gains = [
                    1 / math.log2(rank + 1)
                    for rank, movie, _ in top_k
                    if movie in relevant_movies
                ]
                idcg = sum(
                    1 / math.log2(index + 2)
                    for index in range(min(10, len(relevant_movies)))
                )
                user_metrics.append(
                    (
                        len(gains),
                        len(gains) / 10,
                        len(gains) / len(relevant_movies),
                        sum(gains) / idcg,
                    )
                )
            hits, *ranking_metrics = zip(*user_metrics, strict=True)
            yield method, len(user_metrics), sum(hits), len(recommended_movies), *map(
                fmean, ranking_metrics
            )
