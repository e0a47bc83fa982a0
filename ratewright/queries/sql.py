"""Common table expressions (CTEs) and SQL fragments shared by the queries, in DuckDB's dialect."""

REVIEW_YEAR = "CAST(year(DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER)) AS INTEGER)"
PAIR_HASH = "md5('1:' || user_id || ':' || movie_id)"
FOUR_AGE_BUCKETS = """CASE WHEN movie_age <= 20 THEN '0-20' WHEN movie_age <= 35 THEN '21-35'
     WHEN movie_age <= 60 THEN '36-60' WHEN movie_age <= 100 THEN '61+' END"""


def capped(expr: str) -> str:
    """Return SQL that caps `expr` at the maximum rating of 5, preserving nulls."""
    return f"CASE WHEN {expr} > 5 THEN 5 ELSE {expr} END"


def rmse(prediction: str) -> str:
    """Return SQL for the root mean squared error of a prediction against `rating`."""
    return f"sqrt(avg(pow({prediction} - rating, 2)))"


def holdout(source: str, tiebreak: str) -> str:
    """Build the `drawn` CTE: the rows of `source` with their stratum and holdout flag."""
    return f"""
breaks AS (SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS value FROM {source}),
strata AS (
    SELECT rating, CAST(greatest(1, count(*) FILTER (value < rating)) AS INTEGER) AS stratum
    FROM (SELECT DISTINCT rating FROM {source} WHERE rating IS NOT NULL), breaks GROUP BY rating),
drawn AS (
    SELECT *, stratum IS NOT NULL AND row_number() OVER (PARTITION BY stratum ORDER BY {PAIR_HASH}, {tiebreak})
              <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS held_out
    FROM {source} LEFT JOIN strata USING (rating))"""


def _featured(source: str) -> str:
    return f"""
    SELECT *, CASE WHEN review_yr < release_yr THEN 0 ELSE review_yr - release_yr END AS movie_age
    FROM (SELECT *, CAST(floor(rating) AS INTEGER) AS whole_star, {REVIEW_YEAR} AS review_yr
          FROM {source} LEFT JOIN catalogue USING (movie_id))"""


PARSED_RATINGS = r"""
rating_fields AS (
    SELECT line_id, string_split(rtrim(line, chr(13)), '::') AS f FROM rating_lines
    WHERE regexp_full_match(line, '[0-9]{1,18}::[0-9]{1,18}::[0-9](\.[05])?::[0-9]{1,10}\r?')),
parsed_ratings AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
           TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
    FROM rating_fields WHERE TRY_CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5)"""

PARSED_MOVIES = """
parsed_movies AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS movie_id, coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres,
           line_id = min(line_id) OVER (PARTITION BY TRY_CAST(f[1] AS BIGINT)) AS is_first
    FROM (SELECT line_id, string_split(rtrim(line, chr(13)), '::') AS f FROM movie_lines)
    WHERE regexp_full_match(f[1], '[0-9]{1,18}'))"""

LOG_HOLDOUT = holdout("ratings", "user_id, movie_id, rating, ts NULLS FIRST")

REPAIRED = """
repaired AS (
    SELECT *, held_out AND user_id IN (SELECT user_id FROM drawn WHERE NOT held_out AND rating IS NOT NULL)
              AND movie_id IN (SELECT movie_id FROM drawn WHERE NOT held_out AND rating IS NOT NULL) AS is_validation
    FROM drawn),
training AS (SELECT user_id, movie_id, rating, ts FROM repaired WHERE NOT is_validation),
validation AS (SELECT user_id, movie_id, rating, ts FROM repaired WHERE is_validation)"""

FLAGGED_TEST_RATINGS = """
marked_tests AS (
    SELECT *, user_id IN (SELECT user_id FROM ratings WHERE rating IS NOT NULL)
              AND movie_id IN (SELECT movie_id FROM ratings WHERE rating IS NOT NULL) AS known
    FROM test_ratings)"""

# Defines `pairs`: all movie pairs that meet the co-rating and similarity thresholds, in both directions.
SIMILAR_PAIRS = """
deviations AS (
    SELECT DISTINCT user_id, movie_id,
           avg(rating) OVER (PARTITION BY user_id, movie_id) - avg(rating) OVER (PARTITION BY user_id) AS d
    FROM ratings WHERE rating IS NOT NULL),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_common,
           sum(a.d * b.d) / sqrt(sum(a.d * a.d) * sum(b.d * b.d)) AS similarity
    FROM deviations a JOIN deviations b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
    HAVING count(*) >= 10 AND least(sum(a.d * a.d), sum(b.d * b.d)) > 1e-9 AND round(similarity, 9) > 0)"""

# Requires `movies` and `training`.
FEATURES = rf"""
catalogue AS (
    SELECT *, TRY_CAST(regexp_extract(title, '([0-9]{{4}})\)$', 1) AS INTEGER) AS release_yr FROM movies),
movie_tags AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''),
featured AS ({_featured("training")}),
rated AS (SELECT * FROM featured WHERE rating IS NOT NULL),
tagged AS (SELECT * FROM rated JOIN movie_tags USING (movie_id)),
users AS (
    SELECT user_id, count(*) AS n, min(rating) AS min_rating, max(rating) AS max_rating,
           CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS place,
           count(*) >= 10 AS is_active, max(rating) - min(rating) <= 1 AS is_low_range
    FROM rated GROUP BY user_id),
pruned AS (SELECT * FROM rated WHERE user_id IN (SELECT user_id FROM users WHERE is_active AND NOT is_low_range))"""

_EFFECT = "count(*) AS n, avg(rating) - (SELECT mu FROM overall) AS effect"

# Requires `movies`, `training` and `validation`.
MODELS = f"""{FEATURES},
overall AS (SELECT avg(rating) AS mu FROM rated),
movie_effects AS (SELECT movie_id, {_EFFECT} FROM rated GROUP BY movie_id),
user_effects AS (SELECT user_id, {_EFFECT} FROM rated GROUP BY user_id),
release_effects AS (SELECT release_yr AS level, {_EFFECT} FROM rated GROUP BY level),
review_effects AS (SELECT review_yr AS level, {_EFFECT} FROM rated GROUP BY level),
age_effects AS (SELECT movie_age AS level, {_EFFECT} FROM rated GROUP BY level),
tag_effects AS (SELECT genre, {_EFFECT} FROM tagged GROUP BY genre),
user_tag_effects AS (SELECT user_id, genre, {_EFFECT} FROM tagged GROUP BY user_id, genre),
genre_terms AS (
    SELECT movie_id, count(*) AS n, sum(effect) AS total, avg(effect) AS mean
    FROM movie_tags JOIN tag_effects USING (genre) GROUP BY movie_id),
pair_tastes AS (
    SELECT * FROM (SELECT DISTINCT user_id, movie_id FROM validation)
    JOIN movie_tags USING (movie_id) JOIN user_tag_effects USING (user_id, genre)),
taste_terms AS (
    SELECT user_id, movie_id, count(*) AS n, sum(effect) AS total, avg(effect) AS mean
    FROM pair_tastes GROUP BY user_id, movie_id),
terms AS (
    SELECT v.*, (SELECT mu FROM overall) AS mu, m.n AS movie_n, u.n AS user_n,
           m.effect AS b_movie, u.effect AS b_user, y.effect AS b_release, r.effect AS b_review, a.effect AS b_age,
           coalesce(g.total, 0) AS b_genre_sum, g.mean AS b_genre_mean,
           coalesce(t.n, 0) AS n_matched, coalesce(t.total, 0) AS b_taste_sum, coalesce(t.mean, 0) AS b_taste_mean
    FROM ({_featured("validation")}) v
    LEFT JOIN movie_effects m ON m.movie_id = v.movie_id
    LEFT JOIN user_effects u ON u.user_id = v.user_id
    LEFT JOIN release_effects y ON y.level IS NOT DISTINCT FROM v.release_yr
    LEFT JOIN review_effects r ON r.level IS NOT DISTINCT FROM v.review_yr
    LEFT JOIN age_effects a ON a.level IS NOT DISTINCT FROM v.movie_age
    LEFT JOIN genre_terms g ON g.movie_id = v.movie_id
    LEFT JOIN taste_terms t ON t.user_id = v.user_id AND t.movie_id = v.movie_id),
scored AS (
    SELECT *, {capped("mu + b_movie + b_user")} AS baseline, {capped("mu + b_movie + b_taste_mean")} AS final
    FROM terms)"""

# Features and models, fitted on the rating log and applied to the test ratings.
WITH_LOG = f"WITH training AS (SELECT * FROM ratings), validation AS (SELECT * FROM test_ratings), {MODELS}"

# Features and models for the parsed raw lines, using a holdout split with cold-start rows moved back to training.
WITH_RAW_FILES = f"""WITH {PARSED_RATINGS}, {PARSED_MOVIES},
movies AS (SELECT movie_id, title, genres FROM parsed_movies WHERE is_first),
{holdout("parsed_ratings", "line_id")}, {REPAIRED}, {MODELS}"""

# Features of the deduplicated feed.
WITH_FEED = f"WITH training AS (SELECT DISTINCT * FROM rating_feed), {FEATURES}"

# Models fitted on the rating log and applied to the deduplicated feed.
WITH_SCORED_FEED = f"""WITH training AS (SELECT * FROM ratings),
validation AS (SELECT DISTINCT * FROM rating_feed), {MODELS}"""

# Models fitted on the union of the rating log and the deduplicated feed.
WITH_LOG_AND_FEED = f"""WITH training AS (
    SELECT * FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, ts FROM (SELECT DISTINCT * FROM rating_feed)),
validation AS (SELECT * FROM test_ratings), {MODELS}"""

# Requires `FEATURES`. Defines `pair_terms`: the model terms per user-movie pair, fitted both with the pair's
# ratings left out (count `k`, sum `s`) and on all ratings (`k` = 0).
PAIR_TERMS = """
removals AS (
    SELECT *, ((SELECT sum(rating) FROM rated) - s) / nullif((SELECT count(*) FROM rated) - k, 0) AS mu
    FROM (SELECT user_id, movie_id, unnest([0, count(*)]) AS k, unnest([0, sum(rating)]) AS s
          FROM rated GROUP BY user_id, movie_id)),
remaining_tastes AS (
    SELECT user_id, movie_id, k, sum((total - s) / (n - k) - mu) AS total, avg((total - s) / (n - k) - mu) AS mean
    FROM removals JOIN movie_tags USING (movie_id)
    JOIN (SELECT user_id, genre, count(*) AS n, sum(rating) AS total FROM tagged GROUP BY ALL) USING (user_id, genre)
    WHERE n > k GROUP BY user_id, movie_id, k),
pair_terms AS MATERIALIZED (
    SELECT user_id, movie_id, k, s, mu, m.n - k AS movie_n, u.n - k AS user_n,
           (m.total - s) / nullif(m.n - k, 0) - mu AS b_movie,
           (u.total - s) / nullif(u.n - k, 0) - mu AS b_user,
           coalesce(t.total, 0) AS b_taste_sum, coalesce(t.mean, 0) AS b_taste_mean
    FROM removals
    JOIN (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM rated GROUP BY ALL) m USING (movie_id)
    JOIN (SELECT user_id, count(*) AS n, sum(rating) AS total FROM rated GROUP BY ALL) u USING (user_id)
    LEFT JOIN remaining_tastes t USING (user_id, movie_id, k))"""

# Requires `FEATURES`. Defines `gaps` (each user's genre means minus their overall mean) and `variances`
# (the preference and noise variance components per genre).
TASTE_VARIANCES = """
gaps AS (
    SELECT user_id, genre, n, scatter, CASE WHEN n < own_n THEN mean - own_mean END AS gap,
           CASE WHEN n < own_n THEN 1 / n - 1 / own_n END AS noise_share
    FROM (SELECT user_id, genre, count(*) AS n, avg(rating) AS mean, count(*) * var_pop(rating) AS scatter
          FROM tagged GROUP BY ALL)
    JOIN (SELECT user_id, count(*) AS own_n, avg(rating) AS own_mean FROM rated GROUP BY ALL) USING (user_id)),
variances AS (
    SELECT * EXCLUDE (rest), CASE WHEN rest < 1e-12 THEN 0 ELSE rest END AS taste_variance
    FROM (SELECT genre, count(gap) AS n_users, avg(gap) AS mean_gap,
                 sum(scatter) / nullif(sum(n - 1), 0) AS noise_variance,
                 var_samp(gap) - noise_variance * avg(noise_share) AS rest
          FROM gaps GROUP BY genre))"""


def activity_band(n: str) -> str:
    """Return SQL that buckets the rating count `n` into an activity band, treating null as zero."""
    return f"CASE WHEN {n} >= 100 THEN '100+' WHEN {n} >= 10 THEN '10-99' WHEN {n} > 0 THEN '1-9' ELSE '0' END"


def prediction(model: str) -> str:
    """Return SQL for a model's capped prediction over the `terms` CTE; `model` is a `+`-separated list of terms."""
    terms = [] if model == "mean" else [f"b_{term}" for term in model.split("+")]
    return capped(" + ".join(["mu", *terms]))


def predictions(models: dict[str, str]) -> str:
    """Build a select list of predictions from a mapping of column name to model."""
    return ", ".join(f"{prediction(model)} AS {name}" for name, model in models.items())


def comparison(model_titles: dict[str, str]) -> str:
    """Build a query that returns one row of validation metrics per model, labelled with its title."""
    return " UNION ALL ".join(
        f"""
SELECT '{title}' AS model, count(*) AS n, count(*) - count(pred) AS n_missing, {rmse("pred")} AS rmse_scored,
       CASE WHEN count(*) = count(pred) THEN {rmse("pred")} END AS rmse
FROM (SELECT rating, {prediction(model)} AS pred FROM terms WHERE rating IS NOT NULL)"""
        for model, title in model_titles.items()
    )


def bins(n_bins: int) -> str:
    """Build the CTEs `binned` (rated rows with their histogram bin) and `bins` (every bin with its centre).

    Ratings are doubled to make them integers, so that the ceiling can be computed with integer division.
    """
    return f"""
span AS (SELECT min(rating) AS low, CAST(2 * (max(rating) - min(rating)) AS INTEGER) AS steps FROM rated),
binned AS (
    SELECT rated.*, CASE WHEN steps = 0 THEN 0
                         ELSE (CAST(4 * rating AS INTEGER) * {n_bins - 1} + steps - 1) // (2 * steps) END AS bin
    FROM rated, span),
bins AS (
    SELECT CAST(bin AS INTEGER) AS bin, CASE WHEN steps = 0 THEN low ELSE bin * steps / {2 * (n_bins - 1)} END AS centre
    FROM (SELECT unnest(generate_series(min(bin), max(bin))) AS bin FROM binned), span)"""


def trends(source: str) -> str:
    """Build the `trends` CTE: a quadratic LOESS fit of the yearly means per genre in `source`, using Gram-Schmidt."""
    return f"""
points AS (
    SELECT genre, release_yr, avg(rating) AS y FROM {source} WHERE release_yr IS NOT NULL GROUP BY genre, release_yr),
grid AS (
    SELECT genre, n, CAST(i AS INTEGER) AS grid_index, low + (high - low) * i / 79 AS x
    FROM (SELECT genre, count(*) AS n, min(release_yr) AS low, max(release_yr) AS high FROM points GROUP BY genre),
         range(80) steps(i)
    WHERE n >= 10),
radii AS (
    SELECT genre, grid_index, x, list_sort(list(abs(release_yr - x)))[3 * n // 4] AS h
    FROM grid JOIN points USING (genre) GROUP BY genre, grid_index, x, n),
weighted AS (
    SELECT genre, grid_index, x, y, release_yr - x AS u, pow(1 - pow(abs(u) / h, 3), 3) AS w
    FROM radii JOIN points USING (genre) WHERE abs(release_yr - x) < h
    UNION ALL SELECT genre, grid_index, x, NULL, 0, 0 FROM radii),
linear AS (
    SELECT *, u - sum(w * u) OVER cell / sum(w) OVER cell AS p, y - sum(w * y) OVER cell / sum(w) OVER cell AS dy
    FROM weighted WINDOW cell AS (PARTITION BY genre, grid_index)),
quadratic AS (
    SELECT *, p * p - sum(w * p * p) OVER cell / sum(w) OVER cell
              - p * sum(w * p * p * p) OVER cell / sum(w * p * p) OVER cell AS q
    FROM linear WINDOW cell AS (PARTITION BY genre, grid_index)),
trends AS (
    SELECT genre, grid_index, x,
           sum(w * y) / sum(w) + sum(w * dy * p) / sum(w * p * p) * max(p) FILTER (y IS NULL)
           + sum(w * dy * q) / sum(w * q * q) * max(q) FILTER (y IS NULL) AS trend
    FROM quadratic GROUP BY genre, grid_index, x)"""
