"""DuckDB SQL equivalents of the :mod:`modelyard.jobs.ratings` queries."""

from modelyard.jobs.common_sql import histogram_sql

_TITLES = "(SELECT DISTINCT movie_id, title FROM movies)"

RATING_PROFILE = """
SELECT count(*) AS n_ratings, (SELECT count(*) FROM ratings WHERE rating IS NULL) AS n_skipped,
       count(DISTINCT user_id) AS n_viewers, count(DISTINCT movie_id) AS n_movies,
       min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating,
       median(rating::DOUBLE) AS median_rating, stddev_pop(rating) AS stddev_rating,
       n_ratings / nullif(n_viewers, 0) AS ratings_per_viewer, n_ratings / nullif(n_movies, 0) AS ratings_per_movie
FROM ratings WHERE rating IS NOT NULL
"""

RATING_VALUE_SHARES = """
SELECT rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
"""

VIEWER_ACTIVITY_HISTOGRAM = histogram_sql(
    "SELECT count(*) AS v FROM ratings WHERE rating IS NOT NULL GROUP BY user_id",
    200,
    "n_viewers",
)

RATING_TIME_OF_DAY = """
SELECT user_id, movie_id, rating, rated_at, hour(make_timestamp(rated_at * 1000000))::INT AS hour_of_day,
       CASE WHEN hour_of_day < 7 OR hour_of_day = 23 THEN 'night' WHEN hour_of_day < 12 THEN 'morning'
            WHEN hour_of_day < 14 THEN 'lunch' WHEN hour_of_day < 18 THEN 'afternoon'
            WHEN hour_of_day < 23 THEN 'evening' END AS time_of_day
FROM ratings
"""

VIEWER_HISTORIES = """
SELECT user_id, chunk, list(movie_id ORDER BY movie_id) AS movie_ids, n_ratings
FROM (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS n_ratings,
           ((row_number() OVER (PARTITION BY user_id ORDER BY movie_id) - 1) // 10000)::INT AS chunk
    FROM ratings WHERE rating IS NOT NULL
)
GROUP BY user_id, chunk, n_ratings
"""

VIEWER_RATING_LOOKUP = f"""
SELECT movie_id, title, rating, rated_at FROM ratings LEFT JOIN {_TITLES} USING (movie_id) WHERE user_id = 789
"""

VIEWER_TOP_RATED = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id)::INT AS rank,
       movie_id, rating, title
FROM ratings LEFT JOIN {_TITLES} USING (movie_id) WHERE rating IS NOT NULL QUALIFY rank <= 10
"""
