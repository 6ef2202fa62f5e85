"""DuckDB SQL for the final tables of :mod:`modelyard.streaming.totals`."""

from modelyard.jobs.ratings_sql import RATING_TIME_OF_DAY

STREAM_VIEWER_RATING_TOTALS = """
SELECT user_id, count(*) AS n_ratings, min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""

STREAM_TIME_OF_DAY_COUNTS = f"""
SELECT floor(rated_at / 86400)::BIGINT * 86400 AS day_start, time_of_day, count(*) AS n_ratings,
       avg(rating) AS mean_rating
FROM ({RATING_TIME_OF_DAY}) WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2
"""
