"""DuckDB SQL equivalents of the :mod:`modelyard.jobs.recommend` queries that do not require a fitted model."""

VIEWER_AVERAGE_PRECISION = """
WITH watched AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating IS NOT NULL),
chart AS (SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank FROM watched GROUP BY 1),
hits AS (
    SELECT user_id, rank, row_number() OVER (PARTITION BY user_id ORDER BY rank) / rank AS share
    FROM watched JOIN chart USING (movie_id)
)
SELECT user_id, count(*) AS n_truth,
       coalesce(sum(share) FILTER (rank <= 10), 0) / least(count(*), 10) AS ap_10,
       coalesce(sum(share) FILTER (rank <= 2000), 0) / least(count(*), 2000) AS ap_2000,
       avg(share) AS ap_full
FROM hits GROUP BY user_id
"""
