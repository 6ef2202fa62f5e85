"""Brute-force DuckDB reference queries for :mod:`modelyard.jobs.embeddings`."""

_VECTORS_CTE = """
vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v, label FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
viewer_vectors AS (SELECT * FROM vectors WHERE vec_id % 2 = 0),
item_vectors AS (SELECT * FROM vectors WHERE vec_id % 2 <> 0),
rankings AS (
    SELECT a.vec_id AS user_id, b.vec_id AS item_id, list_dot_product(a.v, b.v) AS score, a.label = b.label AS is_hit,
           row_number() OVER (PARTITION BY a.vec_id ORDER BY score DESC, b.vec_id)::INT AS rank
    FROM viewer_vectors AS a, item_vectors AS b
)
"""

FACTOR_TOP_ITEMS = f"WITH {_VECTORS_CTE} SELECT user_id, rank, item_id, score FROM rankings WHERE rank <= 10"

FACTOR_NEIGHBOURS = f"""
WITH {_VECTORS_CTE},
sized AS (SELECT *, sqrt(list_sum([x * x FOR x IN v])) AS size FROM vectors WHERE size > 0),
pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_dot_product(a.v, b.v) / a.size / b.size AS cosine
    FROM sized AS a JOIN sized AS b ON a.vec_id <> b.vec_id
)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, neighbour_id)::INT AS rank,
       neighbour_id, cosine
FROM pairs QUALIFY rank <= 10
"""

FACTOR_RANKING_MAP = f"""
WITH {_VECTORS_CTE},
hits AS (
    SELECT user_id, rank, row_number() OVER (PARTITION BY user_id ORDER BY rank) / rank AS share
    FROM rankings WHERE is_hit
),
precisions AS (
    SELECT user_id AS vec_id, avg(share) AS ap_full,
           coalesce(sum(share) FILTER (rank <= 10), 0) / least(count(*), 10) AS ap_10,
           coalesce(sum(share) FILTER (rank <= 2000), 0) / least(count(*), 2000) AS ap_2000
    FROM hits GROUP BY user_id
)
SELECT count(*) AS n_viewers, (SELECT count(*) FROM item_vectors) AS n_items, avg(coalesce(ap_10, 1)) AS map_10,
       avg(coalesce(ap_2000, 1)) AS map_2000, avg(coalesce(ap_full, 0)) AS map_full
FROM viewer_vectors LEFT JOIN precisions USING (vec_id)
"""

NEAREST_CENTRES = f"""
WITH {_VECTORS_CTE},
entries AS (SELECT vec_id, label, unnest(range(64)) AS j, unnest(v) AS x FROM vectors),
centres AS (SELECT label AS cluster, j, avg(x) AS c FROM entries WHERE label IS NOT NULL GROUP BY ALL),
nearest AS (
    SELECT vec_id, cluster, sum((x - c) ** 2) AS distance FROM entries JOIN centres USING (j) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT *, sum(distance) OVER () AS total_cost FROM nearest
"""

MATRIX_CSV_EXCHANGE = f"""
WITH {_VECTORS_CTE} SELECT vec_id, unnest(range(64))::INT AS col_idx, unnest(v) AS entry FROM vectors
"""
