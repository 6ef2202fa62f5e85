"""DuckDB SQL equivalents of the queries in :mod:`modelyard.jobs.rentals`."""

from modelyard.jobs.common_sql import draw, histogram_sql
from modelyard.sources.schemas import RENTAL_CODES, RENTAL_MEASURES


def encoded_hours_cte(min_count: int) -> str:
    """Build the CTEs for ``hours (record_id, cnt, plain, x)`` and the ``levels`` used for one-hot encoding in ``x``."""
    return f"""
    complete AS MATERIALIZED (
        SELECT * FROM (
            SELECT record_id, cnt, [{", ".join(RENTAL_CODES)}] AS codes, [{", ".join(RENTAL_MEASURES)}] AS measures
            FROM hourly_rentals
        ) WHERE cnt >= {min_count} AND list_count(codes) = 8 AND len([m FOR m IN measures IF isfinite(m)]) = 4
    ),
    levels AS (
        SELECT block, {list(RENTAL_CODES)}[block] AS field, level,
               (row_number() OVER (ORDER BY block, level) - 1)::INT AS position
        FROM (SELECT DISTINCT unnest(range(1, 9)) AS block, unnest(codes) AS level FROM complete)
    ),
    hours AS MATERIALIZED (
        SELECT record_id, cnt, codes::DOUBLE[] || measures AS plain,
               list((codes[block] = level)::DOUBLE ORDER BY position) || measures AS x
        FROM complete, levels GROUP BY record_id, cnt, codes, measures
    )
    """


RENTAL_FEATURES = f"""
WITH {encoded_hours_cte(0)} SELECT record_id, cnt::DOUBLE AS label, x AS linear_features, plain AS tree_features FROM hours
"""

RENTAL_CODE_DICTIONARIES = f"""
WITH {encoded_hours_cte(0)}
SELECT field, level, position - min(position) OVER code AS level_idx, min(position) OVER code AS block_offset, position
FROM levels WINDOW code AS (PARTITION BY block)
"""

RENTAL_TARGET_HISTOGRAMS = f"""
SELECT 'raw' AS target, * FROM ({histogram_sql("SELECT cnt AS v FROM hourly_rentals", 40, "n_rows")})
UNION ALL SELECT 'log', * FROM ({histogram_sql("SELECT ln(cnt) AS v FROM hourly_rentals WHERE cnt > 0", 40, "n_rows")})
UNION ALL SELECT 'sqrt', * FROM ({histogram_sql("SELECT sqrt(cnt) AS v FROM hourly_rentals WHERE cnt >= 0", 40, "n_rows")})
"""

RENTAL_HOLDOUT_SPLIT = f"""
SELECT record_id, row_number() OVER (ORDER BY record_id) - 1 AS row_idx,
       CASE WHEN {draw(42, "record_id")} < 0.2 THEN 'test' ELSE 'train' END AS split
FROM hourly_rentals
"""
