"""DuckDB SQL for the results of :mod:`modelyard.jobs.pages`."""

from modelyard.jobs.common_sql import parse_decimal_sql, draw

USABLE_PAGES_CTE = f"""
unquoted AS (
    SELECT page_id, coalesce(replace(category, '"', ''), '?') AS category,
           CASE replace(label, '"', '') WHEN '0' THEN 0 WHEN '1' THEN 1 END AS label,
           [replace(f, '"', '') FOR f IN features] AS texts
    FROM page_records
),
scorable AS MATERIALIZED (
    SELECT * FROM (
        SELECT *, [CASE WHEN f = '?' THEN 0 ELSE {parse_decimal_sql("trim(f, ' ')")} END FOR f IN texts] AS features FROM unquoted
    ) WHERE len(features) = 22 AND list_count(features) = 22
),
usable AS MATERIALIZED (SELECT page_id, category, label, features FROM scorable WHERE label IS NOT NULL),
cells AS (SELECT page_id, label, unnest(range(22))::INT AS feature_idx, unnest(features) AS v FROM usable)
"""


def standardized_examples_cte(
    pages_table: str, is_train: str, with_category: bool = True
) -> str:
    """Build the ``examples (page_id, y, is_train, x)`` CTE, fitting encoding and scaling on the ``is_train`` rows."""
    return f"""
    marked AS (SELECT *, {is_train} AS is_train FROM {pages_table}),
    encoded AS (
        SELECT page_id, label, is_train, unnest(range(len(raw))) AS j, unnest(raw) AS v
        FROM (
            SELECT *, [(level = category)::DOUBLE FOR level IN levels] || features AS raw
            FROM marked, (
                SELECT coalesce(list_sort(list_distinct(list(category))), []) AS levels
                FROM marked WHERE is_train AND {with_category}
            )
        )
    ),
    moments AS (
        SELECT j, avg(v) AS mean, stddev_samp(v) AS deviation, min(v) < max(v) AS varies
        FROM encoded WHERE is_train GROUP BY j
    ),
    examples AS MATERIALIZED (
        SELECT page_id, label AS y, is_train,
               list(CASE WHEN varies THEN (v - mean) / deviation ELSE 0 END ORDER BY j) AS x
        FROM encoded JOIN moments USING (j) GROUP BY page_id, label, is_train
    )
    """


PAGE_FEATURES = f"WITH {USABLE_PAGES_CTE} SELECT *, [greatest(v, 0) FOR v IN features] AS clipped FROM usable"

UNUSABLE_PAGES = f"""
WITH {USABLE_PAGES_CTE}
SELECT page_id, label IS NULL AS bad_label, page_id NOT IN (SELECT page_id FROM scorable) AS bad_features
FROM unquoted WHERE page_id NOT IN (SELECT page_id FROM usable)
"""

PAGE_FEATURE_SUMMARY = f"""
WITH {USABLE_PAGES_CTE}
SELECT feature_idx, count(*) AS n_rows, avg(v) AS mean_value, min(v) AS min_value, max(v) AS max_value,
       coalesce(var_samp(v), 0) AS variance, count(*) FILTER (v <> 0) AS n_nonzero
FROM cells GROUP BY feature_idx
"""

PAGE_FEATURES_STANDARDIZED = f"""
WITH {USABLE_PAGES_CTE}, {standardized_examples_cte("usable", "true")} SELECT page_id, y AS label, x AS scaled FROM examples
"""

PAGE_FEATURES_UNIT_NORM = f"""
WITH {USABLE_PAGES_CTE}
SELECT page_id, norm, [CASE WHEN norm > 0 THEN v / norm ELSE 0 END FOR v IN features] AS unit
FROM (SELECT *, sqrt(list_sum([v * v FOR v IN features])) AS norm FROM usable)
"""

SCORE_CURVE_AREAS = f"""
WITH {USABLE_PAGES_CTE},
points AS (
    SELECT feature_idx, v, sum(sum(label)) OVER down / sum(count(*)) OVER down AS prec,
           sum(sum(label)) OVER down / nullif(sum(sum(label)) OVER feature, 0) AS tpr,
           sum(sum(1 - label)) OVER down / nullif(sum(sum(1 - label)) OVER feature, 0) AS fpr
    FROM cells GROUP BY feature_idx, v
    WINDOW feature AS (PARTITION BY feature_idx), down AS (PARTITION BY feature_idx ORDER BY v DESC)
),
strips AS (
    SELECT feature_idx, (fpr - lag(fpr, 1, 0) OVER down) * (tpr + lag(tpr, 1, 0) OVER down) / 2 AS roc,
           (tpr - lag(tpr, 1, 0) OVER down) * (prec + lag(prec, 1, prec) OVER down) / 2 AS pr
    FROM points WINDOW down AS (PARTITION BY feature_idx ORDER BY v DESC)
)
SELECT feature_idx, count(*) AS n_thresholds, sum(roc) AS roc_auc, sum(pr) FILTER (roc IS NOT NULL) AS pr_auc
FROM strips GROUP BY feature_idx
"""

PAGE_RANDOM_SPLIT = f"""
SELECT page_id, {draw(123, "page_id")} AS draw, CASE WHEN draw < 0.6 THEN 'train' ELSE 'test' END AS split
FROM page_records
"""
