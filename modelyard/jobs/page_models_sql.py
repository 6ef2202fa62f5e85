"""DuckDB SQL for the results of :mod:`modelyard.jobs.page_models`, excluding decision trees."""

from modelyard.jobs.common_sql import GRADIENT_DESCENT_CTE, draw
from modelyard.jobs.pages_sql import USABLE_PAGES_CTE, standardized_examples_cte


def linear_fit_sql(
    examples_cte: str,
    param_grid_sql: str = "VALUES ('', 10, 1, 0)",
    loss: str = "logistic",
) -> str:
    """Build a WITH clause ending in ``scored`` that fits one model per ``(sweep, rounds, step, l2)`` grid row."""
    return f"""
    WITH RECURSIVE {USABLE_PAGES_CTE}, {examples_cte},
    settings AS MATERIALIZED (
        SELECT row_number() OVER () AS model, sweep, '{loss}' AS loss, rounds, step::DOUBLE AS step,
               l2::DOUBLE AS l2, 0 AS l1, false AS intercept
        FROM ({param_grid_sql}) AS grid(sweep, rounds, step, l2)
    ),
    {GRADIENT_DESCENT_CTE}
    """


def _classification_metrics_sql(predictions_sql: str) -> str:
    return f"""
    SELECT name, n_rows, tp, fp, fn, tn, (tp + tn) / n_rows AS accuracy, (r + tn / nullif(fp + tn, 0)) / 2 AS roc_auc,
           CASE WHEN s < 1 THEN r * p + (1 - r) * (p + s) / 2 END AS pr_auc
    FROM (
        SELECT name, count(*) AS n_rows, count(*) FILTER (y = 1 AND lasting) AS tp,
               count(*) FILTER (y = 0 AND lasting) AS fp, count(*) FILTER (y = 1 AND NOT lasting) AS fn,
               count(*) FILTER (y = 0 AND NOT lasting) AS tn,
               avg(y) AS s, tp / nullif(tp + fn, 0) AS r, coalesce(tp / nullif(tp + fp, 0), s) AS p
        FROM ({predictions_sql}) AS verdicts(name, y, lasting) GROUP BY name
    )
    """


def _category_predictions_sql(smoothing_values: str) -> str:
    return f"""
    WITH {USABLE_PAGES_CTE},
    supports AS (
        SELECT a, c.category, u.label,
               (count(*) + a) * (count(*) FILTER (u.category = c.category) + a)
                   / (count(*) + a * (SELECT count(DISTINCT category) FROM usable)) AS support
        FROM usable AS u, (SELECT DISTINCT category FROM usable) AS c, (SELECT unnest({smoothing_values})::DOUBLE AS a)
        GROUP BY a, c.category, u.label
    )
    SELECT a, label, best = 1 AS lasting
    FROM usable JOIN (
        SELECT a, category, first(label ORDER BY support DESC, label) AS best FROM supports GROUP BY a, category
    ) USING (category)
    """


_UNSCALED_EXAMPLES_CTE = "examples AS (SELECT page_id, label AS y, true AS is_train, features AS x FROM usable)"
_SCALED_EXAMPLES_CTE = standardized_examples_cte("usable", "true")

# Compute the ROC AUC of the margins from the mean rank of the positive examples (Mann-Whitney U).
_AUC_SQL = """
SELECT model, (avg((margin > 0)::INT) FILTER (y = 1) + avg((margin <= 0)::INT) FILTER (y = 0)) / 2 AS label_auc,
       (avg(place) FILTER (y = 1) - (sum(y) + 1) / 2) / nullif(sum(1 - y), 0) AS score_auc
FROM (
    SELECT model, y, margin,
           rank() OVER (PARTITION BY model ORDER BY margin) + (count(*) OVER (PARTITION BY model, margin) - 1) / 2
               AS place
    FROM judged
)
GROUP BY model
"""

PAGE_SVM_WEIGHTS = f"""
{linear_fit_sql(_UNSCALED_EXAMPLES_CTE, "VALUES ('', 10, 1, 0.01)", "hinge")}
SELECT unnest(range(22))::INT AS feature_idx, unnest(w[1:22]) AS weight FROM fitted
"""

PAGE_LOGISTIC_PREDICTIONS = f"""
{linear_fit_sql(_SCALED_EXAMPLES_CTE)}
SELECT page_id, y AS label, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT AS prediction FROM scored
"""

PAGE_NAIVE_BAYES_MODEL = f"""
WITH {USABLE_PAGES_CTE}
SELECT label, feature_idx, count(*) AS n_rows,
       ln((count(*) + 1) / (SELECT count(*) + count(DISTINCT label) FROM usable)) AS log_prior,
       ln((sum(greatest(v, 0)) + 1) / (sum(sum(greatest(v, 0))) OVER (PARTITION BY label) + 22)) AS log_likelihood
FROM cells GROUP BY label, feature_idx
"""

COMPARISON_WITHOUT_TREE = _classification_metrics_sql(f"""
({linear_fit_sql(_UNSCALED_EXAMPLES_CTE)} SELECT 'logistic', y, margin > 0 FROM scored)
UNION ALL ({linear_fit_sql(_UNSCALED_EXAMPLES_CTE, "VALUES ('', 10, 1, 0.01)", "hinge")} SELECT 'svm', y, margin > 0 FROM scored)
UNION ALL (
    WITH {USABLE_PAGES_CTE}
    SELECT 'naive_bayes', y, first(candidate ORDER BY support DESC, candidate) = 1
    FROM (
        SELECT page_id, cells.label AS y, m.label AS candidate,
               any_value(log_prior) + sum(greatest(v, 0) * log_likelihood) AS support
        FROM cells JOIN ({PAGE_NAIVE_BAYES_MODEL}) AS m USING (feature_idx) GROUP BY 1, 2, 3
    )
    GROUP BY page_id, y
)
""")

_FEATURE_SET_PREDICTIONS = f"""
({linear_fit_sql(standardized_examples_cte("usable", "true", with_category=False))} SELECT 'scaled', y, margin > 0 FROM scored)
UNION ALL ({linear_fit_sql(_SCALED_EXAMPLES_CTE)} SELECT 'scaled_category', y, margin > 0 FROM scored)
UNION ALL SELECT 'category_bayes', label, lasting FROM ({_category_predictions_sql("[1]")})
"""

PAGE_FEATURE_SET_COMPARISON = f"""
SELECT name AS variant, n_rows, accuracy, roc_auc, pr_auc FROM ({_classification_metrics_sql(_FEATURE_SET_PREDICTIONS)})
"""

_PARAM_GRID = """
SELECT 'rounds', unnest([1, 5, 10, 50]), 1, 0
UNION ALL SELECT 'step', 10, unnest([0.001, 0.01, 0.1, 1, 10]), 0
UNION ALL SELECT 'l2', 10, 1, unnest([0.001, 0.01, 0.1, 1, 10])
"""

LOGISTIC_SWEEP = f"""
{linear_fit_sql(_SCALED_EXAMPLES_CTE, _PARAM_GRID)}, judged AS (SELECT * FROM scored)
SELECT sweep, rounds, step, l2, label_auc, score_auc FROM settings LEFT JOIN ({_AUC_SQL}) USING (model)
"""

_HOLDOUT_EXAMPLES_CTE = standardized_examples_cte(
    "usable", f"{draw(123, 'page_id')} < 0.6"
)

LOGISTIC_HOLDOUT_SWEEP = f"""
{linear_fit_sql(_HOLDOUT_EXAMPLES_CTE, "SELECT '', 10, 1, unnest([0, 0.001, 0.0025, 0.005, 0.01])")},
judged AS (SELECT * FROM scored WHERE NOT is_train)
SELECT l2, (SELECT count(*) FROM marked WHERE is_train) AS n_train,
       (SELECT count(*) FROM marked WHERE NOT is_train) AS n_test, label_auc, score_auc
FROM settings LEFT JOIN ({_AUC_SQL}) USING (model)
"""

NAIVE_BAYES_SWEEP = f"""
SELECT name AS smoothing, n_rows, accuracy, roc_auc
FROM ({_classification_metrics_sql(_category_predictions_sql("[0.001, 0.01, 0.1, 1, 10]"))})
"""
