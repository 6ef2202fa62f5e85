"""DuckDB SQL equivalents of the linear model queries in :mod:`modelyard.jobs.rental_models` (trees are not covered)."""

from modelyard.jobs.common_sql import GRADIENT_DESCENT_CTE, draw
from modelyard.jobs.rentals_sql import encoded_hours_cte

_RMSLE = "sqrt(avg((ln(1 + greatest(prediction, -1 + 1e-15)) - ln(1 + cnt)) ** 2))"


def _linear_fit_sql(
    grid_sql: str = "VALUES ('', 10, 0.1, 0, 0, false)",
    log: bool = False,
    is_train: str = "true",
) -> str:
    return f"""
    WITH RECURSIVE {encoded_hours_cte(int(log))},
    examples AS (SELECT record_id, cnt, x, {"ln(cnt)" if log else "cnt"} AS y, {is_train} AS is_train FROM hours),
    settings AS MATERIALIZED (
        SELECT row_number() OVER () AS model, sweep, 'squared' AS loss, rounds, step::DOUBLE AS step,
               l2::DOUBLE AS l2, l1::DOUBLE AS l1, intercept
        FROM ({grid_sql}) AS grid(sweep, rounds, step, l2, l1, intercept)
    ),
    {GRADIENT_DESCENT_CTE},
    predictions AS (SELECT *, {"exp(margin)" if log else "margin"} AS prediction FROM scored)
    """


def _sweep_sql(columns: str, grid_sql: str) -> str:
    return f"""
    {_linear_fit_sql(grid_sql, is_train=draw(42, "record_id") + " >= 0.2")}
    SELECT {columns}, coalesce(invalid, 0) AS n_invalid, CASE WHEN invalid = 0 THEN error END AS rmsle
    FROM settings
    LEFT JOIN (SELECT model, len([v FOR v IN w[:-2] IF v = 0])::INT AS n_zero FROM fitted) USING (model)
    LEFT JOIN (
        SELECT model, count(*) FILTER (prediction <= -1) AS invalid, {_RMSLE} AS error
        FROM predictions WHERE NOT is_train GROUP BY model
    ) USING (model)
    """


RENTAL_LINEAR_WEIGHTS = f"""
{_linear_fit_sql()}
SELECT field, level AS code_value, w[position + 1] AS weight FROM levels, fitted
UNION ALL SELECT unnest(['temperature', 'felt_temperature', 'humidity', 'wind']), NULL, unnest(w[-5:-2]) FROM fitted
"""

RENTAL_LINEAR_ERRORS = f"""
{_linear_fit_sql()}
SELECT count(*) AS n_rows, avg((prediction - cnt) ** 2) AS mse, sqrt(mse) AS rmse, avg(abs(prediction - cnt)) AS mae,
       count(*) FILTER (prediction <= -1) AS n_invalid, CASE WHEN n_invalid = 0 THEN {_RMSLE} END AS rmsle
FROM predictions
"""

RENTAL_LOG_LINEAR_PREDICTIONS = f"""
{_linear_fit_sql(log=True)}
SELECT record_id, cnt, prediction, errors.*
FROM predictions, (
    SELECT avg((prediction - cnt) ** 2) AS mse, avg(abs(prediction - cnt)) AS mae, {_RMSLE} AS rmsle FROM predictions
) AS errors
"""

LINEAR_SCHEDULE_SWEEP = _sweep_sql(
    "sweep, rounds, step",
    """SELECT 'rounds', unnest([1, 5, 10, 20, 50, 100]), 0.01, 0, 0, false
       UNION ALL SELECT 'step', 10, unnest([0.01, 0.025, 0.05, 0.1, 1]), 0, 0, false""",
)

LINEAR_L2_SWEEP = _sweep_sql(
    "l2, intercept",
    "SELECT '', 10, 0.1, unnest([0, 0.01, 0.1, 1, 5, 10, 20]), 0, false UNION ALL SELECT '', 10, 0.1, 1, 0, true",
)

LINEAR_L1_SWEEP = _sweep_sql(
    "l1, n_zero",
    "SELECT '', 10, 0.1, 0, unnest([0, 0.01, 0.1, 1, 10, 100, 1000]), false",
)
