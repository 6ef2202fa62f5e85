"""DuckDB SQL fragments shared by the jobs' reference queries."""


def parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    """Build SQL that parses ``expr`` as an integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS {data_type}) END"


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite decimal number, yielding null if it is invalid."""
    return (
        rf"CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"
    )


def draw(seed: int, key: str) -> str:
    """Build SQL for a uniform value in [0, 1) from the MD5 of ``seed:key``."""
    return f"('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT / 4294967296"


def histogram_sql(values_query: str, n_bins: int, count_col: str) -> str:
    """Build SQL for a histogram, with counts and densities, of column ``v`` in ``values_query``."""
    return f"""
    WITH vals AS (SELECT v::DOUBLE AS v FROM ({values_query}) WHERE v IS NOT NULL),
    span AS (
        SELECT min(v) - (min(v) = max(v))::INT / 2 AS lo, max(v) + (min(v) = max(v))::INT / 2 AS hi, count(*) AS n
        FROM vals HAVING count(*) > 0
    ),
    filled AS (
        SELECT least(floor({n_bins} * (v - lo) / (hi - lo)), {n_bins - 1})::INT AS bin, count(*) AS found
        FROM vals, span GROUP BY 1
    )
    SELECT bin, lo + bin * (hi - lo) / {n_bins} AS lower_edge, lo + (bin + 1) * (hi - lo) / {n_bins} AS upper_edge,
           coalesce(found, 0) AS {count_col}, coalesce(found, 0) / n / ((hi - lo) / {n_bins}) AS density
    FROM (SELECT *, unnest(range({n_bins}))::INT AS bin FROM span) LEFT JOIN filled USING (bin)
    """


# Gradient descent as a recursive CTE, one step per iteration. Reads examples (x, y, is_train) and
# settings (model, loss, rounds, step, l2, l1, intercept), and produces scored: one row per example and model.
GRADIENT_DESCENT_CTE = """
descent(model, t, w) AS (
    SELECT model, 0, list_transform((SELECT any_value(x) FROM examples), lambda v: 0::DOUBLE) || [intercept::DOUBLE]
    FROM settings
    UNION ALL
    SELECT model, t + 1, list(sign(moved) * greatest(abs(moved) - shrink, 0) * is_free::INT ORDER BY j)
    FROM (
        SELECT model, t, j, rate * l1 AS shrink, intercept OR j < n_weights AS is_free,
               weight - rate * (avg(slope * entry) + l2 * weight) AS moved
        FROM (
            SELECT model, t, l1, l2, intercept, step / sqrt(t + 1) AS rate, len(w) AS n_weights,
                   unnest(range(1, len(w) + 1)) AS j, unnest(w) AS weight, unnest(x || [1.0]) AS entry,
                   CASE loss
                       WHEN 'squared' THEN margin - y
                       WHEN 'logistic' THEN 1 / (1 + exp(least(-margin, 700))) - y
                       ELSE CASE WHEN (2 * y - 1) * margin < 1 THEN 1 - 2 * y ELSE 0 END
                   END AS slope
            FROM (
                SELECT *, list_dot_product(w, x || [1.0]) AS margin
                FROM descent JOIN settings USING (model), examples WHERE is_train AND t < rounds
            )
        )
        GROUP BY model, t, j, rate, l1, l2, intercept, n_weights, weight
    )
    GROUP BY model, t
),
fitted AS (SELECT * FROM descent JOIN settings USING (model) WHERE t = rounds),
scored AS (SELECT *, list_dot_product(w, x || [1.0]) AS margin FROM fitted, examples)
"""
