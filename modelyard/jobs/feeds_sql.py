"""DuckDB SQL for the results of :mod:`modelyard.jobs.feeds`."""

from modelyard.jobs.common_sql import parse_decimal_sql, parse_integer_sql


def _load_feed_sql(
    feed: str, delimiter: str, valid_condition: str, **columns: str
) -> str:
    typed_columns = ", ".join(
        f"CASE WHEN ok THEN {expr} END AS {name}" for name, expr in columns.items()
    )
    return f"""
    SELECT file_name, {typed_columns}, CASE WHEN NOT ok THEN line END AS bad_line
    FROM (
        SELECT *, coalesce({valid_condition}, false) AS ok
        FROM (SELECT *, string_split(line, {delimiter}) AS f FROM feed_lines WHERE feed = '{feed}' AND line <> '')
    )
    """


LOAD_RATING_FILES = _load_feed_sql(
    "ratings",
    "chr(9)",
    f"""len(f) >= 4 AND {parse_integer_sql("f[1]")} IS NOT NULL AND {parse_integer_sql("f[2]")} IS NOT NULL
        AND (f[3] = '' OR {parse_integer_sql("f[3]", "INT")} IS NOT NULL) AND (f[4] = '' OR {parse_integer_sql("f[4]")} IS NOT NULL)""",
    user_id=parse_integer_sql("f[1]"),
    movie_id=parse_integer_sql("f[2]"),
    rating=parse_integer_sql("f[3]", "INT"),
    rated_at=parse_integer_sql("f[4]"),
)

LOAD_VIEWER_FILES = _load_feed_sql(
    "viewers",
    "'|'",
    f"""len(f) >= 5 AND {parse_integer_sql("f[1]")} IS NOT NULL AND (f[2] = '' OR {parse_integer_sql("f[2]", "INT")} IS NOT NULL)""",
    user_id=parse_integer_sql("f[1]"),
    age=parse_integer_sql("f[2]", "INT"),
    gender="nullif(f[3], '')",
    occupation="nullif(f[4], '')",
    zip="nullif(f[5], '')",
)

LOAD_MOVIE_FILES = _load_feed_sql(
    "movies",
    "'|'",
    f"""len(f) >= 5 AND {parse_integer_sql("f[1]")} IS NOT NULL AND list_has_all(['0', '1'], f[6:])""",
    movie_id=parse_integer_sql("f[1]"),
    title="nullif(f[2], '')",
    release_date="nullif(f[3], '')",
    genre_flags="TRY_CAST(f[6:] AS INT[])",
)

LOAD_RENTAL_FILES = _load_feed_sql(
    "rentals",
    "','",
    f"""len(f) = 17 AND {parse_integer_sql("f[1]")} IS NOT NULL
        AND list_bool_and([v = '' OR {parse_integer_sql("v", "INT")} IS NOT NULL FOR v IN f[3:10] || [f[17]]])
        AND list_bool_and([v = '' OR {parse_decimal_sql("v")} IS NOT NULL FOR v IN f[11:14]])""",
    record_id=parse_integer_sql("f[1]"),
    codes=f"[{parse_integer_sql('v', 'INT')} FOR v IN f[3:10]]",
    measures=f"[{parse_decimal_sql('v')} FOR v IN f[11:14]]",
    cnt=parse_integer_sql("f[17]", "INT"),
)

LOAD_SPARSE_EXAMPLES = f"""
WITH pieces AS (SELECT example_id, regexp_split_to_array(trim(line, ' '), ' +') AS p FROM sparse_examples),
parsed AS (
    SELECT example_id, {parse_decimal_sql("p[1]")} AS label,
           [TRY_CAST(regexp_extract(v, '^([0-9]+):', 1) AS INT) - 1 FOR v IN p[2:]] AS indices,
           [{parse_decimal_sql("substr(v, strpos(v, ':') + 1)")} FOR v IN p[2:]] AS entries
    FROM pieces
)
SELECT *, coalesce(max(indices[-1]) OVER () + 1, 0) AS n_features
FROM parsed
WHERE label IS NOT NULL AND list_count(indices) = len(indices) AND list_count(entries) = len(entries)
  AND len([n FOR n IN range(1, len(indices) + 1) IF indices[n] <= ([-1] || indices)[n]]) = 0
"""
