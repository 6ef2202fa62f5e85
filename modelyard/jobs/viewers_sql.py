"""DuckDB SQL equivalents of the queries in :mod:`modelyard.jobs.viewers`."""

from modelyard.jobs.common_sql import histogram_sql

_OCCUPATIONS = "(SELECT coalesce(list_sort(list_distinct(list(occupation))), []) AS known FROM viewers)"

VIEWER_PROFILE = f"""
SELECT occupation, list_position(known, occupation) - 1 AS occupation_idx, n_viewers, totals.*
FROM (SELECT occupation, count(*) AS n_viewers FROM viewers GROUP BY 1), {_OCCUPATIONS}, (
    SELECT count(*) AS total_viewers, count(DISTINCT gender) AS n_genders,
           count(DISTINCT occupation) AS n_occupations, count(DISTINCT zip) AS n_zips
    FROM viewers
) AS totals
"""

VIEWER_AGE_HISTOGRAM = histogram_sql("SELECT age AS v FROM viewers", 20, "n_viewers")

OCCUPATION_ONE_HOT = f"""
SELECT user_id, list_position(known, occupation) - 1 AS occupation_idx,
       [coalesce(level = occupation, false)::DOUBLE FOR level IN known] AS one_hot
FROM viewers, {_OCCUPATIONS}
"""
