"""DuckDB SQL for the results of :mod:`modelyard.jobs.movies`."""

_CLEANED_MOVIES_CTE = r"""
cleaned AS (
    SELECT DISTINCT movie_id,
           CASE WHEN regexp_matches(title, '\(\w+\)')
                THEN regexp_extract(title, '(?s)^[[:space:]]*(.*?)[[:space:]]*\(\w+\)', 1)
                ELSE title END AS clean_title,
           nullif(TRY_CAST(regexp_extract(release_date, '[0-9]{4}$') AS INT), 1900) AS release_year
    FROM movies
),
ones AS (SELECT DISTINCT movie_id, unnest(string_split(clean_title, ' ')) AS term FROM cleaned),
terms AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_idx FROM ones GROUP BY term)
"""

MOVIE_PROFILE = f"""
WITH {_CLEANED_MOVIES_CTE}
SELECT movie_id, clean_title, release_year, coalesce(release_year, median_year) AS filled_year,
       1998 - release_year AS movie_age, mean_year, median_year
FROM cleaned, (SELECT avg(release_year) AS mean_year, median(release_year) AS median_year FROM cleaned)
"""

MOVIE_AGE_DISTRIBUTION = f"""
WITH {_CLEANED_MOVIES_CTE}
SELECT 1998 - release_year AS movie_age, count(*) AS n_movies, count(*) / sum(count(*)) OVER () AS share
FROM cleaned WHERE release_year IS NOT NULL GROUP BY 1
"""

TITLE_DICTIONARY = f"WITH {_CLEANED_MOVIES_CTE} SELECT * FROM terms"

TITLE_TERM_VECTORS = f"""
WITH {_CLEANED_MOVIES_CTE}
SELECT movie_id, term, term_idx, (SELECT count(*) FROM terms) AS n_terms FROM ones JOIN terms USING (term)
"""

MOVIE_GENRE_NAMES = """
SELECT movie_id, title, coalesce(list(genre ORDER BY genre_idx) FILTER (genre IS NOT NULL), []) AS genre_list,
       coalesce(string_agg(genre, ' ' ORDER BY genre_idx), '') AS genre_names, count(genre)::INT AS n_genres
FROM (SELECT DISTINCT * FROM movies) LEFT JOIN genres ON genre_idx >= 0 AND genre_flags[genre_idx + 1] = 1
GROUP BY movie_id, title
"""
