"""DuckDB SQL equivalents of the :mod:`modelyard.jobs.posts` queries that do not depend on hashing or sketches."""

from modelyard.functions.tokens import STOP_WORDS

TFIDF_CTE = f"""
corpus AS (
    SELECT path, coalesce(string_split(path, '/')[-3], '') AS post_set,
           coalesce(string_split(path, '/')[-2], '') AS topic, coalesce(text, '') AS text
    FROM posts
),
words AS MATERIALIZED (
    SELECT *, NOT regexp_matches(term, '[0-9]') AS no_digits,
           no_digits AND term NOT IN {tuple(STOP_WORDS)} AS no_stop_words,
           no_stop_words AND length(term) > 1 AS no_short,
           no_short AND count(*) FILTER (post_set = 'train') OVER (PARTITION BY term) <> 1 AS no_rare
    FROM (
        SELECT path, post_set, topic, unnest(range(len(found))) AS position, lower(unnest(found)) AS term
        FROM (SELECT *, regexp_extract_all(text, '[A-Za-z0-9_]+') AS found FROM corpus)
    )
),
training_words AS (SELECT * FROM words WHERE post_set = 'train'),
training_size AS (SELECT count(*) AS n FROM corpus WHERE post_set = 'train'),
frequencies AS (SELECT term, count(DISTINCT path) AS df FROM training_words WHERE no_rare GROUP BY term),
weights AS (
    SELECT path, post_set, topic, term, tf, coalesce(df, 0) AS df, tf * ln((n + 1) / (coalesce(df, 0) + 1)) AS tfidf
    FROM (SELECT path, post_set, topic, term, count(*) AS tf FROM words WHERE no_rare GROUP BY ALL)
    LEFT JOIN frequencies USING (term), training_size
),
units AS (
    SELECT path, topic, term, tfidf / sqrt(sum(tfidf ** 2) OVER (PARTITION BY path)) AS unit
    FROM weights WHERE post_set = 'train' AND tfidf <> 0
)
"""

LOAD_POST_FOLDERS = f"""
WITH {TFIDF_CTE}
SELECT post_set, topic, count(*) AS n_posts, sum(length(text))::BIGINT AS n_chars,
       row_number() OVER (PARTITION BY post_set ORDER BY count(*) DESC, topic)::INT AS rank
FROM corpus WHERE text <> '' GROUP BY post_set, topic
"""

VOCABULARY_FUNNEL = f"""
WITH {TFIDF_CTE}
SELECT 'space' AS stage, count(DISTINCT lower(term)) AS n_terms, count(*) AS n_tokens
FROM (SELECT unnest(string_split(text, ' ')) AS term FROM corpus WHERE post_set = 'train') WHERE term <> ''
UNION ALL SELECT 'word', count(DISTINCT term), count(*) FROM training_words
UNION ALL SELECT 'no_digits', count(DISTINCT term), count(*) FROM training_words WHERE no_digits
UNION ALL SELECT 'no_stop_words', count(DISTINCT term), count(*) FROM training_words WHERE no_stop_words
UNION ALL SELECT 'no_short', count(DISTINCT term), count(*) FROM training_words WHERE no_short
UNION ALL SELECT 'no_rare', count(DISTINCT term), count(*) FROM training_words WHERE no_rare
"""

TOP_TERMS = f"""
WITH {TFIDF_CTE},
listed AS (
    SELECT 'top_all' AS listing, -1 AS direction, term FROM training_words WHERE no_digits
    UNION ALL SELECT 'top_no_stop_words', -1, term FROM training_words WHERE no_stop_words
    UNION ALL SELECT 'top_no_short', -1, term FROM training_words WHERE no_short
    UNION ALL SELECT 'bottom_no_short', 1, term FROM training_words WHERE no_short
    UNION ALL SELECT 'bottom_no_rare', 1, term FROM training_words WHERE no_rare
)
SELECT listing, row_number() OVER (PARTITION BY listing ORDER BY sum(direction), term)::INT AS rank, term,
       count(*) AS n_occurrences
FROM listed GROUP BY listing, term QUALIFY rank <= 20
"""

POST_TOKENS = f"""
WITH {TFIDF_CTE}
SELECT path, coalesce(kept, []) AS tokens, coalesce(len(kept), 0)::INT AS n_tokens
FROM corpus LEFT JOIN (SELECT path, list(term ORDER BY position) AS kept FROM words WHERE no_rare GROUP BY path)
USING (path)
"""

RARE_WORDS = (
    f"WITH {TFIDF_CTE} SELECT term FROM training_words WHERE no_short AND NOT no_rare"
)

POST_TFIDF = f"WITH {TFIDF_CTE} SELECT path, term, tf, df, tfidf FROM weights"

WORD_LIST_WEIGHTS = f"""
WITH {TFIDF_CTE}
SELECT word_list, term, coalesce(df, 0) AS df, ln((n + 1) / (coalesce(df, 0) + 1)) AS weight, extremes.*
FROM (
    SELECT 'common' AS word_list, unnest(['you', 'do', 'we']) AS term
    UNION ALL SELECT 'uncommon', unnest(['telescope', 'legislation', 'investment'])
) LEFT JOIN frequencies USING (term), training_size,
(SELECT min(tfidf) AS min_weight, max(tfidf) AS max_weight FROM weights WHERE post_set = 'train') AS extremes
"""

POST_SIMILARITY = f"""
WITH {TFIDF_CTE},
probe AS (SELECT min(path) AS probe_path FROM weights WHERE post_set = 'train' AND contains(path, 'hockey')),
probe_units AS (SELECT term, unit FROM units JOIN probe ON path = probe_path),
cosines AS (
    SELECT path, sum(units.unit * coalesce(probe_units.unit, 0)) AS cosine
    FROM units LEFT JOIN probe_units USING (term) WHERE EXISTS (SELECT * FROM probe_units) GROUP BY path
)
SELECT path, probe_path, cosine FROM corpus LEFT JOIN cosines USING (path), probe
WHERE post_set = 'train' AND probe_path IS NOT NULL
  AND (contains(path, 'hockey') OR contains(path, 'comp.graphics') OR contains(path, 'baseball'))
"""

TOPIC_SIMILARITY = f"""
WITH {TFIDF_CTE},
members AS (SELECT DISTINCT path, topic FROM units),
pairs AS (
    SELECT least(a.topic, b.topic) AS topic_a, greatest(a.topic, b.topic) AS topic_b, count(*) AS n_pairs
    FROM members AS a JOIN members AS b ON a.path < b.path GROUP BY ALL
),
products AS (
    SELECT least(a.topic, b.topic) AS topic_a, greatest(a.topic, b.topic) AS topic_b, sum(a.unit * b.unit) AS total
    FROM units AS a JOIN units AS b ON a.term = b.term AND a.path < b.path GROUP BY ALL
)
SELECT topic_a, topic_b, n_pairs, coalesce(total, 0) / n_pairs AS mean_cosine
FROM pairs LEFT JOIN products USING (topic_a, topic_b)
"""
