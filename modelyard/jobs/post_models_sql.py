"""DuckDB SQL equivalent of the topic classifier, assuming no hash collisions between terms."""

from modelyard.jobs.posts_sql import TFIDF_CTE

COLLISION_FREE_TOPICS = f"""
WITH {TFIDF_CTE},
masses AS (SELECT topic, term, sum(tfidf) AS mass FROM weights WHERE post_set = 'train' GROUP BY ALL),
topics AS (
    SELECT topic, ln((count(*) + 0.1) / sum(count(*) + 0.1) OVER ()) AS prior,
           coalesce((SELECT sum(mass) FROM masses WHERE masses.topic = corpus.topic), 0) + 0.1 * 262144 AS total
    FROM corpus WHERE post_set = 'train' GROUP BY topic
),
supports AS (
    SELECT corpus.path, topics.topic, prior + coalesce(sum(tfidf * ln((coalesce(mass, 0) + 0.1) / total)), 0) AS support
    FROM corpus JOIN topics ON true LEFT JOIN weights ON weights.path = corpus.path
    LEFT JOIN masses ON masses.topic = topics.topic AND masses.term = weights.term
    GROUP BY corpus.path, topics.topic, prior
)
SELECT path, first(topic ORDER BY support DESC, topic) AS predicted_topic FROM supports GROUP BY path
"""
