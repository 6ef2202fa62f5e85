"""DuckDB SQL for the page predictions of :mod:`modelyard.streaming.scoring`."""

from modelyard.jobs.page_models_sql import linear_fit_sql
from modelyard.jobs.pages_sql import standardized_examples_cte

STREAM_PAGE_SCORING = f"""
{linear_fit_sql(standardized_examples_cte("scorable", "label IS NOT NULL", with_category=False))}
SELECT page_id, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT AS prediction
FROM page_records LEFT JOIN scored USING (page_id)
"""
