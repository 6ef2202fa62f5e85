from pyspark.sql import functions as F

from modelyard.llm.rows import key_columns, select_docs_by_key, deduplicate_docs
from modelyard.plans.frames import small_table
from tests.llm import samples
from tests.llm.samples import same_rows

SCHEMA = "doc_id bigint, text string, source string"
ROWS = [
    (doc_id, text, source)
    for doc_id in (1, None)
    for text in ("same", None)
    for source in ("a", "b", "c", None)
]


def test_deduplication_is_independent_of_row_order(spark):
    forward_result, reverse_result = (
        deduplicate_docs(small_table(spark, rows, SCHEMA)).collect()
        for rows in (ROWS, ROWS[::-1])
    )
    assert len(forward_result) == 4 and same_rows(forward_result, reverse_result)


def test_select_docs_by_key_returns_one_row_per_key_with_all_columns(spark):
    docs = samples.with_clashing_columns(small_table(spark, ROWS, SCHEMA))
    docs = docs.withColumns(
        {"tags": F.create_map(F.lit(1), F.lit(2)), "json": F.parse_json(F.lit("1"))}
    )
    result = select_docs_by_key(
        docs, docs.filter("doc_id IS NULL OR text IS NULL").select(*key_columns())
    )
    actual = result.collect()
    assert result.columns == docs.columns and samples.has_clashing_columns(actual)
    assert same_rows(
        [row[:2] for row in actual], [(1, None), (None, "same"), (None, None)]
    )
