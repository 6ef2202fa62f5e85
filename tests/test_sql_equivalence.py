"""Check that each query with a DuckDB reference statement returns the same result as that statement."""

import importlib
import importlib.util

import pytest

from modelyard.cli import queries
from tests.helpers import assert_same_table, assert_scalable_plan, executed_plan, sql

QUERIES = queries()


def get_sql_statement(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_sql_statement(name)]
QUERIES_WITH_LOOKUPS = [
    "list_face_files",
    "post_similarity",
    "post_tokens",
    "viewer_average_precision",
    "viewer_histories",
    "viewer_top_rated",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, tiny, name):
    result = QUERIES[name](spark, tiny)
    assert_same_table(result.toArrow(), sql(tiny, get_sql_statement(name)))
    assert_scalable_plan(result)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward, name):
    assert_same_table(
        QUERIES[name](spark, awkward).toArrow(), sql(awkward, get_sql_statement(name))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_matches_sql_without_broadcast(spark, awkward, without_broadcasts, name):
    with without_broadcasts():
        assert_same_table(
            QUERIES[name](spark, awkward).toArrow(),
            sql(awkward, get_sql_statement(name)),
        )


def test_viewer_lookup_uses_predicate_pushdown_and_column_pruning(spark, tiny):
    plan = executed_plan(QUERIES["viewer_rating_lookup"](spark, tiny))
    assert (
        "EqualTo(user_id,789)" in plan
        and "ReadSchema: struct<movie_id:bigint,title:string>" in plan
    )
