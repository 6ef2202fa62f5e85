"""Check that every query succeeds and keeps its documented schema on empty input tables."""

import re
from pathlib import Path

import pytest

from modelyard.cli import queries
from tests.helpers import write_folder

CATALOGUE = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^\| `(\w+)`.* \| `(.*)` \|$", CATALOGUE, re.MULTILINE)
)

# These queries return a row per configuration or stage, or a table-level summary. All others return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_vocabulary_sizes": 1,
    "factor_ranking_map": 1,
    "linear_l1_sweep": 7,
    "linear_l2_sweep": 8,
    "linear_schedule_sweep": 11,
    "logistic_holdout_sweep": 5,
    "logistic_sweep": 14,
    "naive_bayes_sweep": 5,
    "page_classifier_comparison": 4,
    "page_feature_set_comparison": 3,
    "rating_profile": 1,
    "recommender_quality": 1,
    "recommender_sweep": 4,
    "rental_demand_models": 4,
    "rental_linear_errors": 1,
    "rental_tree_sweep": 14,
    "tree_classifier_sweep": 14,
    "tree_ensemble_comparison": 3,
    "vocabulary_funnel": 6,
    "word_list_weights": 6,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", queries())
def test_empty_tables(spark, empty, name):
    result = queries()[name](spark, empty)
    assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert (
        ", ".join(" ".join(column) for column in result.dtypes)
        == DOCUMENTED_COLUMNS[name]
    )
