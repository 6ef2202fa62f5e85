"""Test streaming recovery: restart each job with new files after a batch is written but not committed to the checkpoint."""

import pytest

from modelyard.jobs.page_models import PageScorer
from modelyard.jobs.pages import read_pages
from modelyard.jobs.posts import read_posts
from modelyard.operators.topics import TopicModel
from modelyard.plans.frames import small_table
from modelyard.sources.tables import read_table
from modelyard.streaming import scoring, scoring_sql, totals, totals_sql
from modelyard.streaming.inbox import read_inbox, replay
from modelyard.streaming.sinks import KeyedTable, run_available_now
from tests.helpers import assert_same_table, sql, write_rows


@pytest.fixture
def interrupted(spark, awkward, tmp_path):
    def run_with_restart(table_name, job):
        rows = read_table(spark, awkward, table_name).collect()
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "output"
        write_rows(input_dir / "first.parquet", table_name, rows[1::2])
        job(read_inbox(spark, table_name, str(input_dir)), str(output_dir))
        for commit_file in (output_dir / "progress" / "commits").iterdir():
            commit_file.unlink()
        write_rows(input_dir / "second.parquet", table_name, rows[::2])
        return job(
            read_inbox(spark, table_name, str(input_dir)), str(output_dir)
        ).toArrow()

    return run_with_restart


def test_viewer_totals_resume(awkward, interrupted):
    result = interrupted("ratings", totals.update_viewer_totals)
    assert_same_table(result, sql(awkward, totals_sql.STREAM_VIEWER_RATING_TOTALS))


def test_viewer_totals_are_unchanged_by_compaction(awkward, interrupted, tmp_path):
    result = interrupted(
        "ratings",
        lambda stream, output_dir: totals.update_viewer_totals(
            stream, output_dir, compact=True
        ),
    )
    assert (tmp_path / "output" / "table" / "_snapshots" / "batch=0").exists()
    assert_same_table(result, sql(awkward, totals_sql.STREAM_VIEWER_RATING_TOTALS))


def test_period_counts_resume_and_include_late_data(awkward, interrupted):
    result = interrupted("ratings", totals.update_period_counts)
    assert_same_table(result, sql(awkward, totals_sql.STREAM_TIME_OF_DAY_COUNTS))


def test_page_scoring_resumes(spark, awkward, interrupted, tmp_path):
    model_dir = str(tmp_path / "model")
    PageScorer.fit(read_pages(spark, awkward), with_category=False).save(
        spark, model_dir
    )
    result = interrupted(
        "page_records",
        lambda stream, output_dir: scoring.score_arriving_pages(
            stream, model_dir, output_dir
        ),
    )
    assert_same_table(result, sql(awkward, scoring_sql.STREAM_PAGE_SCORING))


def test_topic_labels_resume_and_match_batch_labels(
    spark, awkward, interrupted, tmp_path
):
    model = TopicModel.fit(read_posts(spark, awkward, "train"))
    model_dir = str(tmp_path / "model")
    model.save(model_dir)
    expected = model.label(read_table(spark, awkward, "posts")).toArrow()
    result = interrupted(
        "posts",
        lambda stream, output_dir: scoring.label_arriving_posts(
            stream, model_dir, output_dir
        ),
    )
    assert_same_table(result, expected)
    assert (
        spark.read.parquet(str(tmp_path / "output" / "table")).count()
        == expected.num_rows
    )
    assert_same_table(scoring.stream_topic_labels(spark, awkward).toArrow(), expected)


def test_upsert_completes_partial_batch_without_duplicates(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "table"), "key int, value string", ["key"])
    for batch_id, rows in [
        (0, [(1, "old"), (2, "old")]),
        (1, [(2, "new")]),
        (1, [(2, "new"), (3, "new")]),
    ]:
        table.upsert(small_table(spark, rows, table.schema), batch_id)
    assert sorted(table.read(spark).collect()) == [(1, "old"), (2, "new"), (3, "new")]
    assert spark.read.parquet(table.path).count() == 4


def test_upsert_is_idempotent_for_null_keys(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "table"), "key int, value int", ["key"])
    for _ in range(2):
        table.upsert(small_table(spark, [(None, 1)], table.schema), 0)
    assert spark.read.parquet(table.path).collect() == [(None, 1, 0)]


def test_upsert_writes_only_current_batch_rows(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "table"), "key int, value int", ["key"])
    for batch_id in (99, 100, 101):
        table.upsert(small_table(spark, [(batch_id, 0)], table.schema), batch_id)
    assert sorted(spark.read.parquet(table.path).collect()) == [
        (99, 0, 99),
        (100, 0, 100),
        (101, 0, 101),
    ]


def test_compacted_partitions_can_be_archived(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "table"), "key int, value int", ["key"])
    table.compact(spark)
    assert table.read(spark).collect() == []
    for batch_id in range(5):
        table.upsert(
            small_table(spark, [(batch_id, batch_id), (9, batch_id)], table.schema),
            batch_id,
        )
        if batch_id % 2 == 0:
            table.compact(spark)
    for batch_id in range(4):
        (tmp_path / "table" / f"batch={batch_id}").rename(
            tmp_path / f"archived-{batch_id}"
        )
    table.upsert(small_table(spark, [(4, 4), (8, 4), (9, 4)], table.schema), 4)
    assert sorted(table.read(spark).collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (8, 4),
        (9, 4),
    ]


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_splits_table_into_micro_batches(spark, tmp_path, n_files):
    for file_idx in range(n_files):
        rows = [(file_idx, n, 1, 1) for n in range(30)]
        write_rows(
            tmp_path / "ratings.parquet" / f"{file_idx}.parquet", "ratings", rows
        )
    batch_sizes = []
    stream = replay(spark, str(tmp_path), "ratings")
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    run_available_now(spark, writer, str(tmp_path / "progress"))
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 30 * n_files
