"""End-to-end workflow tests, run through the CLI on raw files generated from the sample tables."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from modelyard.cli import main
from modelyard.jobs import (
    embeddings,
    ensembles,
    faces,
    movies_sql,
    page_models,
    page_models_sql,
    pages,
    pages_sql,
    post_models,
    posts_sql,
    ratings_sql,
    recommend,
    rentals,
    rentals_sql,
    viewers_sql,
)
from modelyard.jobs.rental_models import LinearDemand, TreeDemand
from modelyard.sources.libsvm import parse_examples
from tests.helpers import assert_same_table, read_rows, sql, write_rows

DELIMITERS = {
    "viewers": "|",
    "movies": "|",
    "genres": "|",
    "ratings": "\t",
    "page_records": "\t",
    "hourly_rentals": ",",
}


@pytest.fixture(scope="module")
def raw(tiny, tmp_path_factory):
    """Write the sample tables as raw files, appending one synthetic malformed line to each delimited file."""
    root = tmp_path_factory.mktemp("raw")
    for name, delimiter in DELIMITERS.items():
        lines = []
        for row in read_rows(tiny, name):
            fields = [
                entry
                for value in row.values()
                for entry in (value if isinstance(value, list) else [value])
            ]
            if name == "page_records":
                fields[:2] = fields[1], f'"{fields[0]}"'
            lines.append(
                delimiter.join("" if field is None else str(field) for field in fields)
            )
        (root / name).write_text("\n".join([*lines, "broken", ""]))
    (root / "sparse_examples").write_text(
        "\n".join(row["line"] or "" for row in read_rows(tiny, "sparse_examples"))
    )
    for name, dir_name in {"face_files": "faces", "posts": "posts"}.items():
        for path, content in (row.values() for row in read_rows(tiny, name)):
            file = root / name / path.partition(f"/{dir_name}/")[2]
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(
                content.encode() if isinstance(content, str) else content or b""
            )
    return root


class WorkflowOutput:
    def __init__(self, folder: Path):
        self.folder = folder

    def __getitem__(self, name):
        return pq.read_table(self.folder / name)

    def row(self, name):
        (row,) = self[name].to_pylist()
        return row

    def matrix(self, name):
        lines = [
            line
            for file in (self.folder / name).glob("part-*")
            for line in file.read_text().splitlines()
        ]
        rows = np.loadtxt(lines, delimiter=",", ndmin=2)
        return rows[rows[:, 0].argsort(), 1:]


@pytest.fixture
def run(spark, raw, tmp_path):
    def run_workflow(workflow, *names, **paths):
        inputs = [
            f"--table={name}={path}"
            for name, path in ({name: raw / name for name in names} | paths).items()
        ]
        main(["run", *workflow.split(), *inputs, f"--output={tmp_path / 'output'}"])
        return WorkflowOutput(tmp_path / "output")

    return run_workflow


def test_feeds_output_is_readable_by_downstream_jobs(spark, run, tiny):
    output = run("feeds", "ratings", "hourly_rentals", "sparse_examples")
    assert output["ratings.parquet"].num_rows == len(read_rows(tiny, "ratings"))
    assert output.row("ratings_bad_lines")["bad_line"] == "broken"
    assert output["parsed_examples/outcome=accepted"].num_rows > 90
    features_df = rentals.rental_features(spark, str(output.folder))
    assert_same_table(features_df.toArrow(), sql(tiny, rentals_sql.RENTAL_FEATURES))


def test_viewers(run, tiny):
    output = run("viewers", "viewers")
    assert_same_table(
        output["age_histogram"], sql(tiny, viewers_sql.VIEWER_AGE_HISTOGRAM)
    )
    assert (
        output["occupation_dictionary"].num_rows
        == output["profile"]["n_occupations"][0].as_py()
    )
    assert output.row("viewers_bad_lines") == {
        "file_name": "viewers",
        "bad_line": "broken",
    }


def test_default_workflow_profiles_movies(run, tiny):
    output = run("", movies=f"{tiny}/movies.parquet")
    assert_same_table(output["profile"], sql(tiny, movies_sql.MOVIE_PROFILE))
    assert_same_table(output["title_vectors"], sql(tiny, movies_sql.TITLE_TERM_VECTORS))
    assert (
        output.row("counts")["n_bad_years"]
        == output["profile"]["release_year"].null_count
    )


def test_movies_fail_validation_when_no_year_is_valid(run, tmp_path):
    (tmp_path / "movies.txt").write_text("1|Up|unknown|||1\n")
    with pytest.raises(ValueError, match="cannot be filled"):
        run("movies", movies=tmp_path / "movies.txt")


def test_ratings(run, tiny):
    assert_same_table(
        run("ratings", "ratings")["profile"], sql(tiny, ratings_sql.RATING_PROFILE)
    )


def test_recommend(spark, run, tiny):
    output = run("recommend", "ratings", "movies")
    metrics = output.row("quality")
    assert metrics["n_ratings"] + metrics["n_unrated"] == len(
        read_rows(tiny, "ratings")
    )
    assert metrics["rmse"] < 0.5 and 0 < metrics["map_10"] < 1
    assert output["recommendations"].num_rows == 10 * output["viewer_factors"].num_rows

    factor_paths = {
        name: str(output.folder / name) for name in ("viewer_factors", "movie_factors")
    }
    rescored_df = embeddings.factor_top_items(spark, factor_paths).withColumnRenamed(
        "item_id", "movie_id"
    )
    assert_same_table(
        rescored_df.toArrow(), output["recommendations"].drop_columns("title")
    )
    paths_without_ratings = factor_paths | {"movies": f"{tiny}/movies.parquet"}
    recommendations_df = recommend.movie_recommender(spark, paths_without_ratings).drop(
        "title"
    )
    assert_same_table(
        recommendations_df.toArrow(), output["recommendations"].drop_columns("title")
    )


def test_embeddings(spark, run, tiny):
    output = run("embeddings", embeddings=f"{tiny}/embeddings.parquet")
    assert output.matrix("matrix_csv").tolist() == [
        row["embedding"] for row in read_rows(tiny, "embeddings")
    ]

    table_paths = {
        "embeddings": f"{tiny}/embeddings.parquet",
        "centres": str(output.folder / "clusters"),
    }
    total_cost = embeddings.nearest_centres(spark, table_paths).first().total_cost
    assert total_cost == pytest.approx(np.sum(output["clusters"]["cost"]))


def test_pages(run, tiny):
    output = run("pages", "page_records")
    assert_same_table(output["features"], sql(tiny, pages_sql.PAGE_FEATURES))
    n_records = len(read_rows(tiny, "page_records"))
    assert (
        sum(output.row("counts").values())
        == output["train"].num_rows + output["test"].num_rows
        == n_records
    )


def test_saved_page_models_reproduce_reported_accuracy(spark, run, tiny):
    output = run("page_models", "page_records")
    assert_same_table(
        output["predictions"], sql(tiny, page_models_sql.PAGE_LOGISTIC_PREDICTIONS)
    )
    models = page_models.PageClassifiers.load(spark, f"{output.folder}/classifiers")
    correct = (
        models.classify(pages.read_pages(spark, tiny))
        .filter("label = prediction")
        .groupBy("model")
        .count()
    )
    assert dict(correct.collect()) == {
        row["model"]: row["tp"] + row["tn"] for row in output["comparison"].to_pylist()
    }


def test_saved_ensemble_scores_new_examples(spark, run, awkward):
    output = run("ensembles", "sparse_examples")
    assert set(output["trees"]["model"].to_pylist()) == {"tree", "forest", "boosted"}
    assert output.row("counts")["n_broken"] == output["broken_lines"].num_rows
    new_df = ensembles.build_labelled_examples(
        parse_examples(spark.read.parquet(f"{awkward}/sparse_examples.parquet"))
    )
    scored_df = PipelineModel.load(f"{output.folder}/models/forest").transform(new_df)
    assert scored_df.filter("prediction IN (0, 1)").count() == new_df.count() > 0


def test_rentals(run, tiny):
    output = run("rentals", "hourly_rentals")
    assert_same_table(output["features"], sql(tiny, rentals_sql.RENTAL_FEATURES))
    assert output.row("widths")["total"] == output["dictionaries"].num_rows + 4


def test_rentals_with_supplied_test_keys(spark, tiny, tmp_path):
    rentals.run(
        spark, tiny, str(tmp_path), test_keys=spark.range(-3, 6).toDF("record_id")
    )
    assert sorted(WorkflowOutput(tmp_path)["test"]["record_id"].to_pylist()) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_saved_rental_models_reproduce_reported_mae(spark, run, tiny):
    output = run("rental_models", "hourly_rentals")
    assert (
        output["comparison"]["n_rows"].to_pylist()
        == [output.row("counts")["n_usable"]] * 4
    )
    assert output["tree_sizes"]["depth"].to_pylist() == [5, 5]

    model_dir = str(output.folder)
    hours = rentals.read_usable_hours(spark, tiny, min_count=1)
    reported = {
        row["model"]: row["mae"]
        for row in output["comparison"].to_pylist()
        if row["target"] == "log"
    }
    models = {
        "linear": LinearDemand.load(spark, model_dir, "log"),
        "tree": TreeDemand.load(model_dir, "log"),
    }
    for name, model in models.items():
        assert model.predict(hours).selectExpr("avg(abs(prediction - cnt))").first()[
            0
        ] == pytest.approx(reported[name])


def test_faces(spark, run, awkward):
    output = run("faces", "face_files")
    components = output.matrix("components_csv")
    n_decoded = output.row("counts")["n_decoded"]
    assert (
        components.shape == (2500, 10)
        and output.matrix("singular_values_csv").shape[0] == 1
    )
    np.testing.assert_allclose(components.T @ components, np.eye(10), atol=1e-12)
    assert output.row("agreement") == {
        "n_rows": n_decoded,
        "n_agreeing": n_decoded,
        "same_directions": True,
    }

    new_faces = np.array(
        [
            row.pixels
            for row in sorted(faces.face_pixel_vectors(spark, awkward).collect())
        ]
    )
    projected = sorted(
        faces.face_projections(
            spark, awkward, model_folder=str(output.folder)
        ).collect()
    )
    expected = (new_faces - output.matrix("mean_face_csv").T) @ components
    np.testing.assert_allclose([row.coordinate for row in projected], expected.ravel())


def test_face_pixels(run, awkward):
    output = run("face_pixels", face_files=f"{awkward}/face_files.parquet")
    decoded = output["decoded=true"].to_pylist()
    errors = output["decoded=false"]["problem"].to_pylist()
    assert all(
        len(row["pixels"]) == row["width"] * row["height"] * row["channels"]
        for row in decoded
    )
    assert sorted(errors) == [
        "incomplete pixel data",
        "no content",
        "no content",
        "not a readable image",
    ]


def test_posts(run, tiny):
    output = run("posts", "posts")
    assert_same_table(output["topic_sizes"], sql(tiny, posts_sql.LOAD_POST_FOLDERS))
    assert_same_table(output["hashing/rare_terms"], sql(tiny, posts_sql.RARE_WORDS))
    assert (
        output["vectors"].num_rows
        == len(read_rows(tiny, "posts"))
        >= output["corpus"].num_rows
    )


def test_post_models_with_separate_train_and_test_directories(spark, run, raw):
    output = run(
        "post_models",
        train_posts=raw / "posts" / "train",
        test_posts=raw / "posts" / "test",
    )
    assert (
        np.sum(output["test_report"]["n_true"]) == output["test_labels"].num_rows > 40
    )
    assert output["word_vectors"].num_rows > 50
    synonyms_df = post_models.word_synonyms(
        spark, {"word_vectors": str(output.folder / "word_vectors")}
    )
    assert_same_table(synonyms_df.toArrow(), output["synonyms"])


def test_existing_output_is_not_overwritten(spark, tiny, tmp_path):
    arguments = [
        "query",
        "rating_value_shares",
        "--data",
        tiny,
        "--output",
        str(tmp_path / "shares"),
    ]
    main(arguments)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(arguments)
    assert WorkflowOutput(tmp_path)["shares"].num_rows == 5


def test_query_parameters(spark, tiny, tmp_path):
    main(
        [
            "query",
            "viewer_age_histogram",
            "--data",
            tiny,
            "--set",
            "n_bins=3",
            "--output",
            str(tmp_path / "ages"),
        ]
    )
    assert WorkflowOutput(tmp_path)["ages"].num_rows == 3


def test_stream_rerun_is_idempotent(spark, tmp_path):
    write_rows(
        tmp_path / "inbox" / "first.parquet", "ratings", [(1, 2, 3, 4), (1, 2, 5, 4)]
    )
    for _ in range(2):
        main(
            [
                "stream",
                "viewer_totals",
                "--inbox",
                str(tmp_path / "inbox"),
                "--output",
                str(tmp_path / "totals"),
            ]
        )
    assert WorkflowOutput(tmp_path).row("totals/table")["n_ratings"] == 2


def test_list_command_and_missing_table_error(spark, capsys):
    main(["list"])
    assert "query eigenfaces: " in capsys.readouterr().out
    with pytest.raises(ValueError, match="needs a path for the table 'viewers'"):
        main(["query", "viewer_profile", "--table", "movies=somewhere"])
