"""Command-line interface: run a workflow or a single query on tables or raw files, or process a stream's backlog."""

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from modelyard.jobs import (
    clusters,
    embeddings,
    ensembles,
    faces,
    feeds,
    movies,
    page_models,
    pages,
    post_models,
    posts,
    ratings,
    recommend,
    rental_models,
    rentals,
    viewers,
)
from modelyard.session import build_session
from modelyard.streaming import scoring, totals
from modelyard.streaming.inbox import read_inbox

BATCH_MODULES = (
    feeds,
    viewers,
    movies,
    ratings,
    recommend,
    clusters,
    embeddings,
    pages,
    page_models,
    ensembles,
    rentals,
    rental_models,
    faces,
    posts,
    post_models,
)
WORKFLOWS = {module.__name__.rpartition(".")[2]: module.run for module in BATCH_MODULES}
WORKFLOWS["face_pixels"] = faces.store_pixels
DEFAULT_WORKFLOW = "movies"

# Maps each streaming job name to its function and source table.
STREAMS = {
    "viewer_totals": (totals.update_viewer_totals, "ratings"),
    "period_counts": (totals.update_period_counts, "ratings"),
    "page_scores": (scoring.score_arriving_pages, "page_records"),
    "topic_labels": (scoring.label_arriving_posts, "posts"),
}


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the job functions that take ``(spark, tables)`` and return a result DataFrame, keyed by name."""
    return {
        name: function
        for module in (*BATCH_MODULES, totals, scoring)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_query(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.action(options)


def _list(_: argparse.Namespace) -> None:
    streams = {name: job for name, (job, _) in STREAMS.items()}
    for command, functions in {
        "run": WORKFLOWS,
        "query": queries(),
        "stream": streams,
    }.items():
        for name, function in functions.items():
            print(
                f"{command} {name}: {inspect.getdoc(function).splitlines()[0].replace('``', '')}"
            )


def _run(options: argparse.Namespace) -> None:
    WORKFLOWS[options.workflow](
        build_session(), options.data or dict(options.table), options.output
    )


def _query(options: argparse.Namespace) -> None:
    parameters = {name: _parse_literal(text) for name, text in options.set}
    result = queries()[options.query](
        build_session(), options.data or dict(options.table), **parameters
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _stream(options: argparse.Namespace) -> None:
    job, table = STREAMS[options.job]
    args = [options.model] if "model" in options else []
    kwargs = {"compact": options.compact} if "compact" in options else {}
    job(
        read_inbox(build_session(), table, options.inbox, options.files_per_batch),
        *args,
        options.output,
        **kwargs,
    )


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith(("_", "read_"))
        and list(signature.parameters)[:2] == ["spark", "tables"]
        and signature.return_annotation is DataFrame
    )


def _assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_literal(text: str) -> object:
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_group = input_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--data",
        metavar="FOLDER",
        help="a folder that holds <table>.parquet for each table",
    )
    input_group.add_argument(
        "--table",
        metavar="NAME=PATH",
        type=_assignment,
        action="append",
        help="one table, as Parquet or raw files",
    )

    parser = argparse.ArgumentParser(prog="modelyard", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser(
        "list", help="list the workflows, queries and streaming jobs"
    ).set_defaults(action=_list)

    run = commands.add_parser(
        "run", parents=[input_parser], help="run a workflow and write all it delivers"
    )
    run.add_argument("workflow", nargs="?", choices=WORKFLOWS, default=DEFAULT_WORKFLOW)
    run.add_argument(
        "--output", metavar="FOLDER", required=True, help="a new folder for the results"
    )
    run.set_defaults(action=_run)

    query = commands.add_parser("query", parents=[input_parser], help="run one query")
    query.add_argument("query", choices=queries(), metavar="QUERY")
    query.add_argument(
        "--set",
        metavar="NAME=VALUE",
        type=_assignment,
        action="append",
        default=[],
        help="a parameter",
    )
    query.add_argument(
        "--output",
        metavar="FOLDER",
        help="write Parquet here instead of showing the first rows",
    )
    query.set_defaults(action=_query)

    stream = commands.add_parser(
        "stream", help="process the files that have arrived since the last run"
    )
    stream.set_defaults(action=_stream)
    jobs = stream.add_subparsers(dest="job", required=True)
    for name, (function, table) in STREAMS.items():
        job = jobs.add_parser(name)
        job.add_argument(
            "--inbox",
            metavar="FOLDER",
            required=True,
            help=f"where Parquet files of {table} arrive",
        )
        job.add_argument(
            "--output",
            metavar="FOLDER",
            required=True,
            help="the same folder on every run",
        )
        job.add_argument("--files-per-batch", metavar="N", type=int)
        if "model_folder" in inspect.signature(function).parameters:
            job.add_argument(
                "--model",
                metavar="FOLDER",
                required=True,
                help="a model that a workflow stored",
            )
        if "compact" in inspect.signature(function).parameters:
            job.add_argument(
                "--compact",
                action="store_true",
                help="end with a snapshot that makes reading cheaper",
            )
    return parser
