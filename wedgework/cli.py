"""Run a job from the command line or with spark-submit. Exits with 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wedgework.jobs import staged, text_jobs
from wedgework.operators.graph import SELF_LOOP_MODES
from wedgework.queries.catalog import QUERIES, write_query
from wedgework.session import build_session
from wedgework.streaming.base import watch_events, watch_lines
from wedgework.streaming.follows import EdgeSupportUpdater, FollowTagger
from wedgework.streaming.line_files import EdgeIngest, KeyTotals, TriangleTotal
from wedgework.streaming.windows import BurstAlerts, WindowTriangles

# Maps each stream name to its job class and file source reader.
STREAMS = {
    "edges": (EdgeIngest, watch_lines),
    "total": (TriangleTotal, watch_lines),
    "sum": (KeyTotals, watch_lines),
    "supports": (EdgeSupportUpdater, watch_events),
    "tags": (FollowTagger, watch_events),
    "windows": (WindowTriangles, watch_events),
    "alerts": (BurstAlerts, watch_events),
}

_AddParser = Callable[..., argparse.ArgumentParser]


def run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    state: str,
    every: str | None,
    files_per_batch: int | None,
    **options,
) -> None:
    """Stream files from ``inbox`` with trigger interval ``every``. If unset, process available files and stop."""
    job_class, reader = STREAMS[name]
    if "snapshot" in options:
        options["snapshot"] = spark.read.parquet(options["snapshot"])
    job_class(spark, state, **options).start(
        reader(spark, inbox, files_per_batch), every
    ).awaitTermination()


def _add_documented_command(
    add_parser: _AddParser, name: str, doc_source: object
) -> argparse.ArgumentParser:
    """Add a subcommand that uses the docstring of ``doc_source`` as its help text."""
    doc = inspect.getdoc(doc_source).replace("``", "")
    return add_parser(
        name, help=doc.partition("\n")[0].replace("%", "%%"), description=doc
    )


def _add_text_job_commands(add_parser: _AddParser) -> None:
    def add_command(
        name: str, job: Callable[..., object], summary: str
    ) -> argparse.ArgumentParser:
        subparser = add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "source", help="a file, folder or glob of plain or compressed text"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(job=job)
        return subparser

    total_parser = add_command(
        "total", text_jobs.write_triangle_total, "edge lists to the number of triangles"
    )
    total_parser.add_argument(
        "--self-loops",
        choices=SELF_LOOP_MODES,
        default="drop",
        help="keep lets loops close wedges",
    )
    add_command(
        "records",
        text_jobs.write_edge_wedge_records,
        "stage 1: edge lists to edge marks and wedges",
    )
    add_command(
        "closures",
        text_jobs.write_edge_closures,
        "stage 2: edge marks and wedges to a count per edge",
    )
    add_command(
        "sum", text_jobs.write_key_totals, "stage 3: key/value lines to a total per key"
    )
    add_command(
        "chained",
        text_jobs.write_chained_total,
        "edge lists to the total of stages 1 to 3, without their files",
    )
    add_command(
        "renumber",
        text_jobs.write_renumbered_edges,
        "edge lists to dense ids in degree order, and a dictionary",
    )
    staged_parser = add_command(
        "staged", staged.run_stages, "all three stages, resuming an earlier run"
    )
    staged_parser.add_argument(
        "--work", required=True, help="the folder that holds the stages' results"
    )
    staged_parser.add_argument(
        "--stop-after", choices=staged.STAGES, default=staged.STAGES[-1]
    )


def _add_query_commands(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(job=write_query)
    commands = parser.add_subparsers(dest="name", required=True, metavar="name")
    for name, query in QUERIES.items():
        subparser = _add_documented_command(commands.add_parser, name, query)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("output", help="a folder that does not exist yet")
        if "folder" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--folder",
                help="a new folder for what the query stores, such as a model and a report",
            )


def _add_stream_commands(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(job=run_stream)
    commands = parser.add_subparsers(dest="name", required=True, metavar="name")
    subparsers = {
        name: _add_documented_command(commands.add_parser, name, job_class)
        for name, (job_class, _) in STREAMS.items()
    }
    for subparser in subparsers.values():
        subparser.add_argument("inbox", help="the folder in which files land")
        subparser.add_argument(
            "state",
            help="the folder for the checkpoint and the tables; reuse it to resume",
        )
        subparser.add_argument(
            "--every",
            help='keep running, with a batch per interval such as "5 minutes"',
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="the most files that one batch takes"
        )
    for name in ("supports", "tags"):
        subparsers[name].add_argument(
            "--snapshot",
            required=True,
            help="a Parquet table of the follows before any event",
        )
    subparsers["total"].add_argument(
        "--keep-one-in",
        type=int,
        default=1,
        help="estimate from this share of the edges",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wedgework", description="Triangle analytics for large graphs."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    _add_text_job_commands(commands.add_parser)
    _add_query_commands(
        commands.add_parser(
            "query",
            help="a folder of tables to the Parquet result of a ready-made query",
        )
    )
    _add_stream_commands(
        commands.add_parser(
            "stream", help="keep a result current as files land in a folder"
        )
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the job, and return its exit code."""
    try:
        arguments = vars(_build_parser().parse_args(argv))
    except SystemExit as parser_exit:
        return 1 if parser_exit.code else 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wedgework").setLevel(logging.INFO)
    return text_jobs.exit_code(arguments.pop("job"), build_session(), **arguments)
