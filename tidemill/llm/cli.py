"""Command-line interface for the corpus jobs: `python -m tidemill.llm JOB DATA_DIR`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tidemill.llm import jobs
from tidemill.operators.inspection import preview_text
from tidemill.session import build_session

JOBS = (
    jobs.page_texts,
    jobs.quality_scores,
    jobs.near_duplicates,
    jobs.benchmark_overlap,
    jobs.secret_findings,
    jobs.language_model_scores,
    jobs.token_counts,
    jobs.packed_pieces,
    jobs.formatted_conversations,
    jobs.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either write its full result to Parquet or print a preview."""
    arguments = vars(_build_parser().parse_args(argv))
    job, master, output = (arguments.pop(name) for name in ("job", "master", "output"))
    result = job(build_session(master), **arguments)
    if output:
        result.write.parquet(output)
    else:
        print(preview_text(job.__name__, result))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemill.llm")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has chosen one"
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of the corpus tables")
        command.add_argument(
            "--output",
            help="a new folder for the result; without it, the first rows are shown",
        )
        if "tokenizer_dir" in inspect.signature(job).parameters:
            command.add_argument(
                "--tokenizer-dir",
                help="the folder of the tokenizer files, by default TOKENIZER_DIR",
            )
    return parser
