"""Run a built-in job or a flow, and print its output paths, row counts and counters."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from millrace.errors import DefinitionError, MillraceError
from millrace.jobs.catalog import discover_jobs
from millrace.plans.flows import Flow
from millrace.session import build_session
from millrace.sinks.runs import Run


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except MillraceError as error:
        print(f"millrace: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    job_parser = subparsers.add_parser(
        "run", help="run a job, and store what it returns as 'result'"
    )
    job_parser.add_argument("job")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=VALUE",
        help="an option of the job; the value is read as JSON, or else as text",
    )
    job_parser.add_argument(
        "--no-result",
        action="store_true",
        help="keep only the outputs that the job stores itself",
    )
    job_parser.add_argument(
        "--every", help="keep a streaming job running, at intervals such as '1 minute'"
    )
    job_parser.set_defaults(command=_run_job)

    flow_parser = subparsers.add_parser(
        "flow", help="run a flow from a TOML, JSON or YAML file"
    )
    flow_parser.add_argument("file", type=Path)
    flow_parser.set_defaults(command=_run_flow)

    for subparser in (job_parser, flow_parser):
        subparser.add_argument("--input", required=True, help="the folder to read")
        subparser.add_argument(
            "--output", required=True, help="the folder to store outputs in"
        )
        subparser.add_argument(
            "--resume", action="store_true", help="reuse completed outputs"
        )
    return parser


def _parse_option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs().get(arguments.job)
    options = dict(arguments.set)
    if job is None:
        raise DefinitionError(
            f"there is no job {arguments.job!r}; 'millrace jobs' lists them"
        )
    parameters = inspect.signature(job).parameters
    known = [
        name
        for name, p in parameters.items()
        if p.kind is inspect.Parameter.KEYWORD_ONLY
    ]
    if unknown := options.keys() - known:
        raise DefinitionError(
            f"{arguments.job} has no option {min(unknown)!r}; it has {known}"
        )
    run = Run(build_session(), arguments.output, arguments.resume, arguments.every)
    if "run" in parameters:
        options["run"] = run
    result = job(run.spark, arguments.input, **options)
    if run.refusal:
        raise run.refusal
    if not arguments.no_result:
        run.store("result", result)
    _print_run_outputs(run)


def _run_flow(arguments: argparse.Namespace) -> None:
    run = Run(build_session(), arguments.output, arguments.resume)
    Flow.load(arguments.file).run(run, arguments.input)
    _print_run_outputs(run)


def _print_run_outputs(run: Run) -> None:
    outputs = {
        name: {"path": output.path, "rows": output.rows, "counters": output.counters}
        for name, output in run.outputs.items()
    }
    print(json.dumps(outputs, indent=2))
