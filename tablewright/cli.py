"""Run a job by name."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import is_dataclass, replace
from types import ModuleType
from typing import Any

from pyspark.errors import AnalysisException

from tablewright.catalog import JOB_MODULES, Job, get_all_jobs, get_module_jobs
from tablewright.session import build_session
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import SchemaError

log = logging.getLogger("tablewright")


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run the CLI for the jobs in ``modules`` and return the exit code."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs(modules)
        return 0
    if args.command == "show":
        return _show(args)
    if args.command == "export":
        output = OutputFolder(build_session(args.master), args.output)
        if args.table not in output:
            parser.error(
                f"{args.output} has no table {args.table!r}; 'show' lists them"
            )
        output.export(args.table, args.target)
        return 0

    job = get_all_jobs(modules).get(args.job)
    if job is None:
        parser.error(f"there is no job named {args.job!r}; 'list' shows them")
    if args.command == "describe":
        _describe(job)
        return 0

    try:
        options = parse_options(job, args.set)
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _run(job, args, options)
    except (SchemaError, AnalysisException) as exc:
        log.error("%s", exc)
        return 1
    return 0


def parse_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into a job's keyword arguments.

    Values are parsed as JSON, falling back to plain strings. A dotted name such as
    ``settings.rank=20`` overrides one field of a dataclass option.
    """
    defaults = _option_defaults(job)
    options = {}
    for assignment in assignments:
        path, separator, raw_value = assignment.partition("=")
        name, _, field = path.partition(".")
        if (
            not separator
            or name not in defaults
            or bool(field) != is_dataclass(defaults[name])
        ):
            raise ValueError(
                f"cannot set {assignment!r}; 'describe {job.__name__}' shows options"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        if field:
            value = replace(options.get(name, defaults[name]), **{field: value})
        elif isinstance(defaults[name], tuple) and not isinstance(value, list):
            value = [value]
        options[name] = value
    return options


def _run(job: Job, args: argparse.Namespace, options: dict[str, Any]) -> None:
    spark = build_session(args.master)
    if "output_dir" in inspect.signature(job).parameters:
        output_dir = args.output or OutputFolder(spark).root.path
        result = job(spark, args.input, output_dir, **options)
    else:
        output_dir = args.output
        result = job(spark, args.input, **options)
        if output_dir:
            with OutputFolder(spark, output_dir).edition() as snapshot:
                result = snapshot.write(job.__name__, result)
    if output_dir:
        log.info(
            "%s holds %s", output_dir, ", ".join(OutputFolder(spark, output_dir).tables)
        )
    result.show(args.rows)


def _show(args: argparse.Namespace) -> int:
    output = OutputFolder(build_session(args.master), args.output)
    if args.table in output:
        output.read(args.table).show(args.rows)
        return 0
    summary = {
        "edition": output.number,
        "tables": list(output.tables),
        "notes": output.notes,
    }
    print(json.dumps(summary, indent=2))
    return 1 if args.table or not output.number else 0


def _option_defaults(job: Job) -> dict[str, Any]:
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if name not in ("spark", "input_dir", "output_dir")
    }


def _list_jobs(modules: Sequence[ModuleType]) -> None:
    lines = []
    for module in modules:
        lines.append(module.__doc__.splitlines()[0])
        for name, job in get_module_jobs(module).items():
            lines.append(f"  {name:32}{job.__doc__.splitlines()[0]}")
    sys.stdout.write("\n".join(lines) + "\n")


def _describe(job: Job) -> None:
    print(inspect.getdoc(job), end="\n\n")
    for name, default in _option_defaults(job).items():
        fields = vars(default) if is_dataclass(default) else {None: default}
        for field, value in fields.items():
            print(f"  --set {name}{f'.{field}' if field else ''}={json.dumps(value)}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    subparsers.add_parser(
        "describe", help="explain a job and its options"
    ).add_argument("job")
    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument(
        "--input", required=True, help="folder that holds the <table>.parquet inputs"
    )
    run.add_argument(
        "--output", help="folder to publish to; give the same one again to resume"
    )
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="job option"
    )
    show = subparsers.add_parser(
        "show", help="print what an output folder holds, or one table"
    )
    show.add_argument("output")
    show.add_argument("table", nargs="?")
    export = subparsers.add_parser(
        "export", help="copy a table's current rows to plain Parquet"
    )
    export.add_argument("output")
    export.add_argument("table")
    export.add_argument("target", help="a folder that does not exist yet")
    for subparser in (run, show, export):
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not supply one"
        )
    for subparser in (run, show):
        subparser.add_argument("--rows", type=int, default=20, help="rows to print")
    return parser
