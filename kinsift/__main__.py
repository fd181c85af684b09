"""Command-line entry point: `python -m kinsift JOB SOURCE OUTPUT [options]`."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Mapping, Sequence

from kinsift.jobs import Job, get_all_jobs, run_job
from kinsift.session import get_session

_COMMON_PARAMS = ("spark", "source", "output")


def build_arg_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter or config dataclass field."""
    parser = argparse.ArgumentParser(
        prog="kinsift", description="Similarity search and stream summaries on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_fn in jobs.items():
        description = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("source", help="the folder that holds the input tables")
        subparser.add_argument(
            "output", help="the folder for the result and the job's other tables"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=10,
            help="how many result rows to print (default: 10)",
        )
        for param_name, (param_type, default) in _get_job_parameters(job_fn).items():
            if dataclasses.is_dataclass(default):
                group = subparser.add_argument_group(
                    param_name, inspect.getdoc(param_type)
                )
                for field_name, field_type in typing.get_type_hints(param_type).items():
                    _add_option(
                        group, field_name, field_type, getattr(default, field_name)
                    )
            else:
                _add_option(subparser, param_name, param_type, default)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments and run the selected job. `jobs` defaults to the library's registered jobs."""
    jobs = jobs or get_all_jobs()
    args = vars(build_arg_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("kinsift").setLevel(logging.INFO)
    options = {}
    for param_name, (param_type, default) in _get_job_parameters(
        jobs[args["job"]]
    ).items():
        if dataclasses.is_dataclass(default):
            options[param_name] = param_type(
                **{
                    field.name: args[field.name]
                    for field in dataclasses.fields(param_type)
                }
            )
        else:
            options[param_name] = args[param_name]
    spark = get_session(f"kinsift {args['job']}")
    result_df = run_job(
        spark, jobs[args["job"]], args["source"], args["output"], **options
    )
    if args["show"]:
        result_df.show(args["show"])


def _get_job_parameters(job_fn: Job) -> dict[str, tuple[type, object]]:
    hints = typing.get_type_hints(job_fn)
    parameters = inspect.signature(job_fn).parameters
    return {
        name: (hints[name], parameter.default)
        for name, parameter in parameters.items()
        if name not in _COMMON_PARAMS
    }


def _add_option(parser, name: str, option_type: type, default: object) -> None:
    if isinstance(option_type, types.UnionType):
        option_type = typing.get_args(option_type)[0]
    if option_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(option_type) is Sequence:
        kwargs = {"type": typing.get_args(option_type)[0], "nargs": "+"}
    else:
        kwargs = {"type": option_type}
    if default is inspect.Parameter.empty:
        kwargs |= {"required": True}
    else:
        kwargs |= {"default": default, "help": "(default: %(default)s)"}
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


if __name__ == "__main__":
    main()
