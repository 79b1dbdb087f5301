"""Command-line interface: ``python -m holdfast JOB DATA_DIR [options]``.

Options are generated from each job's function signature, so the two stay in sync.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast.errors import HoldfastError
from holdfast.plans import (
    demo,
    drift,
    evaluation,
    features,
    ingest,
    labels,
    order_stats,
    profiling,
    quality,
    runs,
    scoring,
    training,
)
from holdfast.session import build_session
from holdfast.streaming import monitoring, orders, retraining, serving

JOB_MODULES = (
    demo,
    ingest,
    quality,
    profiling,
    labels,
    features,
    order_stats,
    training,
    runs,
    scoring,
    evaluation,
    drift,
    serving,
    monitoring,
    orders,
    retraining,
)
Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*JOB_MODULES)

# argparse options by parameter type. Other types are parsed as strings.
_ARGUMENT_OPTIONS = {
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Mapping[str, str] | None: {"type": json.loads, "metavar": "JSON"},
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer-retention analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(name, help=description.splitlines()[0])
        subparser.description = description
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = _ARGUMENT_OPTIONS.get(parameter.annotation, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **kwargs)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                default = parameter.default
                subparser.add_argument(
                    flag, default=default, help=f"default: {default}", **kwargs
                )
        subparser.add_argument(
            "--save", metavar="PATH", help="save the result as new Parquet data"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run one job, then save its result or print the first rows. Return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except HoldfastError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
    return 0
