"""CLI entry point: `python -m windrow JOB --data DIR --workspace DIR [--farm NAME] [--set NAME=VALUE ...]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from windrow.plans.options import Options
from windrow.plans.workflow import ALL_STAGES, JOBS, run_stages, start


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments, then run the job in the Spark session provided by the environment."""
    parser = argparse.ArgumentParser(
        prog="windrow",
        description="Run one job, or all stages from raw tables to the submission.",
        epilog=_build_help_text(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=[*JOBS, ALL_STAGES], metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--workspace", required=True, help="folder for the jobs' output"
    )
    parser.add_argument("--farm", help="work on this farm only")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set one of the options below",
    )
    args = parser.parse_args(argv)
    overrides = {
        name: value
        for name, _, value in (setting.partition("=") for setting in args.set)
    }
    try:
        Options.parse(overrides)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("windrow").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"windrow {args.job}").getOrCreate()
    start(spark, args.job, args.data, args.workspace, args.farm, overrides)


def _build_help_text() -> str:
    """Build the help epilog from the job and `Options` docstrings."""
    jobs = {name: getattr(job, "func", job) for name, job in JOBS.items()} | {
        ALL_STAGES: run_stages
    }
    lines = (
        f"    {name}: {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    return "\n".join(
        [
            "jobs:",
            *lines,
            "",
            "options for --set:" + inspect.getdoc(Options).partition("Attributes:")[2],
        ]
    )


if __name__ == "__main__":
    main()
