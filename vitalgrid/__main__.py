"""Command line: run one job over a folder of landed tables.

    python -m vitalgrid refresh_county_health /data/landed
    python -m vitalgrid top_counties_by_measure /data/landed --set measure=OBESITY --set k=10
    python -m vitalgrid measure_summary /data/landed --out /data/reports/measure_summary

The session takes its configuration (master, checkpoint folder, warehouse)
from the environment, e.g. ``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``;
on a cluster the package must be installed on the executors as well. With ``--out`` the result is written as Parquet,
otherwise the first rows are shown. The exit status is 1 if the report of a check,
test or refresh job lists a failure.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from vitalgrid import jobs
from vitalgrid.operators.materialize import materialize


def available_jobs() -> dict:
    return {
        name: fn for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


# Rows of a job's report that make the command fail after showing it.
FAILURES = {
    "validate_raw_inputs": "severity = 'hard' AND NOT passed",
    "run_model_tests": "NOT passed",
    "refresh_county_health": "status = 'failed'",
}


def job_arguments(job, settings: list[str]) -> dict:
    """``name=value`` settings as arguments of ``job``, typed like their defaults."""
    options = {p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]}
    arguments = {}
    for setting in settings:
        name, given, value = setting.partition("=")
        if not given or name not in options:
            raise ValueError(f"{setting!r} is not name=value with a name of {sorted(options)}")
        kind = type(options[name])
        arguments[name] = kind(value) if kind in (int, float) else value
    return arguments


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="vitalgrid", description="Run a county-health job on Spark.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings",
                        help="a parameter of the job, such as measure=OBESITY; may be repeated")
    args = parser.parse_args(argv)
    try:
        arguments = job_arguments(known[args.job], args.settings)
    except ValueError as error:
        parser.error(str(error))

    spark = SparkSession.builder.appName(f"vitalgrid-{args.job}").getOrCreate()
    result = known[args.job](spark, args.data_dir, **arguments)
    failures = FAILURES.get(args.job)
    if failures:
        result = materialize(result)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return int(bool(failures) and not result.filter(failures).isEmpty())


if __name__ == "__main__":
    sys.exit(main())
