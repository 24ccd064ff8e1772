"""Run one job from the command line or ``spark-submit``: ``python -m forum_warehouse daily_run /data/forum``.

The job's result is shown.  If it is a report with a status that is not in order, the command then fails, so
that a scheduler sees it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from forum_warehouse import jobs
from forum_warehouse.plans.quality import raise_on_failures
from forum_warehouse.plans.warehouse import require_completed
from forum_warehouse.session import configure

# Jobs whose result is a report, with the function that fails on a bad one.
REPORTS = {
    "daily_run": require_completed,
    "build_warehouse_day": lambda report: raise_on_failures(report, "check_name"),
    "checked_warehouse_build": raise_on_failures,
    "scalar_checks": raise_on_failures,
}


def run(spark: SparkSession, job: str, source_dir: str) -> DataFrame:
    """Run a job, show its result, and raise if it reports a failure."""
    result = getattr(jobs, job)(configure(spark), source_dir)
    result.show(100, truncate=False)
    if job in REPORTS:
        REPORTS[job](result)
    return result


def main() -> None:
    parser = argparse.ArgumentParser(prog="forum_warehouse", description=__doc__)
    parser.add_argument("job", help="a function of forum_warehouse.jobs")
    parser.add_argument("source_dir", help="folder of the input tables")
    args = parser.parse_args()
    run(SparkSession.builder.appName(f"forum_warehouse {args.job}").getOrCreate(), args.job, args.source_dir)


if __name__ == "__main__":
    main()
