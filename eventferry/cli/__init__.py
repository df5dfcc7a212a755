"""Command-line interface for pipeline stages, live tables, maintenance and reports."""

import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from eventferry.catalog import jobs
from eventferry.cli.options import build_parser
from eventferry.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, which is 3 if a bad record stopped a CSV file's load."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if any("=" not in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    if args.name == "jobs":
        for name, job in sorted(jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    spark = spark or build_session(dict(setting.split("=", 1) for setting in args.conf))
    return args.handler(spark, args) or 0
