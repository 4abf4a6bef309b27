"""Run one job from the command line or ``spark-submit``.

    spark-submit civicledger/cli.py nightly_build /data/landed
    spark-submit civicledger/cli.py deputy_profile /data/landed --output /data/reports/deputy_profile

A job is any function ``(spark, folder) -> DataFrame`` of the plan modules.
Its result is written as Parquet to ``--output``, which must not exist yet, or
its first rows are printed when no output is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civicledger.plans import approximate, audits, daily, ingest, layers, snapshots, spending, suppliers, upkeep

MODULES = (snapshots, layers, ingest, daily, audits, spending, suppliers, approximate, upkeep)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the plan modules whose first parameters are (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the landed tables")
    parser.add_argument("--output", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--env", help="namespace prefix of published tables, for jobs that publish")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    options = {}
    if args.env:
        if "env" not in inspect.signature(available[args.job]).parameters:
            parser.error(f"{args.job} publishes no tables, so it takes no --env")
        options["env"] = args.env

    spark = SparkSession.builder.appName(f"civicledger-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
