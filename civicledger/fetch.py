"""Make one fetch run over HTTP and land it.

    spark-submit civicledger/fetch.py ROSTER_URL CLAIMS_URL 2025 /data/fetched

``CLAIMS_URL`` holds ``%s`` for the deputy's id and ``%d`` for the year. Every
deputy of the roster is fetched unless ``--limit`` says otherwise.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from civicledger.plans import ingest
from civicledger.session import use_utc
from civicledger.sources.extract import HttpTransport


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("roster_url")
    parser.add_argument("claims_url")
    parser.add_argument("year", type=int, help="accounting year of the claims")
    parser.add_argument("folder", help="landing folder")
    parser.add_argument("--date", default=dt.datetime.now(dt.timezone.utc).date().isoformat(), help="date of the run (today)")
    parser.add_argument("--limit", type=int, help="fetch only the first deputies")
    parser.add_argument("--concurrency", type=int, default=8, help="requests at a time")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("civicledger-fetch").getOrCreate()
    use_utc(spark)
    receipt = ingest.ingest_run(
        spark, HttpTransport(), args.date, args.roster_url, args.claims_url, args.year, args.folder, args.limit, args.concurrency
    )
    print(json.dumps(receipt, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
