"""Fetching the deputy roster and each deputy's claims from the JSON API.

Requests run in executor tasks through a *transport*: a picklable callable
from URL to ``(status, body)``. Production passes an HTTP client; tests pass
a replay of recorded responses, with no socket. The fan-out over deputies is
``repartition(n).mapInPandas(...)``, so ``n`` bounds how many requests run at
once, and task retries re-issue only the requests of the lost task (fetches
must be safe to repeat, which GETs are).

Responses are stored once, as rows of the responses table, before anything
parses them: every later step reads the stored rows, so no action fetches a
second time.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger import schemas
from civicledger.session import write_table
from civicledger.sources import api

Transport = Callable[[str], tuple[int, str]]


class HttpTransport:
    """GET over HTTP. A request without an answer counts as status 503, so one lost request doesn't end a run."""

    def __init__(self, timeout: float = 60, opener=None):
        self.timeout = timeout
        self.opener = opener

    def __call__(self, url: str) -> tuple[int, str]:
        opener = self.opener or urllib.request.urlopen
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        try:
            with opener(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as refused:
            return refused.code, refused.read().decode("utf-8", errors="replace")
        except OSError as lost:
            return 503, str(lost)


class ReplayTransport:
    """A transport answering from recorded responses; unknown URLs get 404."""

    def __init__(self, recorded: Mapping[str, tuple[int, str]]):
        self.recorded = dict(recorded)

    def __call__(self, url: str) -> tuple[int, str]:
        return self.recorded.get(url, (404, ""))


def _fetcher(transport: Transport, run_date: str):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for url in pdf["url"]:
                status, body = transport(url)
                statuses.append(int(status))
                bodies.append(body if body is not None else "")
                times.append(pd.Timestamp(dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame(
                {
                    "run_date": run_date,
                    "parent_id": pdf["parent_id"],
                    "url": pdf["url"],
                    "status": pd.Series(statuses, dtype="int32"),
                    "body": bodies,
                    "fetched_at": pd.Series(times, dtype="datetime64[us, UTC]"),
                }
            )

    return fetch


def fetch(
    requests: DataFrame, transport: Transport, run_date: str, concurrency: int = 8
) -> DataFrame:
    """One response row per request row (``parent_id``, ``url``)."""
    spread = requests.repartition(concurrency) if concurrency else requests
    return spread.mapInPandas(_fetcher(transport, run_date), schemas.RESPONSES)


def roster_request(spark: SparkSession, url: str) -> DataFrame:
    """The single roster request of a run, ordered by name on the API side."""
    return spark.createDataFrame([(None, url)], "parent_id string, url string")


def roster_by_name(roster: DataFrame) -> DataFrame:
    """Deputies ordered by name, then id, as the roster request asks the API to send them."""
    return roster.orderBy(F.col("nome").asc_nulls_last(), F.col("id").asc_nulls_last())


def roster_positions(responses: DataFrame) -> DataFrame:
    """Roster ids with their position in the response, kept as the API sent them."""
    envelope = "dados array<struct<id:string>>"
    return responses.where(F.col("parent_id").isNull()).select(
        F.posexplode(F.from_json("body", envelope)["dados"]).alias("pos", "rec")
    ).select("pos", F.col("rec.id").alias("id"))


def limit_parents(positions: DataFrame, limit: int | None = None) -> DataFrame:
    """The first ``limit`` deputies in response order (all when ``limit`` is None)."""
    ordered = positions.orderBy("pos")
    return ordered if limit is None else ordered.limit(limit)


def claims_requests(parents: DataFrame, url_template: str, year: int) -> DataFrame:
    """One claims request per deputy: ``url_template`` formatted with id and year."""
    return parents.select(
        F.col("id").alias("parent_id"),
        F.format_string(url_template, F.col("id"), F.lit(year)).alias("url"),
    )


class FetchFailed(RuntimeError):
    pass


def fetch_roster(spark: SparkSession, transport: Transport, run_date: str, roster_url: str, raw_path: str) -> DataFrame:
    """Fetch and store the roster; one that is not a status-200 JSON object fails the run before any claims request.

    Every attempt writes a new folder under ``raw_path``, so all responses are kept.
    """
    roster = fetch(roster_request(spark, roster_url), transport, run_date, concurrency=0)
    stored = write_table(roster, f"{raw_path.rstrip('/')}/run_date={run_date}/attempt={uuid.uuid4().hex}/kind=roster")
    if not stored.where(~F.coalesce((F.col("status") == api.OK) & api.is_json_object(F.col("body")), F.lit(False))).isEmpty():
        raise FetchFailed(f"roster request of {run_date} failed")
    return stored
