"""The command-line runner finds the jobs and writes their results."""

import uuid

import pytest

from civicledger import cli, fetch
from civicledger.session import job_folder


def test_main_writes_output(spark, small):
    out = job_folder(spark, "test-cli", uuid.uuid4().hex)
    assert cli.main(["party_ranking", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_env_names_the_published_tables(spark, tiny):
    env = "t" + uuid.uuid4().hex[:8]
    assert cli.main(["agg_party_expenses", tiny, "--env", env, "--rows", "1"]) == 0
    assert spark.table(f"{env}_gold.agg_party_expenses").count() > 0
    with pytest.raises(SystemExit):
        cli.main(["deputy_profile", tiny, "--env", env])


def test_fetch_passes_its_arguments(spark, monkeypatch, capsys):
    seen = []
    monkeypatch.setattr(fetch.ingest, "ingest_run", lambda session, transport, *rest: seen.append(rest) or {"status": "success"})
    assert fetch.main(["http://x/deputies", "http://x/%s/%d", "2025", "/landing", "--date", "2025-03-07", "--limit", "3"]) == 0
    assert seen == [("2025-03-07", "http://x/deputies", "http://x/%s/%d", 2025, "/landing", 3, 8)]
    assert "success" in capsys.readouterr().out
