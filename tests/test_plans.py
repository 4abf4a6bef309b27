"""Physical plan shapes that keep the jobs cheap at scale."""

import contextlib
import io
import os
import re

from civicledger import schemas
from civicledger.plans import approximate, snapshots
from civicledger.plans.warehouse import Warehouse
from civicledger.session import run_folder
from civicledger.sources import inputs, tables
from civicledger.sources.history_store import HistoryStore


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange\s*$", plan, re.M))


def test_claim_history_build_shuffles_once(spark, small):
    plan = plan_of(snapshots.build_claim_history(tables.claim_batches(spark, small)))
    assert shuffles(plan) == 1
    assert "WindowGroupLimit" in plan


def test_deputy_history_resume_shuffles_roster_once(spark, small):
    roster = tables.roster_batches(spark, small)
    plan = plan_of(snapshots.build_deputy_history(roster))
    assert shuffles(plan) == 1


def test_gold_reads_four_fact_columns_and_aggregates_before_shuffling(spark, small):
    plan = plan_of(Warehouse(spark, small).agg_party_expenses)
    assert "ReadSchema: struct<deputy_id:bigint,year:bigint,month:bigint,gross_amount:decimal(18,2)>" in plan
    assert "PushedFilters: [IsNotNull(deputy_id)]" in plan
    assert "partial_sum" in plan
    assert "count(distinct" not in plan.lower()


def test_heavy_hitters_is_one_pass(spark, small):
    plan = plan_of(approximate.approx_supplier_heavy_hitters(spark, small))
    assert shuffles(plan) == 1
    assert "approx_top_k" in plan
    assert "ReadSchema: struct<cnpjCpfFornecedor:string>" in plan


def test_raw_batch_audits_shuffle_once(spark, small):
    from civicledger.plans import audits

    for job in (audits.raw_claim_duplicates, audits.supplier_collapse_candidates, audits.surrogate_key_collisions):
        assert shuffles(plan_of(job(spark, small))) == 1, job.__name__


def test_name_variants_shuffle_once(spark, small):
    from civicledger.plans import suppliers

    assert shuffles(plan_of(suppliers.supplier_name_variants(spark, small))) == 1


def test_claim_history_sorts_once(spark, small):
    plan = plan_of(snapshots.build_claim_history(tables.claim_batches(spark, small)))
    assert len(re.findall(r"^\(\d+\) Sort\s*$", plan, re.M)) == 1


def test_history_build_takes_more_partitions_for_more_bytes(spark, small, monkeypatch):
    monkeypatch.setattr(inputs, "PARTITION_BYTES", 1 << 14)
    plans = []

    def fold(history, claims):
        built = snapshots.fold_claim_history(history, claims)
        plans.append(plan_of(built))
        return built

    store = HistoryStore(spark, run_folder(spark, "test-plans"), schemas.CLAIM_HISTORY)
    snapshots.current_history(store, small, tables.claim_batches(spark, small), fold, names=("claim_batches",))
    size = os.path.getsize(f"{small}/claim_batches.parquet")
    assert re.search(r"hashpartitioning\(id#\d+, (\d+)\)", plans[0])[1] == str(size >> 14)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_sized_shuffles_stay_apart_when_merged(spark, tmp_path):
    """Partitions that fit in memory aren't merged into ones that don't."""
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    with inputs.sized_shuffles(spark, [str(tmp_path)]):
        assert int(spark.conf.get(size)) == inputs.PARTITION_BYTES
    assert spark.conf.get(size) == before
