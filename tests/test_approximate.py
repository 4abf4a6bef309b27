"""Approximate and statistical reports checked against exact answers."""

import math
from collections import Counter

import pytest

from civicledger.plans import approximate
from civicledger.plans.warehouse import Warehouse
from tests.support import duck_rows


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_quantiles_within_rank_error(spark, root):
    facts = Warehouse(spark, root).fct_expenses.select("expense_type", "gross_amount").collect()
    by_type = {}
    for r in facts:
        by_type.setdefault(r["expense_type"], []).append(float(r["gross_amount"]))
    for row in approximate.approx_amount_quantiles(spark, root).collect():
        values = sorted(by_type[row["expense_type"]])
        n = len(values)
        assert row["claims"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def test_distinct_suppliers_within_five_percent(spark, root):
    w = Warehouse(spark, root)
    facts = w.fct_expenses.where("supplier_tax_id is not null").select("deputy_id", "year", "supplier_tax_id")
    dim = w.dim_deputies.select("id", "party_initials")
    truth = Counter()
    seen = set()
    for r in facts.join(dim, facts.deputy_id == dim.id).collect():
        k = (r["party_initials"], r["year"], r["supplier_tax_id"])
        if k not in seen:
            seen.add(k)
            truth[(r["party_initials"], r["year"])] += 1
    got = {(r["party_initials"], r["year"]): r["suppliers"] for r in approximate.approx_distinct_suppliers(spark, root).collect()}
    assert set(got) == set(truth)
    for k, v in truth.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_heavy_hitters_bounds(spark, root):
    _, rows = duck_rows(
        root,
        "SELECT cnpjCpfFornecedor AS t, count(*) AS f FROM claim_batches WHERE cnpjCpfFornecedor IS NOT NULL GROUP BY 1",
    )
    f = {r["t"]: r["f"] for r in rows}
    n = sum(f.values())
    got = {r["supplier_tax_id"]: r["est_rows"] for r in approximate.approx_supplier_heavy_hitters(spark, root).collect()}
    for t, c in f.items():
        if c >= 0.01 * n:
            assert t in got
    for t, est in got.items():
        assert f[t] >= 0.005 * n
        assert abs(est - f[t]) <= 0.001 * n


def test_sample_has_exact_counts_and_is_repeatable(spark, root):
    facts = Warehouse(spark, root).fct_expenses
    sizes = Counter(r["expense_type"] for r in facts.select("expense_type").collect())
    keys = {r["expense_key"]: tuple(r) for r in facts.select("expense_key", "expense_type", "deputy_id", "gross_amount").collect()}
    sample = approximate.sampled_claim_audit(spark, root).collect()
    counts = Counter(r["expense_type"] for r in sample)
    assert counts == Counter({t: math.ceil(0.01 * n) for t, n in sizes.items()})
    assert len({r["expense_key"] for r in sample}) == len(sample)
    for r in sample:
        assert keys[r["expense_key"]] == tuple(r)
    again = {r["expense_key"] for r in approximate.sampled_claim_audit(spark, root).collect()}
    assert again == {r["expense_key"] for r in sample}
    other = {r["expense_key"] for r in approximate.sampled_claim_audit(spark, root, seed=1).collect()}
    assert other != again


def test_sample_of_a_large_fraction(spark, root):
    facts = Warehouse(spark, root).fct_expenses
    sizes = Counter(r["expense_type"] for r in facts.select("expense_type").collect())
    sample = approximate.sampled_claim_audit(spark, root, fraction=0.37).collect()
    assert Counter(r["expense_type"] for r in sample) == Counter({t: math.ceil(0.37 * n) for t, n in sizes.items()})


def test_clusters_cover_every_deputy_with_facts(spark, root):
    facts = Warehouse(spark, root).fct_expenses.where("deputy_id is not null")
    deputies = {r["deputy_id"] for r in facts.select("deputy_id").distinct().collect()}
    rows = approximate.deputy_spending_clusters(spark, root).collect()
    assert {r["deputy_id"] for r in rows} == deputies
    assert all(0 <= r["profile"] < 4 for r in rows)


def test_outlier_scores_one_per_fact(spark, root):
    facts = Warehouse(spark, root).fct_expenses.count()
    scores = approximate.claim_outlier_scores(spark, root)
    assert scores.count() == facts
    assert scores.where("score < 0 or score is null").count() == 0
