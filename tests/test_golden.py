"""The hand-written three-day fixture with its expected results.

All rows are made up for the test: three ingestion days (2024-01-30,
2024-01-31, 2024-02-01) covering exact duplicates, untracked and tracked
changes, a reverted change, NULL key parts, an orphan claim, zero, negative
and NULL amounts, a net-amount correction, a gross-amount correction and two
rows differing only by supplier.
"""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from civicledger import schemas
from civicledger.plans import serving
from civicledger.plans.warehouse import Warehouse

D1, D2, D3 = ("2024", "01", "30"), ("2024", "01", "31"), ("2024", "02", "01")
TS = {D1: dt.datetime(2024, 1, 30), D2: dt.datetime(2024, 1, 31), D3: dt.datetime(2024, 2, 1)}

ROSTER = [
    (D1, "1", "Ana", "AAA", "SP", "u/1", "f/1"),
    (D1, "1", "Ana", "AAA", "SP", "u/1", "f/1"),
    (D1, "2", "Bruno", "AAA", "SP", "u/2", "f/2"),
    (D1, "3", "Célia", "PxB", "RJ", "u/3", None),
    (D1, "4", "Davi", "BBB", "MG", "u/4", "f/4"),
    (D2, "1", "Ana", "AAA", "SP", "u/1b", "f/1"),
    (D2, "2", "Bruno", "BBB", "SP", "u/2", "f/2"),
    (D2, "3", "Célia", "PxB", "RJ", "u/3", "f/3"),
    (D3, "2", "Bruno", "AAA", "SP", "u/2", "f/2"),
    (D3, "5", "Eva", "BBB", "MG", "u/5", "f/5"),
]


def _d(x):
    return None if x is None else Decimal(x)


CLAIMS = [
    (D1, "1", "A1", "2024-01-10", 1, "FUEL", "100.00", "100.00", "S1"),
    (D1, "1", "A1", "2024-01-10", 1, "FUEL", "100.00", "100.00", "S1"),
    (D1, "1", "A2", "2024-01-11", 1, "FUEL", "50.50", "50.50", "S1"),
    (D1, "2", "B1", "2024-01-12", 1, "AIR", "200.00", "200.00", "S2"),
    (D1, "2", "B2", "2024-01-13", 1, "AIR", "-20.00", "-20.00", "S2"),
    (D1, "3", None, None, 1, "PHONE", "30.00", "30.00", "S3"),
    (D1, "99", "Z1", "2024-01-14", 1, "FUEL", "70.00", "70.00", "S1"),
    (D1, "4", "D1", "2024-01-15", 1, "FUEL", "0.00", "0.00", "S1"),
    (D1, "4", "D2", "2024-01-16", 1, "FUEL", None, None, "S1"),
    (D2, "1", "A1", "2024-01-10", 1, "FUEL", "100.00", "90.00", "S1"),
    (D2, "2", "B1", "2024-01-12", 1, "AIR", "210.00", "210.00", "S2"),
    (D3, "4", "D3", "2024-02-01", 2, "MEAL", "40.00", "40.00", "S1"),
    (D3, "4", "D3", "2024-02-01", 2, "MEAL", "40.00", "40.00", "S2"),
]


@pytest.fixture(scope="module")
def golden(spark):
    root = tempfile.mkdtemp(prefix="golden-")
    roster = [
        (i, u, n, p, None, s, None, f, None, *day) for day, i, n, p, s, u, f in ROSTER
    ]
    spark.createDataFrame(roster, schemas.ROSTER).write.parquet(f"{root}/roster_batches.parquet")
    claims = [
        (
            dep, 2024, mes, tipo, None, None, None,
            None if date is None else dt.datetime.fromisoformat(date),
            doc, _d(gross), None, supplier, None, _d(net), None, None, None, None, *day,
        )
        for day, dep, doc, date, mes, tipo, gross, net, supplier in CLAIMS
    ]
    spark.createDataFrame(claims, schemas.CLAIMS).write.parquet(f"{root}/claim_batches.parquet")
    spark.createDataFrame([], schemas.DEPUTY_HISTORY).write.parquet(f"{root}/deputy_history.parquet")
    spark.createDataFrame([], schemas.RESPONSES).write.parquet(f"{root}/api_responses.parquet")
    return Warehouse(spark, root)


def test_deputy_history(golden):
    got = [
        (r["id"], r["siglaPartido"], r["uri"], r["urlFoto"], r["valid_from"], r["valid_to"])
        for r in golden.deputy_history.collect()
    ]
    expected = sorted(
        [
            ("1", "AAA", "u/1", "f/1", TS[D1], None),
            ("2", "AAA", "u/2", "f/2", TS[D1], TS[D2]),
            ("2", "BBB", "u/2", "f/2", TS[D2], TS[D3]),
            ("2", "AAA", "u/2", "f/2", TS[D3], None),
            ("3", "PxB", "u/3", None, TS[D1], TS[D2]),
            ("3", "PxB", "u/3", "f/3", TS[D2], None),
            ("4", "BBB", "u/4", "f/4", TS[D1], None),
            ("5", "BBB", "u/5", "f/5", TS[D3], None),
        ],
        key=repr,
    )
    assert sorted(got, key=repr) == expected


def test_counts(golden):
    assert golden.claim_history.count() == 11
    assert golden.stg_deputies.count() == 5
    assert golden.stg_deputies.where("modified_at is not null").count() == 2
    assert golden.stg_expenses.count() == 10
    assert golden.fct_expenses.count() == 7
    assert golden.wide_expense_view.where("deputy_name is null").count() == 1


def test_modified_at(golden):
    got = {r["id"]: r["modified_at"] for r in golden.stg_deputies.collect()}
    assert got == {1: None, 2: TS[D3], 3: TS[D2], 4: None, 5: None}


def test_party_aggregate(golden):
    got = sorted((tuple(r) for r in golden.agg_party_expenses.collect()), key=repr)
    assert got == [
        ("AAA", "SP", 1, 2024, Decimal("560.50"), 2, 280.25),
        ("BBB", "MG", 2, 2024, Decimal("40.00"), 1, 40.0),
        ("PxB", "RJ", 1, 2024, Decimal("30.00"), 1, 30.0),
    ]


def test_key_vectors(golden):
    fact = {r["document_number"]: r for r in golden.fct_expenses.where("deputy_id in (1, 3)").collect()}
    assert fact["A1"]["id"] == "3e3a4e0c6178b816fb370ee79dc6069a"
    assert fact["A1"]["expense_key"] == "3a639bceafafc5391a5c5696becbdfa6"
    assert fact[None]["id"] == "0b69be903eced916c0eada3a3e4743c3"
    assert fact[None]["expense_key"] == "f9803e1c418b59c4629d787f7bb1dd64"


def test_party_total_serving(golden):
    agg = golden.agg_party_expenses
    assert serving.party_total(agg, "aaa").first()["total_amount"] == 560.5
    assert serving.party_total(agg, "zzz").first()["total_amount"] == 0.0
    assert serving.party_total(agg, "PxB").first()["total_amount"] == 0.0
    ranking = serving.party_ranking(agg, 2).collect()
    assert [r["party_initials"] for r in ranking] == ["AAA", "BBB"]
