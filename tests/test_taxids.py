"""Tax-id validation against a plain Python implementation of the check digits."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from civicledger.functions.taxids import tax_id_problem
from civicledger.plans import suppliers
from civicledger.plans.warehouse import Warehouse


def _cnpj_digit(digits, weights):
    r = sum(d * w for d, w in zip(digits, weights)) % 11
    return 0 if r < 2 else 11 - r


def _cpf_digit(digits, weights):
    return sum(d * w for d, w in zip(digits, weights)) * 10 % 11 % 10


def problem(t):
    if not t.isdigit():
        return "non_digit"
    if len(t) not in (11, 14):
        return "length"
    d = [int(c) for c in t]
    if len(t) == 14:
        ok = d[12] == _cnpj_digit(d, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]) and d[13] == _cnpj_digit(
            d, [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
        )
    else:
        ok = d[9] == _cpf_digit(d, range(10, 1, -1)) and d[10] == _cpf_digit(d, range(11, 1, -1))
    return None if ok else "check_digits"


def _valid_cnpj(base12):
    d = [int(c) for c in base12]
    d.append(_cnpj_digit(d, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]))
    d.append(_cnpj_digit(d, [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]))
    return "".join(map(str, d))


def _valid_cpf(base9):
    d = [int(c) for c in base9]
    d.append(_cpf_digit(d, range(10, 1, -1)))
    d.append(_cpf_digit(d, range(11, 1, -1)))
    return "".join(map(str, d))


def test_expression_matches_python(spark):
    # Made-up tax ids: valid ones built from their check digits, and broken ones.
    ids = [_valid_cnpj("112223330001"), _valid_cpf("123456789"), "11222333000100", "12345678900",
           "123", "12.345.678/0001-90", "00000000000000", _valid_cnpj("407182630001")]
    df = spark.createDataFrame([(t,) for t in ids], "t string")
    got = [r[0] for r in df.select(tax_id_problem(F.col("t"))).collect()]
    assert got == [problem(t) for t in ids]
    assert got[0] is None and got[1] is None


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_report_matches_python(spark, request, scale):
    root = request.getfixturevalue(scale)
    facts = Warehouse(spark, root).fct_expenses.select("deputy_id", "supplier_tax_id", "gross_amount").collect()
    expected = defaultdict(lambda: [0, 0])
    for r in facts:
        t = r["supplier_tax_id"]
        if t is None or t == "" or problem(t) is None:
            continue
        key = (r["deputy_id"], t, problem(t))
        expected[key][0] += 1
        expected[key][1] += r["gross_amount"]
    got = {(r["deputy_id"], r["supplier_tax_id"], r["reason"]): [r["claims"], r["total_amount"]]
           for r in suppliers.supplier_tax_id_validity(spark, root).collect()}
    assert got == {k: v for k, v in expected.items()}
