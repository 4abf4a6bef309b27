"""The model chain against its expected-result SQL, on the regular and the odd tables."""

import pytest
from civicledger.plans.warehouse import Warehouse
from tests.support import assert_same_rows

MODELS = ["stg_deputies", "stg_expenses", "dim_deputies", "fct_expenses", "agg_party_expenses", "wide_expense_view"]


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_histories_match_expected_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    w = Warehouse(spark, root)
    assert_same_rows(w.deputy_history, root, name="snapshot_deputies_resume")
    assert_same_rows(w.claim_history, root, name="snapshot_expenses")
