"""Brazilian supplier tax ids: CNPJ (companies, 14 digits) and CPF (people,
11 digits), each ending in two check digits computed from the others."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the CNPJ check digits: first over 12 digits, second over 13.
CNPJ_WEIGHTS_1 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
CNPJ_WEIGHTS_2 = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
# Weights of the CPF check digits: first over 9 digits, second over 10.
CPF_WEIGHTS_1 = [10, 9, 8, 7, 6, 5, 4, 3, 2]
CPF_WEIGHTS_2 = [11, 10, 9, 8, 7, 6, 5, 4, 3, 2]


def _weighted_sum(digits: Column, weights: list[int]) -> Column:
    products = F.zip_with(
        F.slice(digits, 1, len(weights)), F.array(*[F.lit(w) for w in weights]), lambda d, w: d * w
    )
    return F.aggregate(products, F.lit(0), lambda acc, x: acc + x)


def _cnpj_digit(total: Column) -> Column:
    r = total % 11
    return F.when(r < 2, 0).otherwise(11 - r)


def _cpf_digit(total: Column) -> Column:
    return (total * 10 % 11) % 10


def tax_id_problem(tax_id: Column) -> Column:
    """Why a tax id is invalid: ``non_digit``, ``length`` or ``check_digits``;
    NULL when it is a valid CNPJ or CPF."""
    digits = F.transform(F.split(tax_id, ""), lambda c: c.cast("int"))
    n = F.length(tax_id)
    cnpj_ok = (F.element_at(digits, 13) == _cnpj_digit(_weighted_sum(digits, CNPJ_WEIGHTS_1))) & (
        F.element_at(digits, 14) == _cnpj_digit(_weighted_sum(digits, CNPJ_WEIGHTS_2))
    )
    cpf_ok = (F.element_at(digits, 10) == _cpf_digit(_weighted_sum(digits, CPF_WEIGHTS_1))) & (
        F.element_at(digits, 11) == _cpf_digit(_weighted_sum(digits, CPF_WEIGHTS_2))
    )
    return (
        F.when(~tax_id.rlike("^[0-9]+$"), "non_digit")
        .when(~n.isin(11, 14), "length")
        .when((n == 14) & ~cnpj_ok, "check_digits")
        .when((n == 11) & ~cpf_ok, "check_digits")
    )
