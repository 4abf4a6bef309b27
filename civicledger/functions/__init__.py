"""Column expressions shared by the models. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from civicledger.functions.keys import amount_text, key_text, surrogate_key, timestamp_text
from civicledger.functions.scalars import (
    date_parts_of,
    reference_month,
    run_ts_of,
    safe_bigint,
    upper_arg,
)
from civicledger.functions.taxids import tax_id_problem
from civicledger.functions.text import has_digit, normalize_name, normalize_names

__all__ = [
    "amount_text",
    "date_parts_of",
    "has_digit",
    "key_text",
    "normalize_name",
    "normalize_names",
    "reference_month",
    "run_ts_of",
    "safe_bigint",
    "surrogate_key",
    "tax_id_problem",
    "timestamp_text",
    "upper_arg",
]
