"""Bronze (staging) and silver models.

Staging renames the current versions of each history to English and adds the
audit columns; silver keeps one row per deputy and the claims with a
positive gross amount, each with a hashed fact key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicledger.functions import amount_text, safe_bigint, surrogate_key, timestamp_text
from civicledger.operators import scd2
from civicledger.operators.dedup import latest_per_key

STG_DEPUTIES = [
    "id",
    "full_name",
    "party_initials",
    "state_initials",
    "api_url",
    "photo_url",
    "processed_at",
    "modified_at",
]

STG_EXPENSES = [
    "id",
    "deputy_id",
    "year",
    "month",
    "expense_type",
    "expense_date",
    "gross_amount",
    "net_amount",
    "document_number",
    "supplier_tax_id",
    "document_url",
    "supplier_name",
    "processed_at",
    "modified_at",
]

FCT_EXPENSES = [
    "expense_key",
    "id",
    "deputy_id",
    "year",
    "month",
    "expense_type",
    "expense_date",
    "document_number",
    "gross_amount",
    "supplier_name",
    "supplier_tax_id",
    "document_url",
    "processed_at",
    "modified_at",
]


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


DIM_SCHEMA = _schema(
    [
        ("id", T.LongType()),
        ("full_name", T.StringType()),
        ("party_initials", T.StringType()),
        ("state_initials", T.StringType()),
        ("api_url", T.StringType()),
        ("photo_url", T.StringType()),
        ("processed_at", T.TimestampType()),
        ("modified_at", T.TimestampType()),
    ]
)

FCT_SCHEMA = _schema(
    [
        ("expense_key", T.StringType()),
        ("id", T.StringType()),
        ("deputy_id", T.LongType()),
        ("year", T.LongType()),
        ("month", T.LongType()),
        ("expense_type", T.StringType()),
        ("expense_date", T.TimestampNTZType()),
        ("document_number", T.StringType()),
        ("gross_amount", T.DecimalType(18, 2)),
        ("supplier_name", T.StringType()),
        ("supplier_tax_id", T.StringType()),
        ("document_url", T.StringType()),
        ("processed_at", T.TimestampType()),
        ("modified_at", T.TimestampType()),
    ]
)


def stg_deputies(history: DataFrame) -> DataFrame:
    """Current deputies: the open version per text id, renamed, with audit times."""
    current = scd2.with_audit_columns(history, "id")
    return current.select(
        safe_bigint(F.col("id")).alias("id"),
        F.col("nome").alias("full_name"),
        F.col("siglaPartido").alias("party_initials"),
        F.col("siglaUf").alias("state_initials"),
        F.col("uri").alias("api_url"),
        F.col("urlFoto").alias("photo_url"),
        "processed_at",
        "modified_at",
    )


def stg_expenses(history: DataFrame) -> DataFrame:
    """Current claims: the open version per claim id, renamed and typed.

    ``year`` and ``month`` here are the claim's accounting period, not the
    ingestion date of the raw columns with the same names.
    """
    current = scd2.with_audit_columns(history, "id")
    return current.select(
        "id",
        safe_bigint(F.col("idDeputado")).alias("deputy_id"),
        F.col("ano").alias("year"),
        F.col("mes").alias("month"),
        F.col("tipoDespesa").alias("expense_type"),
        F.col("dataDocumento").alias("expense_date"),
        F.col("valorDocumento").alias("gross_amount"),
        F.col("valorLiquido").alias("net_amount"),
        F.col("numDocumento").alias("document_number"),
        F.col("cnpjCpfFornecedor").alias("supplier_tax_id"),
        F.col("urlDocumento").alias("document_url"),
        F.col("nomeFornecedor").alias("supplier_name"),
        "processed_at",
        "modified_at",
    )


def dim_deputies(stg: DataFrame) -> DataFrame:
    """One row per deputy id (NULL ids form one group): the latest processed."""
    return latest_per_key(stg, "id", "processed_at").select(*STG_DEPUTIES)


def expense_key() -> F.Column:
    """Hashed fact key over id, deputy id, date, document number and amount."""
    return surrogate_key(
        F.col("id"),
        F.col("deputy_id").cast("string"),
        timestamp_text(F.col("expense_date")),
        F.col("document_number"),
        amount_text(F.col("gross_amount")),
    )


def fct_expenses(stg: DataFrame) -> DataFrame:
    """Claims with a positive gross amount; zero, negative and NULL are dropped."""
    return (
        stg.where(F.col("gross_amount") > 0)
        .withColumn("expense_key", expense_key())
        .select(*FCT_EXPENSES)
    )
