"""Declared schemas of the landed tables and of the API records.

Landed data is never schema-inferred: ids stay text (a JSON id such as "2"
would silently read as NULL under a numeric schema) and ingestion-date
partition values stay zero-padded text.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)

# Ingestion-date partition columns of every landed batch, in path order.
DATE_PARTS = ["year", "month", "day"]

ROSTER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("nome", T.StringType()),
        T.StructField("siglaPartido", T.StringType()),
        T.StructField("uriPartido", T.StringType()),
        T.StructField("siglaUf", T.StringType()),
        T.StructField("idLegislatura", T.LongType()),
        T.StructField("urlFoto", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)

CLAIMS = T.StructType(
    [
        T.StructField("idDeputado", T.StringType()),
        T.StructField("ano", T.LongType()),
        T.StructField("mes", T.LongType()),
        T.StructField("tipoDespesa", T.StringType()),
        T.StructField("codDocumento", T.LongType()),
        T.StructField("tipoDocumento", T.StringType()),
        T.StructField("codTipoDocumento", T.LongType()),
        T.StructField("dataDocumento", T.TimestampNTZType()),
        T.StructField("numDocumento", T.StringType()),
        T.StructField("valorDocumento", AMOUNT),
        T.StructField("urlDocumento", T.StringType()),
        T.StructField("nomeFornecedor", T.StringType()),
        T.StructField("cnpjCpfFornecedor", T.StringType()),
        T.StructField("valorLiquido", AMOUNT),
        T.StructField("valorGlosa", AMOUNT),
        T.StructField("numRessarcimento", T.StringType()),
        T.StructField("codLote", T.LongType()),
        T.StructField("parcela", T.LongType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)

# Claim fields that the models read. Claims landed whole keep every other field
# of the record in one JSON text.
MODELLED_CLAIM_FIELDS = [
    "idDeputado", "ano", "mes", "tipoDespesa", "dataDocumento", "numDocumento", "valorDocumento",
    "urlDocumento", "nomeFornecedor", "cnpjCpfFornecedor", "valorLiquido",
]
WHOLE_CLAIMS = T.StructType(
    [CLAIMS[n] for n in MODELLED_CLAIM_FIELDS] + [T.StructField("other_fields", T.StringType())] + [CLAIMS[n] for n in DATE_PARTS]
)

VALIDITY = [
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
]

DEPUTY_HISTORY = T.StructType(ROSTER.fields + VALIDITY)

CLAIM_HISTORY = T.StructType(CLAIMS.fields + [T.StructField("id", T.StringType())] + VALIDITY)

RESPONSES = T.StructType(
    [
        T.StructField("run_date", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Tracked columns and keys of the two histories.
DEPUTY_KEY = "id"
DEPUTY_TRACKED = ["nome", "siglaPartido", "siglaUf", "urlFoto"]
CLAIM_KEY_FIELDS = ["idDeputado", "numDocumento", "dataDocumento", "valorDocumento", "tipoDespesa"]
CLAIM_TRACKED = ["valorDocumento", "valorLiquido", "tipoDespesa"]


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def record_fields(schema: T.StructType) -> list[str]:
    """Columns of a landed table that come from the API record (no date parts)."""
    return [n for n in names(schema) if n not in DATE_PARTS]

REQUEST_LOG = T.StructType(
    [
        T.StructField("run_date", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("elapsed_ms", T.LongType()),
    ]
)
