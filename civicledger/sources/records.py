"""Claim records landed whole, with the fields that the models don't know.

The API may add fields at any time. They are kept as one JSON object per record, in
a fixed form, so that equal contents are equal text: names in code point order, no
white space, numbers by value without exponent or trailing zeros.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicledger import schemas
from civicledger.functions import date_parts_of
from civicledger.sources import api

_READ = T.StructType(
    [T.StructField(f.name, T.StringType()) if f.name == "dataDocumento" else f for f in schemas.WHOLE_CLAIMS
     if f.name not in ("idDeputado", "other_fields", *schemas.DATE_PARTS)]
)
_KNOWN = frozenset(schemas.MODELLED_CLAIM_FIELDS)


def fixed_form(value) -> str:
    """The JSON text of a parsed value whose numbers are decimals."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{fixed_form(k)}:{fixed_form(value[k])}" for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(fixed_form, value)) + "]"
    if isinstance(value, Decimal):
        digits = format(value, "f")
        digits = digits.rstrip("0").rstrip(".") if "." in digits else digits
        return "0" if digits == "-0" else digits
    return json.dumps(value, ensure_ascii=False)


def undeclared(record) -> str:
    """The fields of a parsed record that the models don't read, as JSON text; ``{}`` if it has none or is no object."""
    rest = {k: v for k, v in record.items() if k not in _KNOWN} if isinstance(record, dict) else {}
    # Half of a surrogate pair has no UTF-8 form.
    return fixed_form(rest).encode("utf-8", "replace").decode()


@F.pandas_udf(T.ArrayType(T.StringType()))
def _other_fields(bodies: pd.Series) -> pd.Series:
    """For each record of a body. Spark's own reader would round long numbers."""
    parsed = (json.loads(body, parse_float=Decimal, parse_int=Decimal).get("dados") for body in bodies)
    return pd.Series([[undeclared(r) for r in found] if isinstance(found, list) else [] for found in parsed])


def whole_claims(pages: DataFrame) -> DataFrame:
    """One row per record of usable claims pages: the modelled fields, and all others in ``other_fields``."""
    envelope = T.StructType([T.StructField("dados", T.ArrayType(_READ))])
    both = F.arrays_zip(F.from_json("body", envelope)["dados"].alias("read"), _other_fields("body").alias("other"))
    read = pages.where(F.col("status") == api.OK).select("run_date", "parent_id", F.explode(both).alias("record"))
    fields = read.select(
        "run_date", F.col("parent_id").alias("idDeputado"), F.col("record.other").alias("other_fields"),
        *(F.col("record.read")[n].alias(n) for n in _READ.names),
    )
    dated = fields.withColumn("dataDocumento", F.col("dataDocumento").try_cast("timestamp_ntz")).withColumns(date_parts_of(F.col("run_date")))
    return dated.select(*schemas.WHOLE_CLAIMS.names)


def other_field(name: str, kind: str = "string") -> Column:
    """An undeclared field of landed claims by its exact name; NULL where a record lacks it or it is of another kind."""
    path = "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"
    return F.try_variant_get(F.try_parse_json("other_fields"), path, kind)


def other_field_types(claims: DataFrame) -> DataFrame:
    """Per landed date, one schema that covers the undeclared fields of all its records."""
    merged = F.schema_of_variant_agg(F.try_parse_json("other_fields")).alias("fields")
    return claims.groupBy(*schemas.DATE_PARTS).agg(merged)
