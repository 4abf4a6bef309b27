"""Text normalization for supplier names and document numbers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Punctuation removed from supplier names before comparing them.
NAME_PUNCTUATION = "./-"


def _strip_marks(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


@F.pandas_udf(T.StringType())
def strip_accents(s: pd.Series) -> pd.Series:
    """Canonical decomposition (NFD) with the combining marks removed.

    Spark has no built-in Unicode decomposition, so this one step runs as an
    Arrow-batched pandas UDF. Callers apply it to distinct names, not to every
    claim row.
    """
    return s.map(_strip_marks, na_action="ignore")


@F.pandas_udf(T.ArrayType(T.StringType()))
def strip_accents_each(s: pd.Series) -> pd.Series:
    """``strip_accents`` applied to every element of an array column."""
    return s.map(lambda names: [_strip_marks(n) for n in names], na_action="ignore")


def normalize_names(names: Column) -> Column:
    """``normalize_name`` applied to every element of an array of names.

    Lets a job normalize the names it has already gathered per key without
    exploding and regrouping them.
    """
    cleaned = F.transform(names, lambda n: F.upper(F.regexp_replace(F.trim(n), " +", " ")))
    return F.transform(strip_accents_each(cleaned), lambda n: F.translate(n, NAME_PUNCTUATION, ""))


def normalize_name(c: Column) -> Column:
    """Trim, collapse blank runs, upper-case, strip accents, drop ``. / -``."""
    collapsed = F.regexp_replace(F.trim(c), " +", " ")
    return F.translate(strip_accents(F.upper(collapsed)), NAME_PUNCTUATION, "")


def has_digit(c: Column) -> Column:
    """True when the text holds at least one decimal digit."""
    return c.rlike("[0-9]")
