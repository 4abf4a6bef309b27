"""NDJSON landing round trips and the accent-stripping name normalization."""

import uuid
from pyspark.sql import functions as F
from civicledger.functions import normalize_name


def _roster_rows():
    # Made-up roster rows: accents, a trailing blank, NULLs and zero-padded dates.
    return [
        ("1", "u/1", "Célia Ângela ", "PxB", None, "RJ", 57, None, None, "2025", "03", "07"),
        ("2", None, "João", "AAA", "p/2", "SP", None, "f/2", "a@b", "2025", "03", "08"),
    ]


def test_name_normalization(spark):
    # Made-up supplier spellings.
    names = ["  Cia. Aérea  Brasil-Sul ", "CIA AEREA BRASILSUL", "ação/ótica", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalize_name(F.col("n"))).collect()]
    assert got == ["CIA AEREA BRASILSUL", "CIA AEREA BRASILSUL", "ACAOOTICA", None]
