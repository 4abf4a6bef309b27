"""Jobs over a folder of landed tables: the layered models, serving queries,
key checks and the nightly build.

Each job takes the Spark session and the folder holding the landed tables
and returns a DataFrame. Jobs whose purpose is to publish (the gold table,
the BI view, the nightly build) write into the catalog and return what they
published, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.operators import scd2
from civicledger.operators.quality import key_checks
from civicledger.plans import gold, serving
from civicledger.plans.warehouse import Warehouse
from civicledger.sources import catalog

DEFAULT_ENV = "dev"
# The moment the point-in-time reports look back to.
DEFAULT_AS_OF = dt.datetime(2025, 3, 7, 12, 0, 0, tzinfo=dt.timezone.utc)

WIDE_VIEW_SQL = """
SELECT f.expense_key, f.year, f.month, f.expense_date, f.expense_type, f.gross_amount,
       f.supplier_name, d.full_name AS deputy_name, d.party_initials, d.state_initials,
       d.photo_url AS deputy_photo_url,
       CASE WHEN f.month BETWEEN 1 AND 12 THEN make_date(f.year, f.month, 1) END AS reference_month
FROM `{silver}`.`fct_expenses` f
LEFT JOIN `{silver}`.`dim_deputies` d ON f.deputy_id = d.id
"""


def stg_deputies(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_deputies


def stg_expenses(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_expenses


def dim_deputies(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_deputies


def fct_expenses(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fct_expenses


def publish_gold_table(spark: SparkSession, agg: DataFrame, env: str = DEFAULT_ENV) -> DataFrame:
    """Replace ``{env}_gold.agg_party_expenses``, rows stored by total descending."""
    ordered = agg.orderBy(F.col("total_amount").desc_nulls_last())
    return catalog.publish_table(spark, ordered, env, "gold", "agg_party_expenses")


def publish_silver(spark: SparkSession, w: Warehouse, env: str = DEFAULT_ENV) -> tuple[DataFrame, DataFrame]:
    """Publish the fact and dimension tables in ``{env}_silver``; return them.

    Stored silver generations are registered where they are, with no copy;
    otherwise the tables are written into the namespace.
    """
    published = []
    for name, df in (("fct_expenses", w.fct_expenses), ("dim_deputies", w.dim_deputies)):
        path = w.stored_paths.get(name)
        if path is not None:
            published.append(catalog.register_table(spark, env, "silver", name, path))
        else:
            published.append(catalog.publish_table(spark, df, env, "silver", name))
    return published[0], published[1]


def publish_wide_view(spark: SparkSession, env: str = DEFAULT_ENV) -> DataFrame:
    """Publish ``{env}_gold.wide_expense_view`` over the stored silver tables."""
    sql = WIDE_VIEW_SQL.format(silver=catalog.namespace(env, "silver"))
    return catalog.publish_view(spark, env, "gold", "wide_expense_view", sql)


def agg_party_expenses(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Build the gold party aggregate and replace the published gold table."""
    return publish_gold_table(spark, Warehouse(spark, root).agg_party_expenses, env)


def wide_expense_view(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Build the facts and dimension and publish the wide BI view over them."""
    publish_silver(spark, Warehouse(spark, root), env)
    return publish_wide_view(spark, env)


def party_ranking(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return serving.party_ranking(Warehouse(spark, root).agg_party_expenses, limit)


def party_total(spark: SparkSession, root: str, party: str = "avn") -> DataFrame:
    return serving.party_total(Warehouse(spark, root).agg_party_expenses, party)


def deputies_as_of(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The deputy roster as the history recorded it at ``as_of`` (UTC)."""
    history = Warehouse(spark, root).deputy_history
    valid = scd2.versions_as_of(history, F.lit(as_of).cast("timestamp"))
    return valid.select("id", "nome", "siglaPartido", "siglaUf", "urlFoto", "valid_from")


def agg_party_expenses_as_of(
    spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The gold aggregate recomputed from the versions valid at ``as_of`` (UTC)."""
    return Warehouse(spark, root, as_of=as_of).agg_party_expenses


def quality_checks(w: Warehouse) -> DataFrame:
    """The eight key checks of the staging and silver models."""
    return key_checks(
        [
            ("stg_deputies", w.stg_deputies, "id"),
            ("stg_expenses", w.stg_expenses, "id"),
            ("dim_deputies", w.dim_deputies, "id"),
            ("fct_expenses", w.fct_expenses, "expense_key"),
        ]
    )


def model_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality_checks(Warehouse(spark, root))


class KeyCheckFailed(RuntimeError):
    pass


def nightly_build(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    """The daily transformation, end to end.

    1. Fold newly landed batches into both stored histories.
    2. Rebuild staging and silver from the stored histories.
    3. Run the eight key checks; any failure stops the job before a gold write,
       leaving the previous gold in place.
    4. Replace ``{env}_gold.agg_party_expenses`` and publish
       ``{env}_gold.wide_expense_view``; return the gold table.

    Rerunning on the same batches finds both histories current and rebuilds
    the same tables.
    """
    return build_models(Warehouse(spark, root, stored=True), env)


def build_models(w: Warehouse, env: str = DEFAULT_ENV) -> DataFrame:
    """Check the keys of all models, then publish silver, the wide view and gold; return gold."""
    spark = w.spark
    failures = quality_checks(w)
    if not failures.isEmpty():
        sample = [r.asDict() for r in failures.limit(5).collect()]
        raise KeyCheckFailed(f"key checks failed, gold not written: {sample}")
    fact, dim = publish_silver(spark, w, env)
    publish_wide_view(spark, env)
    return publish_gold_table(spark, gold.agg_party_expenses(fact, dim), env)
