"""Spark pipeline for a parliamentary expense-claims warehouse.

Deputies and their reimbursement claims arrive as daily re-fetches of a public
JSON API. The package lands those responses as dated batches, keeps their
history as type-2 slowly changing dimensions, and builds bronze, silver and
gold models, data-quality checks and spending reports on top, all as Spark
DataFrame jobs.

Subpackages:

* ``functions``: column expressions (hash keys, safe casts, name normalization).
* ``sources``: table scans, NDJSON landing, API extraction, the history store
  and catalog publishing.
* ``operators``: reusable DataFrame operators (dedup, SCD2 fold, key checks,
  sampling, connected components, heavy hitters).
* ``plans``: the models and reports, each a function of DataFrames or of a
  folder of landed tables.
* ``streaming``: Structured Streaming jobs over landed batches.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
