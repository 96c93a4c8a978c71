"""ridgeline: a Spark-native sales warehouse.

Raw CRM and ERP extracts go through three layers:

* bronze - typed copies of the delivered extracts (``sources``),
* silver - cleansed tables, one per extract (``plans.silver``),
* gold   - a star schema of two dimensions and a sales fact (``plans.gold``),

with data-quality checks (``plans.quality``), business reports
(``plans.reports``), ingest and merge jobs (``plans.ingest``,
``plans.merge``, ``plans.refresh``), streaming variants (``streaming``) and a
few learned models (``plans.models``).  Column rules live in ``functions``;
reusable DataFrame operators live in ``operators``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
