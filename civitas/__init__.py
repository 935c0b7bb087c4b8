"""civitas: multi-tenant civic-participation analytics as Spark DataFrame jobs.

Modules:

* ``sources``   - reading tables, tenant stacking, landed JSON, report request grids.
* ``operators`` - reusable table operations: keyed upserts, day replacement,
  schema evolution, partitioned log storage, key checks, bridges, typed decoding.
* ``functions`` - column expressions shared by the jobs (text normalisation,
  JSON classification, date helpers).
* ``plans``     - the business jobs: cross-tenant metrics, model-usage rollups,
  analytics reports, questionnaires, platforms, prospects, accounting, scoring.
* ``streaming`` - Structured Streaming forms of the polling jobs.

Every job computes in UTC and keeps the tenant (``client``) in every key.
"""

__version__ = "0.1.0"
