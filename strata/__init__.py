"""strata: a layered retail sales warehouse on Apache Spark.

Raw CRM and ERP extracts are loaded into typed *bronze* tables, cleansed into
*silver* tables by reusable column rules, modelled into a *gold* star schema
with dense surrogate keys, and queried by data-quality checks and exploratory
reports.  Every step is a DataFrame transformation, so Catalyst plans it and
the work is spread over the cluster.

Sub-packages:

* ``strata.functions`` – column-level rules (trimming, code maps, dates, ...)
* ``strata.operators`` – DataFrame-level building blocks (latest row per key,
  validity ranges, dense keys, null-aware anti join, generic checks, ranking)
* ``strata.sources``   – reading extracts with declared schemas and writing
  warehouse tables
* ``strata.plans``     – the warehouse itself: silver, gold, checks, reports,
  the layer loaders and the catalog profile
* ``strata.streaming`` – incremental loading of order lines as a stream
* ``strata.jobs``      – one ready-to-run job per report or load, taking a
  Spark session and the folder that holds the extracts
"""

__version__ = "0.1.0"
