"""tillsight: retail sales analytics as Spark DataFrame jobs.

The package turns till exports, an item master and stored analysis-run
documents (news feeds, model replies, report e-mails, uploaded CSV files)
into analysis tables: profiles, chart datasets, growth and variance
anomalies, Pareto tiers, concentration indexes, trend forecasts, decision
models, inventory plans, news digests, alerts and reports.

Layout:

* ``functions``  column expressions shared by every job (exact money sums,
  UTC month keys, guarded ratios, text formats).
* ``sources``    typed readers for the tables and the parsers for the text
  payloads they carry (RSS, JSON replies, CSV uploads).
* ``operators``  ``DataFrame -> DataFrame`` analyses.
* ``plans``      table-level jobs: read the tables under a data folder, run
  the operators, write results.
* ``streaming``  Structured Streaming jobs over till lines.
* ``sinks``      document store and JSON export writers.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
