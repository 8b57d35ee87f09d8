"""Last-paid-click attribution and campaign reporting on Spark DataFrames.

The library reads four marketing tables (site visits, CRM leads and the daily
spend exports of two ad platforms), credits every visitor to their last paid
click and builds the daily campaign, funnel, cost and return-on-investment
reports of a marketing dashboard.  Every report is a function from DataFrames
to a DataFrame built from Spark's own operators, so Catalyst plans it and it
runs unchanged from a laptop to a large cluster.

Layout:

* ``adtrail.sources`` declared schemas, validated readers and the load jobs.
* ``adtrail.functions`` column expressions: paid media, purchase rules, day
  labels, guarded and rounded ratios.
* ``adtrail.operators`` reusable relational steps: visit ranking, lead
  attachment, spend totals, funnels, ordering.
* ``adtrail.plans`` the reports themselves.
* ``adtrail.streaming`` the reports that are kept current from streams.
* ``adtrail.jobs`` one ``(spark, data_dir)`` entry point per report.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
