"""bizmetrics: business analytics on Spark DataFrames.

The library answers questions about four kinds of business data: flat
adverts of a property market, an online game's item shop, startup funding
history and the marketing of an online service.  Every job is a
composition of DataFrame operations, so Catalyst plans it and the work is
spread over the cluster.

Layout:

* ``sources``   explicit schemas, readers and writers of the raw tables.
* ``functions`` column-level helpers (labels, dates, statistics).
* ``operators`` reusable DataFrame operators (quantiles, bands, charts,
  cohorts, statistical tests, chain following).
* ``plans``     the analyses themselves, one function per report, each
  taking ``(spark, root)`` where ``root`` is the folder of the tables.
* ``streaming`` Structured Streaming jobs over the same tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
