"""tradeflow: sales-and-distribution data work on Spark DataFrames.

The package turns distributor invoices, undelivered bills, returns, the
maker's billing lines and stock counts into the reports, facts and orders a
consumer-goods sales team runs every day.  Everything is expressed with the
DataFrame and SQL APIs so Catalyst and adaptive execution plan the work.

Layout:

* ``sources``   -- reading the landed tables, writing versioned outputs.
* ``functions`` -- column expressions: code normalising, flags, units, dates.
* ``operators`` -- reusable table operators (dedup, latest rows, ranking,
  dense ids, change sets, ordered folds, hierarchy walks).
* ``plans``     -- the business jobs built from the operators.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
