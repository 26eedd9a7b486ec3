"""shelfline: retail sales analytics on Spark.

The package turns a raw point-of-sale feed plus store and product master
lists into a cleaned, enriched wide revenue table, and answers the business
questions asked of it: revenue by store, day, city and region, best sellers,
headline KPIs, data-quality reports and run accounts.  Every step is a
DataFrame transformation built from Spark's own expressions, so the same code
runs on a laptop in local mode or on a cluster.
"""

__version__ = "0.1.0"
