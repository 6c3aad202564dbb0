"""Customer and sales analytics on Spark.

The library reads a retailer's order, customer, address, territory and tax
tables and builds customer profiles, recency segments, monthly regional sales
reports, tax coverage, data-quality audits and streaming versions of the key
figures.  Every report is a lazy DataFrame composed from small operators in
:mod:`salesledger.operators`; :mod:`salesledger.plans` holds the runnable
reports, each a function of ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
