"""pricelens: discount-behaviour analytics for store price histories, built on Spark.

Every job is a DataFrame-to-DataFrame function. ``pricelens.sources`` reads stored
tables and landed payloads with declared schemas, ``pricelens.functions`` holds
column expressions, ``pricelens.operators`` the reusable relational building
blocks, ``pricelens.plans`` the end-to-end jobs and ``pricelens.streaming`` their
Structured Streaming forms.
"""

__version__ = "0.1.0"
