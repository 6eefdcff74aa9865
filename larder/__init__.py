"""Retail feed warehouse on Spark.

Raw retail feeds (customers, employees, stores, products, inventory, sales
targets, sales headers and order lines) arrive as all-text tables.  The
library reports their defects, cleanses and deduplicates each feed into a
typed silver table, builds a star schema (calendar, four dimensions, three
facts) and publishes flat views and reports over it.  Every step is a
DataFrame transformation, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
