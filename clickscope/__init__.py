"""Clickstream session analytics on Spark.

The package rolls an e-commerce action log up into sessions, filters them by
audience and behaviour, reports duration and step distributions, draws
repeatable stratified samples, ranks categories and regional products,
measures page conversion and keeps ad-click statistics from a message feed.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into the
scan and plans the shuffles.
"""

__version__ = "0.1.0"
