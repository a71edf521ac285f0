"""barwise: daily price-bar analytics on Spark.

Cleans vendor OHLCV bar lines onto a Monday-Friday calendar, computes
technical indicators per instrument, builds summary views and labelled
training tables, and keeps them current incrementally or from a stream.
Every operator is a DataFrame-to-DataFrame function keyed by ``symbol``.
"""

__all__ = ["schema", "config"]
