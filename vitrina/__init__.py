"""vitrina: Spark DataFrame and Structured Streaming jobs for an online clothing store.

The package keeps a product catalog, stock, an order change feed, shopping-cart
documents and two account schemas (a store and a tutoring profile).  Every job is a
function from DataFrames to DataFrames; the ``plans.jobs`` module wires them to tables
stored as Parquet under a data folder.
"""

__all__ = ["session"]
