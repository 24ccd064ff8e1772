"""Forum capture warehouse on Spark.

Hourly captures of community post listings are flattened and deduplicated
into day-partitioned Parquet, loaded into a post log, and modelled as a star
schema: daily snapshots of creators, posts and communities, latest-state
dimensions, an engagement fact table and a holiday calendar.  Every builder is
a function from DataFrames to DataFrames; reading and writing sit at the edges
in :mod:`forum_warehouse.sources`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
