"""Spark-native analytics for a film-rental business.

Reads the rental chain's tables (catalogue, cast, stock, customers, places,
rentals and payments) from Parquet or partitioned JDBC sources and builds
lazy DataFrame plans for reports, data-quality checks, incremental loads,
graph analytics and streaming views. The caller owns the SparkSession.
"""

from reelstats.sources.tables import Catalog, SchemaError

__all__ = ["Catalog", "SchemaError"]
