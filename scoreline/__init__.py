"""scoreline: league standings and song-play star-schema analytics on Spark.

Every job is a function from DataFrames (or a SparkSession plus a folder of
Parquet tables) to a DataFrame, built only from the DataFrame and Spark SQL
APIs so that Catalyst plans it and the same code runs on a laptop or a cluster.
"""

__all__ = ["schemas", "session"]
