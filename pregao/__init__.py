"""pregao: a Spark-native market-data lake.

Turns paged index-portfolio feeds into dated constituent tables, lands hourly
OHLCV bars once a trading day's data is out, refines them into a Parquet lake
partitioned by date and ticker, and serves the result through Spark SQL, in
batch or incrementally with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
