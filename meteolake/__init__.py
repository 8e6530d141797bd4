"""meteolake: weather-station log analytics on Apache Spark.

The library turns raw sensor-log lines from field loggers into typed readings,
outlier-trimmed hourly means, daily summaries, lagged features and next-day rain
forecasts, for many stations at once. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so Catalyst
plans, prunes and partitions the work.
"""

__version__ = "0.1.0"
