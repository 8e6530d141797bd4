"""Long (time, metric, value) series behind the line charts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def series_long(df: DataFrame, ids, measures, time: str = "datetime") -> DataFrame:
    """Unpivot ``measures`` into ``metric``/``value`` rows, keeping null values."""
    return df.unpivot([*ids, time], list(measures), "metric", "value")
