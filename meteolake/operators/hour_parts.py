"""Trimmed hourly means from partial results, which add up in any order.

A part holds what some readings of a station hour contribute: counts, sums, and their
hottest and coldest reading. Parts merge into the hour's whole, so tasks and stream
batches send one row per hour instead of every reading. The two extremes are taken out
at the end.

Taking a value out of a sum must not leave a rounding error behind. So readings with up to
four decimals are added as whole ten-thousandths. Others, such as a corrupt 1e20, are
carried along one by one in ``odd``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators.readings import MEASURES

HOUR = "hour_start"
SCALE = 10_000
LARGEST = 1e8  # beyond it, sums of many readings might not fit

_SUMS = [f"{kind}_{m}" for kind in ("sum", "n") for m in MEASURES]


def _whole(value: Column) -> Column:
    """The value in ten-thousandths if that is exact, else null."""
    scaled = F.rint(value * SCALE)
    return F.when((F.abs(value) < LARGEST) & (scaled / SCALE == value), scaled.cast("long"))


def hour_parts(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """One part per key and ``hour_start`` from readings with ``line_id`` and the three measures."""
    temp, line = F.col("temp"), F.col("line_id")
    values, others = [F.col(m) for m in MEASURES], [m for m in MEASURES if m != "temp"]
    hot = F.max(F.when(temp.isNotNull(), F.struct(temp, (-line).alias("k"), line, *others)))
    cold = F.min(F.when(temp.isNotNull(), F.struct(temp, line, *others)))
    odd = [F.when(_whole(v).isNull(), v).alias(m) for m, v in zip(MEASURES, values)]
    any_odd = F.coalesce(*odd).isNotNull()
    return readings.groupBy(*keys, HOUR).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.coalesce(F.sum(_whole(v)), F.lit(0)).alias(f"sum_{m}") for m, v in zip(MEASURES, values)],
        *[F.count(v).alias(f"n_{m}") for m, v in zip(MEASURES, values)],
        hot.alias("hot"), cold.alias("cold"), F.collect_list(F.when(any_odd, F.struct(line, *odd))).alias("odd"))


def merged_parts(parts: DataFrame, keys=("station_id",)) -> DataFrame:
    """Parts of the same hour as one."""
    return parts.groupBy(*keys, HOUR).agg(
        *[F.sum(c).alias(c) for c in ("n", *_SUMS)], F.max("hot").alias("hot"), F.min("cold").alias("cold"),
        F.flatten(F.collect_list("odd")).alias("odd"))


def trimmed_means(parts: DataFrame, keys=("station_id",), min_readings: int = 3) -> DataFrame:
    """Means of each whole hour without its hottest and coldest reading.

    A measure's mean skips its nulls. Hours with fewer than ``min_readings`` readings,
    without any temperature or with a measure that has no value left give no row.
    """
    # With equal temperatures throughout, both extremes are the same reading.
    same = F.col("hot.line_id") == F.col("cold.line_id")
    lines = F.transform("odd", lambda r: r["line_id"])
    at_hot = F.array_position(lines, F.col("hot.line_id"))
    at_cold = F.when(same, 0).otherwise(F.array_position(lines, F.col("cold.line_id")))
    left = parts.where((F.col("n") >= min_readings) & F.col("hot").isNotNull()).select(
        "*", same.alias("_same"), F.filter("odd", lambda r, i: (i + 1 != at_hot) & (i + 1 != at_cold)).alias("_left"))

    def mean(m: str) -> Column:
        hot, cold = F.col(f"hot.{m}"), F.when(~F.col("_same"), F.col(f"cold.{m}"))
        total = F.col(f"sum_{m}") - F.coalesce(_whole(hot), F.lit(0)) - F.coalesce(_whole(cold), F.lit(0))
        n = F.col(f"n_{m}") - hot.isNotNull().cast("int") - cold.isNotNull().cast("int")
        others = F.aggregate("_left", F.lit(0.0), lambda so_far, r: so_far + F.coalesce(r[m], F.lit(0.0)))
        return F.when(n > 0, (total / SCALE + others) / n)

    return left.select(*keys, HOUR, *[mean(m).alias(m) for m in MEASURES]).na.drop("any", subset=list(MEASURES))
