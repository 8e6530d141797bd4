"""Sketch-based summaries for dashboards and plausibility limits.

Both use mergeable sketches (quantile summaries, HyperLogLog), so Spark
combines them map-side and the shuffle carries one small sketch per group and
task, whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.readings import MEASURES

QUANTILES = (0.05, 0.5, 0.95)
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000
# HyperLogLog sketch size (log2 of buckets): relative error about 1.04 / sqrt(2^k).
HLL_LG_K = 14


def _suffix(q: float) -> str:
    return f"p{int(round(q * 100)):02d}"


def reading_quantiles(readings: DataFrame, keys=("station_id",), quantiles=QUANTILES,
                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per key: reading count and approximate quantiles of each measure."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in MEASURES:
        aggs.append(F.percentile_approx(m, list(quantiles), accuracy).alias(f"_q_{m}"))
    out = readings.groupBy(*keys).agg(*aggs)
    cols = [F.col(f"_q_{m}")[i].alias(f"{m}_{_suffix(q)}") for m in MEASURES for i, q in enumerate(quantiles)]
    return out.select(*keys, "n", *cols)


def daily_active_stations(readings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC day: estimated distinct stations and the exact reading count.

    The HyperLogLog sketch keeps exact coupon lists while a day has few
    stations, so small counts come out exact.
    """
    return readings.groupBy(F.to_date("datetime").alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", lg_k)).alias("stations"),
        F.count(F.lit(1)).alias("n_readings"),
    )
