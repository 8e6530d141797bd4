"""Model tables: label join, time-ordered split and training-only standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SENSOR_FEATURES = ("tmean_l1", "hmean_l1", "pmean_l1", "pvar_l1", "p_diff")
SENSOR_LOGIT_FEATURES = ("tmean_l1", "hmean_l1", "pmean_l1")
STATION_FEATURES = ("pmean_l1",)
TRAIN_FRACTION = 0.9
TRAIN = "train"
TEST = "test"


def sensor_model_table(lags: DataFrame, labels: DataFrame, keys=("station_id",)) -> DataFrame:
    """Complete lag rows joined to every valid rain report of the same day.

    A day with two reports gives two rows; a day without a report gives none.
    Spark picks the join strategy from the sizes it measures.
    """
    complete = lags.na.drop("any", subset=list(SENSOR_FEATURES))
    return labels.select(*keys, "date", "report_id", "target").join(
        complete, [*keys, "date"], "inner"
    ).select(*keys, "date", "report_id", "target", *SENSOR_FEATURES)


def temporal_split(df: DataFrame, order, keys=("station_id",), fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Number each key's rows in order; the first ``floor(fraction * n)`` train.

    Adds ``seq`` (from 1) and ``split``. A key holds one row per day, so its
    ordered window is small.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    seq = F.row_number().over(w)
    return df.withColumns({"seq": seq, "_n": n}).withColumn(
        "split",
        F.when(F.col("seq") <= F.floor(F.col("_n") * F.lit(fraction)), F.lit(TRAIN)).otherwise(F.lit(TEST)),
    ).drop("_n")


def scaling_stats(train: DataFrame, cols) -> DataFrame:
    """One row: training mean and population deviation of each column (0 becomes 1)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}")]
    stats = train.agg(*aggs)
    return stats.select(
        *[F.col(f"_m_{c}") for c in cols],
        *[F.when(F.col(f"_s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{c}")).alias(f"_s_{c}") for c in cols],
    )


def standardize(df: DataFrame, cols, split_col: str = "split", prefix: str = "z_") -> DataFrame:
    """Z-score ``cols`` of every row with the mean and deviation of the training rows only.

    The statistics are one aggregated row (two numbers per column), fetched to
    the driver and applied as literals, so test rows never change them.
    """
    stats = scaling_stats(df.where(F.col(split_col) == TRAIN), cols).first()
    out = []
    for c in cols:
        m, s = stats[f"_m_{c}"], stats[f"_s_{c}"]
        z = (F.col(c) - F.lit(m).cast("double")) / F.lit(s).cast("double")
        out.append(z.alias(f"{prefix}{c}"))
    return df.select(*df.columns, *out)
