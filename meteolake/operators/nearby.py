"""Comparison of stations with their nearest neighbour of the same day.

Positions are points on the unit sphere, so neither the date line nor the poles
need special care. Grids of halving cell size cover the space around it. The finest
cell that a station shares with another one bounds the distance to its nearest
neighbour, which then lies in the block of cells around it one size up. A station
alone in its smaller cells meets few others on each grid, so the comparisons grow
with the stations and not with their pairs. Only stations closer together than the
finest cells (about 1.5 km) are all compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RADIUS_KM = 6371.0
SAME_KM = 0.001  # distances this close to the smallest count as equal
LEVELS = 14
DAY = ["date", "station_id"]


def positions(stations: DataFrame) -> DataFrame:
    """Stations with a usable position; of several for one station, the smallest counts."""
    usable = F.col("latitude").between(-90, 90) & (F.abs("longitude") < float("inf"))
    place = F.min(F.struct("latitude", "longitude")).alias("at")
    return stations.where(usable).groupBy("station_id").agg(place).select("station_id", "at.latitude", "at.longitude")


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance between two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(F.col(b) - F.col(a)) / 2), 2)
    part = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _cell(level: Column, move=(0, 0, 0)) -> Column:
    """Number of the cell that holds the point (x, y, z) on a level's grid, or of one beside it."""
    at = [F.floor((F.col(axis) + 1) * F.pow(F.lit(2.0), level) / 4) + 1 + step for axis, step in zip("xyz", move)]
    return at[0] * (1 << 32) + at[1] * (1 << 16) + at[2]


def neighbour_gaps(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily means (``tmean``, ``hmean``, ``pmean``) minus those of the nearest station with a row on that date.

    Among neighbours equally far to within a metre the smallest id wins. Days on
    which no other placed station reported give no row. ``days`` is read several
    times, so pass a stored table or a checkpoint.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    placed = days.select(*DAY, "tmean", "hmean", "pmean").join(positions(stations), "station_id").select(
        "*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )
    level = F.col("level")
    on_grids = placed.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).withColumn("cell", _cell(level))
    shared = on_grids.groupBy("date", "level", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    finest = on_grids.select(*DAY, "level", "cell").join(shared, ["date", "level", "cell"]).groupBy(*DAY).agg(F.max("level").alias("level"))
    around = F.array(*[_cell(level, (i, j, k)) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    seeking = placed.join(finest.withColumn("level", F.greatest(level - 1, F.lit(0))), DAY).withColumn("cell", F.explode(around))
    others = on_grids.select(
        "date", "level", "cell", F.col("station_id").alias("neighbour_id"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"), F.col("tmean").alias("t"), F.col("hmean").alias("h"), F.col("pmean").alias("p"),
    )
    pairs = seeking.join(others, ["date", "level", "cell"]).where("neighbour_id != station_id")
    pairs = pairs.withColumn("distance_km", distance_km("latitude", "longitude", "lat", "lon"))
    nearest = pairs.withColumn("least", F.min("distance_km").over(Window.partitionBy(*DAY))).where(F.col("distance_km") <= F.col("least") + SAME_KM)
    gaps = [(F.col(mean) - F.col(other)).alias(gap) for mean, other, gap in (("tmean", "t", "t_gap"), ("hmean", "h", "h_gap"), ("pmean", "p", "p_gap"))]
    best = nearest.groupBy(*DAY).agg(F.min(F.struct("neighbour_id", "distance_km", *gaps)).alias("best"))
    return best.select("station_id", "date", "best.*")
