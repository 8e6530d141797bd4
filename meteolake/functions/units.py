"""Unit and clock helpers for logger values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pascals per hectopascal: barometers report Pa, the logs store hPa.
PA_PER_HPA = 100.0


def pa_to_hpa(pressure_pa: Column) -> Column:
    """Raw barometer pressure in Pa as hPa."""
    return pressure_pa / F.lit(PA_PER_HPA)


def timestamp_from_parts(date: Column, hour: Column) -> Column:
    """The timestamp of a calendar date's clock hour (UTC session zone)."""
    return F.timestamp_add("HOUR", hour, date.cast("timestamp"))
