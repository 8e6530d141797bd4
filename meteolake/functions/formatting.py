"""Rendering readings back into the logger's own text format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The logger writes an unpadded date and time and numbers with two decimals.
LOG_DATE_FORMAT = "y-M-d"
LOG_TIME_FORMAT = "H:m:s"


def two_decimals(c: Column) -> Column:
    """Exactly two decimals, half away from zero, no grouping, '-' for negatives.

    Spark's ``format_string`` formats in the US locale and rounds half up on
    the value's shortest decimal form (for logger text, the text itself); a
    negative zero keeps its sign, as the logger prints it.
    """
    return F.format_string("%.2f", c)


def log_record(ts: Column, temp: Column, humid: Column, pressure: Column) -> Column:
    """``y-M-d,H:m:s,temp,humid,pressure`` as the logger writes it."""
    return F.concat_ws(
        ",",
        F.date_format(ts, LOG_DATE_FORMAT),
        F.date_format(ts, LOG_TIME_FORMAT),
        two_decimals(temp),
        two_decimals(humid),
        two_decimals(pressure),
    )
