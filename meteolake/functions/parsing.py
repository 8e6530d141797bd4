"""Column expressions that read logger text and feed text.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation on the executors.

A logger line is ``date,time,temp,humid,pressure``: an unpadded ``yyyy-M-d``
date, an unpadded ``H:m:s`` time (padding is allowed) and three decimal numbers.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line status values, in the order the rules are tried.
BLANK = "blank"
HEADER = "header"
FIELD_COUNT = "field_count"
BAD_TIMESTAMP = "bad_timestamp"
BAD_NUMBER = "bad_number"
READING = "reading"
STATUSES = (BLANK, HEADER, FIELD_COUNT, BAD_TIMESTAMP, BAD_NUMBER, READING)

# A plain decimal: optional sign, digits, optional point followed by digits.
DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Tokens that mean "no value" (compared in lower case): empty, NA, nan.
MISSING_TOKENS = ("", "na", "nan")
# Date and time fields joined by a space: four-digit year, other parts one or two digits.
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
# Official rain reports name their day as an eight-digit yyyyMMdd code.
DAY_CODE_RE = r"^[0-9]{8}\z"
DAY_CODE_FORMAT = "yyyyMMdd"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return left by a CRLF file."""
    return F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def clean_line(line: Column) -> Column:
    """One trailing CR dropped, then spaces trimmed at both ends."""
    return F.trim(strip_cr(line))


def fields(clean: Column) -> Column:
    """Comma-separated fields, keeping empty trailing fields."""
    return F.split(clean, ",", -1)


def field(parts: Column, i: int) -> Column:
    """Trimmed field ``i`` (0-based) of a split line."""
    return F.trim(F.get(parts, i))


def is_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL_RE)


def is_missing_token(text: Column) -> Column:
    return F.lower(text).isin(*MISSING_TOKENS)


def decimal_or_null(text: Column) -> Column:
    """The decimal value of trimmed text, or null for anything else."""
    t = F.trim(text)
    return F.when(is_decimal(t), t.try_cast("double"))


def log_timestamp(date_text: Column, time_text: Column) -> Column:
    """A real calendar date-time from logger date and time fields, else null.

    The text is read as UTC (the session zone is pinned to UTC by the loaders).
    """
    text = F.concat(F.trim(date_text), F.lit(" "), F.trim(time_text))
    return F.when(text.rlike(TIMESTAMP_RE), text.try_cast("timestamp"))


def status_from_fields(clean: Column, n_fields: Column, first: Column, ts: Column, numbers_ok: Column) -> Column:
    """Strict status from a cleaned line's parts: the first rule that applies.

    ``first`` is the trimmed first field, ``ts`` the parsed date-time (null when
    not a real date-time); ``numbers_ok`` says whether all three number fields
    are decimals or missing tokens.
    """
    return (
        F.when(clean == "", F.lit(BLANK))
        .when(F.lower(first) == "date", F.lit(HEADER))
        .when(n_fields != 5, F.lit(FIELD_COUNT))
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
        .otherwise(F.lit(READING))
    )


def line_status(clean: Column, parts: Column) -> Column:
    """Strict status of a cleaned, split line."""
    ts = log_timestamp(F.get(parts, 0), F.get(parts, 1))
    numbers_ok = reduce(and_, [is_decimal(field(parts, i)) | is_missing_token(field(parts, i)) for i in (2, 3, 4)])
    return status_from_fields(clean, F.size(parts), field(parts, 0), ts, numbers_ok)


def missing_count_fields(numbers) -> Column:
    """How many of the trimmed number fields hold a missing token."""
    total = F.lit(0)
    for f in numbers:
        total = total + F.when(is_missing_token(f), 1).otherwise(0)
    return total


def day_code_date(code: Column) -> Column:
    """The date of a trimmed eight-digit ``yyyyMMdd`` day code, else null."""
    c = F.trim(code)
    return F.when(c.rlike(DAY_CODE_RE), F.try_to_date(c, DAY_CODE_FORMAT))


def nan_to_null(c: Column) -> Column:
    """Missing measures arrive as null or NaN; both become null."""
    return F.nanvl(c, F.lit(None).cast("double"))


def rain_flag(amount: Column, threshold: float) -> Column:
    """1 when the amount is strictly above the threshold, else 0 (null is dry)."""
    return F.when(amount > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
