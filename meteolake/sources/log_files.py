"""Choosing which uploaded log files a batch job reads."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Logger uploads are named st<station>/L<nn>_<nnnnnn>.txt.
DEFAULT_PATTERN = "st*/L*.txt"


class NoLogFilesError(FileNotFoundError):
    """Raised when no uploaded log file matches the requested pattern."""


def glob_to_regex(pattern: str) -> str:
    """A whole-name regular expression for a glob: ``*`` is any run without ``/``, ``?`` one character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + r"\z"


def select_log_files(files: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Manifest rows whose ``file_name`` matches the glob, case-sensitively, ordered by name.

    Raises :class:`NoLogFilesError` when nothing matches.
    """
    chosen = files.where(F.col("file_name").rlike(glob_to_regex(pattern))).select(
        "file_id", "station_id", "file_name", "uploaded_at"
    )
    if chosen.isEmpty():
        raise NoLogFilesError(f"no log file matches {pattern!r}")
    return chosen.orderBy("file_name", "file_id")
