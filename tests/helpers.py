"""Small helpers for building made-up log lines and comparing results."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import SparkSession

LINE_SCHEMA = "line_id bigint, station_id bigint, file_id bigint, line_no int, received_at timestamp, line string"
LANDED = dt.datetime(2025, 6, 2, 12, 0, 0)


def lines_df(spark: SparkSession, texts, station_id: int = 1, file_id: int = 1, received_at=LANDED, start_id: int = 1):
    """A log_lines frame from raw line texts, one file, in order."""
    rows = [(start_id + i, station_id, file_id, i + 1, received_at, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def hour_lines(temps, humids, hour: int = 10, day: str = "2025-6-1", pressure=None):
    """Reading lines inside one clock hour; None becomes an 'NA' token."""
    out = []
    for i, (t, h) in enumerate(zip(temps, humids)):
        p = 940.0 if pressure is None else pressure[i]
        ts = "NA" if t is None else f"{t:.2f}"
        hs = "NA" if h is None else f"{h:.2f}"
        out.append(f"{day},{hour}:{i}:0,{ts},{hs},{p:.2f}")
    return out


def canon(rows, digits: int = 9):
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, digits) + 0.0
        if hasattr(v, "item"):
            return v.item()
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def close_rows(a, b, rel: float = 1e-9) -> bool:
    """Same multiset of rows, floats equal within a relative tolerance."""
    if len(a) != len(b):
        return False
    def key(r):
        return tuple("" if isinstance(v, float) or v is None else repr(v) for v in r)

    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False
                elif not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True
