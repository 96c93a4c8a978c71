"""Order-free, type-tolerant comparison of result rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import numpy as np
import pandas as pd


def _value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x) for x in v)
    if isinstance(v, (np.floating, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return int(f) if f.is_integer() and abs(f) < 2**53 else float(f"{f:.9g}")
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, np.datetime64):
        v = pd.Timestamp(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        midnight = (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0)
        return v.strftime("%Y-%m-%d") if midnight else v.isoformat(" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canonical(df: pd.DataFrame) -> list[str]:
    """Rows as sorted text, so two results compare as multisets."""
    return sorted(repr(tuple(_value(v) for v in row)) for row in df.itertuples(index=False, name=None))


def duckdb_result(sql: str, source_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every Parquet table of ``source_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    for p in Path(source_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()
