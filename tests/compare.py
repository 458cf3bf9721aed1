"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm_value(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def normalize(pdf: pd.DataFrame, digits: int = 9) -> list[tuple]:
    rows = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v,
                                      digits) for v in rec))
    return rows


def _key(row):
    return tuple((x is None, str(type(x)), (float(f"{x:.6g}") if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def _same(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(spark_df, duck_con, sql: str, ordered: bool = False, digits: int = 15) -> int:
    """Assert equal columns and rows; returns the row count."""
    left = spark_rows(spark_df)
    right = duck_con.execute(sql).df()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    lrows, rrows = normalize(left, digits), normalize(right, digits)
    assert len(lrows) == len(rrows), (len(lrows), len(rrows))
    if not ordered:
        lrows, rrows = sorted(lrows, key=_key), sorted(rrows, key=_key)
    for a, b in zip(lrows, rrows):
        assert _same(a, b), (a, b)
    return len(lrows)
