"""Comparing Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("disaster_events", "climate_months", "weather_stations", "boundary_features")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    """One comparable form per value: None, bool, float, str or a tuple."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (pd.Timestamp, _dt.datetime, _dt.date)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.strftime("%Y-%m-%d")
        return ts.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)]
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple(
        (v is None, type(v).__name__, round(v, 6) if isinstance(v, float) else v) for v in row
    )


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-6):
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (
        list(spark_pdf.columns),
        list(duck_pdf.columns),
    )
    a = sorted(rows_of(spark_pdf, spark_pdf.columns), key=_key)
    b = sorted(rows_of(duck_pdf, duck_pdf.columns), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for col, va, vb in zip(spark_pdf.columns, ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                assert va is not None and vb is not None or va is vb, (col, ra, rb)
                if va is not None:
                    assert math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9), (col, ra, rb)
            else:
                assert va == vb, (col, ra, rb)


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
