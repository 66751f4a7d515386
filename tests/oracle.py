"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["click_log", "prediction_log", "model_params", "method_presets", "click_feed", "conversion_feed"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, (float, np.floating)) and math.isnan(v)):
        return None
    if isinstance(v, (np.floating, float)):
        f = float(f"{float(v):.9g}")
        return int(f) if f.is_integer() and abs(f) < 2 ** 53 else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    return v


def _sorted(out: list[tuple]) -> list[tuple]:
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return _sorted([tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)])


def spark_rows(df) -> list[tuple]:
    """Collected rows (Python ints keep 64-bit ids exact, unlike toPandas)."""
    return _sorted([tuple(_norm(v) for v in r) for r in df.collect()])


def assert_same(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9) -> None:
    cols = list(spark_df.columns)
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    a, b = spark_rows(spark_df), rows(duck_df, cols)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y, c in zip(ra, rb, cols):
            if isinstance(x, (float, int)) and isinstance(y, (float, int)) and not isinstance(x, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-12), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
