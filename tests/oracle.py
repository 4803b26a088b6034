"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

import duckdb
import numpy as np
import pandas as pd

from lapse.sources.tables import TABLE_NAMES


def duck(path: str):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return con


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    got = got.sort_values(cols, na_position="first").reset_index(drop=True)
    want = want.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        x, y = got[c], want[c]
        if x.dtype.kind in "fc" or y.dtype.kind in "fc":
            xx = pd.to_numeric(x, errors="coerce").astype(float)
            yy = pd.to_numeric(y, errors="coerce").astype(float)
            bad = ~((xx.isna() & yy.isna()) | np.isclose(xx, yy, rtol=rtol, atol=1e-9))
        else:
            bad = ~((x.isna() & y.isna()) | (x.astype(str) == y.astype(str)))
        assert not bad.any(), f"column {c}: {int(bad.sum())} differ\n{got[bad].head()}\n{want[bad].head()}"
