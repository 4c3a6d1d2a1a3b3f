"""Comparing a job's DataFrame with expected-result SQL run by DuckDB over the same Parquet tables."""

import glob
import os

import duckdb
import pandas as pd


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object and df[c].map(lambda v: type(v).__name__ == "date").any():
            df[c] = pd.to_datetime(df[c])
        if str(df[c].dtype).startswith("datetime"):
            df[c] = df[c].astype("datetime64[us]")
        df[c] = df[c].astype(object).where(df[c].notna(), None)
    return df.sort_values(list(df.columns), key=lambda s: s.astype(str),
                          na_position="first").reset_index(drop=True)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    g, e = normalise(got), normalise(expected)
    pd.testing.assert_frame_equal(g, e, check_dtype=False, rtol=1e-9)
