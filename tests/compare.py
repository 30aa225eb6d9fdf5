"""Comparing a Spark result with a DuckDB query over the same tables, as multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

TABLES = ("patients", "admissions", "icustays", "chartevents", "noteevents", "notes_all_adms")


def duck(data_dir: str):
    """A DuckDB connection with one view per input table under ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(spark_df, con, sql: str):
    got, want = rows_of(spark_df), duck_rows(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
