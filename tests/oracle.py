"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
from pathlib import Path

import duckdb

from ledgerline.sources.tables import TABLES

SQL_DIR = Path(__file__).resolve().parents[1] / "ledgerline" / "plans" / "sql"


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck_rows(source_dir: str, query: str):
    con = duckdb.connect()
    for stem, _ in TABLES.values():
        con.execute(f"CREATE VIEW {stem} AS SELECT * FROM read_parquet('{source_dir}/{stem}.parquet')")
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_matches(df, source_dir: str, query: str) -> None:
    cols, expected = duck_rows(source_dir, query)
    assert list(df.columns) == cols
    actual = spark_rows(df)
    if actual != expected:
        a, e = set(actual), set(expected)
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; "
            f"only in Spark: {sorted(a - e, key=_key)[:3]}; only expected: {sorted(e - a, key=_key)[:3]}")
