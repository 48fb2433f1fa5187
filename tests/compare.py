"""Multiset comparison of a Spark DataFrame with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("posts", "plays", "engagements", "post_views", "popup_opens", "users", "phone_prices",
          "city_buckets", "state_buckets", "ffm_vectors", "feed_requests", "trainer_scores")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of(records) -> list:
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=repr)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    cols = spark_df.columns
    got = rows_of(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    want_cols = rel.columns
    want = rows_of(rel.fetchall())
    if [c.lower() for c in want_cols] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {cols} sql {want_cols}"
    if got == want:
        return True, f"{len(got)} rows"
    extra = [r for r in got if r not in want][:3]
    missing = [r for r in want if r not in got][:3]
    return False, f"spark {len(got)} rows, sql {len(want)}; spark only {extra}; sql only {missing}"
