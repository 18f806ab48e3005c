"""Compare a Spark job with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("sites", "periods", "people", "jobs", "assignments", "leaves", "annulments",
          "absences", "monthly_claims", "roster", "election_options", "payroll_outbox",
          "payroll_answers", "hr_records")


def duck(root: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, 4)
    if isinstance(v, int):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()], df.columns


def rows_of_sql(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [tuple(_norm(x) for x in r) for r in res.fetchall()], cols


def compare(df, con, sql):
    """Return (ok, message). Rows compare as multisets, columns by name."""
    srows, scols = rows_of_spark(df)
    orows, ocols = rows_of_sql(con, sql)
    if [c.lower() for c in scols] != [c.lower() for c in ocols]:
        return False, f"columns differ: {scols} vs {ocols}"
    a, b = Counter(srows), Counter(orows)
    if a == b:
        return True, f"{len(srows)} rows"
    only_s = list((a - b).elements())[:5]
    only_o = list((b - a).elements())[:5]
    return False, (f"spark {len(srows)} rows, sql {len(orows)} rows; "
                   f"only in spark {only_s}; only in sql {only_o}")
