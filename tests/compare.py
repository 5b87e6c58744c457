"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def same_rows(spark_df, sql: str, data_dir: str, tol: float = 1e-6) -> tuple[bool, str]:
    """Order-insensitive equality of the Spark result and the SQL result, by column name."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    sql_cols, rows = duckdb_rows(sql, data_dir)
    idx = [sql_cols.index(c) for c in cols]
    exp = [tuple(_norm(r[i]) for i in idx) for r in rows]
    if len(got) != len(exp):
        return False, f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for a, b in zip(got, exp):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                    return False, f"{c}: {a} != {b}"
            elif x != y:
                return False, f"{c}: {a} != {b}"
    return True, "ok"
