"""Comparing Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

PROJECT_TABLES = ("yellow_trips", "green_trips", "vehicle_emissions", "trip_exports")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the project tables as views under their names."""
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, float(f"{v:.9g}"), ""))
        elif v is None:
            out.append((0, 0.0, ""))
        else:
            out.append((2, 0.0, str(v)))
    return out


def same_bag(spark_rows, duck_rows, rel_tol=1e-9, abs_tol=1e-9):
    """(ok, message): whether two row lists are equal as bags, floats within tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)}, duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"column counts differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or not math.isclose(u, v, rel_tol=rel_tol, abs_tol=abs_tol):
                    return False, f"row {i} differs: spark {x} vs duckdb {y}"
            elif u != v:
                return False, f"row {i} differs: spark {x} vs duckdb {y}"
    return True, ""


def compare_with_sql(df, con, sql, rel_tol=1e-9):
    """Assert that DataFrame ``df`` equals the result of ``sql`` as a bag."""
    duck = con.execute(sql)
    names = [d[0] for d in duck.description]
    assert names == df.columns, f"columns differ: spark {df.columns}, duckdb {names}"
    ok, message = same_bag(df.collect(), duck.fetchall(), rel_tol=rel_tol)
    assert ok, message
