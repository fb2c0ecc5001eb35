"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np

TABLES = ["marketing_calls", "bank_lines", "roll_lines", "corpus_lines", "point_lines",
          "arff_lines", "job_routes", "campus_codes", "documents"]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, bool):
            return (1, float(v))
        if isinstance(v, (int, float)):
            return (1, round(float(v), 6))
        if isinstance(v, tuple):
            return (2, str([k(x) for x in v]))
        return (3, str(v))
    return tuple(k(v) for v in row)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(_norm(x) for x in r) for r in rows]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def compare(spark_part, duck_part, rel: float = 1e-9) -> list[str]:
    """Differences between two (columns, rows) results, as messages."""
    scols, srows = spark_part
    dcols, drows = duck_part
    problems = []
    if scols != dcols:
        problems.append(f"columns differ: spark={scols} duckdb={dcols}")
        return problems
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark={len(srows)} duckdb={len(drows)}")
    srows, drows = sorted(srows, key=_key), sorted(drows, key=_key)
    bad = 0
    for a, b in zip(srows, drows):
        if not _same(a, b, rel):
            bad += 1
            if bad <= 5:
                problems.append(f"row differs:\n  spark ={a}\n  duckdb={b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
