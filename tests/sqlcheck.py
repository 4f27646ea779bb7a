"""Run reference SQL on DuckDB over the same Parquet tables and compare."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from datetime import datetime

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(source_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(source_dir, f)}')"
            )
    return con


def _norm(v, json_cols: bool):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, json_cols) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, json_cols)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, json_cols)) for k, x in v.asDict().items()))
    return v


def spark_rows(df, json_columns=()):
    out = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        out.append(tuple(_norm(d[c], False) for c in df.columns))
    return out


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    assert [n.lower() for n in names] == [c.lower() for c in columns], (names, columns)
    return [tuple(_norm(v, False) for v in row) for row in rel.fetchall()]


def assert_same(df, con, sql, parse_json=()):
    """Multiset equality of rows; JSON columns compared exactly as text."""
    cols = df.columns
    a = Counter(spark_rows(df))
    b = Counter(duck_rows(con, sql, cols))
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum((a - b).values())} rows only in Spark, {sum((b - a).values())} only in SQL\n"
            f"spark: {only_a}\nsql: {only_b}"
        )


def parsed(text):
    return json.loads(text) if text is not None else None
