"""Row comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame

from claimstar.sources.source import SOURCE_TABLES, table_path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, int)) and not isinstance(v, bool):
        return decimal.Decimal(v).normalize()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return decimal.Decimal(repr(round(v, 9))).normalize()
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df: DataFrame, source_dir: str, sql: str) -> str | None:
    """None when both engines return the same rows (as multisets), else a short report."""
    cols, ref = duckdb_rows(source_dir, sql)
    got = spark_df.collect()
    if list(spark_df.columns) != cols:
        return f"columns differ: spark={spark_df.columns} reference={cols}"
    a, b = normalized(got), normalized(ref)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:3]
    only_ref = [r for r in b if r not in sa][:3]
    return f"rows differ: spark={len(a)} reference={len(b)}; only spark {only_spark}; only reference {only_ref}"
