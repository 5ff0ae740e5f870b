"""Operators of the incremental fact loads.

* :func:`watermark` / :func:`incremental_slice` pick the rows processed after the last load;
* :func:`point_in_time_lookup` finds the Type 2 version valid on a date;
* :func:`lookup_or_unknown` maps a code to a key, -1 when absent;
* :func:`new_rows_only` drops rows already loaded;
* :func:`route_rejects` splits staged rows into loadable rows and dead letters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small

# A key counts as hot only above this many rows, whatever its share.
HOT_KEY_MIN_ROWS = 100_000

EPOCH = dt.date(1970, 1, 1)


def watermark(fact: DataFrame, loaded_at: str = "etl_loaded_at", default: dt.date = EPOCH) -> dt.date:
    """The day of the latest load in a fact table, or ``default`` for an empty one."""
    value = fact.agg(F.max(F.to_date(loaded_at))).first()[0]
    return value or default


def incremental_slice(src: DataFrame, hwm: dt.date, processed: str = "processed_date") -> DataFrame:
    """Rows whose ``processed`` date is strictly after the watermark."""
    return src.where(F.col(processed) > F.lit(hwm))


def hot_keys(rows: DataFrame, key: str, min_rows: int | None = None) -> list:
    """Keys holding more than ``1 / shuffle partitions`` of ``rows`` (and at least ``min_rows``).

    The per-key count is pre-aggregated map-side, and fewer keys than there are
    shuffle partitions can pass the share test, so the list brought to the
    driver is small whatever the data volume.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = rows.count()
    threshold = max(min_rows or HOT_KEY_MIN_ROWS, total // partitions + 1, 1)
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[key] for r in counts.where(F.col("_n") >= threshold).select(key).collect()]


def point_in_time_lookup(
    rows: DataFrame,
    dim: DataFrame,
    *,
    natural_key: str,
    on_date: str,
    take: Sequence[str],
    start: str = "effective_start",
    end: str = "effective_end",
    broadcast_max_rows: int | None = None,
    hot_key_min_rows: int | None = None,
) -> DataFrame:
    """Left-join each row to the dimension version whose [start, end] holds ``on_date``.

    Both ends are inclusive and rows without a version are kept with NULLs in
    ``take``. The equality on the natural key drives a hash or sort-merge join
    with the date range as a residual condition, never a nested loop.

    A dimension whose size passes the check is broadcast. A larger one is
    joined by shuffle, except for hot keys (each holding more than one
    partition's share of ``rows``): their rows join a broadcast of just their
    own versions, so no single task receives a hot key's rows.
    """
    d = dim.select(
        F.col(natural_key).alias("_pit_key"),
        F.col(start).alias("_pit_start"),
        F.col(end).alias("_pit_end"),
        *[F.col(c) for c in take],
    )
    cond = (
        (F.col(natural_key) == F.col("_pit_key"))
        & (F.col(on_date) >= F.col("_pit_start"))
        & (F.col(on_date) <= F.col("_pit_end"))
    )
    limit = BROADCAST_MAX_ROWS if broadcast_max_rows is None else broadcast_max_rows
    if d.count() <= limit:
        joined = rows.join(F.broadcast(d), cond, "left")
    else:
        hot = hot_keys(rows, natural_key, hot_key_min_rows)
        if hot:
            is_hot = F.col(natural_key).isin(hot)
            hot_versions = F.broadcast(d.where(F.col("_pit_key").isin(hot)))
            joined = rows.where(is_hot).join(hot_versions, cond, "left").unionByName(
                rows.where(~is_hot | F.col(natural_key).isNull()).join(d, cond, "left")
            )
        else:
            joined = rows.join(d, cond, "left")
    return joined.drop("_pit_key", "_pit_start", "_pit_end")


def lookup_or_unknown(
    rows: DataFrame, dim: DataFrame, *, code: str, dim_code: str, key: str, unknown: int = -1
) -> DataFrame:
    """Add ``key`` for the dimension row whose ``dim_code`` equals ``code`` exactly, else ``unknown``.

    Code dimensions are small and fixed in size, so they are broadcast (after a check).
    """
    d = broadcast_if_small(dim.where(F.col(key) > 0).select(F.col(dim_code).alias("_lk_code"), F.col(key).alias("_lk_key")))
    joined = rows.join(d, rows[code] == d["_lk_code"], "left")
    return joined.withColumn(key, F.coalesce(F.col("_lk_key"), F.lit(unknown)).cast("int")).drop("_lk_code", "_lk_key")


def new_rows_only(stage: DataFrame, loaded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``stage`` whose ``keys`` are not already in ``loaded``."""
    return stage.join(loaded.select(*keys), list(keys), "left_anti").select(*stage.columns)


def route_rejects(stage: DataFrame, rules: Sequence[tuple[str, Column | str]]) -> DataFrame:
    """Add ``error_type``: the name of the first rule whose condition (a column or SQL) holds, else NULL."""
    expr: Column | None = None
    for name, failed in reversed(rules):
        failed = F.expr(failed) if isinstance(failed, str) else failed
        expr = F.when(failed, F.lit(name)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return stage.withColumn("error_type", expr)


def payload_json(cols: Sequence[str | Column]) -> Column:
    """The staged row as a JSON object, NULL fields kept as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
