"""Declared-constraint checks: not-null, unique and foreign keys.

Parquet enforces none of these, so the loads count violations before they
publish, and the same counting reports on the source extract. Each check is a
distributed aggregate or anti-join; only the counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

VIOLATION_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("rule", StringType(), False),
        StructField("columns", StringType(), False),
        StructField("violations", LongType(), False),
    ]
)


class ConstraintViolation(Exception):
    """A load would publish rows that break a declared constraint.

    ``broken`` lists the constraints as (rule, columns, number of rows).
    """

    def __init__(self, message: str, broken: Sequence[tuple[str, str, int]] = ()):
        super().__init__(message)
        self.broken = list(broken)


def not_null_violations(table: str, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: rows where it is NULL (one pass over the table for all columns)."""
    if not cols:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("columns"), F.col(c).alias("violations")) for c in cols])).alias("v")
    )
    return stacked.select(
        F.lit(table).alias("table_name"),
        F.lit("not_null").alias("rule"),
        F.col("v.columns").alias("columns"),
        F.col("v.violations").cast(LongType()).alias("violations"),
    )


def unique_violations(table: str, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose value of ``cols`` occurs more than once (NULL keys are not compared)."""
    dup = (
        df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return dup.agg(F.coalesce(F.sum("n"), F.lit(0)).cast(LongType()).alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit("unique").alias("rule"),
        F.lit(",".join(cols)).alias("columns"),
        "violations",
    )


def foreign_key_violations(table: str, df: DataFrame, col: str, target: DataFrame, target_col: str) -> DataFrame:
    """Rows whose non-NULL ``col`` is absent from ``target.target_col`` (exact match).

    The referencing rows are first counted per value (combined map-side), so the
    anti-join sees one row per distinct value: a value carried by a large share
    of the rows cannot overload one task.
    """
    keys = target.select(F.col(target_col).alias("_fk")).distinct()
    per_value = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
    missing = per_value.join(keys, F.col(col) == F.col("_fk"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast(LongType()).alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit("foreign_key").alias("rule"),
        F.lit(col).alias("columns"),
        "violations",
    )


def union_all(spark: SparkSession, parts: Sequence[DataFrame]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_table(
    table: str,
    df: DataFrame,
    *,
    not_null: Sequence[str] = (),
    unique: Sequence[Sequence[str]] = (),
    foreign: Sequence[tuple[str, DataFrame, str]] = (),
) -> list[tuple[str, str, int]]:
    """Count the violations of one table before it is published; returns the non-zero ones."""
    parts = [not_null_violations(table, df, list(not_null))]
    parts += [unique_violations(table, df, list(u)) for u in unique]
    parts += [foreign_key_violations(table, df, c, t, tc) for c, t, tc in foreign]
    rows = union_all(df.sparkSession, parts).where(F.col("violations") > 0).collect()
    return [(r["rule"], r["columns"], int(r["violations"])) for r in rows]


def require_valid(table: str, df: DataFrame, **checks) -> None:
    """Raise :class:`ConstraintViolation` when ``df`` breaks a declared constraint."""
    bad = check_table(table, df, **checks)
    if bad:
        raise ConstraintViolation(f"{table}: " + "; ".join(f"{rule}({cols}) x{n}" for rule, cols, n in bad), bad)
