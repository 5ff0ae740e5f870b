"""Surrogate keys and unknown-member rows.

Keys are dense and follow the natural-key order of the new rows, counting up
from the dimension's current maximum, so old keys never change and the keys a
batch receives do not depend on how the input was partitioned.

A global ``row_number`` would pull every row into one task, so the numbering is
done per range partition: rows are range-partitioned and sorted on the order
columns, each partition's size is counted, and a row's key is the running size
of the partitions before it plus its position inside its own partition. The
range-partitioned rows, with their partition index and position already
computed, are checkpointed first: both passes then read the same stored values,
whatever adaptive execution does to the partitions of either pass and also
after a lost executor. Without that, the counting pass and the numbering pass
may see differently coalesced partitions and hand out the same key twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def max_key(dim: DataFrame, key: str) -> int:
    """Largest key in a dimension (0 when it is empty or holds only negative keys)."""
    value = dim.agg(F.max(key)).first()[0]
    return max(int(value or 0), 0)


def ordered_rows(
    df: DataFrame, order_by: Sequence[str | Column], num_partitions: int | None = None, last: Column | None = None
) -> DataFrame:
    """``df`` stored once in ``order_by`` order, ready for :func:`number_rows`.

    Rows that ``last`` holds for go to the end of their partition, so that they and the others can be numbered apart.
    """
    return stored_in_order(range_partitioned(df, order_by, num_partitions), order_by, last)


def range_partitioned(df: DataFrame, order_by: Sequence[str | Column], num_partitions: int | None = None) -> DataFrame:
    """``df`` in a fixed number of partitions, each a range of ``order_by``."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order_by)


def stored_in_order(ranged: DataFrame, order_by: Sequence[str | Column], last: Column | None = None) -> DataFrame:
    """The last step of :func:`ordered_rows`, for rows that lie in ranges of the first columns of ``order_by`` already."""
    ordered = (
        ranged.sortWithinPartitions(*([] if last is None else [last]), *order_by)
        .withColumn("_kpid", F.spark_partition_id())
        .withColumn("_kmid", F.monotonically_increasing_id())
    )
    return ordered.checkpoint(eager=True)


def number_rows(ordered: DataFrame, key: str, start_after: int = 0) -> DataFrame:
    """Add ``key`` = start_after + 1, 2, ... to rows of :func:`ordered_rows`.

    A part of the rows can be numbered on its own, without storing it again, if it lies
    together within each partition.
    """
    sizes = ordered.groupBy("_kpid").agg(F.count(F.lit(1)).alias("_kn"), F.min("_kmid").alias("_kmin"))
    before = Window.orderBy("_kpid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_kpid", (F.coalesce(F.sum("_kn").over(before), F.lit(0)) - F.col("_kmin")).alias("_koff"))
    # One row per partition: the offsets table is bounded by the partition count.
    keyed = ordered.join(F.broadcast(offsets), "_kpid")
    number = F.lit(start_after + 1) + F.col("_koff") + F.col("_kmid")
    return keyed.withColumn(key, number.cast(LongType())).drop("_kpid", "_kmid", "_koff")


def assign_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    start_after: int = 0,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = start_after + 1, 2, ... in ``order_by`` order, without a single-task sort."""
    return number_rows(ordered_rows(df, order_by, num_partitions), key, start_after)


def with_unknown_member(dim: DataFrame, row: dict) -> DataFrame:
    """Add the key -1 row that unresolved references point to, once."""
    spark = dim.sparkSession
    unknown = spark.createDataFrame([tuple(row.get(f.name) for f in dim.schema.fields)], dim.schema)
    return dim.unionByName(unknown)
