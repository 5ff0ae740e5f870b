"""Slowly changing dimensions: newest row per key, Type 1 upsert, Type 2 merge.

Parquet has no in-place update, so each operator returns the complete new
version of the dimension; the caller publishes it as a replacement.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimstar.functions.columns import OPEN_END, differs
from claimstar.operators.keys import assign_keys, max_key


def latest_per_key(history: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order_by`` tuple per ``key``.

    Written as a ``max_by`` aggregate rather than a ranking window, so a key
    with a huge number of rows is reduced map-side before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in history.columns if c not in keys]
    picked = history.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order_by)).alias("_latest")
    )
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others])


def versions_from_history(
    history: DataFrame, key: str, start: str, order_id: str, state: Sequence[str], merge_repeats: bool = False
) -> DataFrame:
    """Versions (key, state, first_day, last_day) of a history that only says when each state begins.

    A version lasts until the day before the next one of its key, the last until 9999-12-31. Of
    several rows on a day the one with the highest ``order_id`` counts. With ``merge_repeats``, a
    row with the state of the row before it starts no version of its own.
    """
    days = latest_per_key(history.select(key, start, order_id, *state), [key, start], [order_id])
    in_order = Window.partitionBy(key).orderBy(start)
    if merge_repeats:
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in state])
        days = days.withColumn("_repeats", same & (F.row_number().over(in_order) > 1)).where("NOT _repeats")
    until = F.coalesce(F.date_sub(F.lead(start).over(in_order), 1), F.lit(OPEN_END))
    return days.select(key, *state, F.col(start).alias("first_day"), until.alias("last_day"))


def scd1_upsert(
    dim: DataFrame,
    src: DataFrame,
    *,
    natural_key: str,
    surrogate_key: str,
    update_cols: Sequence[str],
    insert_defaults: dict[str, Column],
) -> DataFrame:
    """Type 1 upsert: known keys take the source's ``update_cols`` (NULLs too), new keys get
    new surrogate keys above the current maximum, rows missing from the source stay.

    ``src`` must carry ``natural_key`` and ``update_cols``; ``insert_defaults`` fills the
    remaining dimension columns of inserted rows. The unknown row (negative key) is kept
    as it is and never matched. One full outer join on the natural key does the work.
    """
    cols = dim.columns
    # A repeated natural key in the source resolves to one deterministic row.
    src = (
        src.groupBy(natural_key)
        .agg(F.max(F.struct(*update_cols)).alias("_s"))
        .select(natural_key, *[F.col(f"_s.{c}").alias(c) for c in update_cols])
        .withColumn("_src_present", F.lit(True))
    )
    special = dim.where(F.col(surrogate_key) < 0)
    known = dim.where(F.col(surrogate_key) >= 0).withColumn("_dim_present", F.lit(True))
    j = known.alias("d").join(src.alias("s"), natural_key, "full_outer")

    def pick(c: str) -> Column:
        if c == natural_key:
            return F.col(natural_key)
        if c in update_cols:
            return F.when(F.col("_src_present"), F.col(f"s.{c}")).otherwise(F.col(f"d.{c}"))
        return F.col(f"d.{c}")

    existing = j.where(F.col("_dim_present")).select(*[pick(c).alias(c) for c in cols])
    inserted = j.where(F.col("_dim_present").isNull()).select(
        F.col(natural_key), *[F.col(f"s.{c}").alias(c) for c in update_cols]
    )
    for c, default in insert_defaults.items():
        inserted = inserted.withColumn(c, default)
    inserted = assign_keys(inserted, surrogate_key, [natural_key], max_key(dim, surrogate_key))
    key_type = dim.schema[surrogate_key].dataType
    inserted = inserted.withColumn(surrogate_key, F.col(surrogate_key).cast(key_type))
    return special.unionByName(existing).unionByName(inserted.select(*cols))


def multiple_current_rows(dim: DataFrame, natural_key: str) -> DataFrame:
    """Natural keys with more than one current row (a Type 2 integrity failure)."""
    return (
        dim.where(F.col("is_current"))
        .groupBy(natural_key)
        .agg(F.count(F.lit(1)).alias("current_rows"))
        .where(F.col("current_rows") > 1)
    )


def scd2_merge(
    dim: DataFrame,
    stage: DataFrame,
    *,
    natural_key: str,
    surrogate_key: str,
    tracked: Sequence[str],
    business_date: str,
    new_row: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Type 2 merge of a staged snapshot into a dimension.

    Each staged key is new (no current row), changed (its current row differs
    null-safely in a ``tracked`` column) or unchanged. Changed current rows are
    closed the day before the staged ``business_date`` (NULL when that date is
    NULL, which the not-null check then rejects); new and changed keys get a
    new current version open to 9999-12-31. Untracked differences change
    nothing, and keys missing from the stage keep their rows. Returns
    ``(new dimension, inserted versions)``.

    ``new_row`` maps staged rows to the dimension's descriptive columns plus
    ``effective_start``. One shuffle join pairs the stage with the current rows
    and a second applies the closings; closed history is carried over as is.
    """
    cols = dim.columns
    history = dim.where(~F.col("is_current"))
    current = dim.where(F.col("is_current"))
    cur = current.select(natural_key, *[F.col(c).alias(f"_cur_{c}") for c in tracked]).withColumn(
        "_has_current", F.lit(True)
    )
    changed = F.lit(False)
    for c in tracked:
        changed = changed | differs(c, f"_cur_{c}")
    classified = stage.join(cur, natural_key, "left").withColumn(
        "_changed", F.coalesce(F.col("_has_current"), F.lit(False)) & changed
    )
    opens = classified.where(F.col("_has_current").isNull() | F.col("_changed"))
    closes = classified.where(F.col("_changed")).select(
        natural_key, F.date_sub(F.col(business_date), 1).alias("_close_end"), F.lit(True).alias("_closing")
    )

    def after_close(c: str) -> Column:
        if c == "effective_end":
            return F.when(F.col("_closing"), F.col("_close_end")).otherwise(F.col(c))
        if c == "is_current":
            return F.when(F.col("_closing"), F.lit(False)).otherwise(F.col(c))
        return F.col(c)

    current_after = current.join(closes, natural_key, "left").select(*[after_close(c).alias(c) for c in cols])
    inserted = new_row(opens)
    inserted = inserted.withColumn("effective_end", F.lit(OPEN_END)).withColumn("is_current", F.lit(True))
    inserted = assign_keys(inserted, surrogate_key, [natural_key], max_key(dim, surrogate_key))
    inserted = inserted.select(*cols)
    return history.unionByName(current_after).unionByName(inserted), inserted
