"""Mixing sources to target weights by systematic sampling, in DataFrame operations only.

Every source gets a target amount of text. Each of its documents is expected
``target / size`` times in the mix; a running sum of these expectations over the
source's documents, shifted by one random offset, emits a document once for each
whole number that the sum passes. A document so gets its expectation rounded
down or up, and ordering the documents by size keeps the source's total near its
target.

The running sum is a rank times a constant, and ranks come from range partitions
with per-partition offsets: no window ever holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.llm.components import stored, unused_name
from claimstar.llm.text import WORD
from claimstar.operators.keys import assign_keys

OFFSET_STEPS = 1 << 30


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size), one row per source.

    Sources in code-point order, null last, weigh ``weights`` in repetition and
    divide ``share`` times the sum of all sizes. No target passes ``limit`` times its
    source's size; what that leaves over goes to the others by weight, until
    none is above. With nothing left to take, every source is at its limit.
    """
    ordered = assign_keys(sizes, "place", [F.col("source").isNull(), "source"])
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighed = stored(
        ordered.withColumn("weight", F.element_at(cycle, ((F.col("place") - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(limit)))
        .drop("place")
    )
    total = float(weighed.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0  # target per unit of weight of the sources below their limit
    while True:
        below = F.col("most") > F.col("weight") * F.lit(level)
        full, weight = weighed.agg(F.sum(F.when(~below, F.col("most"))), F.sum(F.when(below, F.col("weight")))).first()
        if not weight:
            return weighed.withColumn("target", F.col("most")).drop("weight", "most")
        raised = (total - float(full or 0)) / weight
        if raised <= level * (1 + 1e-12):
            return weighed.withColumn("target", F.least("most", F.col("weight") * F.lit(level))).drop("weight", "most")
        level = raised


def mix_plan(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    limit: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """(id, source, size, source_size, target, copies) per row of ``docs``.

    Size is the number of words; a null text has none. A null source is a source
    of its own. The same rows and seed give the same copies however they are
    partitioned. A source without words gets no copies. Rows that repeat an id
    are drawn one by one.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")
    )
    ranked = stored(
        assign_keys(rows, "place", [F.col("source").isNull(), "source", "size", F.xxhash64("id", F.lit(seed)), "id"])
    )
    sizes = ranked.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first_place"))
    targets = source_targets(sizes, weights, share, limit)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(OFFSET_STEPS)) / F.lit(float(OFFSET_STEPS))
    before = F.col("place") - F.col("first_place")
    passed = F.floor((before + 1) * expected + offset) - F.floor(before * expected + offset)
    joined = ranked.withColumnRenamed("source", "own_source").join(
        targets, F.col("own_source").eqNullSafe(F.col("source"))
    )
    return joined.select(
        F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target", F.least(passed, F.ceil(expected)).alias("copies")
    )


def mix(docs: DataFrame, *, id_column: str = "doc_id", source_column: str = "source", **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the plan says, with the same columns.

    Rows that repeat an id within a source share their copies evenly, as far as whole rows allow.
    """
    plan = mix_plan(docs, id_column=id_column, source_column=source_column, **options)
    key, origin, times, copy = (unused_name(docs, name) for name in ("mix_id", "mix_source", "mix_times", "mix_copy"))
    copies = plan.groupBy(F.col(id_column).alias(key), F.col(source_column).alias(origin)).agg(
        F.ceil(F.sum("copies") / F.count(F.lit(1))).cast("int").alias(times)
    )
    match = F.col(id_column).eqNullSafe(F.col(key)) & F.col(source_column).eqNullSafe(F.col(origin))
    drawn = docs.join(copies.where(F.col(times) > 0), match)
    return drawn.withColumn(copy, F.explode(F.sequence(F.lit(1), times))).select(*(f"`{name}`" for name in docs.columns))
