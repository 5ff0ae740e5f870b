"""Connected components of a graph given as edges, without gathering it anywhere.

Alternating stars: a *large star* links every larger neighbour of a node to the
node's smallest neighbour, a *small star* does the same for the node and its
smaller neighbours. Both keep connectivity, and repeated they turn every
component into one star around its smallest node, in a number of steps that
grows with the logarithm of the graph, not with its diameter. Minima are
aggregated before the shuffle, so a node with very many neighbours costs one row
per task; the joins that follow can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimstar.sources.store import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, so that no lineage is left behind it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {name.lower() for name in df.columns}
    while stem in taken:
        stem += "_"
    return stem


def keep_ids(df: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Rows of ``df`` whose id is in ``ids`` (null matches null), columns unchanged."""
    kept = unused_name(df, "kept_id")
    ids = ids.select(F.col(id_column).alias(kept)).distinct()
    return df.join(ids, F.col(id_column).eqNullSafe(F.col(kept)), "left_semi")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, most_large: int = 1000) -> DataFrame:
    """``rows`` with the columns of their group in ``groups`` (one row per ``keys``, with its number of rows in ``size``).

    Groups with at least one in ``most_large`` of all rows, so at most that many, are
    sent to the rows; a group of copies that makes up much of a corpus then never
    meets in one task. Rows of other groups are shuffled.
    """
    groups = stored(groups)
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * most_large >= total
    large = F.broadcast(groups.where(is_large))
    others = rows.join(large.select(*keys), keys, "left_anti")
    return rows.join(large, keys).unionByName(others.join(groups.where(~is_large), keys))


def best_rows(df: DataFrame, keys: list[str], order: list, most: int, parts: int = 64) -> DataFrame:
    """The first ``most`` rows of each group by ``order``, numbered from 1 in ``rank``.

    A group is first thinned out in ``parts`` parts, so that it never meets in one task as a whole.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for by in ([*keys, part], keys):
        df = df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= most)
    return df


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): component is its smallest reachable node.

    Self-loops and edges with a null end are ignored, repeated edges count once,
    and no edges give no rows.
    """
    edges = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = _state(edges)
    while state[0]:
        edges = stored(_small_star(_large_star(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("low"))
    others = edges.join(least, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return others.unionByName(least.select("u", F.col("low").alias("v"))).distinct()
