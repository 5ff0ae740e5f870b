"""Near-duplicates by SimHash, found by meeting in the middle.

The fingerprint of a text has a bit set where more than half of its shingle
hashes have it set. Two fingerprints within ``max_distance`` bits of each other
have a point halfway between them, so each fingerprint emits every variant within
half that distance and only fingerprints that share a variant are compared. For
an odd distance the missing half step is one masked block of bits: of the
differing bits at least one lies in some block, and with that block ignored the
rest differ in an even number at most. At distance 3 that makes 131 variants a
fingerprint, where emitting the full distance on one side would take 2,081.

Equal fingerprints are merged before anything is emitted. Each bucket yields a
spanning forest of its verified links, not all pairs, and each task reduces its
links to a forest again before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.llm.components import connected_components, keep_ids, stored
from claimstar.llm.text import text_function, tidy

BITS = 64
SHINGLE_BLOCK = 1 << 16
# For each byte of a hash and each value of that byte, which of its bits are set.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def text_fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash of the lower-cased ``width``-word shingles of a UTF-8 text.

    Repeated shingles count each time. A text with fewer words is one shingle; a
    text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    total = 0
    counts = np.zeros((8, 256), np.int64)
    while hashes := b"".join(map(xxhash.xxh64_digest, islice(shingles, SHINGLE_BLOCK), repeat(42))):
        rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
        counts += np.bincount((rows + _BYTE_OFFSETS).ravel(), minlength=2048).reshape(8, 256)
        total += len(rows)
    set_bits = (counts @ _BYTE_BITS).ravel() * 2 > total
    return int.from_bytes(np.packbits(set_bits).tobytes(), "big")


def fingerprints(width: int = 3):
    """Column function: the fingerprint of a text as a signed 64-bit integer. Null counts as empty."""

    def block(texts: list[bytes]) -> pa.Array:
        return pa.array(np.array([text_fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return text_function("bigint", lambda: block)


def variant_rules(max_distance: int) -> list[tuple[int, int]]:
    """(mask, flips) pairs: a fingerprint's variants are ``(fingerprint & mask) ^ flips``.

    Two fingerprints within ``max_distance`` share a variant; others may, and are told apart afterwards.
    """
    half, odd = divmod(max_distance, 2)
    blocks = max_distance if odd else 0
    edges = [BITS * i // blocks for i in range(blocks + 1)] if odd else []
    masked = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])] or [0]
    rules = []
    for tag, block in enumerate(masked):
        free = [1 << bit for bit in range(BITS) if not block >> bit & 1]
        label = (tag << edges[tag]) & block if odd else 0  # keeps the variants of different blocks apart
        for size in range(half + 1):
            rules += [(~block & (1 << BITS) - 1, sum(flips) | label) for flips in combinations(free, size)]
    return rules


def spanning_links(members: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links between distinct fingerprints within the distance that connect all those they should, without cycles."""
    links, left = [], members
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            node = frontier.pop()
            near = np.bitwise_count(left ^ node) <= max_distance
            if near.any():
                found = left[near].tolist()
                links += [(int(node), other) for other in found]
                frontier += [np.uint64(other) for other in found]
                left = left[~near]
    return links


class _Forest:
    """Links seen by one task, kept as trees."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.array([(n, self.root(n)) for n in list(self.parent) if self.parent[n] != n], np.uint64).reshape(-1, 2)
        return pairs[:, 0].astype(np.int64), pairs[:, 1].astype(np.int64)


def _bucket_links(max_distance: int, forest_size: int = 1 << 20):
    """Reads (variant, fingerprint) sorted by variant and yields a forest of the links inside the buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = _Forest()
        carried = np.empty((2, 0), np.int64)

        def take(rows: np.ndarray) -> None:
            variant, prints = rows[0], rows[1].view(np.uint64)
            starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
            sizes = np.diff(np.r_[starts, len(variant)])
            pairs = starts[sizes == 2]
            close = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_distance]
            for a, b in zip(prints[close].tolist(), prints[close + 1].tolist()):
                forest.link(a, b)
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                for a, b in spanning_links(prints[start : start + size], max_distance):
                    forest.link(a, b)

        def flushed() -> pa.RecordBatch:
            a, b = forest.links()
            forest.parent = {}
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
            carried = np.concatenate([carried, rows], axis=1)
            if len(rows[0]) and carried[0, 0] != carried[0, -1]:
                last = int(np.searchsorted(carried[0], carried[0, -1]))  # the last bucket may go on
                take(carried[:, :last])
                carried = carried[:, last:]
            if len(forest.parent) >= forest_size:
                yield flushed()
        if carried.shape[1]:
            take(carried)
        yield flushed()

    return tidy(run)


def link_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints (column ``fingerprint``) reachable by links."""
    signed = [tuple(x - (x >> 63 << 64) for x in rule) for rule in variant_rules(max_distance)]
    rules = F.array(*(F.struct(F.lit(mask).alias("mask"), F.lit(flips).alias("flips")) for mask, flips in signed))
    variants = prints.select("fingerprint", F.explode(rules).alias("rule")).select(
        F.col("fingerprint").bitwiseAND(F.col("rule.mask")).bitwiseXOR(F.col("rule.flips")).alias("variant"),
        "fingerprint",
    )
    buckets = variants.repartition("variant").sortWithinPartitions("variant", "fingerprint")
    return buckets.mapInArrow(_bucket_links(max_distance), "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", width: int = 3, max_distance: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id) per row: component_id is the smallest id reachable over links.

    Documents link when their fingerprints differ in ``max_distance`` bits or
    fewer. Null and empty texts have fingerprint 0 and link like any other. Rows
    that repeat an id keep their own row; other columns of ``docs`` are left out.
    """
    rows = stored(docs.select(F.col(id_column).alias("id"), fingerprints(width)(F.col(text_column)).alias("fingerprint")))
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    nodes = connected_components(link_fingerprints(prints, max_distance))
    grouped = prints.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(classes, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id; same columns."""
    classes = near_duplicates(docs, id_column=id_column, **options)
    kept = classes.where(F.col(id_column).eqNullSafe(F.col("component_id"))).select(id_column)
    return keep_ids(docs, kept, id_column)
