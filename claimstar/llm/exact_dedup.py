"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk.

A text is read as the digits of a number in a fixed base, modulo two primes. The
fingerprint of a concatenation follows from those of its parts: shift the left
one by the length of the right one and add. So fixed-size chunks of a text are
hashed side by side in one matrix product and then combined, and parts hashed on
different tasks combine in the same way.

Texts with equal fingerprints and lengths are candidates only. Each is compared
with the first of its group, one chunk at a time, so no task ever holds two
whole texts; texts that differ after all form a new group and are compared again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.llm.components import join_groups, keep_ids, stored
from claimstar.llm.text import text_function

PRIMES = (2147483629, 2147483587)
BASES = (1000003, 16777619)
CHUNK = 4096  # bytes hashed together: byte * 31 bits * 4096 terms stays exact in a double
COMPARED_CHUNK = 1 << 16
_POWERS = np.array([[pow(b, CHUNK - 1 - i, p) for b, p in zip(BASES, PRIMES)] for i in range(CHUNK)], np.float64)

Fingerprint = tuple[int, int, int]  # length and the two remainders


def squeezed(text: bytes) -> bytes:
    """``text`` with each run of white space replaced by one space."""
    words = b" ".join(text.split())
    if len(words) == len(text):
        return words
    head = b" " if text[:1].isspace() else b""
    tail = b" " if words and text[-1:].isspace() else b""
    return head + words + tail


def combined(left: Fingerprint, right: Fingerprint) -> Fingerprint:
    """Fingerprint of the concatenation of two texts from theirs."""
    shifted = ((a * pow(b, right[0], p) + c) % p for a, c, b, p in zip(left[1:], right[1:], BASES, PRIMES))
    return (left[0] + right[0], *shifted)


def fingerprint(data: bytes) -> Fingerprint:
    """Fingerprint of ``data``, hashed in chunks and combined."""
    array = np.frombuffer(data, np.uint8)
    whole = len(data) // CHUNK
    result: Fingerprint = (0, 0, 0)
    if whole:
        for row in (array[: whole * CHUNK].reshape(whole, CHUNK).astype(np.float64) @ _POWERS).tolist():
            result = combined(result, (CHUNK, *(int(x) % p for x, p in zip(row, PRIMES))))
    if rest := len(data) - whole * CHUNK:
        sums = (array[-rest:].astype(np.float64) @ _POWERS[-rest:]).tolist()
        part = (rest, *(int(x) % p for x, p in zip(sums, PRIMES)))
        result = combined(result, part) if whole else part
    return result


def text_digests() -> Column:
    """Column function: length, polynomial fingerprint and SHA-256 of the text with white space squeezed."""

    def block(texts: list[bytes]) -> pa.Array:
        plain = [squeezed(t) for t in texts]
        prints = [fingerprint(t) for t in plain]
        return pa.StructArray.from_arrays(
            [
                pa.array([p[0] for p in prints], pa.int64()),
                pa.array([p[1] << 31 | p[2] for p in prints], pa.int64()),
                pa.array([hashlib.sha256(t).digest() for t in plain], pa.binary()),
            ],
            names=["length", "fingerprint", "sha256"],
        )

    return text_function("struct<length: bigint, fingerprint: bigint, sha256: binary>", lambda: block)


def text_chunks(size: int) -> Column:
    """Column function: the squeezed text in pieces of ``size`` bytes; an empty text is one empty piece."""

    def block(texts: list[bytes]) -> pa.Array:
        plain = [squeezed(t) for t in texts]
        return pa.array([[t[i : i + size] for i in range(0, len(t) or 1, size)] for t in plain], pa.list_(pa.binary()))

    return text_function("array<binary>", lambda: block)


def exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    fingerprint_bits: int = 62,
    chunk_bytes: int = COMPARED_CHUNK,
) -> DataFrame:
    """(id, keep_id, group_size, kept, sha256) per row of ``docs``.

    Texts are equal when they are identical after each run of white space becomes
    one space; null counts as empty. The smallest id of a group stays. Rows that
    repeat an id with equal text count in ``group_size`` and share one decision.
    Fewer ``fingerprint_bits`` give more false candidates and the same result.
    """
    shift = 62 - fingerprint_bits
    digest = text_digests()(F.col(text_column))
    rows = stored(
        docs.select(F.col(id_column).alias("id"), digest.alias("d")).select(
            "id", "d.length", F.shiftright("d.fingerprint", shift).alias("fingerprint"), "d.sha256"
        )
    )
    candidate = ["length", "fingerprint"]
    groups = rows.groupBy(*candidate).agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = stored(join_groups(rows, groups, candidate, "group_size"))
    pending = grouped.where("group_size > 1").select("id", "keep_id", *candidate).distinct()
    moved = _moved_groups(docs, stored(pending), id_column, text_column, shift, chunk_bytes)
    if moved is None:
        sized = grouped
    else:
        placed = grouped.drop("group_size").join(moved, ["id", *candidate], "left")
        placed = placed.withColumn("keep_id", F.coalesce("moved_to", "keep_id"))
        sizes = placed.groupBy(*candidate, "keep_id").agg(F.count(F.lit(1)).alias("group_size"))
        sized = join_groups(placed.drop("moved_to"), sizes, [*candidate, "keep_id"], "group_size")
    return sized.select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "sha256"
    )


def _moved_groups(
    docs: DataFrame, pending: DataFrame, id_column: str, text_column: str, shift: int, size: int
) -> DataFrame | None:
    """(id, length, fingerprint, moved_to) of candidates that differ from the first of their group; None without any."""
    if pending.isEmpty():
        return None
    keys = ["length", "fingerprint"]
    digest = text_digests()(F.col(text_column))
    texts = docs.select(F.col(id_column).alias("text_id"), F.col(text_column).alias("text"), digest.alias("d")).select(
        "text_id", "text", F.col("d.length").alias("text_length"), F.shiftright("d.fingerprint", shift).alias("text_print")
    )
    moved = None
    while True:
        own = F.expr("text_id <=> id AND text_length = length AND text_print = fingerprint")
        chunks = texts.join(pending, own).select("id", "keep_id", *keys, F.posexplode(text_chunks(size)(F.col("text"))))
        first = chunks.where("id <=> keep_id").select("keep_id", *keys, "pos", F.col("col").alias("expected"))
        others = chunks.where("NOT id <=> keep_id").join(first, ["keep_id", *keys, "pos"])
        differing = stored(others.where("col != expected").select("id", *keys).distinct())
        if differing.isEmpty():
            return moved
        again = differing.groupBy(*keys).agg(F.min("id").alias("keep_id"))
        pending = stored(differing.join(again, keys).select("id", "keep_id", *keys))
        placed = pending.select("id", *keys, F.col("keep_id").alias("moved_to"))
        moved = placed if moved is None else moved.join(placed, ["id", *keys], "left_anti").unionByName(placed)


def drop_exact_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the document of smallest id of each group of equal texts; same columns."""
    verdicts = exact_duplicates(docs, id_column=id_column, text_column=text_column)
    return keep_ids(docs, verdicts.where("kept").select(id_column), id_column)
