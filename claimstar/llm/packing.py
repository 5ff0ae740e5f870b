"""Packing documents into fixed-length training sequences that all hold the same mix of sources.

The documents of a source form a queue of tokens. Windows are filled by deficit
round-robin: in each window every source earns credit by its target share, spends the
whole tokens of it, and carries the rest, which it is owed, into the next window.

The turns depend on nothing but the length of each queue. So the windows are dealt
into lanes, each of which gets its part of every queue, and any task can replay the
turns of a lane from the totals alone: after the texts are encoded, no tokens are moved.
What a lane has left over after its last full window goes to sequences whose lengths
are powers of two, so nothing is padded.
"""

from __future__ import annotations

import json
import re
import uuid
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimstar.llm.components import stored
from claimstar.llm.text import text_blocks
from claimstar.operators.joins import broadcast_if_small
from claimstar.sources.store import shared_dir

LANE_WINDOWS = 1024
HELD_BYTES = 1 << 23  # of ids that a task cuts at once
HELD_PARTS = 3 << 17  # of texts whose ids a task remembers

# How byte-level tokenizers split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN = re.compile(f"[{SPACES}][{SPACES}]")
_PART = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]")


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Ids of texts as packed 32-bit integers, equal to those of the tokenizer file without added tokens.

    The split pattern never crosses the start of a word, so under a plain byte-level
    tokenizer the parts of a text are encoded once each. Texts with special strings,
    and all texts under other tokenizers, go to the tokenizer whole.
    """

    def __init__(self, file: str):
        self.whole = Tokenizer.from_str(file)
        spec = json.loads(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        split = spec["pre_tokenizer"] or {}
        self.plain = (
            spec["model"]["type"] == "BPE" and spec["normalizer"] is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split["add_prefix_space"]
        )
        if self.plain:
            value = byte_values()
            ranks = {bytes(map(value.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
            merge = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

        class Parts(dict):
            """Ids by part; ``before`` is put in front of parts that don't start a line."""

            def __init__(self, before: str):
                self.before = before

            def __missing__(self, part: str) -> bytes:
                if len(self) >= HELD_PARTS:
                    self.clear()
                ids = self[part] = array("I", merge(part if part[:1] == "\n" else self.before + part)).tobytes()
                return ids

        self.parts, self.words = Parts(""), Parts(" ")

    def encode(self, text: str) -> bytes:
        if not self.plain or any(s in text for s in self.special):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        if _RUN.search(text):
            return b"".join(map(self.parts.__getitem__, _PART.findall(text)))
        first, *words = text.replace("\n", " \n").split(" ")
        return (self.parts[first] if first else b"") + b"".join(map(self.words.__getitem__, words))


def _encoded(tokenizer: str, end_id: int):
    """(id, source, part, before, n_tokens, token_ids) from (id, source, text).

    ``before`` counts the tokens of the same source earlier in the same input partition, ``part``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(tokenizer), array("I", [end_id]).tobytes()
        part, before = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column(2)):
                rows = batch.slice(done, len(texts))
                done += len(texts)
                ids = [encoder.encode(t.decode("utf-8", "replace")) + end for t in texts]
                starts, sizes = [], [len(i) // 4 for i in ids]
                for source, size in zip(rows.column(1).to_pylist(), sizes):
                    starts.append(before[source])
                    before[source] += size
                columns = [pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(rows.columns[:2] + columns, names=["id", "source", "part", "before", "n_tokens", "token_ids"])

    return run


def fill_windows(tokens: np.ndarray, window: int) -> np.ndarray:
    """Tokens that each window (row) takes from each queue (column), by deficit round-robin until all are taken.

    All windows are full but the last few, whose sizes are falling powers of two.
    """
    total = int(tokens.sum())
    rest = total % window
    sizes = [window] * (total // window) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    share, credit, left = tokens / max(total, 1), np.zeros(len(tokens)), tokens.copy()
    taken = np.empty((len(sizes), len(tokens)), np.int64)
    for row, size in zip(taken, sizes):
        credit += size * share
        row[:] = np.clip(np.floor(credit), 0, left)
        while missing := size - int(row.sum()):  # single tokens go to, or come from, the queues that are owed most or least
            step = 1 if missing > 0 else -1
            can = np.flatnonzero(row < left if step > 0 else row > 0)
            owed = np.argsort(step * (row - credit)[can], kind="stable")
            row[can[owed[: abs(missing)]]] += step
        credit -= row
        left -= row
    return taken


@dataclass(frozen=True)
class Phase:
    """A stretch of all queues that is mixed at fixed shares: where it starts in each queue and how much it takes."""

    starts: list[int]
    tokens: list[int]
    lanes: int
    first_lane: int


class Layout:
    """Where every token of every queue goes; ``totals`` holds the queues' tokens and ``weights`` their target shares."""

    def __init__(self, totals: list[int], weights: list[float] | None, window: int, lane_windows: int):
        self.window, self.phases = window, []
        self.sequences = lane_windows + len(totals) // window + 1 + window.bit_length()  # of a lane, at most
        starts, lanes = [0] * len(totals), 0
        while any(left := [t - s for t, s in zip(totals, starts)]):
            # With weights, a phase lasts until the first queue runs dry; queues without weight come last.
            rounds = min((n / w for n, w in zip(left, weights or []) if n and w > 0), default=None)
            tokens = left if rounds is None else [n if w > 0 and n / w == rounds else min(n, int(rounds * w)) for n, w in zip(left, weights)]
            self.phases.append(Phase(starts, tokens, -(-sum(tokens) // (window * lane_windows)), lanes))
            lanes += self.phases[-1].lanes
            starts = [s + n for s, n in zip(starts, tokens)]
        self.lane = lru_cache(64)(self._lane)

    def _lane(self, phase: int, lane: int) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Where a lane starts in each queue of the phase, and by window and queue the tokens taken before and the place in the window."""
        p = self.phases[phase]
        starts, ends = ([n * k // p.lanes for n in p.tokens] for k in (lane, lane + 1))
        taken = fill_windows(np.array(ends, np.int64) - np.array(starts, np.int64), self.window)
        before = np.vstack([np.zeros((1, len(starts)), np.int64), np.cumsum(taken, axis=0)])
        return starts, before, np.cumsum(taken, axis=1) - taken

    def place(self, queue: int, start: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(lengths, sequence ids, offsets) of the pieces of ``size`` tokens from ``start`` of a queue, in order."""
        while size:
            phase = bisect_right(self.phases, start, key=lambda p: p.starts[queue]) - 1
            p = self.phases[phase]
            inside = start - p.starts[queue]
            lane = ((inside + 1) * p.lanes - 1) // p.tokens[queue]
            starts, before, places = self.lane(phase, lane)
            low, taken = inside - starts[queue], before[:, queue]
            high = min(low + size, int(taken[-1]))
            first, last = np.searchsorted(taken, low, "right") - 1, np.searchsorted(taken, high)
            cuts = taken[first : last + 1].copy()
            cuts[0], cuts[-1] = low, high
            used = np.flatnonzero(np.diff(cuts))  # a window may take nothing from this queue
            windows = first + used
            yield np.diff(cuts)[used], (p.first_lane + lane) * self.sequences + windows, places[windows, queue] + cuts[used] - taken[windows]
            start, size = start + high - low, size - (high - low)


def _pieces(queues: dict[str | None, int], *layout_options):
    """Pieces of the documents (id, source, first, n_tokens, token_ids), whose tokens start at ``first`` of their source's queue."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = Layout(*layout_options)
        for batch in batches:
            done = 0
            for ids in text_blocks(batch.column(4), HELD_BYTES):
                rows = batch.slice(done, len(ids))
                done += len(ids)
                sources, firsts, sizes = (rows.column(i).to_pylist() for i in (1, 2, 3))
                found = [[np.concatenate(c) for c in zip(*layout.place(queues[s], *d))] for s, *d in zip(sources, firsts, sizes)]
                lengths, sequences, offsets = map(np.concatenate, zip(*found))
                document = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                ends, sizes = np.cumsum(lengths), np.array(sizes, np.int64)
                starts = ends - lengths - (np.cumsum(sizes) - sizes)[document]
                cuts = pa.py_buffer(np.r_[0, 4 * ends].astype(np.int32))  # the pieces lie one after the other in the documents' ids
                packed = pa.Array.from_buffers(pa.binary(), len(lengths), [None, cuts, pa.py_buffer(b"".join(ids))])
                columns = [rows.column(0).take(pa.array(document)), pa.array(starts), pa.array(lengths), packed]
                columns += [pa.array(sizes[document]), pa.array(sequences), pa.array(offsets)]
                names = ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    weights: Mapping[str | None, float] | None = None,
    window: int = 2048,
    end_id: int = 1,
    lane_windows: int = LANE_WINDOWS,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """(id, start, length, token_ids, doc_tokens, sequence_id, offset) per piece of a document in a sequence.

    A document is its ids under the tokenizer file, then ``end_id``; null and empty texts
    are that one id. Each id is in one piece, ``start`` counts those before it, and
    ``token_ids`` holds the piece's as little-endian 32-bit integers. ``weights`` are the
    target shares of the sources; a source that runs out leaves its share to the others,
    and sources without a weight come last. Without weights the sources keep their natural
    shares from the first sequence to the last. Null is a source of its own, and rows that
    repeat an id are packed each for itself. An empty table gives no pieces.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, source string, part int, before bigint, n_tokens bigint, token_ids binary"
    path = f"{shared_dir(spark)}/packing-{uuid.uuid4().hex}"
    rows.mapInArrow(_encoded(tokenizer, end_id), schema).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.schema(schema).parquet(path)

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(encoded.groupBy("source", "part").agg(F.sum("n_tokens").alias("n")))
    totals = {r["source"]: r["n"] for r in parts.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    shares = None if weights is None else [float(weights.get(s, 0)) for s in sources]

    offsets = parts.select(F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    placed = encoded.join(broadcast_if_small(offsets), F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    placed = placed.select("id", "source", (F.col("offset") + F.col("before")).alias("first"), "n_tokens", "token_ids")
    pieces = _pieces({s: i for i, s in enumerate(sources)}, [totals[s] for s in sources], shares, window, lane_windows)
    schema = f"id {id_type}, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return placed.mapInArrow(pieces, schema).withColumnRenamed("id", id_column)
