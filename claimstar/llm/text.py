"""Texts in Arrow batches, and the word rule that the corpus operators share.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. On UTF-8 bytes that is exactly ``bytes.split()``,
and ``bytes.lower()`` lower-cases A-Z and nothing else.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The UTF-8 bytes of a string column in order, about ``max_bytes`` at a time; null is empty."""
    column = column.cast(pa.large_binary())
    start = size = 0
    for i, length in enumerate(pa.compute.binary_length(column).to_pylist()):
        size += length or 0
        if size >= max_bytes:
            yield [t or b"" for t in column[start : i + 1].to_pylist()]
            start, size = i + 1, 0
    if start < len(column):
        yield [t or b"" for t in column[start:].to_pylist()]


def planes(numbers: np.ndarray) -> bytes:
    """Numbers with all their lowest bytes first, then all second ones and so on, which packs well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(data: np.ndarray, kind: type) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def give_back_memory() -> None:
    """Return unused memory to the system: Spark keeps Python workers for later tasks, with all that they hold."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # not every C library has it
        trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run``, a function for ``mapInArrow``, which gives its memory back when it is done."""

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back_memory()

    return wrapped


def text_function(returns: str, make: Callable[[], Callable[[list[bytes]], pa.Array]]) -> Callable[..., Column]:
    """A column function over texts.

    ``make`` runs once per task and returns the function that maps a block of
    texts to an array of ``returns``. The call is marked non-deterministic so
    that a filter on its result does not make the optimizer compute it twice.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = make()
        for column in batches:
            parts = [compute(block) for block in text_blocks(column)]
            yield pa.concat_arrays(parts) if parts else compute([])
            del column, parts
        del compute
        give_back_memory()

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returns).asNondeterministic()
