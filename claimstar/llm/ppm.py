"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts counted over all training texts. A byte is
predicted from its longest known context; if it was never seen there, the model
escapes to the next shorter one, where the bytes seen in the longer context are
excluded. The escape probability of a context is half its number of distinct
successors against its count.

A byte's score depends only on itself and the ``ORDER`` bytes before it. Contexts that
are too common for one task are counted first, byte by byte, and sent to all tasks with
their probabilities. The strings of every other context meet in one task, which then
knows all that their longer contexts need. Texts are taken in blocks of fixed size: each
distinct string of a block travels there once, with its count, and its probability comes
back to the block, where the texts add them up. So the volume grows with the texts alone,
however many tasks share the contexts. No string is left out, whatever the size of the corpus.

Beside it stands a unigram model over words with additive smoothing. Frequent words
are sent along with the tasks; the counts of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.llm.components import stored
from claimstar.llm.text import from_planes, planes, text_blocks, tidy

ORDER = 6  # bytes of context
ROOT = 2  # bytes of the contexts that are counted in any case
DISCOUNT = 0.5  # taken off every count and given to the escape (method D)
START = 0x0B  # white space, as the line feed that ends a text, so neither occurs inside a normalised one
BYTES = 255  # all values but START, which is never predicted
WORDS, STRINGS = 0, 1  # kinds of keys in the count table
HELD_KEYS = 1 << 22  # keys that a task counts at once
BLOCK_BYTES = 1 << 23  # of texts that share their distinct strings; the more, the fewer strings are sent for a text
TASK_KEYS = 1 << 23  # occurrences of strings that a task scores at once, on average; it takes up to twice as many


def normalised(text: bytes) -> list[bytes]:
    """The words that are scored: A-Z lower-cased, split at white space."""
    return text.lower().split()


def word_keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def text_bytes(texts: list[list[bytes]]) -> bytes:
    """Texts in one piece: words joined by a space and closed by an end mark, with white space as context before each text."""
    lead = bytes([START]) * ORDER
    return b"".join(chain.from_iterable((lead, b" ".join(words), b"\n") for words in texts))


def string_keys(data: bytes) -> np.ndarray:
    """For every byte of :func:`text_bytes`: its ORDER-byte context, nearest byte first, and itself as one integer.

    In this order strings with the same near context are neighbours.
    """
    data = np.frombuffer(data, np.uint8)
    packed = data[ORDER:].astype(np.uint64)
    for i in range(ORDER):
        packed |= data[i : i + len(packed)].astype(np.uint64) << np.uint64(8 * (i + 1))
    return packed[data[ORDER:] != START]


def text_ends(keys: np.ndarray) -> np.ndarray:
    """Where each text ends among its :func:`string_keys`."""
    return np.flatnonzero(keys & np.uint64(255) == ord("\n")) + 1


def context_keys(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The :func:`string_keys` of texts and the number of bytes of each."""
    keys = string_keys(text_bytes(texts))
    return keys, np.diff(text_ends(keys), prepend=0)


def contexts_of(keys: np.ndarray, length: int) -> np.ndarray:
    """The nearest ``length`` bytes of the keys' contexts, in place."""
    return keys & np.uint64((1 << 8 * length) - 1 << 8 * (ORDER - length + 1))


def ends_of(keys: np.ndarray, length: int) -> np.ndarray:
    """The last bytes of strings with ``length`` bytes of context."""
    return contexts_of(keys, length) | keys & np.uint64(255)


def _count_batches(length: int, common: np.ndarray | None):
    """(kind, key, met, n) from (text, trained), counted for a few million keys at a time: how often each end with
    ``length`` bytes of context occurs in all texts and in those to learn from.

    With ``common``, only ends whose next shorter context is among those count. Without, words are counted as well.
    """

    def counted(kind: int, parts: list[np.ndarray], trained: bool) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        for start in range(0, len(keys), HELD_KEYS >> 6):
            part = slice(start, start + (HELD_KEYS >> 6))
            columns = [np.full(len(keys[part]), kind, np.int32), keys[part].view(np.int64), counts[part], counts[part] * trained]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["kind", "key", "met", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, bool], list[np.ndarray]] = {(STRINGS, True): [], (STRINGS, False): [], (WORDS, True): []}
        for batch in batches:
            learned = batch.column(1)
            for trained in (True, False):
                for texts in text_blocks(batch.column(0).filter(learned if trained else pc.invert(learned))):
                    words = [normalised(t) for t in texts]
                    keys = context_keys(words)[0]
                    if common is not None:
                        keys = keys[np.isin(contexts_of(keys, length - 1), common)]
                    elif trained:
                        held[WORDS, True].append(word_keys(list(chain.from_iterable(words))))
                    held[STRINGS, trained].append(ends_of(keys, length))
                    for (kind, learn), parts in held.items():
                        if sum(map(len, parts)) > HELD_KEYS:
                            yield from counted(kind, parts, learn)
                            parts.clear()
        for (kind, learn), parts in held.items():
            if parts:
                yield from counted(kind, parts, learn)

    return tidy(run)


def _counts(texts: DataFrame, length: int, common: np.ndarray | None = None) -> DataFrame:
    found = texts.mapInArrow(_count_batches(length, common), "kind int, key bigint, met bigint, n bigint")
    return found.groupBy("kind", "key").agg(F.sum("met").alias("met"), F.sum("n").alias("n"))


class KeyTable:
    """Finds the positions of many 64-bit keys at once.

    Keys go to slots of a table by hash; those that find their slot taken go to a
    smaller table, and so on.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.levels: list[np.ndarray] = []
        left = np.arange(len(keys))
        while len(left):
            places = np.full(1 << max(4, int(2 * len(left)).bit_length()), -1, np.int32)
            slots = self._slots(keys[left], len(self.levels), len(places))
            places[slots] = left
            self.levels.append(places)
            left = left[places[slots] != left]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ keys >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15 + 2 * level * 0x632BE59BD9B4E019 & (1 << 64) - 1)
        return (mixed >> np.uint64(65 - size.bit_length())).astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted key, -1 where it is unknown."""
        result = np.full(len(wanted), -1, np.int32)
        rows = None
        for level, places in enumerate(self.levels):
            keys = wanted if rows is None else wanted[rows]
            at = places[self._slots(keys, level, len(places))]
            hit = (at >= 0) & (self.keys[at] == keys)
            if rows is None:
                result[hit] = at[hit]
                rows = np.flatnonzero(~hit & (at >= 0))
            else:
                result[rows[hit]] = at[hit]
                rows = rows[~hit & (at >= 0)]
            if not len(rows):
                break
        return result


def string_chances(keys: np.ndarray, counts: np.ndarray, chances: np.ndarray | float = 1 / BYTES, lengths: Iterable[int] = range(ORDER + 1)) -> np.ndarray:
    """Probability of each string's last byte after the others, for distinct strings with their counts in training texts.

    ``lengths`` are those of the contexts to go through, shortest first, and
    ``chances`` the probabilities by the context before them. ``keys`` have to hold all
    strings that share a context of these lengths.
    """
    chances = np.broadcast_to(np.float64(chances), len(keys))
    for length in lengths:
        ends, of = np.unique(ends_of(keys, length), return_inverse=True)
        seen = np.bincount(of, counts, len(ends))
        shorter = np.empty(len(ends))
        shorter[of] = chances
        contexts = contexts_of(ends, length)
        parent = np.cumsum(np.r_[False, contexts[1:] != contexts[:-1]][: len(ends)])
        total, children = np.bincount(parent, seen), np.bincount(parent, seen > 0)
        excluded = np.bincount(parent, shorter * (seen > 0))
        some = np.maximum(total, 1)
        escape = np.where(total > 0, DISCOUNT * children / some / np.maximum(1 - excluded, 1e-9), 1.0)
        chances = np.where(seen > 0, (seen - DISCOUNT) / some[parent], escape[parent] * shorter)[of]
    return chances


@dataclass
class Level:
    """Strings with ``length`` bytes of context, their probabilities, and the contexts that are too common for one task.

    Beyond the first level these are only the strings whose next shorter context is too common.
    """

    length: int
    ends: np.ndarray
    chances: np.ndarray
    common: np.ndarray

    def chance(self, keys: np.ndarray) -> np.ndarray:
        return self.chances[np.searchsorted(self.ends, ends_of(keys, self.length))]

    def is_common(self, keys: np.ndarray) -> np.ndarray:
        return np.isin(contexts_of(keys, self.length), self.common)


def near_contexts(texts: DataFrame, strings: DataFrame, most: int) -> tuple[list[Level], np.ndarray]:
    """The levels that every task has to know, and where to cut all strings in order so that about ``most`` occurrences
    lie between two cuts and those of a context stay together.

    ``strings`` are the counts for contexts of ``ROOT`` bytes.
    """
    levels: list[Level] = []
    units, sizes = [], []
    for length in range(ROOT, ORDER + 1):
        table = strings.select("key", "met", "n").orderBy("key").toArrow()
        ends, met, seen = (c.to_numpy() for c in table.columns)
        ends = ends.view(np.uint64)
        if levels:
            chances = string_chances(ends, seen, levels[-1].chance(ends), [length])
        else:
            chances = string_chances(ends, seen, lengths=range(length + 1))
        contexts, of = np.unique(contexts_of(ends, length), return_inverse=True)
        size = np.bincount(of, met, len(contexts))
        levels.append(Level(length, ends, chances, contexts[size > most]))
        units.append(contexts[size <= most])
        sizes.append(size[size <= most])
        if length == ORDER or not len(levels[-1].common):
            break
        strings = _counts(texts, length + 1, levels[-1].common).where(f"kind = {STRINGS}")
    unit, size = np.concatenate(units), np.concatenate(sizes)
    order = np.argsort(unit)
    part = (np.cumsum(size[order]) - size[order]) // most
    return levels, unit[order][1:][part[1:] != part[:-1]]


def pack(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)


def pack_strings(strings: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted distinct strings and their counts in training texts."""
    return pack(planes(np.diff(strings, prepend=np.uint64(0))) + planes(counts.astype(np.uint32)))


def unpack_strings(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(unpack(packed), np.uint8)
    n = len(data) // 12
    return np.cumsum(from_planes(data[: 8 * n], np.uint64), dtype=np.uint64), from_planes(data[8 * n :], np.uint32)


def settled(levels: list[Level], strings: np.ndarray) -> np.ndarray:
    """Which strings have only contexts that are too common for one task, so that every task knows their probability."""
    found = np.full(len(strings), levels[-1].length == ORDER and len(levels[-1].common) > 0)
    for level in levels if found.any() else ():
        found[found] = level.is_common(strings[found])
    return found


@dataclass
class Words:
    """log10 probabilities of frequent words; others are looked up by a join."""

    table: KeyTable
    gain: np.ndarray

    def score(self, texts: list[list[bytes]]) -> list[pa.Array]:
        """Number of words of each text, score and number of the frequent ones, and keys of all others."""
        n_words = np.array([len(w) for w in texts], np.int64)
        text_of = np.repeat(np.arange(len(texts)), n_words)
        keys = word_keys(list(chain.from_iterable(texts)))
        at = self.table.find(keys)
        known = at >= 0
        ends = np.r_[0, np.cumsum(np.bincount(text_of[~known], minlength=len(texts)))].astype(np.int32)
        return [
            pa.array(n_words),
            pa.array(np.bincount(text_of[known], self.gain[at[known]], len(texts)).astype(np.float64)),
            pa.array(np.bincount(text_of[known], minlength=len(texts))),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[~known].view(np.int64))),
        ]


def _pack_batches(levels: list[Level], cuts: np.ndarray, words: Words):
    """(block, part, strings, data, texts) from (id, text, trained): each part's distinct strings of a block of texts, packed.

    One row of each block also holds the texts: their bytes, packed, and their own columns.
    """

    def packed(block: int, data: bytes, columns: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        keys = string_keys(data)
        # Strings take 7 of 8 bytes, so there is room to sort them together with whether their text is learned from.
        keys <<= np.uint64(1)
        keys |= np.repeat(columns[1].cast(pa.uint8()).to_numpy().astype(np.uint64), np.diff(text_ends(keys >> np.uint64(1)), prepend=0))
        keys.sort()
        strings = keys >> np.uint64(1)
        first = np.flatnonzero(np.r_[True, strings[1:] != strings[:-1]])
        strings, counts = strings[first], np.add.reduceat(keys & np.uint64(1), first)
        del keys, first
        open_ = ~settled(levels, strings)
        strings, counts = strings[open_], counts[open_]

        own = pa.StructArray.from_arrays(columns, names=["id", "trained", "n_words", "frequent", "n_frequent", "rare"])
        at = np.r_[0, np.searchsorted(strings, cuts), len(strings)]
        for part in range(len(at) - 1):
            mine, holds_texts = slice(at[part], at[part + 1]), part == block % (len(at) - 1)
            if at[part] < at[part + 1] or holds_texts:
                row = [pa.array([block]), pa.array([part], pa.int32()), pa.array([pack_strings(strings[mine], counts[mine])], pa.binary())]
                row.append(pa.array([pack(data) if holds_texts else None], pa.binary()))
                row.append(pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own) if holds_texts else pa.nulls(1, pa.list_(own.type)))
                yield pa.RecordBatch.from_arrays(row, names=["block", "part", "strings", "data", "texts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        size = 0

        def finish() -> Iterator[pa.RecordBatch]:
            data, *columns = zip(*held)
            held.clear()
            yield from packed(block, b"".join(data), [pa.concat_arrays(c) for c in columns])

        for batch in batches:
            at = 0
            for texts in text_blocks(batch.column(1)):
                split = [normalised(t) for t in texts]
                data = text_bytes(split)
                held.append((data, batch.column(0).slice(at, len(texts)), batch.column(2).slice(at, len(texts)), *words.score(split)))
                at, size = at + len(texts), size + len(data)
                if size >= BLOCK_BYTES:
                    yield from finish()
                    block, size = block + 1, 0
        if held:
            yield from finish()

    return tidy(run)


def _score_part(levels: list[Level]):
    """(block, part, chances, data, texts): log10 probabilities of the packed strings of one part, for each of their blocks."""

    def run(table: pa.Table) -> pa.Table:
        blocks = [unpack_strings(s) for s in table["strings"].to_pylist()]
        strings, of = np.unique(np.concatenate([b[0] for b in blocks]), return_inverse=True)
        counts = np.bincount(of, np.concatenate([b[1] for b in blocks]), len(strings))
        gain, left = np.zeros(len(strings), np.float32), np.ones(len(strings), bool)
        for level in levels:
            near = left.copy()
            near[left] = ~level.is_common(strings[left])
            chances = string_chances(strings[near], counts[near], level.chance(strings[near]), range(level.length + 1, ORDER + 1))
            gain[near] = np.log10(chances)
            left &= ~near
        found = np.split(gain[of], np.cumsum([len(b[0]) for b in blocks])[:-1])
        packed = pa.chunked_array([pa.array([pack(planes(f)) for f in found], pa.binary())])
        return pa.Table.from_arrays([table["block"], table["part"], packed, table["data"], table["texts"]], names=["block", "part", "chances", "data", "texts"])

    return run


def _score_block(levels: list[Level]):
    """The texts of one block with their own columns and their score, from what all parts say of its strings."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        texts = table.filter(table["data"].is_valid())
        keys = string_keys(unpack(texts["data"][0].as_py()))
        strings = np.sort(keys)
        strings = strings[np.r_[True, strings[1:] != strings[:-1]]]
        known, gain = settled(levels, strings), np.empty(len(strings), np.float32)
        gain[known] = np.log10(levels[-1].chance(strings[known]))
        gain[~known] = np.concatenate([from_planes(np.frombuffer(unpack(c), np.uint8), np.float32) for c in table["chances"].to_pylist()])
        found, gains = KeyTable(strings), np.empty(len(keys), np.float32)
        for at in range(0, len(keys), 1 << 20):  # in steps, as this takes several times the memory of the keys
            gains[at : at + (1 << 20)] = gain[found.find(keys[at : at + (1 << 20)])]
        scores = np.add.reduceat(gains, np.r_[0, text_ends(keys)[:-1]], dtype=np.float64)
        own = pa.Table.from_struct_array(pa.compute.list_flatten(texts["texts"]))
        return own.append_column("score", pa.array(scores))

    return run


def least_count(counts: DataFrame, most: int) -> int:
    """The lowest ``n`` that at most ``most`` rows reach."""
    least, rows = 1 << 62, 0
    for n, count in sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True):
        rows += count
        if rows > most:
            break
        least = n
    return least


def score_documents(
    docs: DataFrame,
    training: Column,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    smoothing: float = 0.1,
    task_keys: int = TASK_KEYS,
    most_words: int = 1 << 19,
) -> DataFrame:
    """(id, trained, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    ``training`` says which rows the model learns from. Tokens are the words of a
    text and one end; null and empty texts consist of the end. ``score`` is the
    trie's log10 probability of the text, ``base_score`` that of a unigram model
    with ``smoothing``; ``n_known`` counts tokens that occur in the training rows.
    Rows that repeat an id are scored each for itself. ``task_keys`` and
    ``most_words`` bound what a task takes and what is sent to it, and don't change the result.
    If a task is lost, its rows have to come again in the same order, as they do from files.
    """
    trained = F.coalesce(training, F.lit(False)).alias("trained")
    texts = docs.select(F.col(text_column).alias("text"), trained)
    n_texts = texts.where("trained").count()
    counts = stored(_counts(texts, ROOT))
    word_counts = counts.where(f"kind = {WORDS}").select("key", "n")
    n_words, n_distinct = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n_train, n_distinct = n_texts + n_words, n_distinct + bool(n_texts)
    total = n_train + smoothing * (n_distinct + 1)
    frequent = word_counts.where(F.col("n") >= least_count(word_counts, most_words)).toArrow()
    words = Words(KeyTable(frequent.column(0).to_numpy().view(np.uint64)), np.log10((frequent.column(1).to_numpy() + smoothing) / total))
    levels, cuts = near_contexts(texts, counts.where(f"kind = {STRINGS}"), task_keys)

    own = {"id": docs.schema[id_column].dataType.simpleString(), "trained": "boolean", "n_words": "bigint", "frequent": "double", "n_frequent": "bigint", "rare": "array<bigint>"}
    held = f"data binary, texts array<struct<{', '.join(f'{name}: {kind}' for name, kind in own.items())}>>"
    packed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), trained)
    packed = packed.mapInArrow(_pack_batches(levels, cuts, words), f"block bigint, part int, strings binary, {held}")
    parts = packed.groupBy("part").applyInArrow(_score_part(levels), f"block bigint, part int, chances binary, {held}")
    rows = parts.groupBy("block").applyInArrow(_score_block(levels), ", ".join(f"{name} {kind}" for name, kind in (own | {"score": "double"}).items()))
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), "*"))

    unseen = float(np.log10(smoothing / total)) if total else 0.0
    rare = (
        rows.select("row", F.explode("rare").alias("key"))
        .join(word_counts, "key")
        .groupBy("row")
        .agg(
            F.sum(F.log10((F.col("n") + F.lit(smoothing)) / F.lit(float(total))) - F.lit(unseen)).alias("gain"),
            F.count(F.lit(1)).alias("n_found"),
        )
    )
    end = float(np.log10((n_texts + smoothing) / total))
    gained, found = F.coalesce("gain", F.lit(0.0)), F.coalesce("n_found", F.lit(0))
    return rows.join(rare, "row", "left").select(
        F.col("id").alias(id_column),
        "trained",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_frequent") + found + F.lit(int(n_texts > 0))).cast("bigint").alias("n_known"),
        F.lit(int(n_train)).cast("bigint").alias("train_tokens"),
        (F.col("frequent") + F.lit(end) + F.size("rare") * F.lit(unseen) + gained).alias("base_score"),
        "score",
    )
