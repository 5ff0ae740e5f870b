"""Phrases whose words belong together, mined in partitions.

A phrase that occurs often enough in the whole corpus must reach its share of that count
in at least one part of it. So each shard of texts is mined completely at a support
lowered to its share, the phrases found in any shard are the candidates, and only those
are then counted in all texts, exactly.

The candidates are sent around as a bitmap of fixed size, by hash. A phrase that gets in
by chance is counted like all others, so this costs a little work and changes nothing.
For the same reason shards are mined by hashes alone, which take little memory. So they
can be large, and their support high enough to leave out most phrases.

Many candidates are frequent in one shard only. So their places in the bitmap are counted
first, in all texts. A place counts at least as often as each phrase in it, so those with
too low a count are cleared without losing any phrase, and few are left to count by name.
A shard sends the counts of all its phrases in a few rows, dealt by hash, not in one row for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.llm.components import best_rows, stored
from claimstar.llm.text import from_planes, planes, text_blocks, tidy

SHARDS = 8  # that a corpus is mined in, as long as each fits into a task
SHARD_BYTES = 1 << 27
COUNTED_BYTES = 1 << 25  # of texts that a task counts at once
BITMAP_BITS = 27
PLACE_PARTS = 6  # bits of a place that say which task counts it
PART_END = b"."  # in place of all characters that end a part of a sentence
_PLAIN = bytes(ord(".") if chr(b) in ".,;:!?\n\v\f\r" else ord(" ") if b == ord("\t") else b for b in range(256)).lower()

# Says which of the distinct phrases of a length to keep, given where each first occurs and how often.
Keep = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def split_words(texts: list[bytes]) -> list[bytes]:
    """The words of texts with A-Z lower-cased; ``PART_END`` stands after each part of a sentence."""
    return b".".join([*texts, b""]).translate(_PLAIN).replace(b".", b" . ").split()


def extended(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each, from the hashes of both (32 or 64 bits)."""
    bits = 8 * phrases.itemsize
    longer = phrases >> phrases.dtype.type(bits // 2)
    longer ^= phrases
    longer *= phrases.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits | 1)
    longer += words
    return longer


class Bitmap:
    """A set of 32-bit hashes, of which the first ``BITMAP_BITS`` bits count."""

    def __init__(self) -> None:
        self.words = np.zeros(1 << BITMAP_BITS - 6, np.uint64)

    @staticmethod
    def places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = hashes >> np.uint32(32 - BITMAP_BITS)
        return slots >> np.uint32(6), slots.astype(np.uint64) & np.uint64(63)

    def add(self, hashes: np.ndarray) -> None:
        words, bits = self.places(hashes)
        np.bitwise_or.at(self.words, words, np.uint64(1) << bits)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.empty(len(hashes), bool)
        for at in range(0, len(hashes), 1 << 20):  # in steps, as this takes ten times the memory of the hashes
            words, bits = self.places(hashes[at : at + (1 << 20)])
            found[at : at + (1 << 20)] = self.words[words] >> bits & np.uint64(1)
        return found


def mine(words: np.ndarray, enough: float, longest: int) -> Iterator[np.ndarray]:
    """Hashes of the phrases of each length that occur ``enough`` times, from those of a shard's words (0: the end of a part).

    A phrase is looked at only if those without its first and its last word were found.
    """
    phrases, open_ = words, words != 0
    for length in range(1, longest + 1):
        if length > 1:
            phrases, open_ = extended(phrases[:-1], words[length - 1 :]), open_[:-1] & open_[1:]
        found = phrases[open_]
        found.sort()
        starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][: len(found)])
        found = found[starts[np.diff(starts, append=len(found)) >= enough]]
        yield found
        known = Bitmap()
        known.add(found)
        open_ &= known.has(phrases)


def candidate_places(words: np.ndarray, candidates: Bitmap, longest: int) -> Iterator[np.ndarray]:
    """Places in the bitmap of all occurrences of candidates of each length, from the hashes of a shard's words."""
    phrases, open_ = words, words != 0
    for length in range(1, longest + 1):
        if length > 1:
            phrases, open_ = extended(phrases[:-1], words[length - 1 :]), open_[:-1] & open_[1:]
        open_ &= candidates.has(phrases)
        yield phrases[open_] >> np.uint32(32 - BITMAP_BITS)


def count_kept(ids: np.ndarray, keep: Keep, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, first places, counts) of the kept phrases of each length, from word numbers (0: the end of a part).

    Phrases are told apart by the numbers of those without their first and their last word, which were kept too.
    """
    code, size = ids.astype(np.int64), 0
    places = np.flatnonzero(ids)
    for length in range(1, longest + 1):
        keys = code[places] if length == 1 else code[places] * size + code[places + 1]
        _, first, phrase, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        kept = keep(length, places[first], counts)
        yield length, places[first[kept]], counts[kept]
        size = int(kept.sum())
        code = np.full(len(ids) + 1, -1)
        code[places] = np.where(kept, np.cumsum(kept) - 1, -1)[phrase] if len(places) else 0
        places = np.flatnonzero((code[:-1] >= 0) & (code[1:] >= 0))


def _by_shard(most: int, make: Callable, finish: Callable[[str, object, int], Iterator[pa.RecordBatch]]):
    """Gathers texts (language, text) by language in what ``make`` gives for it, and finishes those after ``most`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict = {}
        held = 0
        for batch in batches:
            for language in batch.column(0).unique().to_pylist():
                for texts in text_blocks(batch.column(1).filter(pa.compute.equal(batch.column(0), language))):
                    if language not in shards:
                        shards[language] = make(language)
                    shards[language].add(split_words(texts))
                    held += sum(map(len, texts))
                    if held >= most:
                        while shards:
                            yield from finish(*shards.popitem(), held)
                        held = 0
            del batch
            pa.default_memory_pool().release_unused()
        while shards:
            yield from finish(*shards.popitem(), held)

    return tidy(run)


class HashedWords:
    """The words of a shard as 32-bit hashes, 0 for the end of a part."""

    def __init__(self, language: str):
        self.seed, self.blocks = xxhash.xxh32_intdigest(language), []

    def add(self, words: list[bytes]) -> None:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words, repeat(self.seed)), np.uint64, len(words)).astype(np.uint32)
        hashes[hashes == np.uint32(xxhash.xxh3_64_intdigest(PART_END, self.seed) & 0xFFFFFFFF)] = 0
        self.blocks.append(hashes)


class NumberedWords:
    """The words of a shard as numbers, 0 for the end of a part, with their 64-bit hashes."""

    def __init__(self, language: str):
        self.seed, self.blocks, self.numbers = xxhash.xxh32_intdigest(language), [], {PART_END: 0}

    def add(self, words: list[bytes]) -> None:
        for number, word in enumerate(set(words).difference(self.numbers), len(self.numbers)):
            self.numbers[word] = number
        self.blocks.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.numbers, repeat(self.seed)), np.uint64, len(self.numbers))


def _candidates(least: int, longest: int, all_bytes: int):
    """(word, bits) of the bitmap: phrases that reach a shard's part of ``least``."""

    def finish(language: str, shard: HashedWords, held: int) -> Iterator[pa.RecordBatch]:
        found = Bitmap()
        words, shard.blocks = np.concatenate(shard.blocks), []
        for phrases in mine(words, least * held / all_bytes, longest):
            found.add(phrases)
        words = np.flatnonzero(found.words)
        columns = [pa.array(words.astype(np.int32)), pa.array(found.words[words].view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "bits"])

    return _by_shard(SHARD_BYTES, HashedWords, finish)


def _place_counts(candidates: Bitmap, longest: int):
    """(part, places) of the candidates in a shard: sorted places and how often each occurs, packed."""

    def finish(language: str, shard: HashedWords, held: int) -> Iterator[pa.RecordBatch]:
        words, shard.blocks = np.concatenate(shard.blocks), []
        for found in candidate_places(words, candidates, longest):
            places, n = np.unique(found, return_counts=True)
            cuts = np.searchsorted(places, np.arange((1 << PLACE_PARTS) + 1) << BITMAP_BITS - PLACE_PARTS)
            for part, (start, end) in enumerate(pairwise(cuts)):
                if start < end:
                    data = planes(np.diff(places[start:end], prepend=np.uint32(0))) + planes(n[start:end].astype(np.uint32))
                    packed = int(end - start).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed], pa.binary())], names=["part", "places"])

    return _by_shard(SHARD_BYTES, HashedWords, finish)


def _frequent_places(least: int):
    """(word, bits) of the bitmap: the places of one part that occur ``least`` times in all shards together."""

    def run(table: pa.Table) -> pa.Table:
        size = 1 << BITMAP_BITS - PLACE_PARTS
        total = np.zeros(size, np.int64)
        for packed in table["places"]:
            packed = packed.as_py()
            n = int.from_bytes(packed[:8], "little")
            data = np.frombuffer(pa.decompress(packed[8:], 8 * n, codec="zstd"), np.uint8)
            total[np.cumsum(from_planes(data[: 4 * n], np.uint32), dtype=np.int64) % size] += from_planes(data[4 * n :], np.uint32)
        bits = np.packbits(total >= least, bitorder="little").view(np.int64)
        words = np.flatnonzero(bits)
        first = table["part"][0].as_py() * (size >> 6)
        return pa.table({"word": pa.array((words + first).astype(np.int32)), "bits": pa.array(bits[words])})

    return run


def _bitmap(rows: DataFrame) -> Bitmap:
    found = rows.toArrow()
    bitmap = Bitmap()
    bitmap.words[found.column(0).to_numpy()] = found.column(1).to_numpy().view(np.uint64)
    return bitmap


def _counts(bitmap: Bitmap, least: int, longest: int, all_bytes: int, parts: int):
    """(language, part, total, hashes, counts, phrases) of the candidates in a shard, dealt by hash to ``parts`` rows.

    ``total`` is the shard's number of words, given in part 0. The phrase itself is only given where it reaches the
    shard's part of ``least``, which a frequent one does somewhere.
    """
    names = ["language", "part", "total", "hashes", "counts", "phrases"]

    def finish(language: str, shard: NumberedWords, held: int) -> Iterator[pa.RecordBatch]:
        ids, words = np.concatenate(shard.blocks), shard.hashes()

        def hashed(length: int, first: np.ndarray, words: np.ndarray) -> np.ndarray:
            phrases = words[ids[first]]
            for i in range(1, length):
                phrases = extended(phrases, words[ids[first + i]])
            return phrases

        short, texts = words.astype(np.uint32), pa.array(list(shard.numbers), pa.binary()).cast(pa.string())
        hashes, counts, phrases = [], [], []
        for length, first, n in count_kept(ids, lambda k, at, _: bitmap.has(hashed(k, at, short)), longest):
            named = n * all_bytes >= least * held
            hashes += [hashed(length, first[named], words), hashed(length, first[~named], words)]
            counts += [n[named], n[~named]]
            joined = [texts.take(pa.array(ids[first[named] + i])) for i in range(length)]
            phrases += [pa.compute.binary_join_element_wise(*joined, " "), pa.nulls(len(n) - len(joined[0]), pa.string())]
        hashes, counts, phrases = np.concatenate(hashes), np.concatenate(counts), pa.concat_arrays(phrases)
        part_of = (hashes % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part_of, kind="stable")
        for part, (start, end) in enumerate(pairwise(np.searchsorted(part_of[order], np.arange(parts + 1)))):
            if start < end or part == 0:
                mine = order[start:end]
                total = 0 if part else np.count_nonzero(ids)
                values = pa.array(hashes[mine].view(np.int64)), pa.array(counts[mine]), phrases.take(pa.array(mine))
                lists = [pa.ListArray.from_arrays(pa.array([0, len(mine)], pa.int32()), v) for v in values]
                row = [pa.array([language], pa.string()), pa.array([part], pa.int32()), pa.array([total], pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(row, names=names)

    return _by_shard(COUNTED_BYTES, NumberedWords, finish)


def _frequent_phrases(least: int):
    """(language, phrase, words, n) of the phrases of one part that occur ``least`` times in all shards together, and
    from part 0 the language's number of words under a null phrase."""

    def run(table: pa.Table) -> pa.Table:
        hashes, counts, phrases = (pa.compute.list_flatten(table[c]) for c in ("hashes", "counts", "phrases"))
        hashes, of = np.unique(hashes.to_numpy(), return_inverse=True)
        n = np.bincount(of, counts.to_numpy(), len(hashes)).astype(np.int64)
        named = np.flatnonzero(phrases.is_valid().to_numpy())
        place = np.zeros(len(hashes), np.int64)
        place[of[named]] = named
        frequent = n >= least
        found = phrases.take(pa.array(place[frequent])).combine_chunks()
        words = pa.compute.add(pa.compute.count_substring(found, " "), 1).cast(pa.int32())
        language = table["language"][0].as_py()
        rows = pa.table({"language": pa.array([language] * len(found), pa.string()), "phrase": found, "words": words, "n": n[frequent]})
        if table["part"][0].as_py():
            return rows
        total = pa.table([[language], [None], [0], [pa.compute.sum(table["total"]).as_py()]], schema=rows.schema)
        return pa.concat_tables([rows, total])

    return run


def count_phrases(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """(language, phrase, words, n) of all phrases of up to ``longest`` words that occur ``least`` times in ``texts``
    (language, text), and of all words of a language under a null phrase."""
    all_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    shards = texts.coalesce(max(SHARDS, ceil(all_bytes / SHARD_BYTES)))
    found = shards.mapInArrow(_candidates(least, longest, all_bytes), "word int, bits bigint")
    candidates = _bitmap(found.groupBy("word").agg(F.bit_or("bits").alias("bits")))
    places = shards.mapInArrow(_place_counts(candidates, longest), "part int, places binary")
    bitmap = _bitmap(places.groupBy("part").applyInArrow(_frequent_places(least), "word int, bits bigint"))
    tasks = 4 * max(SHARDS, ceil(all_bytes / SHARD_BYTES))  # support plays no part here
    schema = "language string, part int, total bigint, hashes array<bigint>, counts array<bigint>, phrases array<string>"
    counts = texts.coalesce(tasks).mapInArrow(_counts(bitmap, least, longest, all_bytes, tasks), schema)
    return counts.groupBy("language", "part").applyInArrow(_frequent_phrases(least), "language string, phrase string, words int, n bigint")


def _words(phrase: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(
    docs: DataFrame,
    *,
    least: int = 100,
    longest: int = 5,
    most: int = 2000,
    text_column: str = "text",
    language_column: str = "lang",
    unknown: str = "und",
) -> DataFrame:
    """(language, rank, phrase, a, l, r, n, score): the ``most`` strongest phrases of 2 to ``longest`` words by language.

    A phrase lies within a part of a sentence and occurs ``a`` times, at least ``least``.
    Where it falls apart most easily, its two parts occur ``l`` and ``r`` times among ``n`` words, and
    the score is 1000 times how much more often they meet than by chance, rounded down. Phrases that
    only ever occur within a longer one are left out. Texts without a language count under
    ``unknown``, null and empty texts have no words, and repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(language_column), F.lit(unknown)).alias("language"), F.col(text_column).alias("text"))
    counts = stored(count_phrases(texts, least, longest))
    totals = counts.where("phrase IS NULL").select("language", F.col("n").alias("total"))
    known = counts.where("phrase IS NOT NULL").select("language", "phrase", "words", "n")
    phrases = known.where("words > 1")

    inner = F.array(_words(F.col("phrase"), 1, F.col("words") - 1), _words(F.col("phrase"), 2, F.col("words") - 1))
    within = phrases.where("words > 2").select("language", F.explode(inner).alias("phrase"), "n").distinct()
    phrases = phrases.join(within, ["language", "phrase", "n"], "left_anti")

    cuts = phrases.select("language", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", _words(F.col("phrase"), 1, F.col("cut"))).withColumn("right", _words(F.col("phrase"), F.col("cut") + 1, F.col("words")))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("language", F.col("phrase").alias(side), F.col("n").alias(n)), ["language", side])
    cuts = cuts.join(F.broadcast(totals), "language")
    score = F.expr("(1000 * CAST(a AS DECIMAL(17, 0)) * CAST(total AS DECIMAL(17, 0))) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("w")
    scored = cuts.groupBy("language", "phrase", "a", "total").agg(weakest).select("language", "phrase", "a", "w.l", "w.r", F.col("total").alias("n"), "w.score")
    best = best_rows(scored, ["language"], [F.desc("score"), F.desc("a"), "phrase"], most)
    return best.select(F.col("language").alias(language_column), F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
