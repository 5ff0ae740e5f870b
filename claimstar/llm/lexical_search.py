"""Ranked search for words: the best documents of a large table for every text of a query set.

The documents are read in blocks. Within a block, every query groups the documents by
its presence mask, a bitmap of which of its terms they hold. All documents of a mask
score at most the sum of what these terms can give in that block. So masks are looked
at from the highest such sum down, and once the next one can't reach the worst document
kept so far, none of the others can either.

Scores are whole numbers, so they are the same in whatever order they are added up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.llm.components import best_rows
from claimstar.llm.text import text_blocks

QUERY_BYTES = 1 << 24  # of query texts that are searched for in one go
BLOCK_BYTES = 1 << 23
TEXTS, TERMS = -1, -2  # in place of a term: the number of texts with terms, and of all their terms

# Letters A-Z become small, other characters that are no letter or digit a space; all beyond ASCII stay.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """Letters, digits and characters beyond ASCII between other characters, with A-Z lower-cased."""
    return text.translate(_TERM_BYTES).split()


@dataclass
class Postings:
    """Where the terms of a vocabulary occur in a block of texts: texts and counts, sorted by term and text."""

    sizes: np.ndarray  # terms of each text, also those outside of the vocabulary
    starts: np.ndarray  # of each term, and the end
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, texts: list[bytes], vocabulary: dict[bytes, int]) -> "Postings":
        split = [terms(t) for t in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        found = np.fromiter(map(vocabulary.get, chain.from_iterable(split), repeat(-1)), np.int64, int(sizes.sum()))
        text = np.repeat(np.arange(len(texts)), sizes)[found >= 0]
        keys, counts = np.unique(found[found >= 0] * len(texts) + text, return_counts=True)
        starts = np.searchsorted(keys, np.arange(len(vocabulary) + 1) * len(texts))
        return cls(sizes, starts, keys % max(len(texts), 1), counts)


def _frequencies(vocabulary: dict[bytes, int]):
    """(term, n): in how many texts each term of the vocabulary occurs, and the totals under ``TEXTS`` and ``TERMS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for texts in text_blocks(batch.column(0), BLOCK_BYTES):
                found = Postings.read(texts, vocabulary)
                n += np.r_[np.diff(found.starts), found.sizes.sum(), np.count_nonzero(found.sizes)]
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[: len(vocabulary), TERMS, TEXTS]), pa.array(n)], names=["term", "n"])

    return run


@dataclass
class Query:
    """Terms of one query text and their weights, repeats added up."""

    terms: np.ndarray
    weights: np.ndarray


def mask_groups(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first column of each distinct mask, and each column's group. ``masks`` has 64 terms a row."""
    group = np.zeros(masks.shape[1], np.int64)
    for row in masks:
        part = np.unique(row, return_inverse=True)[1]
        group = np.unique(group * (part.max() + 1) + part, return_inverse=True)[1]
    return np.unique(group, return_index=True)[1], group


def best_in_block(query: Query, found: Postings, gains: np.ndarray, tops: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts of a block and their scores: all that can be among the ``most`` best and reach ``least``.

    ``gains`` holds what each posting gives per weight, ``tops`` the largest gain of each term.
    """
    held = np.flatnonzero(found.starts[query.terms] < found.starts[query.terms + 1])
    spans = [slice(*found.starts[t : t + 2]) for t in query.terms[held].tolist()]
    weights = query.weights[held]
    masks = np.zeros((len(held) // 64 + 1, len(found.sizes)), np.uint64)
    for i, span in enumerate(spans):
        masks[i // 64, found.texts[span]] |= np.uint64(1 << i % 64)
    matched = np.flatnonzero(masks.any(axis=0))
    if not len(matched):
        return matched, matched
    firsts, group = mask_groups(masks[:, matched])
    bits = np.unpackbits(np.ascontiguousarray(masks[:, matched[firsts]].T).view(np.uint8), axis=1, bitorder="little")
    bounds = bits[:, : len(held)].astype(np.int64) @ (weights * tops[query.terms[held]])
    order = np.argsort(-bounds, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    by_bound = np.argsort(place[group], kind="stable")
    texts, bound = matched[by_bound], bounds[group[by_bound]]
    scores, done, step = np.zeros(len(texts), np.int64), 0, 4 * most
    while done < len(texts) and bound[done] >= least:
        # Whole masks at a time: up to the last text with the same bound.
        end = int(np.searchsorted(-bound, -bound[min(done + step, len(texts)) - 1], "right"))
        part = texts[done:end]
        for span, weight in zip(spans, weights.tolist()):
            at = np.minimum(np.searchsorted(found.texts[span], part), span.stop - span.start - 1)
            scores[done:end] += np.where(found.texts[span][at] == part, gains[span][at] * weight, 0)
        done, step = end, 2 * step
        if done >= most:
            least = max(least, int(np.partition(scores[:done], done - most)[done - most]))
    kept = np.flatnonzero(scores[:done] >= max(least, 1))
    return texts[kept], scores[kept]


def _search(vocabulary: dict[bytes, int], queries: list[Query], ids: pa.Array, n_texts: int, n_terms: int, most: int):
    """(query, item, id, score): the ``most`` best documents (id, text) of a task for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        names, id_type = ["query", "item", "id", "score"], None
        for batch in batches:
            done, id_type = 0, batch.schema.field(0).type
            for texts in text_blocks(batch.column(1), BLOCK_BYTES):
                documents = batch.column(0).slice(done, len(texts))
                done += len(texts)
                found = Postings.read(texts, vocabulary)
                lengths = 75 + 25 * found.sizes * n_texts // max(n_terms, 1)
                gains = 1_000_000_000 * found.counts // (1000 * found.counts + 12 * lengths[found.texts])
                tops = np.zeros(len(vocabulary), np.int64)
                np.maximum.at(tops, np.repeat(np.arange(len(vocabulary)), np.diff(found.starts)), gains)
                for kept, query in zip(best, queries):
                    least = -kept[-1][0] if len(kept) == most else 1
                    rows, scores = best_in_block(query, found, gains, tops, most, least)
                    if len(rows):
                        new = zip((-scores).tolist(), documents.take(pa.array(rows)).to_pylist())
                        kept += [(score, i is not None, i) for score, i in new]
                        kept.sort(key=lambda k: k if k[1] else k[:2])
                        del kept[most:]
        if id_type is not None:
            of = np.repeat(np.arange(len(best)), [len(kept) for kept in best])
            rows = list(chain.from_iterable(best))
            columns = [pa.array(of), ids.take(pa.array(of)), pa.array([r[2] for r in rows], id_type), pa.array([-r[0] for r in rows], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _search_for(docs: DataFrame, items: DataFrame, most: int) -> DataFrame:
    """The best rows of ``docs`` (id, text) for a part of the items (item, text) that fits into every task."""
    table = items.toArrow()
    counted = [Counter(terms(t.encode())) if t else Counter() for t in table.column(1).to_pylist()]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
    sums = docs.select("text").mapInArrow(_frequencies(vocabulary), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    n = {r["term"]: r["n"] for r in sums.collect()}
    n_texts, n_terms = n.get(TEXTS, 0), n.get(TERMS, 0)
    weight = [floor(1000 * log((2 * n_texts + 2) / (2 * n.get(i, 0) + 1))) for i in range(len(vocabulary))]
    queries = []
    for count in counted:
        at = [vocabulary[t] for t in count]
        queries.append(Query(np.array(at, np.int64), np.array([weight[i] * c for i, c in zip(at, count.values())], np.int64)))
    ids = table.column(0).combine_chunks()
    types = [df.schema[c].dataType.simpleString() for df, c in ((items, "item"), (docs, "id"))]
    schema = "query bigint, item {}, id {}, score bigint".format(*types)
    return best_rows(docs.mapInArrow(_search(vocabulary, queries, ids, n_texts, n_terms, most), schema), ["query"], [F.desc("score"), "id"], most)


def search(
    docs: DataFrame,
    items: DataFrame,
    *,
    most: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    query_column: str = "text",
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """(item, rank, id, score): the ``most`` highest-scoring rows of ``docs`` for each row of ``items``.

    Rare terms weigh more, repeats in a document count less and less, and in long documents
    less still. Equal scores rank by id, null first; documents without a common term are left
    out, so null and empty texts find nothing and are not found. Rows that repeat an id are
    ranked each for itself, in either table. More than ``query_bytes`` of query texts are
    searched for in several rounds.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    wanted = items.select(F.col(item_column).alias("item"), F.col(query_column).alias("text"))
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = int(size // query_bytes) + 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(rounds))
    found = reduce(DataFrame.unionByName, (_search_for(rows, wanted.where(part == i), most) for i in range(rounds)))
    return found.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")
