"""Search results equal those of scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from claimstar.llm import lexical_search
from conftest_llm import ODD, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, most):
    """(item, rank, id, score) by going through all pairs."""
    read = [(i, Counter(split(t))) for i, t in docs]
    n_texts, n_terms = sum(bool(c) for _, c in read), sum(c.total() for _, c in read)
    df = Counter(t for _, c in read for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in read:
            m = 75 + 25 * c.total() * n_texts // max(n_terms, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text) if t in c)
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("query_bytes", [1 << 24, 1500])
def test_best_documents_equal_those_of_all_pairs(spark, query_bytes):
    pick = random.Random(1)
    docs = [(i, t) for i, t, _ in ODD] + [(100 + i, prose(i % 40, pick.randrange(1, 90))) for i in range(300)] + [(900 + i, prose(3, 50)) for i in range(40)]
    items = [(1, prose(3, 30)), (2, prose(7, 200)), (3, None), (4, ""), (5, "Word word, café — nowhere"), (6, "zz yy"), (7, "ALPHA1 b")]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5)
    found = lexical_search.search(frame, spark.createDataFrame(items, "item_id int, text string"), most=6, query_bytes=query_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, items, 6)


def test_empty_tables(spark, no_documents):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.search(no_documents, items).collect() == []
    assert lexical_search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []


def test_masks_of_more_than_64_terms_are_told_apart():
    masks = np.array([[1, 1, 1, 2, 2, 1], [0, 5, 0, 0, 5, 5]], np.uint64)
    firsts, group = lexical_search.mask_groups(masks)
    assert group[0] == group[2] and group[1] == group[5] and len(set(group.tolist())) == len(firsts) == 4
