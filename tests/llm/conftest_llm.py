"""Small documents, made up for the tests, with the odd rows that every operator has to take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, id string, fingerprint string, kept_id string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("alpha bravo carol delta echo fox golf hotel india jazz kilo lima".split()) + str(pick.randrange(40)) for _ in range(words))


ODD = [
    (1, None, None), (2, "", "a"), (3, "   \n\t ", "a"), (4, "word", "a"), (5, "word", None), (5, "word", None),
    (6, "café \U0001f600 </s> ▁x  two\n\nlines", "b"), (7, "x" * 5000, "b"), (8, "a b " * 3000, "b"),
]


@pytest.fixture(scope="session")
def documents(spark):
    rows = ODD + [(100 + i, prose(i, 60), "ab"[i % 2]) for i in range(30)]
    rows += [(200, prose(3, 60), "b"), (201, prose(3, 60).replace(" ", "\n"), "a"), (202, prose(4, 60) + " end", "a")]
    return spark.createDataFrame([(*r, "other", "other", "other") for r in rows], SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(documents) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in documents.collect()}
