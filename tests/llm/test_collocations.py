"""Mined phrases equal those of counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from claimstar.llm import collocations
from conftest_llm import ODD, prose


def strongest(rows, least, longest, most):
    """The same table from counts of all phrases."""
    counts, total = defaultdict(Counter), Counter()
    for text, language in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for part in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", part)
            total[language or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[language or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for language, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and candidates[p] >= f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * total[language] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((language, rank, phrase.decode(), -a, left, right, total[language], -score))
    return sorted(found)


@pytest.mark.parametrize("shard_bytes", [1 << 30, 3000])
def test_phrases_equal_a_full_count(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(collocations, "COUNTED_BYTES", shard_bytes // 2)
    pick = random.Random(3)
    stock = [prose(i, 7) for i in range(6)] + ["of the", "in the end", "The end", "zürich hb", "a\tb  a b", "new york, new york city."]
    rows = [(t, s) for _, t, s in ODD]
    rows += [(" ".join(pick.choice(stock) + pick.choice([" ", ". ", "\n", " x "]) for _ in range(30)), pick.choice(["en", "de", None])) for _ in range(80)]
    docs = spark.createDataFrame([(*r, 1, "other") for r in rows], "text string, lang string, n int, phrase string").repartition(5)
    found = collocations.collocations(docs, least=12, longest=5, most=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == strongest(rows, 12, 5, 40)


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_a_shard_sends_few_rows_however_many_phrases_it_holds():
    every = collocations.Bitmap()
    every.words[:] = ~every.words
    texts = pa.array([" ".join(f"w{i % 1000}" for i in range(start, start + 3000)) for start in range(4)])
    batch = pa.record_batch([pa.array(["en"] * 4), texts], names=["language", "text"])
    sent = pa.Table.from_batches(collocations._counts(every, 4, 5, sum(map(len, texts.to_pylist())), 8)(iter([batch])))
    assert sent.num_rows <= 8
    found = collocations._frequent_phrases(12)
    n = {r["phrase"]: r["n"] for part in set(sent["part"].to_pylist()) for r in found(sent.filter(pa.compute.equal(sent["part"], part))).to_pylist()}
    assert len(n) > 4900 and n[None] == 12000 and n["w5"] == n["w5 w6 w7 w8 w9"] == 12
