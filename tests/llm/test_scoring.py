from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimstar.llm import mixing, ppm, quality_trees, toxicity, url_reputation
from claimstar.llm.url_reputation import Rule
from claimstar.sources.source import table_path
from conftest_llm import prose, texts


def test_context_model_is_a_distribution_and_words_match_plain_counts(spark, documents, no_documents):
    trained = F.col("doc_id") != 100
    rows = ppm.score_documents(documents, trained, most_words=30).collect()
    assert len(rows) == documents.count() and all(r.score < 0 for r in rows)
    words = [(r.doc_id, (r.text or "").encode().lower().split() + ["end"]) for r in documents.collect()]
    counts = Counter(w for i, ws in words if i != 100 for w in ws)
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    expected = {i: (len(ws), sum(w in counts for w in ws), sum(math.log10((counts[w] + 0.1) / total) for w in ws)) for i, ws in words}
    for r in rows:
        assert (r.n_tokens, r.n_known) == expected[r.doc_id][:2] and math.isclose(r.base_score, expected[r.doc_id][2], rel_tol=1e-9)
    assert ppm.score_documents(no_documents, trained).count() == 0


def test_next_byte_probabilities_sum_to_one():
    keys, _ = ppm.context_keys([b"the cat sat on the mat the end".split(), b"a cat".split(), []])
    contexts = (b"he cat", b"zzzzat", b"qqqqqq", bytes([ppm.START]) * 6)
    every = np.array([int.from_bytes(c[::-1] + bytes([b]), "big") for c in contexts for b in range(256) if b != ppm.START], np.uint64)
    strings, of = np.unique(np.r_[keys, every], return_inverse=True)
    chances = ppm.string_chances(strings, np.bincount(of, np.r_[np.ones(len(keys)), np.zeros(len(every))]))
    assert np.allclose(chances[of[len(keys):]].reshape(len(contexts), -1).sum(1), 1, atol=1e-4)


def plain_score(text: list[bytes], seen: dict[bytes, Counter]) -> float:
    """The same model, byte by byte, by recursion over shorter contexts."""

    def chance(context: bytes | None, byte: int) -> float:
        if context is None:
            return 1 / ppm.BYTES
        shorter = context[1:] if context else None
        if not (found := seen.get(context)):
            return chance(shorter, byte)
        if byte in found:
            return (found[byte] - ppm.DISCOUNT) / found.total()
        left = max(1 - sum(chance(shorter, b) for b in found), 1e-9)
        return ppm.DISCOUNT * len(found) / found.total() / left * chance(shorter, byte)

    data = bytes([ppm.START]) * ppm.ORDER + b" ".join(text) + b"\n"
    return sum(math.log10(chance(data[i - ppm.ORDER : i], data[i])) for i in range(ppm.ORDER, len(data)))


def test_scores_equal_a_plain_recursive_model(documents):
    """Whatever is too common for one task: nothing, some contexts, or nearly all of them."""
    split = {r.doc_id: (r.text or "").encode().lower().split() for r in documents.collect()}
    held_out = [100, 101, 110, 6]
    seen: dict[bytes, Counter] = {}
    for row in documents.collect():
        data = bytes([ppm.START]) * ppm.ORDER + b" ".join(split[row.doc_id]) + b"\n"
        for i in range(ppm.ORDER, len(data)) if row.doc_id not in held_out else ():
            for length in range(ppm.ORDER + 1):
                seen.setdefault(data[i - length : i], Counter())[data[i]] += 1
    expected = {i: plain_score(split[i], seen) for i in [1, 2, 4, 5, 102, 200, 202, *held_out]}
    for most in (1 << 23, 300, 20):
        rows = ppm.score_documents(documents, ~F.col("doc_id").isin(held_out), task_keys=most, most_words=most).collect()
        assert len(rows) == documents.count()
        assert all(math.isclose(r.score, expected[r.doc_id], rel_tol=1e-5) for r in rows if r.doc_id in expected)


def test_more_parts_send_no_more_back_for_a_text():
    """What a block gets back is one probability for each of its distinct strings, however many tasks share them."""
    split = [prose(i, 40).encode().split() for i in range(300)]
    keys, _ = ppm.context_keys(split)
    strings, counts = np.unique(keys, return_counts=True)
    ends, n = np.unique(ppm.ends_of(keys, ppm.ROOT), return_counts=True)
    level = ppm.Level(ppm.ROOT, ends, ppm.string_chances(ends, n, lengths=range(ppm.ROOT + 1)), np.zeros(0, np.uint64))
    for parts in (1, 50):
        sent = [ppm.pack_strings(s, n) for s, n in zip(np.array_split(strings, parts), np.array_split(counts, parts))]
        back = 0
        for part, packed in enumerate(sent):
            row = {"block": [0], "part": [part], "strings": [packed], "data": [None], "texts": [None]}
            chances = ppm._score_part([level])(pa.table(row))["chances"]
            back += sum(len(ppm.unpack(c)) for c in chances.to_pylist())
        assert back == 4 * len(strings)


def test_mix_reaches_targets_and_copies_rows(documents, no_documents):
    plan = mixing.mix_plan(documents).collect()
    assert len(plan) == documents.count() and all(0 <= r.copies <= 2 for r in plan)
    assert {r.doc_id: r.copies for r in plan if r.doc_id != 5} == {
        r.doc_id: r.copies for r in mixing.mix_plan(documents.repartition(7)).collect() if r.doc_id != 5
    }
    total = sum(r.size for r in plan)
    targets = {r.source: r.target for r in plan}
    assert math.isclose(sum(targets.values()), min(1.5 * total, 2 * total), rel_tol=1e-9)
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns
    assert Counter(r.doc_id for r in mixed.collect() if r.doc_id != 5) == Counter({r.doc_id: r.copies for r in plan if r.copies and r.doc_id != 5})
    assert mixing.mix(no_documents).count() == 0


def test_trees_follow_their_directions_and_predict():
    draw = np.random.default_rng(1)
    x = draw.random((3000, 3))
    y = ((x[:, 0] < 0.5) & (x[:, 1] > 0.3)).astype(float)
    trees = quality_trees.train_trees(x[:2000], y[:2000], [-1, 0, 0])
    assert ((trees.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.6), np.full(200, 0.5)])
    assert (np.diff(trees.score(line)) <= 1e-12).all()
    assert quality_trees.train_trees(x[:0], y[:0], [0, 0, 0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_quality_of_odd_rows(spark, documents, no_documents):
    labels = spark.createDataFrame([(100, 1), (101, None), (102, 0)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_trees.judge_quality(documents, labels).collect()}
    assert rows[1].base_failed and rows[4].n_words == 1 and rows[8].n_repeat_words == 6000 and not rows[8].kept
    assert rows[110].kept and len(rows) == len(texts(documents))
    assert quality_trees.judge_quality(no_documents, labels).count() == 0


def test_junk_is_dropped_although_some_is_labelled_good(spark):
    # Texts and labels are made up: every fourth text is full of symbols, and one in 20 of those is labelled good.
    junk = lambda i: "".join(f" #*$%{n}" for n in range(5 + i % 7))
    rows = [(i, prose(i, 40) + junk(i) * (i % 4 == 0), int(i % 4 != 0 or i % 80 == 0)) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept = quality_trees.judge_quality(docs, docs.select("doc_id", "quality")).where("kept")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(1600) if i % 4]


def test_toxic_words_are_found_with_their_offsets(spark, documents, no_documents):
    # "grumblefish" and "nastyword" are made up; they mark the toxic training texts.
    bad = [prose(i, 40) + (" grumblefish " if i % 2 else " nastyword, ") + prose(-i, 20) for i in range(40)]
    good = [prose(1000 + i, 60) for i in range(40)]
    tagger = toxicity.train_tagger([t.encode() for t in bad + good], np.array([1] * 40 + [0] * 40))
    text = "alpha1 Grumblefish bravo2"
    score, spans = toxicity.tag_text(tagger, toxicity.word_values(tagger), text.encode())
    assert score > 0.5 and [text[s["start"] : s["stop"]] for s in spans] == ["Grumblefish"]
    rows = documents.select(toxicity.toxicity(tagger)(F.col("text")).alias("t")).select("t.score").collect()
    assert len(rows) == documents.count() and max(r.score for r in rows) < 0.3
    nothing = toxicity.learn_toxicity(no_documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= toxicity.tag_text(nothing, toxicity.word_values(nothing), b"")[0] <= 1


@pytest.mark.parametrize("labelled", ["nothing", "at random", "with errors"])
def test_clean_documents_stay_under_poor_labels(spark, scratch, labelled):
    # "grumblefish" is made up; it marks toxic texts, a tenth of which are labelled clean.
    rows = [(i, prose(i, 30) + " grumblefish" * (i % 2), i % 2) for i in range(600)]
    toxic = {"nothing": lambda i: None, "at random": lambda i: i // 2 % 2, "with errors": lambda i: i % 2 * (i % 20 != 1)}[labelled]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    labels = spark.createDataFrame([(i, toxic(i)) for i, _, _ in rows], "doc_id long, toxic int")
    labels.write.parquet(table_path(scratch, "labels"))
    kept = Counter(r.bad for r in corpus_pipeline.drop_toxic(spark, docs, scratch).collect())
    assert kept == ({0: 300} if labelled == "with errors" else {0: 300, 1: 300})


def test_marginals_match_a_sum_over_all_labelings():
    tagger = toxicity.Tagger({}, -1.0, np.array([[1.0, 0.3], [0.4, 0.9]]), 1.0, 0.0)
    values = np.array([0.0, 0.0, 2.0, 0.0, 1.5, 0.0])
    weight = np.zeros((2, len(values)))
    for code in range(2 ** len(values)):
        states, w, last = [code >> i & 1 for i in range(len(values))], 1.0, 0
        for state, value in zip(states, values):
            w, last = w * tagger.moves[last, state] * (math.exp(tagger.bias + value) if state else 1), state
        for i, state in enumerate(states):
            weight[state, i] += w
    at, found = tagger.marginals(values)
    assert at.tolist() == [2, 4] and np.allclose(found, (weight[1] / weight.sum(0))[at])


def test_urls(spark):
    urls = ["http://A.x.com/en/1", None, "no host", "http://bad.org", "http://new.bad.org/p?q", "http://good.org/#a", "http://x.com"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(10 + i, f"http://bad.org/{i}") for i in range(60)] + [(100 + i, f"http://good.org/{i}") for i in range(60)], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i >= 100)) for i in (*range(10, 70), *range(100, 160))], "page_id long, good int")
    rules = [Rule("block", "com", "/"), Rule("allow", "x.com", "/en/")]
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert rows[0] == ("a.x.com", "/en/1", "x.com/en/", "allow") and rows[1] == rows[2] == ("", "", None, "allow")
    assert rows[3] == ("bad.org", "", None, "block") and rows[4] == ("new.bad.org", "/p", None, "block")
    assert rows[5][3] == "allow" and rows[6] == ("x.com", "", None, "allow")
    unlabelled = url_reputation.judge_urls(pages, outcomes.limit(0), rules)
    assert unlabelled.count() == len(urls) + 120 and unlabelled.where("verdict = 'block'").count() == 0


def test_hosts_without_labels_are_judged_by_the_nearest_estimate(spark):
    labelled = [(f"http://a{i % 9}.bad.net/{i}", 0) for i in range(90)] + [(f"http://b{i % 9}.good.org/{i}", 1) for i in range(60)]
    new = ["http://new.bad.net/", "http://other.net/", "http://new.good.org/", "http://other.org/", "http://other.com/"]
    pages = spark.createDataFrame([(i, url) for i, url in enumerate([*new, *(url for url, _ in labelled)])], "page_id long, url string")
    outcomes = spark.createDataFrame([(len(new) + i, good) for i, (_, good) in enumerate(labelled)], "page_id long, good int")
    rows = {r.page_id: r for r in url_reputation.judge_urls(pages, outcomes, []).collect()}
    assert [rows[i].verdict for i in range(len(new))] == ["block", "block", "allow", "allow", "block"]
    assert rows[4].share == 60 / 150 and len(rows) == len(new) + len(labelled)


def test_toxic_words_are_learned_from_long_texts(spark):
    """All toxic examples are longer than what training reads of a text at once."""
    rows = [(i, prose(i, 4000 if i % 2 else 60) + (" vilezorg" + " and vilezorg" * 3000 if i % 2 else ""), i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic"))
    scored = docs.select("toxic", toxicity.toxicity(tagger)(F.col("text"))["score"].alias("score")).collect()
    assert all((r.score > 0.9) == bool(r.toxic) for r in scored)


def test_powers_of_any_length_keep_their_direction():
    matrix = np.array([[1.0, 1e-4], [1e-4, 1.0]])
    for n in (0, 1, 5, 700, 20_000):
        exact = np.linalg.matrix_power(matrix, n)
        assert np.allclose(toxicity._power(matrix, n), exact / exact.max())
