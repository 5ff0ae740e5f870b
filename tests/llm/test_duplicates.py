from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimstar.llm import exact_dedup, simhash
from claimstar.llm.components import connected_components, join_groups
from conftest_llm import texts


def groups(nodes, linked):
    """Smallest reachable node of each node, by repeated sweeps over all pairs."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] > label[a]:
                    label[b], changed = label[a], True
    return label


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(60, 80)] + [(90, 90), (None, 3), (61, 60)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(21)} | {i: 50 for i in (50, *range(60, 80))}
    assert len(found) == 42
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("distance", [2, 3])
def test_fingerprints_within_the_distance_are_connected(spark, distance):
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(8)]
    prints = set(centres)
    for centre in centres:
        for size in (1, 2, 3, 4, 5):
            block = draw.choice([range(64), range(10), range(40, 60)])
            prints.add(centre ^ sum(1 << b for b in draw.sample(block, size)))
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint long"), distance)
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = groups([s[0] for s in signed], lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)
    assert {n: found.get(n, n) for n, in signed} == expected


def test_near_duplicates_of_odd_rows(documents, no_documents):
    rows = simhash.near_duplicates(documents).collect()
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    assert len(rows) == documents.count() and prints[1] == prints[2] == prints[3] == 0
    expected = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in rows} == expected
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert simhash.drop_near_duplicates(no_documents).count() == 0


def test_fingerprints_combine_from_any_parts():
    data = bytes(random.Random(1).randrange(256) for _ in range(20_000))
    for cut in (0, 1, 4096, 9999, 20_000):
        assert exact_dedup.combined(exact_dedup.fingerprint(data[:cut]), exact_dedup.fingerprint(data[cut:])) == exact_dedup.fingerprint(data)
    assert exact_dedup.fingerprint(data)[1] == int.from_bytes(b"\0" + b"", "big") + sum(
        b * pow(exact_dedup.BASES[0], len(data) - 1 - i, exact_dedup.PRIMES[0]) for i, b in enumerate(data)
    ) % exact_dedup.PRIMES[0]


@pytest.mark.parametrize("bits", [62, 1])  # with one bit nearly all texts of a length collide
def test_exact_duplicates(documents, no_documents, bits):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts(documents).items()}
    members = defaultdict(list)
    for r in documents.collect():
        members[plain[r.doc_id]].append(r.doc_id)
    for r in exact_dedup.exact_duplicates(documents, fingerprint_bits=bits, chunk_bytes=64).collect():
        same = members[plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
    kept = exact_dedup.drop_exact_duplicates(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {min(m) for m in members.values()}
    assert exact_dedup.exact_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("most_large", [1, 4, 1000])
def test_rows_find_their_group_however_it_is_sent(spark, most_large):
    rows = spark.createDataFrame([(i, 0 if i % 3 else i) for i in range(60)], "id long, k long")
    groups = rows.groupBy("k").agg(F.count("id").alias("n"))
    found = join_groups(rows, groups, ["k"], "n", most_large=most_large).select("id", "k", "n").collect()
    assert sorted(map(tuple, found)) == [(i, 0, 41) if i % 3 or i == 0 else (i, i, 1) for i in range(60)]
