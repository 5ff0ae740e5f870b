"""Reports on members and providers against plain calculations on small rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimstar import jobs
from claimstar.plans import members, networks
from claimstar.sources.source import SourceTables
from extracts import d


@pytest.fixture(scope="module")
def visits():
    """Made-up (provider, member) pairs with one provider that most members visit."""
    pick = random.Random(4)
    return [(f"P{0 if pick.random() < 0.4 else pick.randrange(12)}", f"M{pick.randrange(60)}") for _ in range(300)] + [("PX", "alone")]


def test_centrality_solves_the_walk(spark, visits):
    found = {r.provider_id: r for r in networks.central_providers(spark.createDataFrame(visits, "provider_id string, member_id string")).collect()}
    providers, people = (sorted({v[i] for v in visits}) for i in (0, 1))
    meets = np.zeros((len(providers), len(people)))
    for p, m in set(visits):
        meets[providers.index(p), people.index(m)] = 1
    step = (meets / meets.sum(1, keepdims=True)) @ (meets / meets.sum(0)).T
    share = np.linalg.solve(np.eye(len(providers)) - 0.85 * step.T, np.full(len(providers), 0.15 / len(providers)))
    assert {p: found[p].centrality for p in providers} == pytest.approx(dict(zip(providers, share)), rel=1e-6)
    assert {p: found[p].member_count for p in providers} == dict(zip(providers, meets.sum(1)))
    assert {p: found[p].shared_members for p in providers} == dict(zip(providers, meets[:, meets.sum(0) > 1].sum(1)))


def test_procedure_sets_equal_a_plain_count(spark):
    pick = random.Random(8)
    lines = [(f"C{i % 40}", pick.choice(["a", "b", "c", "é", "d", None])) for i in range(160)] + [("none", None)]
    baskets = defaultdict(set)
    for claim, code in lines:
        if code:
            baskets[claim].add(code)
    counts = Counter(s for b in baskets.values() for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    n = len(baskets)
    expected = {
        ",".join(s): (len(s), c, c / n, c / n / np.prod([counts[(x,)] / n for x in s])) for s, c in counts.items() if len(s) > 1 and c >= max(5, n / 10)
    }
    rows = networks.procedures_billed_together(spark.createDataFrame(lines, "claim_id string, procedure_code string"), least_share=10).collect()
    assert {r[0] for r in rows} == expected.keys() and len(rows) == len(expected) > 3
    assert all(tuple(r[1:]) == pytest.approx(expected[r[0]]) for r in rows)


def test_estimated_members_stay_within_two_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    src = SourceTables.read(spark, folder)
    claims = src.claims.join(src.providers.select("provider_id", "specialty"), "provider_id", "left").select("service_date", "specialty", "member_id")
    seen = defaultdict(set)
    for day, specialty, member in claims.collect():
        seen[day.year * 12 + day.month, specialty].add(member)
    rows = jobs.members_seen_in_period(spark, folder).collect()
    months = [m for m, _ in seen]
    expected = {
        (end, n, s) for m, s in seen for n in (1, 3, 12) for end in range(m, min(m + n, max(months) + 1))
    }
    assert len(rows) == len(expected)
    for r in rows:
        span = range(r.period_start.year * 12 + r.period_start.month, r.period_end.year * 12 + r.period_end.month + 1)
        exact = len(set().union(*(seen.get((m, r.specialty), ()) for m in span)))
        assert (span[-1], len(span), r.specialty) in expected and abs(r.members - exact) <= max(1, 0.02 * exact)


def test_released_members_never_stand_out(spark):
    pick = random.Random(2)
    people = [(f"M{i}", d(f"{1950 + pick.randrange(3)}-01-01"), pick.choice("MF"), pick.choice(["CA", "TX", None]), pick.choice(["12345", "12399", "90001", None])) for i in range(150)]
    people.append(("odd one", d("1900-01-01"), "U", "AK", "00000"))
    frame = spark.createDataFrame(people, "member_id string, date_of_birth date, gender string, state string, zip_code string")
    claims = frame.select(
        "member_id", F.lit(d("2025-05-01")).alias("service_date"), *[F.lit("x").alias(c) for c in ("claim_type", "claim_status", "total_billed", "total_allowed", "total_paid")]
    )
    rows = members.deidentified_claims(frame, claims, least=11).collect()
    groups, expected = [(r.birth_year, r.gender, r.state, r.zip3) for r in rows], []
    left = [(p[1].year, p[2], p[3], p[4] and p[4][:3]) for p in people]
    for lost in (3, 2, 0, None):
        size = Counter(left)
        expected += [t for t in left if size[t] >= 11]
        left = [t if lost is None else (*t[:lost], None, *t[lost + 1 :]) for t in left if size[t] < 11]
    assert Counter(groups) == Counter(expected) and len({r.person_key for r in rows}) == len(rows)
    assert min(Counter(groups).values()) >= 11 and not any(g[1] == "U" for g in groups)


def test_forecast_beats_the_mean_and_ignores_later_claims(spark, data_dir):
    src = SourceTables.read(spark, f"{data_dir}/sf0.1")
    rows = members.forecast_member_cost(src.members, src.claims, d("2025-07-01")).collect()
    paid, predicted = np.array([float(r.actual_paid) for r in rows]), np.array([r.predicted_paid for r in rows])
    assert np.isfinite(predicted).all() and ((predicted - paid) ** 2).mean() < 0.95 * paid.var()
    known = src.claims.where("service_date < '2025-07-01' AND processed_date < '2025-07-01'").repartition(3)
    again = {r.member_id: r.predicted_paid for r in members.forecast_member_cost(src.members, known, d("2025-07-01")).collect()}
    assert again == {r.member_id: r.predicted_paid for r in rows}
