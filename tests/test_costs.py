"""Provider prices and unpaid claims against plain Python over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from claimstar import jobs
from claimstar.compare import duckdb_rows


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_provider_price_index(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    lines = duckdb_rows(folder, """SELECT provider_id, procedure_code, units::DOUBLE, allowed_amount::DOUBLE
        FROM claim_lines JOIN claims USING (claim_id) WHERE procedure_code IS NOT NULL AND units > 0""")[1]
    units, allowed = defaultdict(float), defaultdict(float)
    for _, code, n, amount in lines:
        units[code] += n
        allowed[code] += amount
    expected = defaultdict(lambda: [0, 0.0, 0.0])
    for provider, code, n, amount in lines:
        row = expected[provider]
        row[0], row[1], row[2] = row[0] + 1, row[1] + amount, row[2] + n * allowed[code] / units[code]
    found = jobs.provider_price_index(spark, folder).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        count, amount, usual = expected[r.provider_id]
        assert (r.line_count, float(r.allowed_amount), r.expected_amount) == (count, pytest.approx(amount), pytest.approx(usual))
        assert r.price_index == (pytest.approx(amount / usual) if usual else None)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_estimate_unpaid_claims(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    paid = defaultdict(float)
    now = 2026 * 12 + 5
    for service, processed, amount in duckdb_rows(folder, """SELECT service_date, processed_date, total_paid::DOUBLE FROM claims
            WHERE service_date <= DATE '2026-06-30' AND processed_date <= DATE '2026-06-30'""")[1]:
        month = service.year * 12 + service.month - 1
        paid[month, max(0, processed.year * 12 + processed.month - 1 - month)] += amount
    months = sorted({m for m, _ in paid})
    by = lambda month, lag: sum(amount for (m, l), amount in paid.items() if m == month and l <= lag)
    factor = []
    for lag in range(now - months[0]):
        old = [m for m in months if now - m > lag]
        before = sum(by(m, lag) for m in old)
        factor.append(sum(by(m, lag + 1) for m in old) / before if before else 1.0)
    expected = {f"{m // 12}-{m % 12 + 1:02d}": (by(m, 999), by(m, 999) * math.prod(factor[now - m :])) for m in months}
    found = {r.service_month: r for r in jobs.estimate_unpaid_claims(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for month, (so_far, total) in expected.items():
        r = found[month]
        assert (float(r.paid_to_date), r.estimated_total) == (pytest.approx(so_far), pytest.approx(total))
        assert r.estimated_unpaid == pytest.approx(total - so_far, abs=0.011)
