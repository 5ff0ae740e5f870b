"""Generic operators on small hand-built rows, including awkward ones."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType, StringType, StructField, StructType

from claimstar.functions.columns import round_div, round_div_long
from claimstar.operators.constraints import check_table
from claimstar.operators.keys import assign_keys
from claimstar.operators.lookup import new_rows_only, point_in_time_lookup, route_rejects
from claimstar.operators.sampling import sample_exact
from claimstar.operators.scd import latest_per_key, multiple_current_rows, scd2_merge
from claimstar.plans.calendar import build_dim_date

from extracts import d

D = decimal.Decimal


def test_assign_keys_dense_above_start_and_partition_independent(spark):
    ids = [(f"M{i:04d}",) for i in range(500)]
    df = spark.createDataFrame(ids, "member_id string")
    a = {r.member_id: r.k for r in assign_keys(df.repartition(7), "k", ["member_id"], 1000).collect()}
    b = {r.member_id: r.k for r in assign_keys(df.repartition(2), "k", ["member_id"], 1000, num_partitions=3).collect()}
    assert sorted(a.values()) == list(range(1001, 1501))
    assert a == b
    assert a["M0000"] == 1001 and a["M0499"] == 1500


def test_assign_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "member_id string")
    assert assign_keys(df, "k", ["member_id"], 5).count() == 0


def test_round_div_is_exact_where_decimal_division_is_not(spark):
    # 10,000 lines of 0.01 and 10,001 of 0.00 average 0.0049997..., which rounds to 0.00.
    row = spark.createDataFrame([(D("100.00"), 20001)], "s decimal(22,2), n long")
    out = row.select(round_div("s", "n", 2).alias("r"), F.round(F.col("s") / F.col("n"), 2).alias("naive")).first()
    assert out.r == D("0.00")


@pytest.mark.parametrize(
    "num,den,scale,expected",
    [
        (D("2.50"), 1, 0, D("3")),
        (D("-2.50"), 1, 0, D("-3")),
        (D("1.00"), 3, 2, D("0.33")),
        (D("2.00"), 3, 2, D("0.67")),
        (D("0.05"), 2, 1, D("0.0")),
        (D("0.15"), 2, 1, D("0.1")),
        (D("5.00"), 0, 2, None),
    ],
)
def test_round_div_half_away_from_zero(spark, num, den, scale, expected):
    row = spark.createDataFrame([(num, den)], "s decimal(22,2), n long")
    assert row.select(round_div("s", "n", scale).alias("r")).first().r == expected


def test_round_div_long_means(spark):
    rows = spark.createDataFrame([(3, 2), (5, 2), (9, 3), (7, 2)], "s long, n long")
    assert [r.r for r in rows.select(round_div_long("s", "n").alias("r")).collect()] == [2, 3, 3, 4]


def test_latest_per_key_breaks_date_ties_by_highest_id(spark):
    rows = [
        ("P1", "In-Network", d("2024-01-01"), 1),
        ("P1", "Out-of-Network", d("2024-01-01"), 2),
        ("P1", "In-Network", d("2023-01-01"), 9),
        ("P2", "OUT-OF-NETWORK", d("2022-05-05"), 3),
    ]
    df = spark.createDataFrame(rows, "provider_id string, network_status string, effective_date date, id long")
    got = {r.provider_id: (r.network_status, r.id) for r in latest_per_key(df, "provider_id", ["effective_date", "id"]).collect()}
    assert got == {"P1": ("Out-of-Network", 2), "P2": ("OUT-OF-NETWORK", 3)}


def test_point_in_time_lookup_interval_edges(spark):
    dim = spark.createDataFrame(
        [("M1", d("2025-01-01"), d("2025-06-30"), 1), ("M1", d("2025-07-01"), d("9999-12-31"), 2)],
        "member_id string, effective_start date, effective_end date, member_key long",
    )
    claims = spark.createDataFrame(
        [("C0", "M1", d("2024-12-31")), ("C1", "M1", d("2025-06-30")), ("C2", "M1", d("2025-07-01")), ("C3", "M9", d("2025-07-01"))],
        "claim_id string, member_id string, service_date date",
    )
    out = point_in_time_lookup(claims, dim, natural_key="member_id", on_date="service_date", take=["member_key"])
    got = {r.claim_id: r.member_key for r in out.collect()}
    assert got == {"C0": None, "C1": 1, "C2": 2, "C3": None}


def test_route_rejects_takes_first_failing_rule(spark):
    df = spark.createDataFrame([(None, None), (1, None), (None, 2), (1, 2)], "m long, p long")
    out = route_rejects(df, [("MISSING_MEMBER", F.col("m").isNull()), ("MISSING_PROVIDER", F.col("p").isNull())])
    assert [r.error_type for r in out.collect()] == ["MISSING_MEMBER", "MISSING_PROVIDER", "MISSING_MEMBER", None]


def test_new_rows_only_keeps_column_order_and_new_pairs(spark):
    stage = spark.createDataFrame([(10, "C1", 1), (11, "C1", 2), (12, "C1", 3)], "id long, claim_id string, line_number int")
    loaded = spark.createDataFrame([("C1", 1), ("C1", 2)], "claim_id string, line_number int")
    out = new_rows_only(stage, loaded, ["claim_id", "line_number"])
    assert out.columns == stage.columns
    assert [r.id for r in out.collect()] == [12]


def test_sample_exact_size_and_partition_independence(spark):
    df = spark.createDataFrame([(f"M{i}", i) for i in range(300)], "member_id string, v long")
    a = sorted(r.member_id for r in sample_exact(df.repartition(5), 40, 7).collect())
    b = sorted(r.member_id for r in sample_exact(df.coalesce(1), 40, 7).collect())
    c = sorted(r.member_id for r in sample_exact(df, 40, 8).collect())
    assert len(a) == 40 and len(set(a)) == 40 and a == b and a != c
    assert sample_exact(df, 1000, 7).count() == 300


def test_sample_exact_matches_a_plain_sort_with_many_repeated_rows(spark):
    df = spark.createDataFrame([("same",)] * 500 + [(f"M{i}",) for i in range(200)], "member_id string")
    hashed = df.withColumn("h", F.xxhash64(F.lit(3), "member_id")).orderBy("h", "member_id")
    for n in (1, 50, 650):
        expected = sorted(r.member_id for r in hashed.limit(n).collect())
        assert sorted(r.member_id for r in sample_exact(df, n, 3).collect()) == expected


def test_check_table_counts_each_violation(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 3)], "k string, v long")
    target = spark.createDataFrame([("a",)], "k string")
    other = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    bad = dict(((rule, cols), n) for rule, cols, n in check_table("t", df, not_null=["k", "v"], unique=[["k"]]))
    assert bad == {("not_null", "k"): 1, ("not_null", "v"): 1, ("unique", "k"): 2}
    fk = check_table("t", other, foreign=[("k", target, "k")])
    assert fk == [("foreign_key", "k", 1)]


MEMBER_DIM = StructType(
    [
        StructField("member_key", LongType()),
        StructField("member_id", StringType()),
        StructField("state", StringType()),
        StructField("zip_code", StringType()),
        StructField("effective_start", DateType()),
        StructField("effective_end", DateType()),
        StructField("is_current", BooleanType()),
    ]
)


def _merge(spark, dim_rows, stage_rows):
    dim = spark.createDataFrame(dim_rows, MEMBER_DIM)
    stage = spark.createDataFrame(
        stage_rows, "member_id string, state string, zip_code string, business_effective_date date"
    )

    def new_row(rows):
        return rows.select("member_id", "state", "zip_code", F.col("business_effective_date").alias("effective_start"))

    new_dim, _ = scd2_merge(
        dim, stage, natural_key="member_id", surrogate_key="member_key", tracked=["state", "zip_code"],
        business_date="business_effective_date", new_row=new_row,
    )
    return sorted(new_dim.collect(), key=lambda r: (r.member_id, r.member_key))


def test_scd2_same_date_change_closes_day_before_and_reuses_start(spark):
    rows = _merge(
        spark,
        [(1, "M1", "CA", "90001", d("2025-01-01"), d("9999-12-31"), True)],
        [("M1", "CA", "90002", d("2025-01-01"))],
    )
    assert [(r.member_key, r.effective_start, r.effective_end, r.is_current) for r in rows] == [
        (1, d("2025-01-01"), d("2024-12-31"), False),
        (2, d("2025-01-01"), d("9999-12-31"), True),
    ]


def test_scd2_null_safe_change_and_unchanged_keys(spark):
    rows = _merge(
        spark,
        [
            (1, "M1", None, "90001", d("2025-01-01"), d("9999-12-31"), True),
            (2, "M2", "TX", None, d("2025-01-01"), d("9999-12-31"), True),
            (3, "M3", "NY", "10001", d("2020-01-01"), d("2020-12-31"), False),
        ],
        [("M1", "CA", "90001", d("2025-03-01")), ("M2", "TX", None, d("2025-03-01")), ("M4", "FL", "33101", None)],
    )
    current = {r.member_id: (r.member_key, r.state) for r in rows if r.is_current}
    assert current == {"M1": (4, "CA"), "M2": (2, "TX"), "M4": (5, "FL")}
    closed = [r for r in rows if r.member_id == "M1" and not r.is_current][0]
    assert closed.effective_end == d("2025-02-28")
    assert any(r.member_id == "M3" and not r.is_current for r in rows)


def test_calendar_iso_parts_and_holidays(spark):
    full, inserted = build_dim_date(spark, None, d("2020-12-30"), d("2021-01-04"))
    day = {r.full_date: r for r in full.collect()}[d("2021-01-01")]
    assert (day.date_key, day.day_of_week, day.week_of_year, day.year_number) == (20210101, 5, 53, 2021)
    assert day.is_us_holiday and day.holiday_name == "New Years Day"
    assert day.day_name == "Friday" and day.month_short == "Jan" and day.quarter_name == "Q1"
    again, added = build_dim_date(spark, full, d("2020-12-30"), d("2021-01-05"))
    assert added.count() == 1 and again.count() == 7


def test_decimal_schema_of_money_sums(spark):
    df = spark.createDataFrame([(D("1.10"),)], StructType([StructField("x", DecimalType(12, 2))]))
    assert df.agg(F.sum("x")).schema.fields[0].dataType == DecimalType(22, 2)


def test_assign_keys_stay_unique_when_adaptive_execution_coalesces(spark):
    # Many small range partitions get coalesced by adaptive execution; keys must still be distinct.
    df = spark.range(20_000).selectExpr("concat('C', lpad(cast(id as string), 6, '0')) as claim_id", "id % 7 as g")
    staged = df.where("g != 3").checkpoint(eager=True)
    keys = [r.k for r in assign_keys(staged, "k", ["claim_id"], 100, num_partitions=64).select("k").collect()]
    assert len(keys) == len(set(keys)) == staged.count()
    assert min(keys) == 101 and max(keys) == 100 + len(keys)


def test_point_in_time_lookup_splits_hot_keys_and_matches_the_plain_join(spark):
    # One member holds most claims; with broadcasting disabled the hot member is joined apart.
    claims = spark.range(3000).selectExpr(
        "concat('C', cast(id as string)) as claim_id",
        "case when id % 10 < 7 then 'HOT' else concat('M', cast(id % 50 as string)) end as member_id",
        "date_add(date'2025-01-01', cast(id % 300 as int)) as service_date",
    )
    versions = [("HOT", d("2024-01-01"), d("2025-03-31"), 1), ("HOT", d("2025-04-01"), d("9999-12-31"), 2)]
    versions += [(f"M{i}", d("2025-02-01"), d("9999-12-31"), 10 + i) for i in range(50)]
    dim = spark.createDataFrame(versions, "member_id string, effective_start date, effective_end date, member_key long")
    split = point_in_time_lookup(
        claims, dim, natural_key="member_id", on_date="service_date", take=["member_key"],
        broadcast_max_rows=0, hot_key_min_rows=10,
    )
    plain = point_in_time_lookup(claims, dim, natural_key="member_id", on_date="service_date", take=["member_key"])
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
    assert split.count() == 3000


def test_multiple_current_rows_reports_only_keys_with_two_or_more(spark):
    dim = spark.createDataFrame(
        [(1, "M1", True), (2, "M1", True), (3, "M2", True), (4, "M2", False), (5, "M3", False)],
        "member_key long, member_id string, is_current boolean",
    )
    assert [(r.member_id, r.current_rows) for r in multiple_current_rows(dim, "member_id").collect()] == [("M1", 2)]
