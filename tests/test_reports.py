"""Jobs without reference SQL, checked against brute-force exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from agriledger.plans import audit, ledger, reports
from agriledger.schemas import COMMON_NAMES, TRANSACTION_TABLES
from agriledger.sources.tables import scan_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_client_counts_within_tolerance(spark, tables):
    approx = {tuple(r[:7]): r for r in reports.approx_client_mart(spark, tables).collect()}
    exact = {tuple(r[:7]): r for r in ledger.client_mart(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    within = 0
    checks = 0
    for key, e in exact.items():
        a = approx[key]
        assert a.gender_count == e.gender_count
        for name in ("transaction_count", "mobile_count", "customer_count"):
            want, got = e[name], a[name]
            assert got >= 1
            checks += 1
            allowed = 1 if want < 20 else round(0.05 * want)
            within += abs(got - want) <= allowed
    assert within >= 0.95 * checks


def test_approx_quantiles_are_near_the_exact_ranks(spark, tables):
    values = {}
    for r in ledger.ledger_income(spark, tables).where(F.col("revenue_usd").isNotNull()).select(
            "user_id", "revenue_usd").collect():
        values.setdefault(r.user_id, []).append(r.revenue_usd)
    rows = reports.approx_hub_amount_quantiles(spark, tables).collect()
    assert {r.user_id for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.user_id])
        n = len(v)
        assert r.line_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in v
            below = sum(x < got for x in v)
            at_or_below = sum(x <= got for x in v)
            # The value sits at the nearest rank: fewer than q*n below it, at least q*n at or below.
            assert below <= max(q * n, 1) + 0.01 * n and at_or_below >= math.floor(q * n) - 0.01 * n


def test_approx_monthly_active_customers_within_tolerance(spark, tables):
    income = ledger.ledger_income(spark, tables)
    exact = {(r[0], r[1]): r[2] for r in income.where(
        (F.col("customer_id") != "None") & F.col("transaction_date").isNotNull()).groupBy(
        "country_name", F.trunc(F.to_date("transaction_date"), "month").alias("month")).agg(
        F.count_distinct("customer_id")).collect()}
    approx = {(r.country_name, r.month): r.customers
              for r in reports.approx_monthly_active_customers(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    ok = [abs(approx[k] - e) <= 0.02 * e and (e >= 100 or approx[k] == e) for k, e in exact.items()]
    assert sum(ok) >= 0.95 * len(ok)


def test_spot_check_rows_come_from_the_sources_and_repeat_by_seed(spark, tables):
    first = audit.spot_check_sample(spark, tables, n=3, seed=11).collect()
    again = audit.spot_check_sample(spark, tables, n=3, seed=11).collect()
    other = audit.spot_check_sample(spark, tables, n=3, seed=12).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    assert sorted(map(tuple, first), key=repr) != sorted(map(tuple, other), key=repr)
    for table in TRANSACTION_TABLES:
        rows = [tuple(r) for r in scan_table(spark, tables, table, COMMON_NAMES).collect()]
        picked = [tuple(r)[1:] for r in first if r.source_table == table]
        assert len(picked) == min(3, len(rows))
        assert set(picked) <= set(rows)
