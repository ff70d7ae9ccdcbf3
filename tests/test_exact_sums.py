"""Sums of money are exact, whatever the amounts and however rows are dealt. All rows are made up."""

import datetime as dt
import random
from fractions import Fraction

import pytest

from agriledger.functions.scalars import scaled_sum
from agriledger.plans import customers, ledger
from agriledger.schemas import TRANSACTION_TABLES
from agriledger.sources.tables import FrameSource

from tests.conftest import rows_of

SALE = {"user_id": 1, "user_name": "Hub", "country_name": "X", "parent_name": "P", "transaction_date": dt.datetime(2022, 3, 1), "version": 1, "user_type": "T", "user_region": "R",
        "category": "Seed", "business_category": "Inputs", "customer_id": 5, "customer_name": "C", "customer_mobile": "017", "cogs_amount": 0.0}


def sources(spark, sales):
    return FrameSource({t: rows_of(spark, t, sales if t == "sale_txn" else []) for t in [*TRANSACTION_TABLES, "hub_users", "franchise_access"]})


def test_sums_match_fractions_in_any_order(spark):
    rng = random.Random(2)
    values = [round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 11), 4) for _ in range(3000)] + [5e15, -5e15, 1e16]
    exact = float(sum(Fraction(round(v * 10_000), 10_000) for v in values))
    for parts in (1, 7):
        rng.shuffle(values)
        rows = spark.createDataFrame([(v,) for v in values], "v double").repartition(parts)
        assert rows.agg(scaled_sum("v")).first()[0] == exact


def test_sums_of_extreme_values(spark):
    rows = spark.createDataFrame([("big", 1e300), ("big", 1e300), ("endless", float("inf")), ("none", None)], "k string, v double")
    assert dict(rows.groupBy("k").agg(scaled_sum("v")).collect()) == {"big": pytest.approx(2e300), "endless": float("inf"), "none": 0.0}


def test_a_mistyped_rate_stops_no_report(spark):
    """An amount of 5e9 at a rate of 1e-6 is 5e15 USD; as a refund it even counts as a clean line."""
    sale = {**SALE, "transaction_id": 1, "net_amount": 5e9, "currency_exchange_rate": 1e-6}
    other = {**SALE, "transaction_id": 2, "net_amount": 10.0, "currency_exchange_rate": 2.0}
    row = customers.customer_accounts(spark, sources(spark, [sale, other])).first()
    assert row["revenue_usd"] == 5e15 + 5
    row = ledger.finance_mart(spark, sources(spark, [{**sale, "net_amount": -5e9}, other])).first()
    assert row["revenue_usd"] == -5e15 + 5
