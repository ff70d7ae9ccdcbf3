"""Writers neither lose nor keep wrong rows; checks come before writes. All rows are made up."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from agriledger.operators.rows import sample_rows
from agriledger.plans import audit, cash, classified, dues, reports, txn
from agriledger.schemas import TRANSACTION_TABLES
from agriledger.sources.tables import FrameSource, MissingColumnsError, scan_table

from tests.conftest import rows_of

DAY = dt.datetime(2022, 3, 1)
HUB = {"user_id": 1, "user_name": "Hub", "country_name": "X", "parent_name": "P", "currency_exchange_rate": 2.0,
       "transaction_date": DAY, "version": 1, "category": "Seed", "product": "Rice"}


@pytest.fixture
def tables(data_root):
    return f"{data_root}/sf0.001"


def sources(spark, **tables):
    return FrameSource({t: rows_of(spark, t, tables.get(t, [])) for t in [*TRANSACTION_TABLES, "hub_users", "franchise_access"]})


def test_reloading_a_day_that_is_now_empty_clears_it(spark, scratch):
    load = lambda day: classified.daily_load(
        spark, sources(spark, sale_txn=[{**HUB, "transaction_id": 1, "transaction_date": day}]), scratch, [DAY.date(), dt.date(2022, 3, 2)])
    load(DAY)
    load(dt.datetime(2022, 3, 2))
    assert [r["date_of_transaction"].day for r in classified.read_daily(spark, scratch).collect()] == [2]


def test_every_copy_has_its_own_chance(spark):
    rows = spark.createDataFrame([("a", 1)] * 9 + [("b", 2)], "name string, x int").cache()
    found = collections.Counter(sample_rows(rows, 1, seed).first()["name"] for seed in range(60))
    assert 1 <= found["b"] <= 16
    assert sorted(r["name"] for r in sample_rows(rows, 10, 3).collect()) == ["a"] * 9 + ["b"]
    assert audit.spot_check_sample(spark, sources(spark, sale_txn=[{**HUB, "transaction_id": 1}])).count() == 1


def test_rows_with_nulls_in_other_places_are_different_rows(spark):
    rows = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    assert {tuple(r) for r in sample_rows(rows, 2, 1).collect()} == {("a", None), (None, "a")}


def test_stray_dates_do_not_move_the_aging_date(spark):
    rows = [{**HUB, "transaction_id": i} for i in range(400)] + [{**HUB, "transaction_id": 999, "transaction_date": dt.datetime(2033, 1, 1)}]
    assert dues.latest_date(spark, sources(spark, sale_txn=rows)) == DAY.date()


def test_goods_are_charged_once_and_rent_counts(spark):
    row = reports.hub_monthly_margin(spark, sources(
        spark, purchase_txn=[{**HUB, "transaction_id": 1, "net_amount": 100.0}],
        sale_txn=[{**HUB, "transaction_id": 1, "net_amount": 160.0, "cogs_amount": 100.0}],
        machine_rent_txn=[{**HUB, "transaction_id": 1, "net_amount": 40.0}],
        expense_txn=[{**HUB, "transaction_id": 1, "expense_category": "Direct Cost", "total_amount": 10.0}])).first()
    assert (row["revenue_usd"], row["gross_margin_usd"], row["net_margin_usd"]) == (100.0, 50.0, 45.0)


def test_publishing_replaces_the_masters(spark, tables, scratch):
    first = txn.txn_master_publish(spark, tables, scratch).count()
    assert txn.txn_master_publish(spark, tables, scratch).count() == first == txn.txn_master(spark, tables).count()
    classified.classified_master_publish(spark, tables, scratch)
    checks = classified.classified_master_publish(spark, tables, scratch)
    stored = spark.read.parquet(f"{scratch}/master_data").where("season is not null").count()
    assert stored == checks.where("check = 'season_count'").agg(F.sum("value")).first()[0]


def test_no_export_before_the_schema_check(spark, tables, scratch):
    import os

    frames = {t: scan_table(spark, tables, t) for t in [*TRANSACTION_TABLES, "hub_users", "franchise_access"]}
    frames["expense_txn"] = frames["expense_txn"].drop("total_amount")
    with pytest.raises(MissingColumnsError):
        classified.refresh_master(spark, FrameSource(frames), scratch, export_dir=f"{scratch}/csv")
    assert not os.listdir(scratch)


def test_yearly_totals_by_hand(spark):
    """Identical lines count once, a later version wins, and a zero rate gives no USD."""
    day = dt.datetime(txn.DEFAULT_YEAR, 3, 1)
    line = {**HUB, "transaction_date": day, "transaction_id": 1, "total_amount": 10.0, "expense_category": "Other",
            "user_type": "T", "user_region": "R", "business_category": "B", "expense_type": "E", "product_category_id": 1,
            "product_category": "C", "user_join_date": DAY.date()}
    rows = [line, line, {**line, "total_amount": 30.0}, {**line, "transaction_id": 2, "currency_exchange_rate": 0.0}]
    found = txn.txn_expense(spark, sources(spark, expense_txn=rows)).collect()
    assert len(found) == 2
    usd = sorted(v for r in found for k, v in r.asDict().items() if k.endswith("_usd") and v)
    assert usd and usd[-1] == 20.0


def test_cash_lines_by_hand(spark):
    """The later version's paid amount counts, in unrounded USD."""
    line = {**HUB, "transaction_id": 1, "product_id": 7, "paid_amount": 10.0, "currency_exchange_rate": 3.0}
    rows = [line, {**line, "version": 2, "paid_amount": 20.0}, {**line, "version": 2, "paid_amount": 20.0}]
    found = cash.cash_sale(spark, sources(spark, sale_txn=rows)).collect()
    assert len(found) == 1 and 20.0 / 3.0 in found[0].asDict().values()
