"""Hand-worked cases of the customer, machine and revision reports (all rows are made up)."""

import datetime as dt

from agriledger.plans import audit, customers, machines
from agriledger.sources.tables import FrameSource
from agriledger.plans.audit import REPORTED
from tests.conftest import rows_of


def at(day, hour=0, month=1):
    return dt.datetime(2022, month, day, hour)


def test_a_machine_returned_as_another_leaves_does_not_overlap(spark):
    base = dict(user_id=1, category_id=5, version=1)
    rows = [
        {**base, "transaction_id": 1, "start_date_time": at(10, 8), "end_date_time": at(10, 12)},
        {**base, "transaction_id": 2, "start_date_time": at(10, 12), "rent_hour": 1.5},
        {**base, "transaction_id": 3, "start_date_time": at(31, 22), "end_date_time": at(1, 2, month=2)},
        {**base, "transaction_id": 4, "start_date_time": at(5), "end_date_time": at(5)},
        {**base, "transaction_id": 5, "start_date_time": at(10, 9), "end_date_time": at(10, 10)},
        # Cancelled by a later version without times.
        {**base, "transaction_id": 5, "version": None},
    ]
    got = machines.demand(machines.rentals(rows_of(spark, "machine_rent_txn", rows))).orderBy("month").collect()
    assert [tuple(r) for r in got] == [(1, 5, dt.date(2022, 1, 1), 3, 1, 7.5), (1, 5, dt.date(2022, 2, 1), 1, 1, 2.0)]


def test_customers_who_return_in_a_later_season(spark):
    lines = [("1", "a", at(1)), ("1", "a", at(1, month=5)), ("1", "b", at(2)), ("1", "None", at(2)), ("1", "c", None)]
    income = spark.createDataFrame(lines, "user_id string, customer_id string, transaction_date timestamp_ntz")
    got = customers.season_retention(income).orderBy("season").collect()
    robi, kharif = dt.date(2021, 10, 1), dt.date(2022, 4, 1)
    assert [tuple(r) for r in got] == [("1", robi, robi, 2, 2, 1.0), ("1", robi, kharif, 1, 2, 0.5)]


def test_a_revision_moves_an_amount_to_another_month(spark):
    base = dict(user_id=1, transaction_id=1, currency_exchange_rate=2.0)
    sales = [{**base, "version": 1, "net_amount": 10.0, "transaction_date": at(1)}] * 2 + [
        {**base, "version": 2, "net_amount": 99.0, "transaction_date": at(1)},
        {**base, "version": 3, "net_amount": 30.0, "transaction_date": at(1, month=2)}]
    frames = {t: rows_of(spark, t, sales if t == "sale_txn" else []) for t in REPORTED}
    got = audit.revision_restatement(spark, FrameSource(frames)).orderBy("month").collect()
    assert [tuple(r) for r in got] == [("Sale", 1, dt.date(2022, 1, 1), 5.0, 0.0, 1),
                                       ("Sale", 1, dt.date(2022, 2, 1), 0.0, 15.0, 1)]
