import datetime as dt

import pytest

from agriledger.plans import dues
from agriledger.sources.tables import FrameSource
from tests.conftest import rows_of

# A made-up hub for the test.
HUB = dict(user_id=1, user_name="Hub", user_type="T", user_region="R", parent_name="F", country_name="C",
           transaction_date=dt.datetime(2022, 3, 1), currency_exchange_rate=2.0, category="Crop")


def sources(spark, sale_rows):
    tables = ["sale_txn", "machine_rent_txn", "purchase_txn", "machine_purchase_txn"]
    return FrameSource({t: rows_of(spark, t, sale_rows if t == "sale_txn" else []) for t in tables})


def test_settled_in_later_revision_is_not_open_and_buckets(spark):
    rows = [
        {**HUB, "transaction_id": 1, "version": 1, "product": "a", "due_amount": 100.0,
         "due_receivable_date": dt.date(2022, 1, 1)},
        {**HUB, "transaction_id": 1, "version": 2, "product": "a", "due_amount": 0.0,
         "due_receivable_date": dt.date(2022, 1, 1)},
        {**HUB, "transaction_id": 2, "version": 1, "product": "a", "due_amount": 10.0,
         "due_receivable_date": dt.date(2022, 2, 28)},
        {**HUB, "transaction_id": 3, "version": 1, "product": "a", "due_amount": 20.0,
         "due_receivable_date": dt.date(2022, 3, 1)},
        {**HUB, "transaction_id": 4, "version": 1, "product": "a", "due_amount": 30.0,
         "due_receivable_date": dt.date(2021, 11, 1)},
        {**HUB, "transaction_id": 5, "version": 1, "product": "a", "due_amount": 40.0,
         "due_receivable_date": None},
    ]
    got = {r.bucket: (r.open_lines, r.due_usd) for r in
           dues.receivables_aging(spark, sources(spark, rows), dt.date(2022, 3, 1)).collect()}
    assert got == {"1-30": (1, 5.0), "not_due": (1, 10.0), "90+": (1, 15.0)}
    assert dues.payables_aging(spark, sources(spark, rows), dt.date(2022, 3, 1)).count() == 0


@pytest.mark.parametrize("days", [20, 400, 3650])
def test_last_day_of_business_whatever_the_history(spark, days):
    later = "VALUES (date'2023-07-04'), (date'2031-08-22'), (date'2031-08-22'), (date'2033-01-01')"
    dates = spark.sql(f"SELECT timestamp(day) AS transaction_date FROM (SELECT date_sub(date'2023-06-30', int(id % {days})) AS day "
                      f"FROM range({100 * days}) UNION ALL {later})")
    none = dates.limit(0)
    source = FrameSource({"sale_txn": dates, "machine_rent_txn": none, "purchase_txn": none, "machine_purchase_txn": none})
    assert dues.latest_date(spark, source) == dt.date(2023, 6, 30)
