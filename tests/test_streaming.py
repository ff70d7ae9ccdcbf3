import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from agriledger.streaming.classified_append import read_appended, start_classified_append
from tests.conftest import rows_of

# A made-up hub and sale for the test.
HUB = dict(user_id=1, user_name="Hub", user_type="T", user_region="R", parent_name="F", country_name="C",
           currency_exchange_rate=1.0, category="Crop", product="p", business_category="B", customer_id=7)


def test_classified_append_stores_every_row_once(spark, scratch):
    rows = [{**HUB, "transaction_id": i, "version": 1, "transaction_date": dt.datetime(2022, 1, 1 + i),
             "paid_amount": 5.0} for i in range(3)]
    rows.append(dict(rows[0]))
    rows.append({**HUB, "transaction_id": 9, "version": 1, "transaction_date": None, "paid_amount": 1.0})
    rows_of(spark, "sale_txn", rows).repartition(2).write.parquet(f"{scratch}/sale")
    sink, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    start_classified_append(spark, {"sale": f"{scratch}/sale"}, sink, checkpoint, max_files=1).awaitTermination()
    start_classified_append(spark, {"sale": f"{scratch}/sale"}, sink, checkpoint, max_files=1).awaitTermination()
    got = sorted((r.transaction_id, r.date_of_transaction) for r in read_appended(spark, sink).collect())
    assert [t for t, _ in got] == [0, 0, 1, 2, 9]


def sale(spark, store, *rows):
    base = {**HUB, "transaction_date": dt.datetime(2022, 1, 10), "cogs_amount": 1.0}
    return store.batch_lines({"Sale": rows_of(spark, "sale_txn", [
        {**base, "transaction_id": i, "version": version, "net_amount": amount} for i, version, amount in rows])})


def held(store):
    return sorted((r.transaction_id, r.version, r.revenue) for r in store.latest("Sale").collect())


def dated_sale(spark, *rows):
    return {"Sale": rows_of(spark, "sale_txn", [
        {**HUB, "transaction_id": i, "version": version, "transaction_date": day and dt.datetime(2022, *day), "net_amount": amount}
        for i, version, day, amount in rows])}
