import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from agriledger.plans import classified as K
from agriledger.plans import ledger as L
from agriledger.sources.tables import FrameSource, MissingColumnsError, ParquetFolder, scan_table


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_refresh_stops_before_writing_when_a_column_is_missing(spark, tables, scratch):
    frames = {t: scan_table(spark, tables, t) for t in [m.table for m in L.MODULES.values()]}
    frames["expense_txn"] = frames["expense_txn"].drop("total_amount")
    with pytest.raises(MissingColumnsError):
        L.refresh(spark, FrameSource(frames), scratch)
    assert not os.listdir(scratch)


def test_daily_load_is_idempotent_and_order_free(spark, tables, scratch):
    days = [dt.date(2022, 3, d) for d in range(1, 8)]
    K.daily_load(spark, tables, scratch, days[3:])
    K.daily_load(spark, tables, scratch, days[:4])
    K.daily_load(spark, tables, scratch, days[2:3])
    stored = K.read_daily(spark, scratch)
    expected = K.classified_union(spark, tables).where(
        F.to_date("date_of_transaction").isin(days))
    got = sorted(map(tuple, stored.collect()), key=repr)
    want = sorted(map(tuple, expected.collect()), key=repr)
    assert got == want and len(got) > 0


def test_daily_load_reads_only_the_given_days(spark, tables):
    plan = K.classified_union(spark, ParquetFolder(tables), K.day_filter([dt.date(2022, 3, 1)]))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("GreaterThanOrEqual(transaction_date,2022-03-01") == 6
