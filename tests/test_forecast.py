"""Forecasts use the past alone and are no worse than a plain mean."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agriledger.plans import products
from agriledger.sources.tables import FrameSource, scan_table

FIRST = dt.datetime(2023, 4, 1)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "sf0.1"])
def test_error_stays_near_that_of_a_six_month_mean(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    history = products.monthly_sales(scan_table(spark, tables, "sale_txn").where(F.col("transaction_date") < F.lit(FIRST).cast("timestamp_ntz")))
    mean = {(r[0], r[1]): r[2] / 6 for r in history.where("month >= '2022-10-01'").groupBy(*products.SERIES).agg(F.sum("quantity")).collect()}
    rows = products.demand_forecast(spark, tables).collect()
    assert len(rows) == 3 * history.select(*products.SERIES).distinct().count()
    error = sum(abs(r["forecast_quantity"] - r["actual_quantity"]) for r in rows)
    plain = sum(abs(mean.get((r[0], r[1]), 0.0) - r["actual_quantity"]) for r in rows)
    assert error <= 1.1 * plain


def test_later_rows_change_no_forecast(spark, data_root):
    sales = scan_table(spark, f"{data_root}/sf0.001", "sale_txn")
    key = lambda df: {(*r[:3], r["forecast_quantity"]) for r in df.collect()}
    before = sales.where(F.col("transaction_date") < F.lit(FIRST).cast("timestamp_ntz"))
    assert key(products.demand_forecast(spark, FrameSource({"sale_txn": sales}))) == key(
        products.demand_forecast(spark, FrameSource({"sale_txn": before})))
