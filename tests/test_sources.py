import datetime as dt

import pytest
from agriledger.sources.tables import (FrameSource, MissingColumnsError, conform, range_options,
                                       scan_distinct, scan_year)
from tests.conftest import rows_of


def test_scan_distinct_then_narrow_keeps_duplicates_of_the_narrow_columns(spark):
    rows = [{"user_id": 1, "transaction_id": 1, "version": 1}, {"user_id": 1, "transaction_id": 1, "version": 1},
            {"user_id": 1, "transaction_id": 1, "version": 2}]
    src = FrameSource({"sale_txn": rows_of(spark, "sale_txn", rows)})
    out = scan_distinct(spark, src, "sale_txn", ["transaction_id", "version"], ["transaction_id"])
    assert out.count() == 2


def test_scan_year_is_a_half_open_range(spark):
    days = [dt.datetime(2021, 12, 31, 23, 59), dt.datetime(2022, 1, 1), dt.datetime(2022, 12, 31, 23, 59, 59),
            dt.datetime(2023, 1, 1), None]
    rows = [{"user_id": 1, "transaction_id": i, "transaction_date": d} for i, d in enumerate(days)]
    src = FrameSource({"sale_txn": rows_of(spark, "sale_txn", rows)})
    got = sorted(r.transaction_id for r in scan_year(spark, src, "sale_txn", ["transaction_id"], 2022).collect())
    assert got == [1, 2]


def test_conform_rejects_unconvertible_types(spark):
    df = spark.createDataFrame([([1],)], "transaction_id array<int>")
    with pytest.raises(MissingColumnsError):
        conform(df, "sale_txn", ["transaction_id"])


def test_ranges_of_a_database_read(spark):
    bounds = lambda low, high: spark.sql(f"SELECT {low} AS low, {high} AS high")
    assert range_options(bounds("5", "104"), "id", 8) == {
        "partitionColumn": "id", "lowerBound": "5", "upperBound": "104", "numPartitions": "8"}
    assert range_options(bounds("5", "7"), "id", 8)["numPartitions"] == "3"
    assert range_options(bounds("DATE'2022-01-01'", "DATE'2022-12-31'"), "day", 4) == {
        "partitionColumn": "day", "lowerBound": "2022-01-01", "upperBound": "2022-12-31", "numPartitions": "4"}
    assert range_options(bounds("5", "5"), "id", 8) == range_options(bounds("NULL", "NULL"), "id", 8) == {}


def test_shuffle_partitions_follow_input_size(spark, data_root):
    from agriledger.session import size_shuffle_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        small = size_shuffle_partitions(spark, f"{data_root}/sf0.001", minimum=1)
        large = size_shuffle_partitions(spark, f"{data_root}/sf0.1", target_bytes=1 << 20, minimum=1)
        assert small == 1 and large > 10
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(large)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_nan_amounts_read_as_missing(spark):
    df = spark.createDataFrame([(float("nan"),), (2.5,), (None,)], "net_amount double")
    assert [r[0] for r in conform(df, "sale_txn", ["net_amount"]).collect()] == [None, 2.5, None]
