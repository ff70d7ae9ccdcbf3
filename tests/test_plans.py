"""The physical plans have the shape the jobs are designed for."""

import re

import pytest

from agriledger.plans import audit, classified, ledger, reports, txn, zscore


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_year_filter_reaches_the_scan(spark, tables):
    plan = plan_of(txn.txn_sale(spark, tables))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(transaction_date,2022-01-01[^\]]*LessThan\(transaction_date,2023-01-01", plan)


def test_day_filter_reaches_the_scan(spark, tables):
    plan = plan_of(audit.daily_extract(spark, tables))
    assert plan.count("GreaterThanOrEqual(transaction_date") == 7


def test_scan_reads_only_needed_columns(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(ledger.ledger_processing(spark, tables))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "production_cost" in schema
    assert "quantity" not in schema and "unit_price" not in schema


def test_latest_revision_is_one_shuffle_with_partial_limit(spark, tables):
    plan = plan_of(ledger.ledger_sale(spark, tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("WindowGroupLimit") == 2


def test_top_customers_limit_before_shuffle(spark, tables):
    plan = plan_of(reports.top_customers_per_hub(spark, tables))
    assert "WindowGroupLimit" in plan


def test_lookups_are_broadcast(spark, tables):
    plan = plan_of(classified.classified_master(spark, tables))
    assert plan.count("BroadcastHashJoin") >= 2


@pytest.mark.parametrize("job", [ledger.finance_mart, txn.txn_master, classified.classified_master,
                                 zscore.zscore_anomalies, reports.approx_client_mart])
def test_no_python_in_the_hot_path(spark, tables, job):
    assert not re.search(r"EvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan_of(job(spark, tables)))


def test_spot_check_never_sorts_a_whole_table(spark, tables):
    plan = plan_of(audit.spot_check_sample(spark, tables))
    assert "TakeOrderedAndProject" in plan and "SinglePartition" not in plan


@pytest.mark.parametrize("job", [zscore.zscore_anomalies, reports.ledger_zscore_outliers])
def test_totals_are_computed_once_for_their_z_scores(spark, tables, job):
    df = job(spark, tables)
    df.collect()
    final = plan_of(df).split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


@pytest.mark.parametrize("job", [txn.txn_sale, txn.txn_expense])
def test_yearly_totals_shuffle_twice(spark, tables, job):
    assert plan_of(job(spark, tables)).count("Exchange hashpartitioning") == 2


def test_spot_check_shuffles_no_wide_rows_of_all_sources(spark, tables):
    """What is shuffled before the draw is a digest and a count."""
    plan = plan_of(audit.spot_check_sample(spark, tables))
    lines = [line for line in plan.splitlines() if "partial_count" in line]
    assert len(lines) >= 7 and not any("user_name" in line for line in lines)
    assert "BroadcastHashJoin" in plan
