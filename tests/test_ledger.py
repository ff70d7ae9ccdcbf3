import datetime as dt

from pyspark.sql import functions as F

from agriledger.plans import ledger as L
from agriledger.sources.tables import FrameSource, MissingColumnsError
from tests.conftest import rows_of

DAY = dt.datetime(2022, 3, 1)
# A made-up hub for the test.
HUB = dict(user_id=1, user_name="Hub One", user_type="Type A", user_region="North", parent_name="Fr",
           country_name="Land", transaction_date=DAY, currency_exchange_rate=1.0)


def source(spark, **tables):
    frames = {t: rows_of(spark, t, tables.get(t, [])) for t in
              ["sale_txn", "machine_rent_txn", "advisory_txn", "purchase_txn", "processing_txn",
               "machine_purchase_txn", "expense_txn"]}
    return FrameSource(frames)


def sale(tid, revenue, cogs, **extra):
    return {**HUB, "transaction_id": tid, "version": 1, "category": "Crop", "product": f"p{tid}",
            "net_amount": revenue, "cogs_amount": cogs, "customer_id": 7, "business_category": "B", **extra}


def test_income_routes_by_both_amounts(spark):
    src = source(spark, sale_txn=[sale(1, 10000.0, 10000.0), sale(2, 10001.0, 10001.0), sale(3, 10001.0, 5.0),
                                  sale(4, 5.0, None), sale(5, -20000.0, 5.0)],
                 machine_rent_txn=[{**HUB, "transaction_id": 9, "version": 1, "net_amount": 50.0}],
                 advisory_txn=[{**HUB, "transaction_id": 9, "version": 1, "amount": 50.0}])
    routes = {(r.transaction_category, r.transaction_id): r.route for r in L.ledger_income(spark, src).collect()}
    assert routes == {("Sale", "1"): "clean", ("Sale", "2"): "anomaly", ("Sale", "3"): "rejected",
                      ("Sale", "4"): "rejected", ("Sale", "5"): "clean",
                      ("Machinery Rental", "9"): "rejected", ("Advisory", "9"): "rejected"}
    reasons = {r.transaction_id + r.transaction_category: r.reason for r in L.ledger_rejected(spark, src).collect()}
    assert reasons == {"3Sale": "split", "4Sale": "null_usd", "9Machinery Rental": "null_usd", "9Advisory": "null_usd"}


def test_zero_rate_is_rejected(spark):
    src = source(spark, purchase_txn=[{**HUB, "transaction_id": 1, "version": 1, "net_amount": 10.0,
                                       "currency_exchange_rate": 0.0}])
    row = L.ledger_expenditure(spark, src).first()
    assert row.expenditure_usd is None and row.route == "rejected"


def test_expense_categories(spark):
    exp = [{**HUB, "transaction_id": 1, "version": 1, "expense_category": "Direct Cost", "total_amount": 20000.0},
           {**HUB, "transaction_id": 2, "version": 1, "expense_category": "Other", "total_amount": 5.0},
           {**HUB, "transaction_id": 3, "version": 1, "expense_category": "Indirect Cost", "total_amount": 5.0}]
    src = source(spark, expense_txn=exp)
    anomalies = [(r.transaction_id, r.transaction_category, r.transaction_amount_usd)
                 for r in L.ledger_anomalies(spark, src).collect()]
    assert anomalies == [("1", "Direct Cost", 20000.0)]
    assert [(r.transaction_id, r.reason) for r in L.ledger_rejected(spark, src).collect()] == [("2", "expense_category")]
    master = L.ledger_master(spark, src).collect()
    assert [(r.transaction_id, r.indirect_cost_usd) for r in master] == [("3", 5.0)]


def test_latest_version_per_line(spark):
    rows = [sale(1, 10.0, 1.0, product="A"), sale(1, 11.0, 1.0, product="B"),
            sale(1, 12.0, 1.0, product="A", version=2)]
    got = sorted((r.product, r.version, r.revenue) for r in L.ledger_sale(spark, source(spark, sale_txn=rows)).collect())
    assert got == [("A", 2, 12.0), ("B", 1, 11.0)]


def test_exact_duplicates_count_once(spark):
    rows = [sale(1, 10.0, 1.0)] * 3
    assert L.ledger_sale(spark, source(spark, sale_txn=rows)).count() == 1


def test_machine_purchase_category_outranks_version(spark):
    rows = [{**HUB, "transaction_id": 1, "version": 1, "category": "Tractor", "total_amount": 1.0},
            {**HUB, "transaction_id": 1, "version": 2, "category": "Pump", "total_amount": 2.0}]
    row = L.ledger_machine_purchase(spark, source(spark, machine_purchase_txn=rows)).first()
    assert row.category == "Tractor"


def test_marts_null_rules(spark):
    rows = [sale(1, 10.0, 1.0, user_region=None),
            sale(2, 10.0, 1.0, customer_id=None, customer_gender=None),
            sale(3, 10.0, 1.0, customer_id=None, customer_gender="F"),
            sale(4, 10.0, 1.0, customer_id=7, customer_gender="F")]
    purchases = [{**HUB, "transaction_id": 5, "version": 1, "category": "Crop", "business_category": "B",
                  "net_amount": 4.0}]
    src = source(spark, sale_txn=[dict(r, business_category="B") for r in rows], purchase_txn=purchases)
    master = L.ledger_master(spark, src)
    assert master.count() == 5
    finance = {r.transaction_category: r for r in L.finance_rows(master).collect()}
    assert finance["Purchase"].revenue_usd == 0.0 and finance["Purchase"].expenditure_usd == 4.0
    assert finance["Sale"].transaction_count == 3
    client = L.client_rows(master).collect()
    assert len(client) == 1
    assert (client[0].customer_count, client[0].gender_count, client[0].transaction_count) == (2, 2, 3)


def test_row_accounting_balances(spark):
    rows = [sale(1, 10.0, 1.0), sale(1, 10.0, 1.0), sale(2, 20000.0, 20000.0), sale(3, 5.0, None)]
    src = source(spark, sale_txn=rows)
    acc = {r.transaction_category: r for r in L.ledger_row_accounting(spark, src).collect()}
    s = acc["Sale"]
    assert (s.source_rows, s.distinct_rows, s.latest_rows) == (4, 3, 3)
    assert (s.clean_rows, s.anomaly_rows, s.rejected_rows) == (1, 1, 1)
    assert acc["Expense"].source_rows == 0


def test_missing_column_stops_the_job(spark):
    bad = rows_of(spark, "sale_txn", []).drop("net_amount")
    src = source(spark)
    src.frames["sale_txn"] = bad
    try:
        L.ledger_sale(spark, src)
    except MissingColumnsError as err:
        assert "net_amount" in str(err)
    else:
        raise AssertionError("expected a missing column error")


def test_refresh_replaces_and_reports(spark, scratch):
    src = source(spark, sale_txn=[sale(1, 10.0, 1.0), sale(2, 20000.0, 20000.0)])
    first = {r.target_table: r.row_count for r in L.refresh(spark, src, scratch).collect()}
    second = {r.target_table: r.row_count for r in L.refresh(spark, src, scratch).collect()}
    assert first == second == {"master_data_global": 1, "anomaly_global": 1, "finance_global": 1,
                               "client_global": 1}
    assert spark.read.parquet(f"{scratch}/master_data_global").count() == 1


def test_income_rule_any_option(spark):
    rows = [sale(1, 50.0, None)]
    rent = [{**HUB, "transaction_id": 9, "version": 1, "net_amount": 50.0}]
    big = [sale(2, 20000.0, 5.0)]
    src = source(spark, sale_txn=rows + big, machine_rent_txn=rent)
    lines = {tag: L.ledger_sale(spark, src) if tag == "Sale" else L.ledger_machine_rent(spark, src)
             for tag in ("Sale", "Machinery Rental")}
    empty = L.ledger_advisory(spark, src)
    routes = {(r.transaction_category, r.transaction_id): r.route for r in
              L.income_lines(lines["Sale"], lines["Machinery Rental"], empty, rule="any").collect()}
    assert routes == {("Sale", "1"): "clean", ("Sale", "2"): "anomaly", ("Machinery Rental", "9"): "clean"}
