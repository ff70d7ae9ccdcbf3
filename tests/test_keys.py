"""Keyed outputs hold one row per key, and the ledger reconciles, on the real tables."""

import pytest
from pyspark.sql import functions as F

from agriledger.plans import audit, cash, classified, dues, ledger, reports, txn, zscore

KEYED = [
    *[(f"ledger_{name}", getattr(ledger, f"ledger_{name}"), list(m.keys)) for name, m in (
        ("sale", ledger.SALE_LINES), ("machine_rent", ledger.MACHINE_RENT_LINES),
        ("advisory", ledger.ADVISORY_LINES), ("purchase", ledger.PURCHASE_LINES),
        ("processing", ledger.PROCESSING_LINES), ("machine_purchase", ledger.MACHINE_PURCHASE_LINES),
        ("expense", ledger.EXPENSE_LINES))],
    ("finance_mart", ledger.finance_mart, ledger.FINANCE_KEYS),
    ("client_mart", ledger.client_mart, ledger.CLIENT_KEYS),
    ("hub_exchange_rates", ledger.hub_exchange_rates, list(ledger.HUB)),
    ("txn_master", txn.txn_master, ["transaction_category", "transaction_id"]),
    *[(f"cash_{name}", getattr(cash, f"cash_{name}"), list(m.keys)) for name, m in cash.MODULES.items()],
    ("hub_branch", classified.hub_branch, ["user_id"]),
    ("franchise_access_email", classified.franchise_access_email, ["franchisee"]),
    ("seasonal_hub_profit", classified.seasonal_hub_profit, ["franchisee", "user_id", "season"]),
    ("zscore_transaction_totals", zscore.zscore_transaction_totals, zscore.TOTAL_KEYS),
    ("version_audit", audit.version_audit, ["source_table", "version_set"]),
    ("monthly_finance_rollup", reports.monthly_finance_rollup, reports.MONTHLY_KEYS),
    ("top_customers_per_hub", reports.top_customers_per_hub, ["user_id", "customer_id"]),
    ("receivables_aging", dues.receivables_aging, dues.AGING_KEYS),
    ("rate_drift", audit.rate_drift, ["user_id", "month"]),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name,job,keys", KEYED, ids=[k[0] for k in KEYED])
def test_one_row_per_key(spark, tables, name, job, keys):
    df = job(spark, tables)
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1)
    assert repeated.count() == 0, f"{name}: {repeated.limit(3).collect()}"


def test_ledger_reconciles(spark, tables):
    for r in ledger.ledger_row_accounting(spark, tables).collect():
        assert r.clean_rows + r.anomaly_rows + r.rejected_rows == r.latest_rows
        assert r.latest_rows <= r.distinct_rows <= r.source_rows
