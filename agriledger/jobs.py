"""Every job by name, for the command line and for tests. Each takes ``(spark, source)``
where ``source`` is a folder of Parquet tables or a :class:`~agriledger.sources.tables.TableSource`."""

from __future__ import annotations

from agriledger.plans import (
    advice, audit, cash, classified, customers, dues, invoices, ledger, machines, products, rates, reports, stock, txn, zscore,
)

JOBS = {
    # ledger lines, routing and marts
    "ledger_sale": ledger.ledger_sale,
    "ledger_machine_rent": ledger.ledger_machine_rent,
    "ledger_advisory": ledger.ledger_advisory,
    "ledger_purchase": ledger.ledger_purchase,
    "ledger_processing": ledger.ledger_processing,
    "ledger_machine_purchase": ledger.ledger_machine_purchase,
    "ledger_expense": ledger.ledger_expense,
    "ledger_income": ledger.ledger_income,
    "ledger_expenditure": ledger.ledger_expenditure,
    "ledger_direct_cost": ledger.ledger_direct_cost,
    "ledger_indirect_cost": ledger.ledger_indirect_cost,
    "ledger_master": ledger.ledger_master,
    "ledger_anomalies": ledger.ledger_anomalies,
    "ledger_rejected": ledger.ledger_rejected,
    "finance_mart": ledger.finance_mart,
    "client_mart": ledger.client_mart,
    "hub_exchange_rates": ledger.hub_exchange_rates,
    "ledger_row_accounting": ledger.ledger_row_accounting,
    "ledger_refresh": ledger.ledger_refresh,
    # yearly transaction master
    "txn_sale": txn.txn_sale,
    "txn_machine_rent": txn.txn_machine_rent,
    "txn_advisory": txn.txn_advisory,
    "txn_purchase": txn.txn_purchase,
    "txn_processing": txn.txn_processing,
    "txn_expense": txn.txn_expense,
    "txn_machine_purchase": txn.txn_machine_purchase,
    "txn_master": txn.txn_master,
    "txn_master_publish": txn.txn_master_publish,
    "txn_module_counts": txn.txn_module_counts,
    # cash basis
    "cash_sale": cash.cash_sale,
    "cash_purchase": cash.cash_purchase,
    "cash_machine_rent": cash.cash_machine_rent,
    "cash_processing": cash.cash_processing,
    "cash_expense": cash.cash_expense,
    "cash_machine_purchase": cash.cash_machine_purchase,
    # classified master
    "classified_sale": classified.classified_sale,
    "classified_purchase": classified.classified_purchase,
    "classified_machine_rent": classified.classified_machine_rent,
    "classified_processing": classified.classified_processing,
    "classified_expense": classified.classified_expense,
    "classified_machine_purchase": classified.classified_machine_purchase,
    "classified_union": classified.classified_union,
    "classified_version_prune": classified.classified_version_prune,
    "classified_master": classified.classified_master,
    "classified_master_publish": classified.classified_master_publish,
    "classified_profit_total": classified.classified_profit_total,
    "classified_season_counts": classified.classified_season_counts,
    "classified_daily_load": classified.classified_daily_load,
    "hub_branch": classified.hub_branch,
    "franchise_access_email": classified.franchise_access_email,
    "seasonal_hub_profit": classified.seasonal_hub_profit,
    # workbook z-scores
    "zscore_transaction_totals": zscore.zscore_transaction_totals,
    "zscore_anomalies": zscore.zscore_anomalies,
    "top_zscore_anomalies": zscore.top_zscore_anomalies,
    # checks and reports
    "source_schema_check": audit.source_schema_check,
    "version_audit": audit.version_audit,
    "spot_check_sample": audit.spot_check_sample,
    "daily_extract": audit.daily_extract,
    "monthly_finance_rollup": reports.monthly_finance_rollup,
    "top_customers_per_hub": reports.top_customers_per_hub,
    "ledger_zscore_outliers": reports.ledger_zscore_outliers,
    "approx_client_mart": reports.approx_client_mart,
    "approx_hub_amount_quantiles": reports.approx_hub_amount_quantiles,
    "approx_monthly_active_customers": reports.approx_monthly_active_customers,
    # open amounts
    "receivables_aging": dues.receivables_aging,
    "payables_aging": dues.payables_aging,
    "rate_drift": audit.rate_drift,
    "hub_cash_position": dues.hub_cash_position,
    "revenue_basis_comparison": reports.revenue_basis_comparison,
    "revision_restatement": audit.revision_restatement,
    "customer_accounts": customers.customer_accounts,
    "customer_season_retention": customers.customer_season_retention,
    "machine_rental_demand": machines.machine_rental_demand,
    "hub_monthly_margin": reports.hub_monthly_margin,
    # goods, invoices, rates and advice
    "fifo_cost_of_goods": stock.fifo_cost_of_goods,
    "invoice_audit": invoices.invoice_audit,
    "exchange_rate_recovery": rates.exchange_rate_recovery,
    "advice_to_sales": advice.advice_to_sales,
    "products_bought_together": products.products_bought_together,
    "purchase_price_benchmark": products.purchase_price_benchmark,
    "demand_forecast": products.demand_forecast,
}

# Jobs that write tables as they run (the others only return a DataFrame).
WRITING_JOBS = {"ledger_refresh", "classified_daily_load", "txn_master_publish", "classified_master_publish"}
