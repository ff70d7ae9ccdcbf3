"""Cash-basis module lines: what was paid per product line, in local currency and USD.

Each module renames the source columns to the cash layout, keeps the latest
revision of every (transaction, product) line (one shuffle on that key) and adds
an unrounded ``paid_amount_usd``. Processing is paid as its production cost;
expenses keep one row per transaction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from agriledger.functions.scalars import id_string_sql, sql_literal, to_int_sql, to_usd_sql
from agriledger.operators.latest import keep_latest
from agriledger.sources.tables import TableSource, scan_table

# Output columns as (name, SQL expression over the source columns); a bare column name copies it.
Spec = tuple[tuple[str, str], ...]

RATE = "currency_exchange_rate"
FARMER, FARMERS_HUB = "Farmer", "Farmers' Hub"


def paid_usd(amount: str = "paid_amount") -> str:
    """Unrounded USD value of a source amount; null when the rate is null or 0."""
    return to_usd_sql(amount, RATE)


def lit(value: str) -> str:
    return sql_literal(value)


QUANTITY = to_int_sql("quantity")
PROFIT = "paid_amount - cogs_amount"


def hub_columns() -> list[tuple[str, str]]:
    return [("country", "country_name"), ("franchisee", "parent_name"), ("region", "user_region"),
            ("user_type", "user_type"), ("user", "user_name"), ("user_id", id_string_sql("user_id"))]


def select_spec(df: DataFrame, spec: Spec) -> DataFrame:
    """Project source rows to output columns, the whole projection in one call."""
    return df.selectExpr(*[f"{expr} AS `{name}`" for name, expr in spec])


@dataclass(frozen=True)
class CashModule:
    name: str
    table: str
    spec: Spec
    keys: tuple[str, ...] = ("transaction_id", "product_id")

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.spec]


SALE = CashModule("sale", "sale_txn", (
    *hub_columns(), ("customer_name", "customer_name"), ("customer_id", "customer_id"),
    ("phone_number", "customer_mobile"), ("market_type", "market_type"),
    ("transaction_type", "business_category"), ("product", "product"), ("product_category", "category"),
    ("product_id", "product_id"), ("date_of_transaction", "transaction_date"),
    ("transaction_id", "transaction_id"), ("quantity", QUANTITY), ("unit_type", "unit_type"),
    ("unit_price", "unit_price"), ("currency_rate", RATE), ("paid_amount", "paid_amount"),
    ("product_amount", "product_amount"), ("cogs", "cogs_amount"), ("version", "version"),
    ("paid_amount_usd", paid_usd()), ("revenue", "paid_amount"), ("revenue_usd", paid_usd()),
    ("profit", PROFIT),
    ("profit_usd", to_usd_sql(PROFIT, RATE)),
    ("transaction_type_level_2", lit("Sale"))))

PURCHASE = CashModule("purchase", "purchase_txn", (
    *hub_columns(), ("customer_name", "supplier_name"), ("phone_number", "supplier_mobile"),
    ("customer_id", "supplier_id"), ("market_type", "market_type"),
    ("transaction_type", "business_category"), ("product", "product"), ("product_category", "category"),
    ("product_id", "product_id"), ("date_of_transaction", "transaction_date"),
    ("transaction_id", "transaction_id"), ("quantity", QUANTITY), ("unit_type", "unit_type"),
    ("unit_price", "unit_price"), ("product_amount", "product_amount"), ("paid_amount", "paid_amount"),
    ("currency_rate", RATE), ("version", "version"), ("paid_amount_usd", paid_usd()),
    ("purchase", "paid_amount"), ("purchase_usd", paid_usd()),
    ("transaction_type_level_2", lit("Purchase"))))

MACHINE_RENT = CashModule("machine_rent", "machine_rent_txn", (
    *hub_columns(), ("customer_name", "customer_name"), ("phone_number", "customer_mobile"),
    ("customer_id", "customer_id"), ("transaction_type", "business_category"), ("product", "product"),
    ("product_category", "category"), ("product_id", "product_id"),
    ("date_of_transaction", "transaction_date"), ("transaction_id", "transaction_id"),
    ("quantity", QUANTITY), ("unit_type", "unit_type"), ("unit_price", "unit_price"),
    ("product_amount", "amount"), ("paid_amount", "paid_amount"), ("currency_rate", RATE),
    ("version", "version"), ("paid_amount_usd", paid_usd()), ("revenue", "paid_amount"),
    ("revenue_usd", paid_usd()), ("profit", "paid_amount"), ("profit_usd", paid_usd()),
    ("market_type", lit(FARMER)), ("transaction_type_level_2", lit("Machinery Rental"))))

PROCESSING = CashModule("processing", "processing_txn", (
    *hub_columns(), ("transaction_type", "business_category"), ("product", "product"),
    ("product_category", "category"), ("product_id", "product_id"),
    ("date_of_transaction", "transaction_date"), ("transaction_id", "transaction_id"),
    ("quantity", QUANTITY), ("unit_type", "unit_type"), ("unit_price", "unit_price"),
    ("product_amount", "amount"), ("paid_amount", "production_cost"), ("currency_rate", RATE),
    ("version", "version"), ("paid_amount_usd", paid_usd("production_cost")),
    ("processing", "production_cost"), ("processing_usd", paid_usd("production_cost")),
    ("market_type", lit(FARMERS_HUB)), ("transaction_type_level_2", lit("Processing"))))

EXPENSE = CashModule("expense", "expense_txn", (
    *hub_columns(), ("transaction_type", "business_category"), ("product", "expense_type"),
    ("transaction_type_level_2", "expense_category"), ("product_category", "product_category"),
    ("date_of_transaction", "transaction_date"), ("transaction_id", "transaction_id"),
    ("currency_rate", RATE), ("paid_amount", "total_amount"), ("version", "version"),
    ("product_amount", "total_amount"), ("paid_amount_usd", paid_usd("total_amount")),
    ("expenses", "total_amount"), ("expenses_usd", paid_usd("total_amount")),
    ("market_type", lit(FARMERS_HUB))), keys=("transaction_id",))

MACHINE_PURCHASE = CashModule("machine_purchase", "machine_purchase_txn", (
    *hub_columns(), ("customer_name", "supplier_name"), ("phone_number", "supplier_mobile"),
    ("customer_id", "supplier_id"), ("transaction_type", "business_category"), ("product", "product"),
    ("product_category", "category"), ("product_id", "product_id"),
    ("date_of_transaction", "transaction_date"), ("transaction_id", "transaction_id"),
    ("quantity", QUANTITY), ("unit_price", "unit_price"), ("product_amount", "total_amount"),
    ("paid_amount", "paid_amount"), ("currency_rate", RATE), ("version", "version"),
    ("paid_amount_usd", paid_usd()), ("machine_purchase_usd", paid_usd()),
    ("machine_purchase", "paid_amount"), ("market_type", lit(FARMER)),
    ("transaction_type_level_2", lit("Machinery"))))

MODULES = {m.name: m for m in (SALE, PURCHASE, MACHINE_RENT, PROCESSING, EXPENSE, MACHINE_PURCHASE)}
ORDER = ["country", "franchisee", "user_id", "version"]


def cash_lines_from(df: DataFrame, module: CashModule) -> DataFrame:
    """Latest revision of every line of a module in the cash layout."""
    projected = select_spec(df, module.spec)
    tie_break = [n for n in module.names if n not in set(module.keys) | set(ORDER)]
    return keep_latest(projected, list(module.keys), ORDER, tie_break)


def cash_lines(spark: SparkSession, source: TableSource | str, module: CashModule) -> DataFrame:
    return cash_lines_from(scan_table(spark, source, module.table), module)


def cash_sale(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Cash-basis sale lines: paid amount as revenue, profit after cost of goods."""
    return cash_lines(spark, source, SALE)


def cash_purchase(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Cash-basis purchase lines, the supplier shown as customer."""
    return cash_lines(spark, source, PURCHASE)


def cash_machine_rent(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Cash-basis machine-rent lines: paid amount as revenue and profit."""
    return cash_lines(spark, source, MACHINE_RENT)


def cash_processing(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Cash-basis processing lines: production cost as the paid amount."""
    return cash_lines(spark, source, PROCESSING)


def cash_expense(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Cash-basis expenses, one row per transaction, expense category as level 2."""
    return cash_lines(spark, source, EXPENSE)


def cash_machine_purchase(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Cash-basis machine purchases, the supplier shown as customer."""
    return cash_lines(spark, source, MACHINE_PURCHASE)
