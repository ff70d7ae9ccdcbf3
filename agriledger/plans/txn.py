"""The yearly transaction master: one row per transaction and module for a calendar year.

Each module reads one year of its source (a range filter Parquet pushes down),
keeps the group keys and amounts with ids as text, removes identical rows,
sums the amounts and averages the rate per (hub, counterparty, category, date,
transaction, version) group, converts to USD and keeps the latest version's
group per transaction. The distinct combines inside every input partition first,
so a block of identical rows, however large, leaves each partition as one row.
What remains is shuffled once more, by transaction id, which serves both the
sums and the latest version.

Identical rows collapse before summing, so two lines with equal amounts in one
transaction count once; this is what the yearly master has always reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriledger.functions.scalars import id_string_sql, to_usd
from agriledger.operators.aggregates import module_counts
from agriledger.operators.latest import keep_latest, quoted
from agriledger.operators.union import union_all
from agriledger.plans.audit import require_sources
from agriledger.session import work_dir
from agriledger.sources.sinks import TableTarget, as_target, write_replace
from agriledger.sources.tables import TableSource, scan_year

DEFAULT_YEAR = 2022

TXN_HUB = ["country_name", "parent_name", "user_region", "user_type", "user_name", "user_id"]
CUSTOMER = ["customer_id", "customer_name", "customer_mobile"]
SUPPLIER = ["supplier_id", "supplier_name", "supplier_mobile"]
TEXT_IDS = {"user_id", "customer_id", "customer_mobile", "supplier_id", "supplier_mobile", "transaction_id"}
FARMER, HUB_MARKET = "Farmer", "Farmer's Hub"

MASTER_COLUMNS = [
    *TXN_HUB, *CUSTOMER, "market_type", "business_category", "transaction_date", "transaction_id",
    "version", "cogs_amount", "revenue", "currency_exchange_rate", "revenue_usd", "profit", "profit_usd",
    "transaction_category", *SUPPLIER, "net_amount", "net_amount_usd", "expense_category"]


@dataclass(frozen=True)
class TxnModule:
    """How one source becomes yearly per-transaction totals."""

    name: str
    tag: str
    table: str
    keys: tuple[str, ...]
    sums: tuple[tuple[str, str], ...]            # (output, source column)
    kind: str                                   # "income" (revenue, profit) or "cost" (net amount)
    market: str | None = None                   # constant market type, when the module sets one
    renames: tuple[tuple[str, str], ...] = ()   # (output key, source column)

    def source_of(self, key: str) -> str:
        return dict(self.renames).get(key, key)

    @property
    def columns(self) -> list[str]:
        cols = list(self.keys)
        if self.kind == "income":
            cols += [o for o, _ in self.sums if o == "cogs_amount"]
            cols += ["revenue", "currency_exchange_rate", "revenue_usd", "profit", "profit_usd"]
        else:
            cols += ["net_amount", "currency_exchange_rate", "net_amount_usd"]
        if self.market is not None:
            cols.append("market_type")
        return cols + ["transaction_category"]


def _keys(*middle: str) -> tuple[str, ...]:
    return (*TXN_HUB, *middle, "transaction_date", "transaction_id", "version")


MODULES = [
    TxnModule("sale", "Sale", "sale_txn", _keys(*CUSTOMER, "market_type", "business_category"),
              (("revenue", "net_amount"), ("cogs_amount", "cogs_amount")), "income"),
    TxnModule("machine_rent", "Machinery Rental", "machine_rent_txn", _keys(*CUSTOMER, "business_category"),
              (("revenue", "net_amount"),), "income", FARMER),
    TxnModule("advisory", "Advisory", "advisory_txn", _keys(*CUSTOMER, "business_category"),
              (("revenue", "amount"),), "income", FARMER,
              renames=(("business_category", "business_categories"),)),
    TxnModule("purchase", "Purchase", "purchase_txn", _keys(*SUPPLIER, "market_type", "business_category"),
              (("net_amount", "net_amount"),), "cost"),
    TxnModule("processing", "Processing", "processing_txn", _keys("business_category"),
              (("net_amount", "production_cost"),), "cost", HUB_MARKET),
    TxnModule("expense", "Expense", "expense_txn", _keys("business_category", "expense_category"),
              (("net_amount", "total_amount"),), "cost", HUB_MARKET),
    TxnModule("machine_purchase", "Machinery Purchase", "machine_purchase_txn",
              _keys(*SUPPLIER, "business_category"),
              (("net_amount", "total_amount"),), "cost", HUB_MARKET),
]
MODULES_BY_NAME = {m.name: m for m in MODULES}


def totals_from(df: DataFrame, module: TxnModule) -> DataFrame:
    """Per-transaction totals of one module from its rows of the year."""
    keys = list(module.keys)

    def source(k: str) -> str:
        return quoted(module.source_of(k))

    projected = df.selectExpr(
        *[f"{id_string_sql(source(k)) if k in TEXT_IDS else source(k)} AS {quoted(k)}" for k in keys],
        *[f"{quoted(src)} AS __sum_{out}" for out, src in module.sums],
        "currency_exchange_rate")
    # Dealt by transaction, rows need no further shuffle for the sums and for the latest version.
    grouped = (projected.distinct().na.drop(subset=keys).repartition("transaction_id")
               .groupBy(*keys).agg(
                   *[F.coalesce(F.sum(f"__sum_{out}"), F.lit(0.0)).alias(out) for out, _ in module.sums],
                   F.avg("currency_exchange_rate").alias("currency_exchange_rate")))
    if module.kind == "income":
        cogs = F.col("cogs_amount") if any(o == "cogs_amount" for o, _ in module.sums) else None
        derived = grouped.withColumn("profit", F.col("revenue") - cogs if cogs is not None else F.col("revenue"))
        derived = derived.withColumns({
            "revenue_usd": to_usd("revenue", "currency_exchange_rate", 4),
            "profit_usd": to_usd("profit", "currency_exchange_rate", 4)})
    else:
        derived = grouped.withColumn("net_amount_usd", to_usd("net_amount", "currency_exchange_rate", 4))
    derived = derived.withColumn("transaction_category", F.lit(module.tag))
    if module.market is not None:
        derived = derived.withColumn("market_type", F.lit(module.market))
    order = ["country_name", "parent_name", "user_id", "version"]
    tie_break = [k for k in keys if k not in order and k != "transaction_id"]
    return keep_latest(derived, ["transaction_id"], order, tie_break).select(*module.columns)


def module_totals(spark: SparkSession, source: TableSource | str, module: TxnModule,
                  year: int = DEFAULT_YEAR) -> DataFrame:
    reads = list(dict.fromkeys([module.source_of(k) for k in module.keys]
                               + [src for _, src in module.sums] + ["currency_exchange_rate"]))
    return totals_from(scan_year(spark, source, module.table, reads, year), module)


def txn_sale(spark: SparkSession, source: TableSource | str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Yearly sale totals per transaction: revenue, cost of goods, profit, in USD too."""
    return module_totals(spark, source, MODULES_BY_NAME["sale"], year)


def txn_machine_rent(spark: SparkSession, source: TableSource | str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Yearly machine-rent totals per transaction."""
    return module_totals(spark, source, MODULES_BY_NAME["machine_rent"], year)


def txn_advisory(spark: SparkSession, source: TableSource | str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Yearly advisory totals per transaction."""
    return module_totals(spark, source, MODULES_BY_NAME["advisory"], year)


def txn_purchase(spark: SparkSession, source: TableSource | str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Yearly purchase totals per transaction."""
    return module_totals(spark, source, MODULES_BY_NAME["purchase"], year)


def txn_processing(spark: SparkSession, source: TableSource | str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Yearly processing totals per transaction."""
    return module_totals(spark, source, MODULES_BY_NAME["processing"], year)


def txn_expense(spark: SparkSession, source: TableSource | str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Yearly expense totals per transaction."""
    return module_totals(spark, source, MODULES_BY_NAME["expense"], year)


def txn_machine_purchase(spark: SparkSession, source: TableSource | str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Yearly machine-purchase totals per transaction."""
    return module_totals(spark, source, MODULES_BY_NAME["machine_purchase"], year)


def txn_master(spark: SparkSession, source: TableSource | str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The 27-column yearly master: all seven modules stacked, no outlier filter."""
    parts = [module_totals(spark, source, m, year) for m in MODULES]
    return union_all(parts).select(*MASTER_COLUMNS)


def txn_module_counts(spark: SparkSession, source: TableSource | str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Load check: row and column count of every module's yearly result (seven rows)."""
    return module_counts({m.name: module_totals(spark, source, m, year) for m in MODULES})


def txn_master_publish(spark: SparkSession, source: TableSource | str, target: TableTarget | str | None = None,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    """Replace the stored yearly master (``financial_master_table``) and return what it holds.

    Without ``target`` the table goes to a fresh folder under the shared checkpoint folder.
    """
    require_sources(spark, source, [m.table for m in MODULES])
    store = as_target(target or work_dir(spark, "txn_master", fresh=True))
    write_replace(txn_master(spark, source, year), store, "financial_master_table")
    return store.read(spark, "financial_master_table")
