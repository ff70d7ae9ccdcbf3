"""The product-line ledger: latest revision of every line of the seven modules, in USD,
split into clean, anomaly and rejected lines, and the finance and client marts.

Each module is a declarative spec (source columns, output expressions, line key
and revision order) run by one builder: project, keep the latest revision per
line key (one shuffle on the key), convert to USD and route by the USD limit.
Income is clean only when revenue and cost of goods are both within the limit
and an anomaly only when both exceed it, so machine-rent and advisory lines,
which carry no cost, are always rejected; :func:`ledger_rejected` keeps them
visible with a reason.

Public functions take ``(spark, source)`` where ``source`` is a folder of
Parquet tables or any :class:`~agriledger.sources.tables.TableSource`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agriledger.functions.scalars import USD_LIMIT, scaled_sum, sql_literal, to_usd
from agriledger.operators.latest import keep_latest, quoted
from agriledger.operators.rows import ANOMALY, CLEAN, REJECTED, route, row_digest
from agriledger.operators.union import union_all
from agriledger.schemas import HUB
from agriledger.sources.sinks import TableTarget
from agriledger.sources.tables import TableSource, scan_table

SALE, MACHINE_RENT, ADVISORY = "Sale", "Machinery Rental", "Advisory"
PURCHASE, PROCESSING, MACHINE_PURCHASE, EXPENSE = "Purchase", "Processing", "Machinery Purchase", "Expense"
DIRECT_COST, INDIRECT_COST = "Direct Cost", "Indirect Cost"
MODULE_TAGS = [SALE, MACHINE_RENT, ADVISORY, PURCHASE, PROCESSING, MACHINE_PURCHASE, EXPENSE]

OWNER = ["country_name", "parent_name", "user_id"]


@dataclass(frozen=True)
class Out:
    """One output column of a module: a source column copied, an id made text, or a constant."""

    name: str
    source: str | None = None
    text: bool = False
    value: str | None = None

    def sql(self) -> str:
        """The column as SQL text (one call builds a whole projection with ``selectExpr``)."""
        if self.source is None:
            return f"{sql_literal(self.value)} AS {quoted(self.name)}"
        source = quoted(self.source)
        value = f"coalesce(CAST({source} AS STRING), 'None')" if self.text else source
        return f"{value} AS {quoted(self.name)}"


@dataclass(frozen=True)
class LedgerModule:
    """How one source becomes ledger lines."""

    tag: str
    table: str
    columns: tuple[Out, ...]
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def reads(self) -> list[str]:
        """Source columns the module needs, so the scan reads only those."""
        return list(dict.fromkeys(c.source for c in self.columns if c.source is not None))


def _c(source: str, name: str | None = None) -> Out:
    return Out(name or source, source)


def _text(source: str) -> Out:
    return Out(source, source, text=True)


def _lit(name: str, value: str) -> Out:
    return Out(name, value=value)


def _hub() -> list[Out]:
    return [_text(n) if n == "user_id" else _c(n) for n in HUB]


def _party(prefix: str) -> list[Out]:
    return [_text(f"{prefix}_id"), _c(f"{prefix}_name"), _text(f"{prefix}_mobile"), _c(f"{prefix}_gender")]


def _line_key() -> tuple[str, ...]:
    return ("transaction_id", "category", "product")


def _revision_order() -> tuple[str, ...]:
    return (*OWNER, "version")


SALE_LINES = LedgerModule(
    SALE, "sale_txn",
    (*_hub(), _c("market_type"), _c("business_category"),
     _c("category"), _c("product"),
     _c("transaction_date"), _text("transaction_id"),
     _text("customer_id"), _c("customer_name"),
     _text("customer_mobile"), _c("customer_gender"),
     _c("product_amount"), _c("net_amount", "revenue"),
     _c("due_amount"), _c("cogs_amount"),
     _c("version"), _c("currency_exchange_rate"),
     _lit("transaction_category", SALE)),
    _line_key(), _revision_order())

MACHINE_RENT_LINES = LedgerModule(
    MACHINE_RENT, "machine_rent_txn",
    (*_hub(), _c("business_category"), _c("category"),
     _c("product"), _c("transaction_date"),
     _text("transaction_id"),
     _text("customer_id"), _c("customer_name"),
     _text("customer_mobile"), _c("customer_gender"),
     _c("amount", "product_amount"), _c("net_amount", "revenue"), _c("due_amount"),
     _c("version"), _c("currency_exchange_rate"),
     _lit("market_type", "Farmer"), _lit("transaction_category", MACHINE_RENT)),
    _line_key(), _revision_order())

ADVISORY_LINES = LedgerModule(
    ADVISORY, "advisory_txn",
    (*_hub(), _c("business_categories"), _c("categories"),
     _c("transaction_date"), _text("transaction_id"),
     _text("customer_id"), _c("customer_name"),
     _text("customer_mobile"), _c("customer_gender"),
     _c("amount", "revenue"), _c("version"),
     _c("currency_exchange_rate"),
     _lit("market_type", "Farmer"), _lit("transaction_category", ADVISORY),
     _lit("business_category", ADVISORY), _lit("category", ADVISORY)),
    ("transaction_id",), _revision_order())

PURCHASE_LINES = LedgerModule(
    PURCHASE, "purchase_txn",
    (*_hub(), _c("market_type"), _c("business_category"),
     _c("category"), _c("product"),
     _c("transaction_date"), _text("transaction_id"),
     *_party("supplier"),
     _c("product_amount", "product_expenditure"), _c("net_amount", "expenditure"),
     _c("due_amount"), _c("version"),
     _c("currency_exchange_rate"), _lit("transaction_category", PURCHASE)),
    _line_key(), _revision_order())

PROCESSING_LINES = LedgerModule(
    PROCESSING, "processing_txn",
    (*_hub(), _c("business_category"), _c("category"),
     _c("product"), _c("transaction_date"),
     _text("transaction_id"),
     _c("amount", "product_expenditure"), _c("production_cost", "expenditure"),
     _c("version"), _c("currency_exchange_rate"),
     _c("user_type", "market_type"), _lit("transaction_category", PROCESSING)),
    _line_key(), _revision_order())

MACHINE_PURCHASE_LINES = LedgerModule(
    MACHINE_PURCHASE, "machine_purchase_txn",
    (*_hub(), _c("business_category"), _c("category"),
     _c("product"), _c("transaction_date"),
     _text("transaction_id"), *_party("supplier"),
     _c("total_amount", "expenditure"), _c("due_amount"),
     _c("version"), _c("currency_exchange_rate"),
     _c("user_type", "market_type"), _lit("transaction_category", MACHINE_PURCHASE)),
    ("transaction_id",), (*OWNER, "category", "product", "version"))

EXPENSE_LINES = LedgerModule(
    EXPENSE, "expense_txn",
    (*_hub(), _c("expense_category"), _c("business_category"),
     _c("product_category", "category"), _c("expense_type"),
     _c("transaction_date"), _text("transaction_id"),
     _c("total_amount", "expenditure"), _c("version"),
     _c("currency_exchange_rate"),
     _c("user_type", "market_type"), _lit("transaction_category", EXPENSE)),
    ("transaction_id", "expense_category", "category", "expense_type"), _revision_order())

MODULES = {m.tag: m for m in (SALE_LINES, MACHINE_RENT_LINES, ADVISORY_LINES, PURCHASE_LINES,
                              PROCESSING_LINES, MACHINE_PURCHASE_LINES, EXPENSE_LINES)}

INCOME_COLUMNS = [
    *HUB, "market_type", "business_category", "category", "product", "transaction_date", "transaction_id",
    "customer_id", "customer_name", "customer_mobile", "customer_gender", "product_amount", "revenue",
    "due_amount", "cogs_amount", "version", "currency_exchange_rate", "transaction_category",
    "business_categories", "categories", "product_amount_usd", "revenue_usd", "cogs_amount_usd", "route"]

EXPENDITURE_COLUMNS = [
    *HUB, "market_type", "business_category", "category", "product", "transaction_date", "transaction_id",
    "supplier_id", "supplier_name", "supplier_mobile", "supplier_gender", "product_expenditure",
    "expenditure", "due_amount", "version", "currency_exchange_rate", "transaction_category",
    "product_expenditure_usd", "expenditure_usd", "route"]

MASTER_COLUMNS = [
    *HUB, "market_type", "business_category", "category", "product", "transaction_date", "transaction_id",
    "customer_id", "customer_name", "customer_mobile", "customer_gender", "product_amount", "revenue",
    "due_amount", "cogs_amount", "version", "currency_exchange_rate", "transaction_category",
    "product_amount_usd", "revenue_usd", "cogs_amount_usd", "supplier_id", "supplier_name",
    "supplier_mobile", "supplier_gender", "product_expenditure", "expenditure", "product_expenditure_usd",
    "expenditure_usd", "expense_category", "direct_cost_usd", "indirect_cost_usd"]

ANOMALY_COLUMNS = [*HUB, "transaction_date", "transaction_id", "transaction_category", "transaction_amount_usd"]

REJECTED_COLUMNS = [*HUB, "transaction_date", "transaction_id", "transaction_category", "category",
                    "product", "expense_category", "reason"]

FINANCE_KEYS = ["country_name", "user_type", "parent_name", "user_region", "user_name", "user_id",
                "transaction_category", "business_category", "category", "transaction_date"]
FINANCE_MEASURES = ["revenue_usd", "cogs_amount_usd", "expenditure_usd", "direct_cost_usd", "indirect_cost_usd"]
CLIENT_KEYS = [*HUB, "transaction_date"]

# Tables the full refresh replaces, by default name.
REFRESH_TABLES = {"master": "master_data_global", "anomaly": "anomaly_global",
                  "finance": "finance_global", "client": "client_global"}


# --- module lines ---------------------------------------------------------------------------

def lines_from(df: DataFrame, module: LedgerModule) -> DataFrame:
    """Ledger lines of a module from its source rows: project, then keep the latest revision
    of every line key. Exact duplicates need no separate pass: they tie on every column and
    the key keeps one row."""
    projected = df.selectExpr(*[c.sql() for c in module.columns])
    used = set(module.keys) | set(module.order)
    tie_break = [n for n in module.names if n not in used]
    return keep_latest(projected, list(module.keys), list(module.order), tie_break)


def module_lines(spark: SparkSession, source: TableSource | str, module: LedgerModule) -> DataFrame:
    """Read a module's source (only the columns it needs) and build its ledger lines."""
    return lines_from(scan_table(spark, source, module.table, module.reads), module)


def ledger_sale(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Latest revision of every sale line (key: transaction, category, product)."""
    return module_lines(spark, source, SALE_LINES)


def ledger_machine_rent(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Latest revision of every machine-rent line."""
    return module_lines(spark, source, MACHINE_RENT_LINES)


def ledger_advisory(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Latest revision of every advisory transaction (one line per transaction)."""
    return module_lines(spark, source, ADVISORY_LINES)


def ledger_purchase(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Latest revision of every purchase line."""
    return module_lines(spark, source, PURCHASE_LINES)


def ledger_processing(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Latest revision of every processing line."""
    return module_lines(spark, source, PROCESSING_LINES)


def ledger_machine_purchase(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Latest row of every machine purchase; category and product outrank the version."""
    return module_lines(spark, source, MACHINE_PURCHASE_LINES)


def ledger_expense(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Latest revision of every expense line, in every expense category."""
    return module_lines(spark, source, EXPENSE_LINES)


# --- USD conversion and routing ----------------------------------------------------------------

def income_route(limit: float = USD_LIMIT, rule: str = "both") -> Column:
    """Route of an income line. ``both`` (the ledger's rule): clean when revenue and cost of
    goods are both within the limit, an anomaly when both exceed it, else rejected, so lines
    without a cost are rejected. ``any``: an anomaly when any known amount exceeds the limit,
    clean otherwise; rejected only when revenue is unknown."""
    if rule == "both":
        return route(["revenue_usd", "cogs_amount_usd"], limit)
    revenue, cogs = F.col("revenue_usd"), F.col("cogs_amount_usd")
    over = (revenue > limit) | F.coalesce(cogs > limit, F.lit(False))
    return F.when(revenue.isNull(), F.lit(REJECTED)).when(over, F.lit(ANOMALY)).otherwise(F.lit(CLEAN))


def income_lines(sale: DataFrame, machine_rent: DataFrame, advisory: DataFrame,
                 limit: float = USD_LIMIT, rule: str = "both") -> DataFrame:
    """Stacked income lines in USD (4 dp), routed by the limit (see :func:`income_route`)."""
    stacked = union_all([sale, machine_rent, advisory])
    converted = stacked.withColumns({
        "product_amount_usd": to_usd("product_amount", "currency_exchange_rate", 4),
        "revenue_usd": to_usd("revenue", "currency_exchange_rate", 4),
        "cogs_amount_usd": to_usd("cogs_amount", "currency_exchange_rate", 4),
    })
    return converted.withColumn("route", income_route(limit, rule)).select(*INCOME_COLUMNS)


def expenditure_lines(purchase: DataFrame, machine_purchase: DataFrame, processing: DataFrame,
                      limit: float = USD_LIMIT) -> DataFrame:
    """Stacked expenditure lines in USD (4 dp), routed by the limit on expenditure."""
    stacked = union_all([purchase, machine_purchase, processing])
    converted = stacked.withColumns({
        "product_expenditure_usd": to_usd("product_expenditure", "currency_exchange_rate", 4),
        "expenditure_usd": to_usd("expenditure", "currency_exchange_rate", 4),
    })
    return converted.withColumn("route", route(["expenditure_usd"], limit)).select(*EXPENDITURE_COLUMNS)


def expense_lines(expense: DataFrame, limit: float = USD_LIMIT) -> DataFrame:
    """Expense lines in USD (4 dp) as direct or indirect cost, by their exact expense category,
    routed by the limit. Lines of any other category count as neither and are rejected."""
    usd = to_usd("expenditure", "currency_exchange_rate", 4)
    kind = F.col("expense_category")
    priced = expense.withColumns({"direct_cost_usd": F.when(kind == DIRECT_COST, usd),
                                  "indirect_cost_usd": F.when(kind == INDIRECT_COST, usd)})
    priced = priced.withColumn("cost_usd", F.coalesce("direct_cost_usd", "indirect_cost_usd"))
    return priced.withColumn("route", route(["cost_usd"], limit))


def cost_lines(expense: DataFrame, category: str, usd_column: str, limit: float = USD_LIMIT) -> DataFrame:
    """Expense lines of one exact expense category in USD (4 dp), routed by the limit."""
    return (expense.where(F.col("expense_category") == category)
            .withColumn(usd_column, to_usd("expenditure", "currency_exchange_rate", 4))
            .withColumn("route", route([usd_column], limit)))


@dataclass
class LedgerParts:
    income: DataFrame
    expenditure: DataFrame
    expense: DataFrame


def parts_from(lines: dict[str, DataFrame], limit: float = USD_LIMIT) -> LedgerParts:
    """Route module lines (by tag) into the ledger parts."""
    return LedgerParts(
        income=income_lines(lines[SALE], lines[MACHINE_RENT], lines[ADVISORY], limit),
        expenditure=expenditure_lines(lines[PURCHASE], lines[MACHINE_PURCHASE], lines[PROCESSING], limit),
        expense=expense_lines(lines[EXPENSE], limit),
    )


def ledger_parts(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> LedgerParts:
    return parts_from({tag: module_lines(spark, source, m) for tag, m in MODULES.items()}, limit)


def routed_lines(parts: LedgerParts) -> DataFrame:
    """Every ledger line once, in the master layout plus its route, the amount that was
    tested, the category an anomaly is reported under and the reason for a rejection."""
    null_usd = F.lit("null_usd")
    income = parts.income.withColumns({
        "amount_usd": F.col("revenue_usd"),
        "anomaly_category": F.col("transaction_category"),
        "reason": F.when(F.col("revenue_usd").isNull() | F.col("cogs_amount_usd").isNull(), null_usd)
                   .otherwise(F.lit("split")),
    })
    expenditure = parts.expenditure.withColumns({
        "amount_usd": F.col("expenditure_usd"), "anomaly_category": F.col("transaction_category"),
        "reason": null_usd})
    known = F.coalesce(F.col("expense_category").isin(DIRECT_COST, INDIRECT_COST), F.lit(False))
    expense = parts.expense.withColumns({
        "amount_usd": F.col("cost_usd"), "anomaly_category": F.col("expense_category"),
        "reason": F.when(known, null_usd).otherwise(F.lit("expense_category"))})
    stacked = union_all([income, expenditure, expense])
    return stacked.select(*MASTER_COLUMNS, "route", "amount_usd", "anomaly_category", "reason")


def master_rows(routed: DataFrame) -> DataFrame:
    """The 37-column master: every clean line."""
    return routed.where(F.col("route") == CLEAN).select(*MASTER_COLUMNS)


def anomaly_rows(routed: DataFrame) -> DataFrame:
    """Lines over the limit with the USD amount that tripped it."""
    return routed.where(F.col("route") == ANOMALY).select(
        *HUB, "transaction_date", "transaction_id",
        F.col("anomaly_category").alias("transaction_category"),
        F.col("amount_usd").alias("transaction_amount_usd"))


def rejected_rows(routed: DataFrame) -> DataFrame:
    """Lines in neither the master nor the anomaly table, with the reason."""
    return routed.where(F.col("route") == REJECTED).select(*REJECTED_COLUMNS)


# --- marts -------------------------------------------------------------------------------------

def finance_rows(master: DataFrame) -> DataFrame:
    """Daily USD finance per hub, module, business category and category.

    Sums of 4-dp USD values are exact (see :func:`scaled_sum`); the transaction count is
    distinct transaction ids. Rows with a null key are left out.
    """
    keyed = master.select(*FINANCE_KEYS, "transaction_id", *FINANCE_MEASURES).na.drop(subset=FINANCE_KEYS)
    return keyed.groupBy(*FINANCE_KEYS).agg(
        *[scaled_sum(c).alias(c) for c in FINANCE_MEASURES],
        F.count_distinct("transaction_id").alias("transaction_count"))


def client_rows(master: DataFrame) -> DataFrame:
    """Daily client counts per hub over customer-facing lines (customer id not null; the
    text ``None`` of an anonymous buyer counts as one customer)."""
    facing = (master.where(F.col("customer_id").isNotNull())
              .select(*CLIENT_KEYS, "transaction_id", "customer_mobile", "customer_gender", "customer_id")
              .na.drop(subset=CLIENT_KEYS))
    return facing.groupBy(*CLIENT_KEYS).agg(
        F.count_distinct("transaction_id").alias("transaction_count"),
        F.count_distinct("customer_mobile").alias("mobile_count"),
        F.count("customer_gender").alias("gender_count"),
        F.count_distinct("customer_id").alias("customer_count"))


def hub_rate_rows(master: DataFrame) -> DataFrame:
    """Plain mean of the exchange rate of each hub's master lines."""
    return (master.select(*HUB, "currency_exchange_rate").na.drop(subset=HUB)
            .groupBy(*HUB).agg(F.avg("currency_exchange_rate").alias("currency_exchange_rate")))


def ledger_income(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> DataFrame:
    """Income lines of sale, rent and advisory in USD with their route."""
    return income_lines(ledger_sale(spark, source), ledger_machine_rent(spark, source),
                        ledger_advisory(spark, source), limit)


def ledger_expenditure(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> DataFrame:
    """Expenditure lines of purchase, machine purchase and processing in USD with their route."""
    return expenditure_lines(ledger_purchase(spark, source), ledger_machine_purchase(spark, source),
                             ledger_processing(spark, source), limit)


def ledger_direct_cost(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> DataFrame:
    """Direct-cost expense lines in USD with their route."""
    return cost_lines(ledger_expense(spark, source), DIRECT_COST, "direct_cost_usd", limit)


def ledger_indirect_cost(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> DataFrame:
    """Indirect-cost expense lines in USD with their route."""
    return cost_lines(ledger_expense(spark, source), INDIRECT_COST, "indirect_cost_usd", limit)


def ledger_routed(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> DataFrame:
    return routed_lines(ledger_parts(spark, source, limit))


def ledger_master(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> DataFrame:
    """All clean lines of every module in USD: the sparse wide master."""
    return master_rows(ledger_routed(spark, source, limit))


def ledger_anomalies(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> DataFrame:
    """Lines over the USD limit from every module."""
    return anomaly_rows(ledger_routed(spark, source, limit))


def ledger_rejected(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> DataFrame:
    """Lines that reach neither the master nor the anomaly table, with the reason."""
    return rejected_rows(ledger_routed(spark, source, limit))


def finance_mart(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> DataFrame:
    """Daily finance table per hub and module."""
    return finance_rows(ledger_master(spark, source, limit))


def client_mart(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> DataFrame:
    """Daily client table per hub."""
    return client_rows(ledger_master(spark, source, limit))


def hub_exchange_rates(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> DataFrame:
    """Mean exchange rate per hub over its master lines."""
    return hub_rate_rows(ledger_master(spark, source, limit))


def row_accounting(routed: DataFrame, sources: dict[str, DataFrame],
                   latest: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per module: source rows, distinct rows, latest lines and their clean, anomaly and
    rejected counts. Clean + anomaly + rejected equals the latest lines of the module."""
    counts = routed.groupBy("transaction_category").agg(
        F.count(F.lit(1)).alias("latest_rows"),
        F.count(F.when(F.col("route") == CLEAN, 1)).alias("clean_rows"),
        F.count(F.when(F.col("route") == ANOMALY, 1)).alias("anomaly_rows"),
        F.count(F.when(F.col("route") == REJECTED, 1)).alias("rejected_rows"))
    stats = union_all([
        df.groupBy(row_digest(df)).agg(F.count(F.lit(1)).alias("__copies"))
          .agg(F.sum("__copies").alias("source_rows"), F.count(F.lit(1)).alias("distinct_rows"))
          .select(F.lit(tag).alias("transaction_category"),
                  F.coalesce(F.col("source_rows"), F.lit(0)).cast("long").alias("source_rows"),
                  F.col("distinct_rows").cast("long").alias("distinct_rows"))
        for tag, df in sources.items()])
    out = stats.join(counts, "transaction_category", "left")
    return out.select(
        "transaction_category", "source_rows", "distinct_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("latest_rows", "clean_rows", "anomaly_rows", "rejected_rows")])


def ledger_row_accounting(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> DataFrame:
    """Reconcile the ledger per module, from source rows to routed lines."""
    raw = {tag: scan_table(spark, source, m.table) for tag, m in MODULES.items()}
    return row_accounting(ledger_routed(spark, source, limit), raw)


# --- full refresh ------------------------------------------------------------------------------

def refresh(spark: SparkSession, source: TableSource | str, target: TableTarget | str,
            limit: float = USD_LIMIT, tables: dict[str, str] | None = None) -> DataFrame:
    """Rebuild and replace the four ledger tables; return a load report (table, rows).

    The sources' schemas are checked before any job runs. The routed lines are written
    once as a Parquet staging table, partitioned by route, in a fresh folder under the
    cluster's shared checkpoint folder: the master and anomaly writes read only their own
    route's files, the seven revision shuffles run once, and an executor lost later never
    reruns them. The marts are aggregated from the same clean lines, and the four writes
    run side by side. Every table is replaced, never appended to: rerunning (also after a
    stop part-way) leaves the four tables as one clean run would.
    The staging folder this run made is removed when the tables are written.
    """
    from agriledger.plans.audit import require_sources
    from agriledger.session import remove_own_folder, work_dir
    from agriledger.sources.sinks import as_target

    names = {**REFRESH_TABLES, **(tables or {})}
    require_sources(spark, source, [m.table for m in MODULES.values()])
    staging = work_dir(spark, "ledger_refresh_staging", fresh=True)
    # Partitioned by route, so the master and anomaly writes each read only their lines.
    ledger_routed(spark, source, limit).write.mode("errorifexists").partitionBy("route").parquet(staging)
    try:
        routed = spark.read.parquet(staging).select(*MASTER_COLUMNS, "route", "amount_usd", "anomaly_category",
                                                    "reason")
        out = as_target(target)
        master = master_rows(routed)
        # The four writes are independent (each reads its route's files of the staging table),
        # so they are submitted together and Spark schedules their stages side by side.
        _write_together(out, {names["master"]: master, names["anomaly"]: anomaly_rows(routed),
                              names["finance"]: finance_rows(master), names["client"]: client_rows(master)})
    finally:
        remove_own_folder(spark, staging)
    return union_all([
        out.read(spark, names[part]).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(names[part]).alias("target_table"), F.col("row_count").cast("long"))
        for part in ("master", "anomaly", "finance", "client")])


def _write_together(target: TableTarget, frames: dict[str, DataFrame]) -> None:
    """Replace several tables, each write a Spark job submitted from its own thread."""
    from concurrent.futures import ThreadPoolExecutor

    from agriledger.sources.sinks import write_replace

    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        for done in [pool.submit(write_replace, df, target, name) for name, df in frames.items()]:
            done.result()


def ledger_refresh(spark: SparkSession, source: TableSource | str, target: TableTarget | str | None = None,
                   limit: float = USD_LIMIT) -> DataFrame:
    """Whole ledger refresh into ``target`` (default: a folder for this source under the
    shared checkpoint folder); returns the load report."""
    from agriledger.session import source_key, work_dir

    return refresh(spark, source, target or work_dir(spark, f"ledger_refresh/{source_key(source)}"), limit)
