"""The classified master: every source row mapped to one layout, pruned of superseded
versions, labelled with season, hub branch and franchisee access email.

Module mappings keep every row as stored (no duplicate or version removal).
The union is pruned by dropping the oldest version of each revised transaction
(those versions, per ``transaction_id`` across all modules, are an aggregate that the
rows are checked against), profit is floored, region rules applied, and two lookups of
one row per key joined.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agriledger.functions.scalars import (floored, override_region, season, to_usd_sql,
                                          transaction_type_sql)
from agriledger.operators.aggregates import total, value_counts
from agriledger.operators.latest import drop_oldest_version
from agriledger.operators.lookups import attach_access_email, attach_branch
from agriledger.operators.union import union_to_template
from agriledger.plans.cash import (FARMER, FARMERS_HUB, PROFIT, QUANTITY, RATE, hub_columns, lit, paid_usd,
                                   select_spec)
from agriledger.schemas import TIMESTAMP
from agriledger.sources.sinks import (TableTarget, as_target, write_csv, write_partitions, write_replace,
                                      write_replace_partitioned)
from agriledger.sources.tables import TableSource, day_range, previous_day, scan_table, scan_users

#: Stands for all dated days where a load takes days.
EVERY_DAY = "every day"

TEMPLATE = [
    "transaction_id", "user_id", "user", "user_type", "franchisee", "transaction_type",
    "transaction_type_level_2", "date_of_transaction", "customer_name", "phone_number", "customer_id",
    "market_type", "product_id", "product", "product_category", "quantity", "unit_type", "unit_price",
    "product_amount", "paid_amount", "currency_rate", "paid_amount_usd", "country", "region", "revenue",
    "revenue_usd", "cogs", "profit", "profit_usd", "expenses_usd", "machine_purchase_usd",
    "processing_usd", "version"]
EXTRA = ["purchase", "purchase_usd", "machine_purchase", "processing", "expenses"]
UNION_COLUMNS = TEMPLATE + EXTRA
MASTER_COLUMNS = UNION_COLUMNS + ["profit_v2", "profit_usd_v2", "season", "branch", "email"]

# Types of the classified layout, for columns no stacked module provides.
_TEXT = {"user_id", "user", "user_type", "franchisee", "transaction_type", "transaction_type_level_2",
         "customer_name", "phone_number", "market_type", "product", "product_category", "unit_type",
         "country", "region"}
_WHOLE = {"transaction_id", "customer_id", "product_id", "quantity", "version"}


def layout_type(column: str) -> T.DataType:
    if column == "date_of_transaction":
        return TIMESTAMP
    if column in _WHOLE:
        return T.LongType()
    return T.StringType() if column in _TEXT else T.DoubleType()


MODULE_TABLES = {
    "sale": "sale_txn", "purchase": "purchase_txn", "machine_purchase": "machine_purchase_txn",
    "machine_rent": "machine_rent_txn", "processing": "processing_txn", "expense": "expense_txn"}


def _lead(level_2: str, ttype: str) -> list[tuple[str, str]]:
    return [("transaction_id", "transaction_id"), ("country", "country_name"),
            ("transaction_type_level_2", lit(level_2)), ("date_of_transaction", "transaction_date"),
            ("transaction_type", ttype)]


def _hub_tail() -> list[tuple[str, str]]:
    hub = dict(hub_columns())
    return [("user_id", hub["user_id"]), ("user", "user_name"), ("user_type", "user_type"),
            ("region", "user_region"), ("franchisee", "parent_name")]


SPECS: dict[str, tuple] = {
    "sale": (
        *_lead("Sale", transaction_type_sql("category")), ("product", "product"), ("product_category", "category"),
        ("product_id", "product_id"), ("customer_id", "customer_id"), ("customer_name", "customer_name"),
        ("phone_number", "customer_mobile"), ("market_type", "market_type"), ("quantity", QUANTITY),
        ("unit_type", "unit_type"), ("unit_price", "unit_price"), *_hub_tail(), ("currency_rate", RATE),
        ("paid_amount", "paid_amount"), ("product_amount", "product_amount"), ("paid_amount_usd", paid_usd()),
        ("revenue", "paid_amount"), ("revenue_usd", paid_usd()), ("cogs", "cogs_amount"),
        ("profit", PROFIT),
        ("profit_usd", to_usd_sql(PROFIT, RATE)), ("version", "version")),
    "purchase": (
        *_lead("Purchase", transaction_type_sql("category")), ("product", "product"),
        ("product_category", "category"), ("product_id", "product_id"), ("customer_id", "supplier_id"),
        ("customer_name", "supplier_name"), ("phone_number", "supplier_mobile"),
        ("market_type", "market_type"), ("quantity", QUANTITY), ("unit_type", "unit_type"),
        ("unit_price", "unit_price"), *_hub_tail(), ("currency_rate", RATE), ("paid_amount", "paid_amount"),
        ("product_amount", "product_amount"), ("paid_amount_usd", paid_usd()), ("purchase", "paid_amount"),
        ("purchase_usd", paid_usd()), ("version", "version")),
    "machine_rent": (
        *_lead("Machinery Rental", lit("Farm Machinery Rental")), ("product", "product"),
        ("product_category", "category"), ("product_id", "product_id"), ("customer_id", "customer_id"),
        ("customer_name", "customer_name"), ("phone_number", "customer_mobile"),
        ("market_type", lit(FARMER)), ("quantity", QUANTITY), ("unit_type", "unit_type"),
        ("unit_price", "unit_price"), *_hub_tail(), ("currency_rate", RATE), ("paid_amount", "paid_amount"),
        ("product_amount", "amount"), ("paid_amount_usd", paid_usd()), ("revenue", "paid_amount"),
        ("revenue_usd", paid_usd()), ("profit", "paid_amount"), ("profit_usd", paid_usd()),
        ("version", "version")),
    "processing": (
        *_lead("Processing", lit("Agri Inputs Selling")), ("product", "product"),
        ("product_category", "category"), ("product_id", "product_id"), ("market_type", lit(FARMERS_HUB)),
        ("quantity", QUANTITY), ("unit_type", "unit_type"), ("unit_price", "unit_price"),
        *_hub_tail(), ("paid_amount", "amount"), ("product_amount", "amount"), ("currency_rate", RATE),
        ("paid_amount_usd", paid_usd("amount")), ("processing_usd", paid_usd("amount")),
        ("version", "version"), ("processing", "amount")),
    "expense": (
        *_lead("Expense", transaction_type_sql("expense_category")), ("product", "expense_type"),
        ("product_category", "expense_category"), ("market_type", lit(FARMERS_HUB)), *_hub_tail(),
        ("paid_amount", "total_amount"), ("product_amount", "total_amount"), ("currency_rate", RATE),
        ("paid_amount_usd", paid_usd("total_amount")), ("expenses_usd", paid_usd("total_amount")),
        ("expenses", "total_amount"), ("version", "version")),
    "machine_purchase": (
        *_lead("Machinery", lit("Machinery Buying Selling")), ("product", "product"),
        ("product_category", "category"), ("product_id", "product_id"), ("customer_id", "supplier_id"),
        ("customer_name", "supplier_name"), ("phone_number", "supplier_mobile"),
        ("market_type", lit(FARMER)), ("quantity", QUANTITY), ("unit_price", "unit_price"),
        *_hub_tail(), ("paid_amount", "paid_amount"), ("product_amount", "total_amount"),
        ("currency_rate", RATE), ("paid_amount_usd", paid_usd()), ("machine_purchase_usd", paid_usd()),
        ("version", "version"), ("machine_purchase", "paid_amount")),
}

UNION_ORDER = ["sale", "purchase", "machine_purchase", "machine_rent", "processing", "expense"]


def classify(df: DataFrame, module: str) -> DataFrame:
    """Map source rows of a module to the classified layout, one output row per row."""
    return select_spec(df, SPECS[module])


def classified_module(spark: SparkSession, source: TableSource | str, module: str,
                      where: Column | None = None) -> DataFrame:
    df = scan_table(spark, source, MODULE_TABLES[module])
    if where is not None:
        df = df.where(where)
    return classify(df, module)


def classified_sale(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Sale rows in the classified layout; type derived from the category."""
    return classified_module(spark, source, "sale")


def classified_purchase(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Purchase rows in the classified layout; the supplier shown as customer."""
    return classified_module(spark, source, "purchase")


def classified_machine_rent(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Machine-rent rows in the classified layout."""
    return classified_module(spark, source, "machine_rent")


def classified_processing(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Processing rows in the classified layout; the output amount is what was paid."""
    return classified_module(spark, source, "processing")


def classified_expense(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Expense rows in the classified layout; the expense category drives the type."""
    return classified_module(spark, source, "expense")


def classified_machine_purchase(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Machine-purchase rows in the classified layout."""
    return classified_module(spark, source, "machine_purchase")


def union_modules(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack module mappings on the 38-column layout (template, then the module measures)."""
    return union_to_template(list(frames), UNION_COLUMNS, {c: layout_type(c) for c in UNION_COLUMNS})


def classified_union(spark: SparkSession, source: TableSource | str, where: Column | None = None) -> DataFrame:
    """Every row of the six modules on the classified layout, unpruned."""
    return union_modules([classified_module(spark, source, m, where) for m in UNION_ORDER])


def prune_versions(df: DataFrame) -> DataFrame:
    """Drop the oldest version of every revised transaction (ids shared across modules)."""
    return drop_oldest_version(df, "transaction_id", "version")


def classified_version_prune(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Classified rows without the oldest version of each revised transaction."""
    return prune_versions(classified_union(spark, source))


def floor_profit(df: DataFrame) -> DataFrame:
    """Copy profit to ``profit_v2`` and ``profit_usd_v2``, both 0 where USD revenue is 0 or USD
    profit is negative; otherwise a null stays null."""
    return df.withColumns({
        "profit_v2": floored("profit", "revenue_usd", "profit_usd"),
        "profit_usd_v2": floored("profit_usd", "revenue_usd", "profit_usd")})


def label(pruned: DataFrame, users: DataFrame, access: DataFrame,
          rules: Iterable[tuple[str, str, str]] = ()) -> DataFrame:
    """Floor profit, apply region rules, add season, branch and access email."""
    out = floor_profit(pruned).withColumns({
        "region": override_region("region", "franchisee", list(rules)),
        "season": season("date_of_transaction"),
    })
    out = attach_branch(out, users, "user_id")
    out = attach_access_email(out, access, "franchisee")
    return out.select(*MASTER_COLUMNS)


def classified_master(spark: SparkSession, source: TableSource | str,
                      access: DataFrame | None = None,
                      rules: Iterable[tuple[str, str, str]] = ()) -> DataFrame:
    """The 43-column classified master. ``access`` defaults to the ``franchise_access`` table."""
    users = scan_users(spark, source, ["user_id", "branch"])
    if access is None:
        access = scan_table(spark, source, "franchise_access", ["franchisee", "email"])
    return label(classified_version_prune(spark, source), users, access, rules)


def classified_profit_total(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Total unfloored profit over the master."""
    return total(classified_master(spark, source), "profit", "total_profit")


def classified_season_counts(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Master rows per season."""
    return value_counts(classified_master(spark, source), "season", "row_count")


def hub_branch(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """One branch per hub from the user table."""
    from agriledger.operators.lookups import hub_branch as reduce_branches
    return reduce_branches(scan_users(spark, source, ["user_id", "branch"]))


def franchise_access_email(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """One access email per franchisee."""
    from agriledger.operators.lookups import franchise_access_email as reduce_emails
    return reduce_emails(scan_table(spark, source, "franchise_access", ["franchisee", "email"]))


def seasonal_hub_profit(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Seasonal revenue and floored profit per franchisee and hub."""
    master = classified_master(spark, source).where(F.col("season").isNotNull())
    return master.groupBy("franchisee", "user_id", "season").agg(
        F.coalesce(F.sum("revenue_usd"), F.lit(0.0)).alias("revenue_usd"),
        F.coalesce(F.sum("profit_usd_v2"), F.lit(0.0)).alias("profit_usd_v2"),
        F.count(F.lit(1)).alias("row_count"))


def refresh_master(spark: SparkSession, source: TableSource | str, target: TableTarget | str,
                   access_csv: str | None = None, export_dir: str | None = None,
                   rules: Iterable[tuple[str, str, str]] = (),
                   table: str = "master_data") -> DataFrame:
    """Build and replace the stored classified master, then report the checks.

    Exports each module mapping as a CSV folder when ``export_dir`` is given; reads
    the access list from a headed CSV when ``access_csv`` is given. Returns the
    profit total and the season counts of the written table.
    """
    from agriledger.plans.audit import require_sources
    from agriledger.sources.tables import read_access_list

    require_sources(spark, source, [MODULE_TABLES[module] for module in UNION_ORDER])
    if export_dir:
        for module in UNION_ORDER:
            write_csv(classified_module(spark, source, module), f"{export_dir.rstrip('/')}/{module}")
    access = read_access_list(spark, access_csv) if access_csv else None
    write_replace(classified_master(spark, source, access, rules), target, table)
    written = as_target(target).read(spark, table)
    checks = value_counts(written, "season", "row_count").select(
        F.lit("season_count").alias("check"), "season", F.col("row_count").cast("double").alias("value"))
    profit = total(written, "profit", "value").select(
        F.lit("total_profit").alias("check"), F.lit(None).cast("string").alias("season"), "value")
    return profit.unionByName(checks)


# --- daily load --------------------------------------------------------------------------------

def day_filter(days: Sequence[_dt.date] | None) -> Column | None:
    """Rows dated on any of ``days`` (half-open day ranges Parquet can push down)."""
    if days is None:
        return None
    cond = F.lit(False)
    for d in days:
        cond = cond | day_range("transaction_date", d)
    return cond


def daily_load(spark: SparkSession, source: TableSource | str, target: TableTarget | str,
               days: Sequence[_dt.date] | str | None = None, table: str = "classified_daily") -> None:
    """Load the classified rows of the given days (by default yesterday) into the stored
    table, one partition per day. :data:`EVERY_DAY` loads all days and replaces the table.

    Only the given days are read from each source. Each day's partition is replaced
    as a whole (dynamic overwrite), so reloading a day, running days in any order or
    redoing a stopped run never duplicates rows. A day that has no rows any more is left
    empty. Null-dated rows are never loaded.
    Rows are stored unpruned; readers apply :func:`prune_versions`.
    """
    if days is None:
        days = [previous_day()]
    rows = classified_union(spark, source, None if days == EVERY_DAY else day_filter(days))
    rows = rows.where(F.col("date_of_transaction").isNotNull()).withColumn(
        "load_day", F.to_date("date_of_transaction"))
    # Rebalance on the day: each day's rows land in few files, and AQE splits a day too
    # large for one task instead of sending it whole to one writer.
    if days == EVERY_DAY:
        write_replace_partitioned(rows.hint("rebalance", "load_day"), target, table, ["load_day"])
        return
    # Which days had rows is observed while they are written, so every source is read once.
    written = Observation()
    rows = rows.observe(written, *[F.count_if(F.col("load_day") == day).alias(day.isoformat()) for day in sorted(set(days))])
    write_partitions(rows.hint("rebalance", "load_day"), target, table, ["load_day"])
    try:
        counts = written.get
    except Py4JJavaError:  # the write succeeded, but Spark saw beforehand that no day has rows
        counts = {}
    for day in sorted(day for day in set(days) if not counts.get(day.isoformat())):
        as_target(target).clear(spark, table, f"load_day={day.isoformat()}")


def read_daily(spark: SparkSession, target: TableTarget | str, table: str = "classified_daily") -> DataFrame:
    """The stored daily-loaded rows in the classified layout."""
    stored = as_target(target).read(spark, table)
    return stored.select(*[F.col(c).cast(TIMESTAMP).alias(c) if c == "date_of_transaction" else F.col(c)
                           for c in UNION_COLUMNS])


def classified_daily_load(spark: SparkSession, source: TableSource | str,
                          target: TableTarget | str | None = None,
                          days: Sequence[_dt.date] | str | None = EVERY_DAY) -> DataFrame:
    """Load the given days (every dated day by default; None for yesterday) into the stored daily table under
    ``target`` (default: a folder for this source under the shared checkpoint folder) and
    return what it holds."""
    from agriledger.session import source_key, work_dir

    store = target or work_dir(spark, f"classified_daily_load/{source_key(source)}")
    daily_load(spark, source, store, days)
    return read_daily(spark, store)


def classified_master_publish(spark: SparkSession, source: TableSource | str,
                              target: TableTarget | str | None = None) -> DataFrame:
    """Replace the stored classified master and return its checks: profit total and season counts.

    Without ``target`` the table goes to a fresh folder under the shared checkpoint folder.
    """
    from agriledger.session import work_dir

    return refresh_master(spark, source, target or work_dir(spark, "classified_master", fresh=True))
