"""Reports built on the ledger: monthly rollups, top customers, revenue outliers, and
approximate counts and quantiles for very large histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriledger.functions.scalars import USD_LIMIT, exceeds, month_start, scaled_sum
from agriledger.operators.aggregates import group_zscore
from agriledger.operators.rows import CLEAN
from agriledger.operators.union import union_all
from agriledger.plans import cash, classified, txn
from agriledger.plans.ledger import (ADVISORY, CLIENT_KEYS, FINANCE_KEYS, FINANCE_MEASURES, MACHINE_RENT, SALE,
                                     ledger_direct_cost, ledger_income, ledger_indirect_cost, ledger_master)
from agriledger.sources.tables import TableSource, year_range

MONTHLY_KEYS = ["country_name", "parent_name", "user_id", "transaction_category", "month"]


def monthly_rollup(master: DataFrame) -> DataFrame:
    """Monthly USD finance per hub and module over the master lines the daily finance table
    counts (no null finance key); transactions are counted distinct over the month."""
    keyed = master.na.drop(subset=FINANCE_KEYS).withColumn("month", month_start("transaction_date"))
    return keyed.groupBy(*MONTHLY_KEYS).agg(
        *[scaled_sum(c).alias(c) for c in FINANCE_MEASURES],
        F.count_distinct("transaction_id").alias("transaction_count"))


def monthly_finance_rollup(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> DataFrame:
    """Monthly USD finance per hub and module."""
    return monthly_rollup(ledger_master(spark, source, limit))


def top_customers(master: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most clean USD revenue at each hub (ties by customer id).

    ``rank <= n`` over a window lets Spark keep the top ``n`` per hub inside every input
    partition before the shuffle, so a hub with very many customers is never sorted whole.
    """
    known = master.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != "None"))
    revenue = known.groupBy("user_id", "customer_id").agg(scaled_sum("revenue_usd").alias("revenue_usd"))
    window = Window.partitionBy("user_id").orderBy(F.desc("revenue_usd"), F.asc("customer_id"))
    return (revenue.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n)
            .select("user_id", "customer_id", "revenue_usd", F.col("rank").cast("long")))


def top_customers_per_hub(spark: SparkSession, source: TableSource | str, n: int = 10) -> DataFrame:
    """The ten customers with the most clean USD revenue at each hub."""
    return top_customers(ledger_master(spark, source), n)


def revenue_outliers(master: DataFrame, limit: float = 3.0) -> DataFrame:
    """Transactions whose clean USD revenue is more than ``limit`` sample deviations from
    their hub's mean transaction revenue."""
    totals = (master.where(F.col("revenue_usd").isNotNull())
              .groupBy("user_id", "transaction_category", "transaction_id")
              .agg(scaled_sum("revenue_usd").alias("revenue_usd")))
    scored = group_zscore(totals, ["user_id"], "revenue_usd", "z_score")
    return scored.where(exceeds("z_score", limit)).select(
        "user_id", "transaction_category", "transaction_id", "revenue_usd", "z_score")


def ledger_zscore_outliers(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Z-score outliers of transaction revenue per hub in the ledger master."""
    return revenue_outliers(ledger_master(spark, source))


# Sketch sizes: log2 of the HLL register count. 2^12 registers give about 1.6% standard
# error, 2^16 about 0.4%; small sets are counted exactly by the sketch's list mode.
CLIENT_SKETCH_LG_K = 12
CUSTOMER_SKETCH_LG_K = 16


def _approx_distinct(column: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_clients(master: DataFrame, lg_k: int = CLIENT_SKETCH_LG_K) -> DataFrame:
    """The client table with sketch-based distinct counts (never below 1); gender lines exact.

    Each group keeps a mergeable HLL sketch instead of a set of values, so the partial
    aggregates shipped in the shuffle stay small however many customers a hub has.
    """
    facing = master.where(F.col("customer_id").isNotNull()).na.drop(subset=CLIENT_KEYS)
    grouped = facing.groupBy(*CLIENT_KEYS).agg(
        _approx_distinct("transaction_id", lg_k).alias("transaction_count"),
        _approx_distinct("customer_mobile", lg_k).alias("mobile_count"),
        F.count("customer_gender").alias("gender_count"),
        _approx_distinct("customer_id", lg_k).alias("customer_count"))
    return grouped.select(
        *CLIENT_KEYS,
        *[F.greatest(F.col(c), F.lit(1)).cast("long").alias(c)
          for c in ("transaction_count", "mobile_count")],
        "gender_count",
        F.greatest(F.col("customer_count"), F.lit(1)).cast("long").alias("customer_count"))


def approx_client_mart(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Daily client table per hub with approximate distinct counts."""
    return approx_clients(ledger_master(spark, source))


def amount_quantiles(income: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of USD line revenue per hub, with an
    exact line count (rank error at most ``1 / accuracy`` of the lines)."""
    lines = income.where(F.col("revenue_usd").isNotNull())
    q = F.percentile_approx("revenue_usd", [0.5, 0.9, 0.99], accuracy)
    return (lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("line_count"), q.alias("__q"))
            .select("user_id", "line_count", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def approx_hub_amount_quantiles(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Per-hub revenue quantiles over all income lines, to set per-hub outlier limits."""
    return amount_quantiles(ledger_income(spark, source))


def active_customers(income: DataFrame, lg_k: int = CUSTOMER_SKETCH_LG_K) -> DataFrame:
    """Approximate distinct paying customers per country and month."""
    known = income.where((F.col("customer_id") != "None") & F.col("transaction_date").isNotNull())
    return (known.withColumn("month", month_start("transaction_date"))
            .groupBy("country_name", "month")
            .agg(_approx_distinct("customer_id", lg_k).cast("long").alias("customers")))


def approx_monthly_active_customers(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Approximate distinct paying customers per country and month across income lines."""
    return active_customers(ledger_income(spark, source))


MARGIN_KEYS = ["country_name", "parent_name", "user_id", "month"]


MARGIN_MEASURES = ["revenue_usd", "cogs_amount_usd", "direct_cost_usd", "indirect_cost_usd"]


def monthly_margin(income: DataFrame, direct: DataFrame, indirect: DataFrame, limit: float = USD_LIMIT) -> DataFrame:
    """Monthly margins per hub: USD revenue, cost of goods, direct and indirect cost (exact
    sums), gross margin (revenue - cost of goods), net margin (gross margin - both costs)
    and the gross margin as a share of revenue (null when revenue is 0).

    Income is that of sales, rentals and advice. Stock purchases are no cost of a month:
    goods are charged when they are sold. Lines over ``limit`` USD and undated lines are
    left out.
    """
    within = lambda c: F.coalesce(F.col(c) <= limit, F.lit(True))
    parts = [income.where(within("revenue_usd") & within("cogs_amount_usd")), direct.where(within("direct_cost_usd")),
             indirect.where(within("indirect_cost_usd"))]
    none = F.lit(None).cast("double")
    stacked = union_all([p.select(*MARGIN_KEYS[:-1], month_start("transaction_date").alias("month"),
                                  *((F.col(m) if m in p.columns else none).alias(m) for m in MARGIN_MEASURES)) for p in parts])
    sums = stacked.where(F.col("month").isNotNull()).groupBy(*MARGIN_KEYS).agg(*[scaled_sum(c).alias(c) for c in MARGIN_MEASURES])
    gross = F.col("revenue_usd") - F.col("cogs_amount_usd")
    return sums.select(
        *MARGIN_KEYS, *MARGIN_MEASURES, F.round(gross, 4).alias("gross_margin_usd"),
        F.round(gross - F.col("direct_cost_usd") - F.col("indirect_cost_usd"), 4).alias("net_margin_usd"),
        F.when(F.col("revenue_usd") != 0, gross / F.col("revenue_usd")).alias("gross_margin_ratio"))


def hub_monthly_margin(spark: SparkSession, source: TableSource | str, limit: float = USD_LIMIT) -> DataFrame:
    """Monthly gross and net margin per hub from its income and expense lines."""
    return monthly_margin(ledger_income(spark, source), ledger_direct_cost(spark, source), ledger_indirect_cost(spark, source), limit)


BASES = ["ledger", "txn", "cash", "classified"]


def revenue_comparison(lines: DataFrame) -> DataFrame:
    """USD revenue and transactions of each basis side by side, per module, hub and month.

    Lines are first summed per transaction, so that counting transactions needs no distinct.
    """
    keys = ["module", "user_id", "month"]
    per_transaction = lines.groupBy(*keys, "basis", "transaction_id").agg(F.sum("revenue_usd").alias("revenue_usd"))
    measures = []
    for basis in BASES:
        here = F.col("basis") == basis
        measures += [F.coalesce(F.sum(F.when(here, F.col("revenue_usd"))), F.lit(0.0)).alias(f"{basis}_revenue_usd"),
                     F.count(F.when(here, F.col("transaction_id"))).alias(f"{basis}_transactions")]
    return per_transaction.groupBy(*keys).agg(*measures)


def revenue_basis_comparison(spark: SparkSession, source: TableSource | str, year: int = txn.DEFAULT_YEAR) -> DataFrame:
    """What the ledger, the yearly, the cash and the classified master report as a year's
    revenue for the same hub and month, to explain dashboards that differ."""
    # The master's revenue lines are the clean income lines.
    ledger = ledger_income(spark, source).where(F.col("route") == CLEAN)
    yearly = union_all([txn.txn_sale(spark, source, year), txn.txn_machine_rent(spark, source, year),
                        txn.txn_advisory(spark, source, year)])
    paid = union_all([cash.cash_sale(spark, source), cash.cash_machine_rent(spark, source)])
    pruned = classified.classified_version_prune(spark, source)
    bases = [(ledger, "transaction_category", "transaction_date"), (yearly, "transaction_category", "transaction_date"),
             (paid, "transaction_type_level_2", "date_of_transaction"),
             (pruned, "transaction_type_level_2", "date_of_transaction")]
    lines = [rows.where(year_range(date, year) & F.col(module).isin(SALE, MACHINE_RENT, ADVISORY)).select(
        F.lit(basis).alias("basis"), F.col(module).alias("module"), "user_id", month_start(date).alias("month"),
        F.col("transaction_id").cast("string").alias("transaction_id"), "revenue_usd")
        for basis, (rows, module, date) in zip(BASES, bases)]
    return revenue_comparison(union_all(lines))
