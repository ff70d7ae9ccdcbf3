"""Aging of open amounts: what customers still owe the hubs (sales and machine rentals)
and what the hubs still owe suppliers (purchases and machine purchases), by how long past
the due date they are.

Lines are the latest revision of every ledger line (the ledger's rule, with the due date
carried along), so a balance settled in a later revision is no longer open. A line is
open when its due amount is positive and its due date known; it is aged against an
``as_of`` date (default: the last day of business in the data) into buckets, and
summed in USD (4 dp, exact sums) per hub, side and bucket.

The monthly cash position sets what each hub was paid and paid out beside the balances still
open at the end of the month.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriledger.functions.scalars import month_start, scaled_sum, to_usd
from agriledger.operators.union import union_all
from agriledger.plans import cash
from agriledger.plans.ledger import (MACHINE_PURCHASE_LINES, MACHINE_RENT_LINES, PURCHASE_LINES, SALE_LINES,
                                     LedgerModule, Out, lines_from, module_lines)
from agriledger.sources.tables import TableSource, scan_table

RECEIVABLE, PAYABLE = "receivable", "payable"
# Days past due: not yet due, then 1-30, 31-60, 61-90 and over 90 days.
BUCKETS = [(0, "not_due"), (30, "1-30"), (60, "31-60"), (90, "61-90")]
OVER_90 = "90+"
# Days of business have at least this share of the rows of an average day in the year up to
# them, and that year at least this share of the rows of the busiest one.
DAY_SHARE, YEAR_SHARE = 0.5, 0.05

SIDES = [
    (RECEIVABLE, SALE_LINES, "due_receivable_date"),
    (RECEIVABLE, MACHINE_RENT_LINES, "due_receivable_date"),
    (PAYABLE, PURCHASE_LINES, "due_payable_date"),
    (PAYABLE, MACHINE_PURCHASE_LINES, "due_payable_date"),
]

AGING_KEYS = ["country_name", "parent_name", "user_id", "side", "bucket"]


def with_due_date(module: LedgerModule, column: str) -> LedgerModule:
    """The module's ledger lines with the due date carried along."""
    return dataclasses.replace(module, columns=module.columns + (Out("due_date", column),))


def open_lines(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Latest lines of the four modules with a positive due amount and a known due date."""
    parts = []
    for side, module, column in SIDES:
        dated = with_due_date(module, column)
        lines = lines_from(scan_table(spark, source, module.table, dated.reads), dated)
        parts.append(lines.select(
            "country_name", "parent_name", "user_id", "transaction_category", "transaction_id",
            "transaction_date", "due_date", "due_amount", "currency_exchange_rate",
            F.lit(side).alias("side")))
    stacked = union_all(parts)
    return stacked.where((F.col("due_amount") > 0) & F.col("due_date").isNotNull())


def bucket(days_past_due: F.Column) -> F.Column:
    out = None
    for upper, name in BUCKETS:
        cond = days_past_due <= upper
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(OVER_90))


def aging(lines: DataFrame, as_of: _dt.date) -> DataFrame:
    """Open lines and USD due per hub, side and bucket as of a date."""
    days = F.datediff(F.lit(as_of.isoformat()).cast("date"), F.col("due_date"))
    aged = lines.withColumns({
        "bucket": bucket(days),
        "due_usd": to_usd("due_amount", "currency_exchange_rate", 4)})
    return aged.groupBy(*AGING_KEYS).agg(
        F.count(F.lit(1)).alias("open_lines"), scaled_sum("due_usd").alias("due_usd"))


def latest_date(spark: SparkSession, source: TableSource | str) -> _dt.date:
    """The last day of business over the four sources. Stray future dates do not count: they
    have few rows beside the days of the year before, or stand in a year of few rows. How far
    the history goes back does not matter."""
    dates = union_all([scan_table(spark, source, m.table, ["transaction_date"]) for _, m, _ in SIDES])
    year = Window.orderBy(F.unix_date("day")).rangeBetween(-364, 0)
    days = (dates.where(F.col("transaction_date").isNotNull()).groupBy(F.to_date("transaction_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("day", "rows", F.sum("rows").over(year).alias("year_rows"), F.count("rows").over(year).alias("year_days")).collect())
    busiest = max((r["year_rows"] for r in days), default=0)
    return max((r["day"] for r in days if r["rows"] * r["year_days"] >= DAY_SHARE * r["year_rows"]
                and r["year_rows"] >= YEAR_SHARE * busiest), default=_dt.date.today())


def dues_aging(spark: SparkSession, source: TableSource | str, side: str,
               as_of: _dt.date | None = None) -> DataFrame:
    day = as_of or latest_date(spark, source)
    return aging(open_lines(spark, source).where(F.col("side") == side), day)


def receivables_aging(spark: SparkSession, source: TableSource | str, as_of: _dt.date | None = None) -> DataFrame:
    """Open amounts customers owe per hub, by days past the due date."""
    return dues_aging(spark, source, RECEIVABLE, as_of)


def payables_aging(spark: SparkSession, source: TableSource | str, as_of: _dt.date | None = None) -> DataFrame:
    """Open amounts hubs owe suppliers, by days past the due date."""
    return dues_aging(spark, source, PAYABLE, as_of)


PAID_IN, PAID_OUT = "paid_income_usd", "paid_expenditure_usd"
CASH_SIDES = [(PAID_IN, cash.SALE), (PAID_IN, cash.MACHINE_RENT), (PAID_OUT, cash.PURCHASE),
              (PAID_OUT, cash.PROCESSING), (PAID_OUT, cash.EXPENSE), (PAID_OUT, cash.MACHINE_PURCHASE)]
BALANCES = {RECEIVABLE: "receivables_usd", PAYABLE: "payables_usd"}


def cash_position(flows: DataFrame) -> DataFrame:
    """Monthly sums of what was paid, and balances carried forward from month to month.

    ``flows`` holds one USD value per line in the column it counts towards. Undated lines form
    a row of their own (month null), which no month includes.
    """
    sums = flows.groupBy("user_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in (PAID_IN, PAID_OUT, *BALANCES.values())])
    so_far = Window.partitionBy("user_id", F.col("month").isNull()).orderBy("month")
    return sums.select("user_id", "month", PAID_IN, PAID_OUT, (F.col(PAID_IN) - F.col(PAID_OUT)).alias("net_cash_usd"),
                       *[F.sum(c).over(so_far).alias(c) for c in BALANCES.values()])


def hub_cash_position(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Per hub and month: paid income less paid expenditure, with what customers still owe the
    hub and what it still owes suppliers."""
    paid = [cash.cash_lines(spark, source, module).select(
        "user_id", month_start("date_of_transaction").alias("month"), F.col("paid_amount_usd").alias(column))
        for column, module in CASH_SIDES]
    due = [module_lines(spark, source, module).where(F.col("due_amount") > 0).select(
        "user_id", month_start("transaction_date").alias("month"),
        to_usd("due_amount", "currency_exchange_rate").alias(BALANCES[side])) for side, module, _ in SIDES]
    return cash_position(union_all(paid + due))
