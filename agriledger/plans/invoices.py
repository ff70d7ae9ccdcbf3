"""Invoices whose amounts don't add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriledger.operators.rows import distinct_rows
from agriledger.operators.union import union_all
from agriledger.sources.tables import TableSource, scan_table

AUDITED = ["sale_txn", "purchase_txn"]
AMOUNTS = ["quantity", "unit_price", "product_amount", "sub_total_amount", "net_amount", "paid_amount", "due_amount"]
#: Money has two decimals, so amounts this close are the same.
TOLERANCE = 0.015


def differs(a: Column, b: Column) -> Column:
    """Whether two amounts disagree; a missing one never does."""
    return F.coalesce(F.abs(a - b) > TOLERANCE, F.lit(False))


def wrong_invoices(lines: DataFrame) -> DataFrame:
    """Transaction versions with lines that fail a check, and how many fail each.

    A version's lines are first reduced to one row for each sub-total that they state
    (nearly always one), so that comparing these with the true sum needs no window over lines.
    """
    keys, c = ["source_table", "transaction_id", "version"], F.col
    stated = lines.groupBy(*keys, "sub_total_amount").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("product_amount").alias("total"),
        F.count_if(differs(c("product_amount"), c("quantity") * c("unit_price"))).alias("wrong_amounts"),
        F.count_if(differs(c("due_amount"), c("net_amount") - c("paid_amount"))).alias("wrong_dues"))
    total = F.sum("total").over(Window.partitionBy(*keys))
    wrong = F.when(differs(c("sub_total_amount"), c("whole")), c("lines")).otherwise(0)
    return (stated.withColumn("whole", total).groupBy(*keys).agg(
        F.sum("lines").alias("line_count"), F.sum("wrong_amounts").alias("wrong_amounts"),
        F.sum(wrong).alias("wrong_sub_totals"), F.sum("wrong_dues").alias("wrong_dues"))
        .where("wrong_amounts + wrong_sub_totals + wrong_dues > 0"))


def invoice_audit(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Sale and purchase invoices, every version, with lines whose product amount is not quantity
    times price, whose sub-total is not the sum of the product amounts, or whose due amount is
    not what remains to be paid."""
    return wrong_invoices(union_all([
        distinct_rows(scan_table(spark, source, table), ["transaction_id", "version", *AMOUNTS]).withColumn("source_table", F.lit(table))
        for table in AUDITED]))
