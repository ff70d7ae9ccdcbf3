"""Which advice leads to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriledger.functions.scalars import to_usd
from agriledger.operators.latest import latest_rows
from agriledger.operators.rows import distinct_rows
from agriledger.sources.tables import TableSource, scan_table

#: Days in which a purchase counts as following the advice.
FOLLOW_DAYS = 30


def customer_days(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the latest version of every transaction that has a customer and a date, with its ``day``."""
    needed = list(dict.fromkeys(["transaction_id", "version", "customer_id", "transaction_date", *columns]))
    rows = latest_rows(distinct_rows(df, needed), ["transaction_id"]).na.drop(subset=["customer_id", "transaction_date"])
    return rows.select("customer_id", F.to_date("transaction_date").alias("day"), *columns)


def sales_after_advice(advice: DataFrame, sales: DataFrame, days: int = FOLLOW_DAYS) -> DataFrame:
    """Per hub and topic: advised customers, those who bought within ``days`` and for how much in USD.

    Sales are summed per customer and day before they meet the advice, and a day's sum counts
    once for a hub and topic, however many sessions came before it.
    """
    topics = F.array_distinct(F.filter(F.transform(F.split("categories", "[,;]"), lambda t: F.trim(t)), lambda t: t != ""))
    key = ["user_id", "topic"]
    advised = advice.select("customer_id", "day", "user_id", F.explode(topics).alias("topic")).distinct()
    spent = sales.groupBy(F.col("customer_id").alias("buyer"), F.col("day").alias("bought")).agg(
        F.coalesce(F.sum(to_usd("net_amount", "currency_exchange_rate")), F.lit(0.0)).alias("usd"))
    follows = (F.col("customer_id") == F.col("buyer")) & F.col("bought").between(F.col("day"), F.date_add("day", days))
    followed = advised.join(spent, follows).select(*key, "buyer", "bought", "usd").distinct()
    bought = followed.groupBy(*key).agg(F.count_distinct("buyer").alias("buyers"), F.sum("usd").alias("revenue_usd"))
    return advised.groupBy(*key).agg(F.count_distinct("customer_id").alias("advised_customers")).join(bought, key, "left").select(
        *key, "advised_customers", F.coalesce("buyers", F.lit(0)).alias("buyers"), F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd"))


def advice_to_sales(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """How many advised customers buy, at any hub, within 30 days of the advice, per advising hub and topic."""
    return sales_after_advice(customer_days(scan_table(spark, source, "advisory_txn"), ["user_id", "categories"]),
                              customer_days(scan_table(spark, source, "sale_txn"), ["net_amount", "currency_exchange_rate"]))
