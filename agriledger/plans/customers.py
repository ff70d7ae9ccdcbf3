"""Customer reports across hubs and modules: accounts for credit decisions, and how many
customers come back season after season.

Both read every income line, whatever its route: a customer whose line was set aside for its
amount is a customer all the same. Anonymous buyers (customer id ``None``) are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriledger.functions.scalars import scaled_sum, season_start, to_usd
from agriledger.plans.ledger import ledger_income
from agriledger.sources.tables import TableSource


def known_customers(income: DataFrame) -> DataFrame:
    return income.where(F.col("customer_id") != "None")


def latest_known(column: str) -> Column:
    """The value of a group's latest-dated line that has one. Undated lines count as earliest
    (a null date sorts first); among equal dates the greatest text wins."""
    known = F.when(F.col(column) != "None", F.struct("transaction_date", column))
    return F.max(known)[column].alias(column)


def accounts(income: DataFrame) -> DataFrame:
    """One row per customer: contact, hubs, transactions, first and last date, USD revenue and
    the USD still owed over all hubs."""
    owed = F.when(F.col("due_amount") > 0, to_usd("due_amount", "currency_exchange_rate"))
    return known_customers(income).groupBy("customer_id").agg(
        latest_known("customer_name"), latest_known("customer_mobile"),
        F.count_distinct("user_id").alias("hub_count"),
        # Each module numbers its own transactions.
        F.count_distinct("transaction_category", "transaction_id").alias("transaction_count"),
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
        scaled_sum("revenue_usd").alias("revenue_usd"),
        F.coalesce(F.sum(owed), F.lit(0.0)).alias("open_due_usd"))


def customer_accounts(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """One account per customer across all hubs and income modules."""
    return accounts(ledger_income(spark, source))


def season_retention(income: DataFrame) -> DataFrame:
    """Per hub, cohort (the season of a customer's first line there) and season: customers of
    the cohort with a line in that season, and their share of the cohort.

    The lines are reduced to one row per hub, customer and season before any window, so a
    window holds at most as many rows as there are seasons.
    """
    active = (known_customers(income).where(F.col("transaction_date").isNotNull())
              .select("user_id", "customer_id", season_start("transaction_date").alias("season")).distinct())
    first = F.min("season").over(Window.partitionBy("user_id", "customer_id"))
    counts = (active.withColumn("cohort_season", first).groupBy("user_id", "cohort_season", "season")
              .agg(F.count(F.lit(1)).alias("customers")))
    # Every customer of a cohort has a line in its first season.
    size = F.max(F.when(F.col("season") == F.col("cohort_season"), F.col("customers"))).over(
        Window.partitionBy("user_id", "cohort_season"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def customer_season_retention(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """How many of the customers a hub won in one season come back in each later season."""
    return season_retention(ledger_income(spark, source))
