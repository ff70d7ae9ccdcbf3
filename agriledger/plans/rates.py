"""Exchange rates for rows that came without a usable one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriledger.operators.rows import distinct_rows
from agriledger.operators.union import union_all
from agriledger.plans.audit import REPORTED
from agriledger.sources.tables import TableSource, scan_table

KEPT = ["user_id", "country_name", "transaction_id", "transaction_date", "version"]
RATE = "currency_exchange_rate"


def day_rates(rows: DataFrame) -> DataFrame:
    """The median usable rate of every country and day."""
    known = rows.where(f"{RATE} > 0 AND country_name IS NOT NULL AND transaction_date IS NOT NULL")
    return known.groupBy("country_name", F.to_date("transaction_date").alias("day")).agg(F.median(RATE).alias("rate"))


def recover_rates(lacking: DataFrame, rates: DataFrame) -> DataFrame:
    """``lacking`` with the latest rate of its country on or before its day, else the earliest after it.

    The search runs over days, not rows: a country's window holds a row for each of its days.
    """
    country_day = ["country_name", "day"]
    dated = lacking.withColumn("day", F.to_date("transaction_date"))
    days = rates.select(*country_day, F.struct(F.col("day").alias("rate_date"), F.col("rate").alias("recovered_rate")).alias("known"))
    wanted = dated.select(*country_day).na.drop().distinct()
    order = Window.partitionBy("country_name").orderBy("day")
    before, after = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    found = (days.unionByName(wanted, allowMissingColumns=True).groupBy(*country_day).agg(F.max("known").alias("known"))
             .select(*country_day, F.coalesce(F.last("known", True).over(before), F.first("known", True).over(after)).alias("known")))
    return dated.join(found, country_day, "left").select(
        "source_table", *KEPT, "amount", "known.rate_date", "known.recovered_rate", (F.col("amount") / F.col("known.recovered_rate")).alias("amount_usd"))


def exchange_rate_recovery(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Every source row without a usable exchange rate, in USD at its country's last known one."""
    rows = {table: scan_table(spark, source, table) for table in REPORTED}
    rates = day_rates(union_all([distinct_rows(df.where(f"{RATE} > 0"), ["country_name", "transaction_date", RATE]) for df in rows.values()]))
    lacking = [distinct_rows(df.where(f"coalesce({RATE} <= 0, true)"), [*KEPT, REPORTED[table][1]])
               .withColumnRenamed(REPORTED[table][1], "amount").withColumn("source_table", F.lit(table)) for table, df in rows.items()]
    return recover_rates(union_all(lacking), rates)
