"""Products: which are bought together, what hubs pay for them, and how much will be needed."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriledger.functions.scalars import month_start
from agriledger.operators.latest import latest_rows
from agriledger.operators.rows import distinct_rows
from agriledger.sources.tables import TableSource, scan_table


def latest_transactions(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the different rows of every transaction's latest version."""
    return latest_rows(distinct_rows(rows, list(dict.fromkeys(["transaction_id", "version", *columns]))), ["transaction_id"])


def pairs_in_baskets(lines: DataFrame) -> DataFrame:
    """How often two products are bought in one transaction, and how much more often than by chance.

    Equal baskets are counted first, so that pairs are made once for each different one.
    """
    baskets = (lines.groupBy("transaction_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
               .groupBy("products").agg(F.count(F.lit(1)).alias("n")))
    held = baskets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    all_baskets = baskets.agg(F.sum("n")).scalar()
    pairs = (baskets.select("products", "n", F.posexplode("products").alias("place", "product_a"))
             .select("product_a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("product_b"), "n")
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("baskets")))
    a, b = held.toDF("product_a", "n_a"), held.toDF("product_b", "n_b")
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "baskets", (F.col("baskets") / F.col("n_a")).alias("share_a"), (F.col("baskets") / F.col("n_b")).alias("share_b"),
        (F.col("baskets") / F.col("n_a") * (all_baskets / F.col("n_b"))).alias("lift"))


def products_bought_together(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Pairs of products that share a sale, with the share of either's sales and the lift over chance."""
    return pairs_in_baskets(latest_transactions(scan_table(spark, source, "sale_txn"), ["product_id"]).where("product_id IS NOT NULL"))


def benchmark_prices(purchases: DataFrame) -> DataFrame:
    """Each hub's unit cost beside the median of the hubs that bought the same product in its country and quarter."""
    market = ["country_name", "product_id", "unit_type", "quarter"]
    usd = F.col("net_amount") / F.col("currency_exchange_rate")
    hubs = purchases.withColumn("quarter", F.to_date(F.date_trunc("quarter", "transaction_date"))).groupBy(*market, "user_id").agg(
        F.sum("quantity").alias("quantity"), (F.sum(usd) / F.sum("quantity")).alias("unit_cost_usd"))
    others = Window.partitionBy(*market)  # a row per hub
    compared = hubs.select("*", F.count(F.lit(1)).over(others).alias("hub_count"), F.median("unit_cost_usd").over(others).alias("typical_cost_usd"))
    return compared.withColumn("overspend_usd", (F.col("unit_cost_usd") - F.col("typical_cost_usd")) * F.col("quantity"))


def purchase_price_benchmark(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """What each hub pays per unit of a product, and how much it overspends against its country's hubs that quarter."""
    columns = ["country_name", "product_id", "unit_type", "user_id", "transaction_date", "net_amount", "quantity", "currency_exchange_rate"]
    rows = latest_transactions(scan_table(spark, source, "purchase_txn"), columns)
    return benchmark_prices(rows.where("transaction_date IS NOT NULL AND product_id IS NOT NULL AND net_amount IS NOT NULL "
                                       "AND quantity > 0 AND currency_exchange_rate > 0"))


SERIES = ["country_name", "category_id"]
#: Months ahead that are forecast, and the lengths of the past that a forecast may be the mean of.
AHEAD = 3
LENGTHS = (3, 6, 12, 24)
#: Past starts, in months before the forecast, at which the lengths are tried.
TRIALS = (3, 6, 9)


def monthly_sales(rows: DataFrame) -> DataFrame:
    """Quantity sold per country, category and month."""
    lines = latest_transactions(rows, [*SERIES, "transaction_date", "quantity"])
    return (lines.na.drop(subset=[*SERIES, "transaction_date"]).where("quantity > 0")
            .groupBy(*SERIES, month_start("transaction_date").alias("month")).agg(F.sum("quantity").alias("quantity")))


def forecast(history: DataFrame, first: _dt.date) -> DataFrame:
    """The quantity of each of the ``AHEAD`` months from ``first``, for every series of monthly sales.

    A forecast is the mean of the latest months. How many is learned: each length is tried at
    earlier starts, where the outcome is known, and the one with the smallest error over all
    series is used. Months without sales count as 0.
    """
    ago = F.months_between(F.lit(first), F.col("month")).cast("int")  # 1: the month before
    within = lambda low, high: F.coalesce(F.sum(F.when(ago.between(low, high), F.col("quantity"))), F.lit(0.0))
    mean = lambda start, length: (within(start + 1, start + length) / length).alias(f"mean_{start}_{length}")
    series = history.groupBy(*SERIES).agg(*(mean(start, length) for start in (0, *TRIALS) for length in LENGTHS),
                                          *(within(m, m).alias(f"sold_{m}") for m in range(1, max(TRIALS) + 1)))
    error = lambda length: sum(F.abs(F.col(f"mean_{start}_{length}") - F.col(f"sold_{m}")) for start in TRIALS for m in range(start - AHEAD + 1, start + 1))
    errors = series.agg(*(F.sum(error(length)).alias(str(length)) for length in LENGTHS)).first()
    best = min(LENGTHS, key=lambda length: errors[str(length)] or 0.0)
    months = F.explode(F.sequence(F.lit(first), F.add_months(F.lit(first), AHEAD - 1), F.expr("INTERVAL 1 MONTH")))
    return series.select(*SERIES, months.alias("month"), F.col(f"mean_0_{best}").alias("forecast_quantity"))


def demand_forecast(spark: SparkSession, source: TableSource | str, first: _dt.date = _dt.date(2023, 4, 1)) -> DataFrame:
    """Forecast sales per country and product category for three months, beside what was sold then.

    Only rows dated before ``first`` are learned from; later revisions of a sale change no forecast.
    """
    rows = scan_table(spark, source, "sale_txn")
    expected = forecast(monthly_sales(rows.where(F.col("transaction_date") < F.lit(f"{first} 00:00:00").cast("timestamp_ntz"))), first)
    sold = monthly_sales(rows).withColumnRenamed("quantity", "sold")
    return expected.join(sold, [*SERIES, "month"], "left").select(
        *SERIES, "month", "forecast_quantity", F.coalesce("sold", F.lit(0.0)).alias("actual_quantity"))
