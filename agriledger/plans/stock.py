"""What sold goods cost by the supply they came from, first in first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriledger.functions.scalars import month_start
from agriledger.operators.latest import latest_rows
from agriledger.operators.rows import distinct_rows
from agriledger.operators.union import union_all
from agriledger.sources.tables import TableSource, scan_table

GOODS = ["user_id", "product_id"]
#: What each kind of supply costs.
SUPPLY = {"purchase_txn": "net_amount", "machine_purchase_txn": "total_amount", "processing_txn": "production_cost"}


def moved_goods(spark: SparkSession, source: TableSource | str, table: str, amount: str) -> DataFrame:
    """Latest dated lines with a product and a quantity above 0, in millionths of a unit: user_id, product_id, day, quantity, amount."""
    needed = [*GOODS, "transaction_id", "version", "transaction_date", "quantity", amount]
    rows = latest_rows(distinct_rows(scan_table(spark, source, table), needed), ["transaction_id"])
    return rows.where("transaction_date IS NOT NULL AND product_id IS NOT NULL").select(
        *GOODS, F.to_date("transaction_date").alias("day"), F.col("quantity").cast("decimal(28,6)").alias("quantity"),
        F.col(amount).alias("amount")).where("quantity > 0")


def starts(lots: DataFrame, by: str, value: F.Column, name: str) -> DataFrame:
    """Where on the line of units each lot begins (``point``), in the order of ``by``, with ``value``
    as ``name``; and where the last one ends, with a value of nulls."""
    before = F.sum("quantity").over(Window.partitionBy(*GOODS).orderBy(by))
    placed = lots.select(*GOODS, (before - F.col("quantity")).alias("point"), value.alias(name))
    kind = placed.schema[name].dataType.simpleString()
    ends = lots.groupBy(*GOODS).agg(F.sum("quantity").alias("point")).withColumn(name, F.from_json(F.lit("{}"), kind))
    return placed.unionByName(ends)


def match_units(supplied: DataFrame, sold: DataFrame) -> DataFrame:
    """Cost of the units sold per hub, product and month, the n-th one sold being the n-th supplied.

    Supply and sales are laid along one line of units, each reduced to a lot a day or a month
    first. Between two neighbouring beginnings all units share one lot and one month, so a
    single pass in order of the line finds every unit's cost, without joining lots to sales.
    """
    lots = supplied.groupBy(*GOODS, "day").agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    months = sold.groupBy(*GOODS, month_start("day").alias("month")).agg(
        F.sum("quantity").alias("quantity"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("booked_cost"))
    unit_cost = F.struct((F.col("amount") / F.col("quantity").cast("double")).alias("unit_cost"))
    line = starts(lots, "day", unit_cost, "lot").unionByName(
        starts(months, "month", F.struct("month", "booked_cost"), "sale"), allowMissingColumns=True)
    points = line.groupBy(*GOODS, "point").agg(F.max("lot").alias("lot"), F.max("sale").alias("sale"))
    order = Window.partitionBy(*GOODS).orderBy("point")
    units = points.select(*GOODS, (F.lead("point").over(order) - F.col("point")).alias("units"),
                          F.last("lot", True).over(order)["unit_cost"].alias("unit_cost"), F.last("sale", True).over(order).alias("sale"))
    return units.where("sale.month IS NOT NULL").groupBy(*GOODS, F.col("sale.month").alias("month")).agg(
        F.sum("units").cast("double").alias("sold_quantity"),
        F.coalesce(F.sum(F.when(F.col("unit_cost").isNotNull(), F.col("units"))).cast("double"), F.lit(0.0)).alias("costed_quantity"),
        F.coalesce(F.sum(F.col("units").cast("double") * F.col("unit_cost")), F.lit(0.0)).alias("fifo_cost"),
        F.max("sale.booked_cost").alias("booked_cost"))


def fifo_cost_of_goods(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Cost of goods sold per hub, product and month from actual supply, beside the booked cost.

    Money stays in local currency. One day's supply is one lot at its average cost. Units sold
    beyond all supply have no cost; a unit may be supplied after it is sold.
    """
    supplied = union_all([moved_goods(spark, source, table, amount) for table, amount in SUPPLY.items()])
    return match_units(supplied.where("amount IS NOT NULL"), moved_goods(spark, source, "sale_txn", "cogs_amount"))
