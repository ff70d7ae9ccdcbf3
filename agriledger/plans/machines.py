"""Demand for rental machines: how many are out at once, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriledger.functions.scalars import month_start
from agriledger.operators.latest import latest_rows
from agriledger.sources.tables import TableSource, scan_table

DEMAND_KEYS = ["user_id", "category_id", "month"]


def rentals(rows: DataFrame) -> DataFrame:
    """When each machine went out and came back (the latter exclusive), one row per machine of
    the latest version of every transaction. A missing end is the start plus the rented hours;
    rows whose times stay unknown or enclose no time are left out."""
    latest = latest_rows(rows.distinct(), ["transaction_id"])
    planned = F.expr("start_date_time + make_dt_interval(0, 0, 0, round(rent_hour * 3600, 6))")
    timed = latest.select("user_id", "category_id", F.col("start_date_time").alias("out"),
                          F.coalesce("end_date_time", planned).alias("back"))
    return timed.where(F.col("back") > F.col("out"))


def demand(rented: DataFrame) -> DataFrame:
    """Rentals, peak number of machines out at once and machine hours per hub, category and month.

    A rental is cut at the month ends. Going out counts +1 and coming back -1; changes at the
    same instant are summed before the running total, so a machine returned as another leaves
    does not overlap it, and a busy hub's window holds one row per distinct instant of a month.
    """
    last = F.to_date(F.expr("back - INTERVAL '0.000001' SECOND"))
    monthly = rented.withColumn("month", F.explode(F.sequence(
        month_start("out"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))))
    start = F.greatest("out", F.col("month").cast("timestamp_ntz"))
    end = F.least("back", F.add_months("month", 1).cast("timestamp_ntz"))
    cut = monthly.select(*DEMAND_KEYS, start.alias("start"), end.alias("end"))
    hours = F.expr("CAST(CAST(end - start AS INTERVAL SECOND) AS DECIMAL(18, 6)) / 3600").cast("double")
    changes = cut.select(*DEMAND_KEYS, F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("rentals"), hours.alias("hours")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("rentals"),
                 F.lit(0.0).alias("hours")))).alias("event")).select(*DEMAND_KEYS, "event.*")
    instants = changes.groupBy(*DEMAND_KEYS, "at").agg(*[F.sum(c).alias(c) for c in ("change", "rentals", "hours")])
    out_now = F.sum("change").over(Window.partitionBy(*DEMAND_KEYS).orderBy("at"))
    return instants.withColumn("out_now", out_now).groupBy(*DEMAND_KEYS).agg(
        F.sum("rentals").alias("rentals"), F.max("out_now").alias("peak_machines"),
        F.sum("hours").alias("machine_hours"))


def machine_rental_demand(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Peak machines out at once and rented hours per hub, machine category and month."""
    return demand(rentals(scan_table(spark, source, "machine_rent_txn")))
