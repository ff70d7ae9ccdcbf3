"""Taking in a folder of workbook exports: load the sound ones, set the others aside, report on each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriledger.plans.zscore import TOTAL_KEYS, flag_outliers, read_workbook_folder, transaction_totals
from agriledger.session import work_dir
from agriledger.sources.sinks import TableTarget, as_target, write_replace

ROWS_TABLE, ASIDE_TABLE = "workbook_rows", "workbooks_set_aside"


def take_in_workbooks(spark: SparkSession, folder: str, target: TableTarget | str | None = None) -> DataFrame:
    """Load the workbooks of ``folder`` and report on each.

    The rows of all workbooks with every heading replace the table ``workbook_rows``; the names
    of the others, each with what it lacks, replace ``workbooks_set_aside``. None of their rows
    is loaded. Without ``target`` both tables go to a fresh folder under the shared checkpoint folder.

    Returns a row per workbook: ``workbook`` (its file name without the ending), ``format``,
    ``missing_heading``, ``sheet_rows``, ``loaded_rows``, ``usd_total`` and ``anomalies``, the number
    of its transactions whose total is an outlier among all loaded ones of the same hub user.
    """
    store = as_target(target or work_dir(spark, "workbook_intake", fresh=True))
    staged = work_dir(spark, "workbook_intake", fresh=True)  # every workbook is decoded once
    read_workbook_folder(spark, folder, summary=True).write.parquet(staged)
    decoded = spark.read.parquet(staged)
    files = decoded.where("sheet_rows is not null").select("workbook", "missing_heading", "sheet_rows")
    write_replace(decoded.where("sheet_rows is null").drop("missing_heading", "sheet_rows"), store, ROWS_TABLE)
    write_replace(files.where("missing_heading is not null"), store, ASIDE_TABLE)

    loaded = store.read(spark, ROWS_TABLE)
    totals = loaded.groupBy("workbook").agg(F.count(F.lit(1)).alias("loaded_rows"), F.sum("usd_net_amount").alias("usd_total"))
    flagged = flag_outliers(transaction_totals(loaded)).select(*TOTAL_KEYS)
    anomalies = (loaded.select("workbook", *TOTAL_KEYS).distinct().join(flagged, TOTAL_KEYS, "left_semi")
                 .groupBy("workbook").agg(F.count(F.lit(1)).alias("anomalies")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return files.join(totals, "workbook", "left").join(anomalies, "workbook", "left").select(
        F.regexp_replace("workbook", r"\.[^.]*$", "").alias("workbook"), F.regexp_extract("workbook", r"\.([^.]*)$", 1).alias("format"),
        "missing_heading", "sheet_rows", count("loaded_rows"), F.coalesce("usd_total", F.lit(0.0)).alias("usd_total"), count("anomalies"))
