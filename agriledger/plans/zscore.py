"""Z-score outliers of hub transactions from stacked workbook exports.

Workbook rows are totalled per (hub user, day, transaction id); each total is
scored against its user's mean and sample standard deviation, and totals more
than three deviations away are flagged. The per-user statistics are a grouped
aggregate joined back, so a user holding a large share of the rows is still
reduced in every input partition before any shuffle (see
:func:`~agriledger.operators.aggregates.group_zscore`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriledger.functions.scalars import exceeds
from agriledger.operators.aggregates import group_zscore
from agriledger.schemas import struct_of
from agriledger.sources.tables import TableSource, scan_table
from agriledger.sources.workbooks import read_workbooks

TOTAL_KEYS = ["user_name", "date_of_transaction", "transaction_id"]
Z_LIMIT = 3.0
#: What the exports call each column; files written from the stacked table have its own names.
HEADINGS = {
    "user_name": ["User", "user_name"],
    "date_of_transaction": ["Date of Transaction", "date_of_transaction"],
    "transaction_id": ["Transaction ID", "transaction_id"],
    "usd_net_amount": ["USD Net Amount", "usd_net_amount"],
}


def transaction_totals(rows: DataFrame) -> DataFrame:
    """Line count and USD total per (user, day, transaction); rows with a null key are dropped;
    ``count`` counts non-null amounts and ``sum`` is 0 when there are none."""
    keyed = rows.select(*TOTAL_KEYS, "usd_net_amount").na.drop(subset=TOTAL_KEYS)
    return keyed.groupBy(*TOTAL_KEYS).agg(
        F.count("usd_net_amount").alias("count"),
        F.coalesce(F.sum("usd_net_amount"), F.lit(0.0)).alias("sum"))


def flag_outliers(totals: DataFrame, limit: float = Z_LIMIT) -> DataFrame:
    """Totals whose sample z-score within their user exceeds ``limit`` in absolute value."""
    both = F.when(F.col("count") >= 0, F.col("sum"))  # always the sum; it lets the totals be computed once
    scored = group_zscore(totals, ["user_name"], "sum", "z_score", both)
    return scored.where(exceeds("z_score", limit)).select(*TOTAL_KEYS, "count", "sum", "z_score")


def first_in_key_order(anomalies: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` anomalies by user, day and transaction id (the printed report)."""
    return anomalies.orderBy(*[F.asc(c) for c in TOTAL_KEYS]).limit(n)


def workbook_rows(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """The stacked workbook rows stored as a table."""
    return scan_table(spark, source, "usd_workbook_rows")


def read_workbook_folder(spark: SparkSession, folder: str, summary: bool = False) -> DataFrame:
    """Stack the first sheet of every workbook in a folder, aligned by heading (see
    :func:`~agriledger.sources.workbooks.read_workbooks`)."""
    return read_workbooks(spark, folder, struct_of("usd_workbook_rows", list(HEADINGS)), HEADINGS, summary)


def zscore_transaction_totals(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Line count and USD total of every workbook transaction."""
    return transaction_totals(workbook_rows(spark, source))


def zscore_anomalies(spark: SparkSession, source: TableSource | str, limit: float = Z_LIMIT) -> DataFrame:
    """Workbook transactions more than ``limit`` sample deviations from their user's mean."""
    return flag_outliers(transaction_totals(workbook_rows(spark, source)), limit)


def top_zscore_anomalies(spark: SparkSession, source: TableSource | str, n: int = 5) -> DataFrame:
    """The first five anomalies in key order."""
    return first_in_key_order(zscore_anomalies(spark, source), n)


def workbook_zscore_anomalies(spark: SparkSession, folder: str, limit: float = Z_LIMIT) -> DataFrame:
    """Anomalies straight from a folder of workbook exports."""
    return flag_outliers(transaction_totals(read_workbook_folder(spark, folder)), limit)
