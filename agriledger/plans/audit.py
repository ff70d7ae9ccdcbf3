"""Checks run before and around the jobs: source schema and dirt counts, revision audit,
random spot checks and the daily extract."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriledger.functions.scalars import month_start, to_usd
from agriledger.operators.rows import row_digest, sample_rows
from agriledger.operators.union import union_all
from agriledger.schemas import COMMON_NAMES, TRANSACTION_TABLES
from agriledger.sources.tables import (MissingColumnsError, TableSource, as_source, column_problems,
                                       conform, day_range, previous_day, scan_table)


def _load(spark: SparkSession, source: TableSource | str, table: str) -> DataFrame:
    return as_source(source).load(spark, table)


def schema_report(df: DataFrame, table: str) -> DataFrame:
    """One row of checks for a raw source: declared columns missing or unconvertible, rows,
    duplicate rows, rows with a null date or version, rows with a null or non-positive rate
    (null where the column is absent).

    Rows are grouped once on their digest, so the duplicate count and the dirt counts come
    from one narrow shuffle that carries each distinct row once with its number of copies.
    """
    missing = len(column_problems(df, table))
    date, version, rate = (F.col(c) for c in ("transaction_date", "version", "currency_exchange_rate"))
    checks = {"null_date_rows": ("transaction_date", date.isNull()), "null_version_rows": ("version", version.isNull()),
              "bad_rate_rows": ("currency_exchange_rate", rate.isNull() | (rate <= 0))}
    flags = {name: bad for name, (column, bad) in checks.items() if column in df.columns}
    copies = (df.select(row_digest(df).alias("__row"), *[bad.alias(name) for name, bad in flags.items()])
              .groupBy("__row", *flags).agg(F.count(F.lit(1)).alias("__copies")))

    def rows_where(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("__copies"))), F.lit(0)).cast("long")

    counted = copies.agg(
        rows_where(F.lit(True)).alias("row_count"), F.count(F.lit(1)).alias("__distinct"),
        *[(rows_where(F.col(name)) if name in flags else F.lit(None).cast("long")).alias(name) for name in checks])
    return counted.select(
        F.lit(table).alias("source_table"), F.lit(missing).cast("long").alias("missing_columns"), "row_count",
        (F.col("row_count") - F.col("__distinct")).alias("duplicate_rows"), *checks)


def source_schema_check(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Checks of all seven transaction sources, one row each."""
    return union_all([schema_report(_load(spark, source, t), t) for t in TRANSACTION_TABLES])


def require_sources(spark: SparkSession, source: TableSource | str, tables: list[str]) -> None:
    """Stop before any write when a source lacks a declared column (checked on schemas only)."""
    problems = {t: column_problems(_load(spark, source, t), t) for t in tables}
    bad = {t: p for t, p in problems.items() if p}
    if bad:
        raise MissingColumnsError(f"sources fail the schema check: {bad}")


def version_sets(df: DataFrame, table: str) -> DataFrame:
    """How many transactions carry each set of versions (``1,2,3``; ``null`` last)."""
    per_txn = df.groupBy("transaction_id").agg(
        F.array_sort(F.collect_set("version")).alias("versions"),
        F.max(F.col("version").isNull()).alias("has_null"))
    listed = F.concat_ws(",", F.transform("versions", lambda v: v.cast("string")))
    version_set = (F.when(F.size("versions") == 0, F.lit("null"))
                   .when(F.col("has_null"), F.concat(listed, F.lit(",null")))
                   .otherwise(listed))
    return (per_txn.select(version_set.alias("version_set"))
            .groupBy("version_set").agg(F.count(F.lit(1)).alias("transaction_count"))
            .select(F.lit(table).alias("source_table"), "version_set", "transaction_count"))


def version_audit(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """Revision audit of all seven sources."""
    return union_all([version_sets(conform(_load(spark, source, t), t, ["transaction_id", "version"]), t)
                      for t in TRANSACTION_TABLES])


def spot_check_sample(spark: SparkSession, source: TableSource | str, n: int = 1, seed: int = 42) -> DataFrame:
    """``n`` random rows of each source (common columns), repeatable for a seed."""
    parts = []
    for t in TRANSACTION_TABLES:
        picked = sample_rows(conform(_load(spark, source, t), t), n, seed, columns=COMMON_NAMES)
        parts.append(picked.select(F.lit(t).alias("source_table"), *COMMON_NAMES))
    return union_all(parts)


def daily_extract(spark: SparkSession, source: TableSource | str, as_of: _dt.date | None = None) -> DataFrame:
    """Rows dated on the day before ``as_of`` (default: the run date) from all seven sources,
    with their common columns; only that day is read from each source."""
    day = previous_day(as_of)
    parts = []
    for t in TRANSACTION_TABLES:
        rows = conform(_load(spark, source, t), t, COMMON_NAMES).where(day_range("transaction_date", day))
        parts.append(rows.select(F.lit(t).alias("source_table"), *COMMON_NAMES))
    return union_all(parts)


# A month's mean rate this far from the hub's overall mean (as a fraction) is flagged.
RATE_DRIFT_LIMIT = 0.10


def rate_drift(spark: SparkSession, source: TableSource | str, limit: float = RATE_DRIFT_LIMIT) -> DataFrame:
    """Exchange-rate drift per hub and month over the rows of all seven sources.

    For each hub (``user_id``) and month: rows, rows with a missing or non-positive rate,
    the mean of the positive rates, the hub's mean over all months, the relative drift
    (month mean / hub mean - 1), and whether it exceeds ``limit`` in either direction.
    Undated rows are left out. The sources are reduced to one row per hub and month first;
    the hub's mean comes from its monthly sums.
    """
    rows = union_all([conform(_load(spark, source, t), t, ["user_id", "transaction_date", "currency_exchange_rate"])
                      for t in TRANSACTION_TABLES])
    rate = F.col("currency_exchange_rate")
    good = F.when(rate > 0, rate)
    monthly = (rows.where(F.col("transaction_date").isNotNull())
               .groupBy("user_id", month_start("transaction_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("rows"), F.count(good).alias("good_rows"), F.sum(good).alias("rates")))
    hub = Window.partitionBy("user_id")
    joined = monthly.select(
        "user_id", "month", "rows", (F.col("rows") - F.col("good_rows")).alias("bad_rate_rows"),
        F.when(F.col("good_rows") > 0, F.col("rates") / F.col("good_rows")).alias("mean_rate"),
        F.when(F.sum("good_rows").over(hub) > 0,
               F.sum("rates").over(hub) / F.sum("good_rows").over(hub)).alias("hub_mean_rate"))
    drift = F.when(F.col("hub_mean_rate") != 0, F.col("mean_rate") / F.col("hub_mean_rate") - 1)
    return joined.select(
        "user_id", "month", "rows", "bad_rate_rows", "mean_rate", "hub_mean_rate", drift.alias("drift"),
        F.coalesce(F.abs(drift) > limit, F.lit(False)).alias("flagged"))


# The amount each source reports, and the module it stands for.
REPORTED = {
    "sale_txn": ("Sale", "net_amount"), "machine_rent_txn": ("Machinery Rental", "net_amount"),
    "advisory_txn": ("Advisory", "amount"), "purchase_txn": ("Purchase", "net_amount"),
    "processing_txn": ("Processing", "production_cost"), "machine_purchase_txn": ("Machinery Purchase", "total_amount"),
    "expense_txn": ("Expense", "total_amount")}


def restatement(amounts: DataFrame) -> DataFrame:
    """Monthly USD sums as first reported and as of the latest version, per module and hub.

    ``amounts`` holds distinct source rows. They are summed per transaction, version, hub and
    month before the window that finds each transaction's first and latest version, so it
    never holds a transaction's single rows. A null version counts as the latest.
    """
    keys = ["transaction_category", "user_id", "month"]
    sums = (amounts.groupBy(*keys, "transaction_id", F.coalesce("version", F.lit(2 ** 63 - 1)).alias("version"))
            .agg(F.sum("usd").alias("usd")))
    versions = Window.partitionBy("transaction_category", "transaction_id")
    ranked = sums.select("*", F.min("version").over(versions).alias("first"), F.max("version").over(versions).alias("latest"))
    is_first, is_latest = F.col("version") == F.col("first"), F.col("version") == F.col("latest")
    return ranked.where(is_first | is_latest).groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(is_first, F.col("usd"))), F.lit(0.0)).alias("first_usd"),
        F.coalesce(F.sum(F.when(is_latest, F.col("usd"))), F.lit(0.0)).alias("latest_usd"),
        F.count_distinct(F.when(F.col("first") < F.col("latest"), F.col("transaction_id"))).alias("revised_transactions"))


def revision_restatement(spark: SparkSession, source: TableSource | str) -> DataFrame:
    """How far later revisions moved each hub's monthly amounts from what was first reported."""
    parts = []
    for table, (module, amount) in REPORTED.items():
        rows = scan_table(spark, source, table)
        parts.append(rows.select(
            F.lit(module).alias("transaction_category"), "user_id", month_start("transaction_date").alias("month"),
            "transaction_id", "version", to_usd(amount, "currency_exchange_rate").alias("usd"),
            row_digest(rows).alias("row")).distinct())
    return restatement(union_all(parts))
