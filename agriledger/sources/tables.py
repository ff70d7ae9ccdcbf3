"""Reading the raw hub tables.

A *source* says where tables live: a folder of Parquet tables, a JDBC
database, or the Spark catalog. Every read goes through :func:`scan_table`,
which checks the columns a job needs against the declared schema and casts
them, so Parquet column pruning and predicate pushdown still reach the scan
(casts to the type already stored are removed by the optimizer).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agriledger.schemas import SOURCE_COLUMNS, TRANSACTION_TABLES


class MissingColumnsError(ValueError):
    """A source lacks a column a job needs, or holds it in a type that cannot be converted."""


class TableSource:
    """Where the raw tables live."""

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        raise NotImplementedError


@dataclass(frozen=True)
class ParquetFolder(TableSource):
    """A folder holding one Parquet table (file or folder) per name: ``<root>/<table>.parquet``."""

    root: str

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(f"{self.root.rstrip('/')}/{table}.parquet")


@dataclass(frozen=True)
class CatalogDatabase(TableSource):
    """Tables registered in the Spark catalog, optionally under a database (with a table prefix)."""

    database: str | None = None
    prefix: str = ""

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        name = f"{self.prefix}{table}"
        return spark.table(f"{self.database}.{name}" if self.database else name)


@dataclass(frozen=True)
class JdbcDatabase(TableSource):
    """A JDBC database, read through ``connections`` at once.

    The transaction tables are cut by ranges of ``transaction_id``, whose smallest and largest
    values the database is asked for first. ``partitioning`` maps a table to another column, or
    to all options of a parallel read (``partitionColumn``, ``lowerBound``, ``upperBound``,
    ``numPartitions``); with None its table is read through one connection."""

    url: str
    properties: dict = field(default_factory=dict)
    prefix: str = ""
    partitioning: dict = field(default_factory=dict)
    connections: int = 16

    def read(self, spark: SparkSession, **options: object) -> DataFrame:
        return spark.read.format("jdbc").options(url=self.url, **{**self.properties, **options}).load()

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        name = f"{self.prefix}{table}"
        ways = self.partitioning.get(table, "transaction_id" if table in TRANSACTION_TABLES else None)
        if isinstance(ways, str):
            bounds = self.read(spark, query=f"SELECT MIN({ways}) AS low, MAX({ways}) AS high FROM {name}")
            ways = range_options(bounds, ways, self.connections)
        return self.read(spark, dbtable=name, **(ways or {}))


def range_options(bounds: DataFrame, column: str, partitions: int) -> dict[str, str]:
    """Options that let JDBC read ``column`` in up to ``partitions`` ranges of equal width.

    ``bounds`` has one row with its ``low`` and ``high`` value: whole numbers, dates or
    timestamps. Rows outside the bounds, or without a value, are read too, by the ranges at
    the ends. Where there are no two different values, there is nothing to cut.
    """
    low, high = bounds.select("low", "high").first()
    if low is None or low == high:
        return {}
    width = high - low
    steps = int(width) if not isinstance(width, _dt.timedelta) else width.days if type(low) is _dt.date else int(width.total_seconds())
    return {"partitionColumn": column, "lowerBound": str(low), "upperBound": str(high), "numPartitions": str(max(1, min(partitions, steps + 1)))}


@dataclass(frozen=True)
class FrameSource(TableSource):
    """Tables already loaded as DataFrames, by name (for composing jobs and for tests)."""

    frames: dict

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        return self.frames[table]


def as_source(source: TableSource | str) -> TableSource:
    """A folder path becomes a :class:`ParquetFolder`."""
    return ParquetFolder(source) if isinstance(source, str) else source


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def convertible(actual: T.DataType, declared: T.DataType) -> bool:
    """Whether a stored column type can be read as the declared type."""
    if actual == declared:
        return True
    if isinstance(declared, (T.LongType, T.DoubleType)):
        return isinstance(actual, _NUMERIC + (T.StringType,))
    if isinstance(declared, T.StringType):
        return isinstance(actual, _NUMERIC + (T.StringType, T.DateType, T.TimestampType,
                                               T.TimestampNTZType, T.BooleanType))
    if isinstance(declared, (T.TimestampNTZType, T.DateType)):
        return isinstance(actual, (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.BooleanType):
        return isinstance(actual, (T.BooleanType, T.StringType) + _NUMERIC)
    return False


def column_problems(df: DataFrame, table: str, columns: list[str] | None = None) -> list[str]:
    """Declared columns of ``table`` that ``df`` lacks or holds in an unconvertible type."""
    declared = SOURCE_COLUMNS[table]
    stored = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else list(declared)
    return [n for n in names if n not in stored or not convertible(stored[n], declared[n])]


def _convert_sql(column: str, actual: T.DataType, declared: T.DataType) -> str:
    """SQL text reading a stored column as its declared type (the column itself when equal)."""
    c = "`" + column.replace("`", "``") + "`"
    if isinstance(declared, T.DoubleType):
        # NaN is a missing value, as a null is (Spark would otherwise sort it above every number).
        value = c if actual == declared else f"CAST({c} AS DOUBLE)"
        return f"nanvl({value}, CAST(NULL AS DOUBLE))"
    if actual == declared:
        return c
    if isinstance(declared, (T.TimestampNTZType, T.DateType)):
        # Text dates may use '/' or '-' and one-digit months or days; bad text raises.
        stamp = (f"CAST(translate(trim({c}), '/', '-') AS TIMESTAMP_NTZ)" if isinstance(actual, T.StringType)
                 else f"CAST({c} AS TIMESTAMP_NTZ)")
        return stamp if isinstance(declared, T.TimestampNTZType) else f"CAST({stamp} AS DATE)"
    if isinstance(declared, T.LongType):
        # Truncate toward zero; text such as '2.7' is read through a double.
        return f"CAST(CAST({c} AS DOUBLE) AS BIGINT)" if isinstance(actual, T.StringType) else f"CAST({c} AS BIGINT)"
    return f"CAST({c} AS {declared.simpleString().upper()})"


def conform(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` in declared types.

    Raises :class:`MissingColumnsError` before any work is done when a column is absent
    or cannot be converted.
    """
    names = columns if columns is not None else list(SOURCE_COLUMNS[table])
    problems = column_problems(df, table, names)
    if problems:
        raise MissingColumnsError(f"{table}: missing or unconvertible columns {problems}")
    stored = {f.name: f.dataType for f in df.schema.fields}
    declared = SOURCE_COLUMNS[table]
    return df.selectExpr(*[f"{_convert_sql(n, stored[n], declared[n])} AS `{n}`" for n in names])


def scan_table(spark: SparkSession, source: TableSource | str, table: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read a whole table (or the named columns of it) in its declared types."""
    return conform(as_source(source).load(spark, table), table, columns)


def scan_distinct(spark: SparkSession, source: TableSource | str, table: str,
                  distinct_on: list[str], columns: list[str]) -> DataFrame:
    """Distinct rows over ``distinct_on``, then narrowed to ``columns`` (duplicates may remain)."""
    return scan_table(spark, source, table, distinct_on).distinct().select(*columns)


def _midnight(day: _dt.date) -> Column:
    # A zone-less literal, so the bound does not depend on the session or machine time zone.
    return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")


def year_range(column: str, year: int) -> Column:
    """``column`` in calendar ``year`` as a half-open range, which Parquet can push down."""
    return (F.col(column) >= _midnight(_dt.date(year, 1, 1))) & (
        F.col(column) < _midnight(_dt.date(year + 1, 1, 1)))


def day_range(column: str, day: _dt.date) -> Column:
    """``column`` on ``day``: midnight inclusive to the next midnight exclusive."""
    return (F.col(column) >= _midnight(day)) & (F.col(column) < _midnight(day + _dt.timedelta(days=1)))


def scan_year(spark: SparkSession, source: TableSource | str, table: str,
              columns: list[str], year: int) -> DataFrame:
    """Rows of one calendar year of ``transaction_date``."""
    needed = columns if "transaction_date" in columns else columns + ["transaction_date"]
    df = scan_table(spark, source, table, needed).where(year_range("transaction_date", year))
    return df.select(*columns)


def previous_day(as_of: _dt.date | None = None) -> _dt.date:
    """The day before ``as_of`` (default: today)."""
    return (as_of or _dt.date.today()) - _dt.timedelta(days=1)


def scan_users(spark: SparkSession, source: TableSource | str,
               columns: list[str] | None = None) -> DataFrame:
    """The hub user dimension."""
    return scan_table(spark, source, "hub_users", columns)


def read_access_list(spark: SparkSession, path: str) -> DataFrame:
    """The franchise access sheet, exported as a CSV with a header row; columns picked by name."""
    df = spark.read.option("header", True).csv(path)
    return conform(df, "franchise_access", ["franchisee", "email"])
