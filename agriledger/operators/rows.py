"""Row-level operators: projection, tagging, routing by a limit, conditional updates, samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agriledger.functions.scalars import USD_LIMIT
from agriledger.operators.latest import quoted

CLEAN, ANOMALY, REJECTED = "clean", "anomaly", "rejected"


def route(columns: Sequence[str], limit: float = USD_LIMIT) -> Column:
    """``clean`` when every value is <= limit, ``anomaly`` when every value is above it,
    ``rejected`` otherwise (a null value, or values on both sides)."""
    cols = [F.col(c) for c in columns]
    all_clean = cols[0] <= limit
    all_over = cols[0] > limit
    for c in cols[1:]:
        all_clean = all_clean & (c <= limit)
        all_over = all_over & (c > limit)
    return (F.when(all_clean, F.lit(CLEAN)).when(all_over, F.lit(ANOMALY))
            .otherwise(F.lit(REJECTED)))


def split_threshold(df: DataFrame, columns: Sequence[str], limit: float = USD_LIMIT,
                    route_column: str = "route") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split into clean, anomaly and rejected rows by ``limit`` on all of ``columns``."""
    routed = df.withColumn(route_column, route(columns, limit))
    parts = [routed.where(F.col(route_column) == r).drop(route_column) for r in (CLEAN, ANOMALY, REJECTED)]
    return parts[0], parts[1], parts[2]


def update_where(df: DataFrame, condition: Column, values: Mapping[str, object]) -> DataFrame:
    """Overwrite columns on rows where ``condition`` holds; a null condition changes nothing."""
    cond = F.coalesce(condition, F.lit(False))
    return df.withColumns({
        k: F.when(cond, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(k))
        for k, v in values.items()})


def sample_rows(df: DataFrame, n: int = 1, seed: int = 0, by: str | None = None,
                columns: list[str] | None = None) -> DataFrame:
    """``n`` rows drawn uniformly without replacement, repeatable for a seed (per ``by`` group).

    Every row draws a number from the seed and its content, and the ``n`` smallest win.
    Identical rows are counted first; the smallest of as many draws as there are copies are
    then drawn directly, so each copy has its own chance and a block of copies costs no
    more than one row. ``columns`` are returned (default: all); all columns tell rows apart.

    Only digests and counts of rows are shuffled. The winners' rows are fetched afterwards,
    by a second read of ``df`` that keeps nothing else.
    """
    from pyspark.sql import Window

    names = columns or df.columns
    marked = df.select("*", row_digest(df).alias("__digest"))
    groups = ["__digest", *([F.col(by).alias("__by")] if by else [])]
    rows = (marked.groupBy(*groups).agg(F.count(F.lit(1)).alias("__copies"))
            .withColumn("__content", F.xxhash64(F.lit(seed), "__digest")))
    # The k-th smallest of c uniform draws, by way of the gaps between them.
    draws = F.explode(F.sequence(F.lit(1), F.least(F.col("__copies"), F.lit(n)).cast("int"))).alias("__draw")
    uniform = lambda i: (F.pmod(F.xxhash64("__content", i), F.lit(1 << 53)) + 0.5) / float(1 << 53)
    drawn = F.aggregate(F.sequence(F.lit(1), F.col("__draw")), F.lit(0.0),
                        lambda total, i: total - F.log(uniform(i)) / (F.col("__copies") - i + 1))
    rows = rows.select("*", draws).withColumn("__key", drawn)
    order = ["__key", "__digest", "__draw"]
    if by:
        rank = F.row_number().over(Window.partitionBy("__by").orderBy(*order))
        rows = rows.withColumn("__rank", rank).where(F.col("__rank") <= n)
    else:
        rows = rows.orderBy(*order).limit(n)
    won = rows.groupBy("__digest").agg(F.count(F.lit(1)).alias("__times"))
    # Without groups there are at most n winners.
    found = marked.select("__digest", *names).join(won if by else F.broadcast(won), "__digest").dropDuplicates(["__digest"])
    return found.select(*names, F.explode(F.sequence(F.lit(1), F.col("__times").cast("int"))).alias("__time")).select(*names)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row: equal rows have equal digests, so a shuffle that looks for
    copies carries 32 bytes a row and no long texts. Every value is written with its length
    before it and a null as ``-``, so no two different rows are written alike."""
    parts = []
    for field in df.schema.fields:
        value = F.col(quoted(field.name))
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            value = value + F.lit(0.0)  # -0.0 equals 0.0
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every different row of ``df``: rows that differ elsewhere only stay apart.
    Digests tell the rows apart, so no other column is shuffled."""
    return df.select(*columns, row_digest(df).alias("__row")).distinct().drop("__row")


def sort_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Ascending sort on several columns, nulls last (for exports; the jobs never need order)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in columns])


def head(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``keys`` order (a top-n: each partition keeps only ``n``)."""
    return df.orderBy(*[F.col(k).asc() for k in keys]).limit(n)
