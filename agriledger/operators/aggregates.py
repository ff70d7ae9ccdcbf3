"""Grouped measures with the ledger's null rules.

Groups with a null key are dropped before grouping, and a sum over only nulls
is 0 rather than null. Every aggregate here is partial-then-final in Spark, so
a hot hub is combined inside each input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agriledger.functions.scalars import scaled_sum


def group_sum(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
              digits: int | None = None) -> DataFrame:
    """Sums per group; null-key rows dropped; an all-null sum is 0.

    With ``digits``, values already rounded to that many decimals are summed exactly.
    """
    measures = [(scaled_sum(c, digits) if digits is not None
                 else F.coalesce(F.sum(c), F.lit(0.0))).alias(c) for c in columns]
    return df.na.drop(subset=list(keys)).groupBy(*keys).agg(*measures)


def total(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Grand total of a column as one row; 0 when all values are null."""
    return df.agg(F.coalesce(F.sum(column), F.lit(0.0)).alias(name or f"total_{column}"))


def value_counts(df: DataFrame, column: str, name: str = "row_count") -> DataFrame:
    """Rows per non-null value, largest first."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.desc(name), F.asc(column)))


def module_counts(frames: dict[str, DataFrame], label: str = "module") -> DataFrame:
    """Row and column count of each frame, one row per name (a load check)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias(label), "row_count",
                     F.lit(len(df.columns)).cast("long").alias("column_count"))
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_zscore(df: DataFrame, keys: Sequence[str], column: str, name: str = "z_score",
                 measured: Column | None = None) -> DataFrame:
    """Sample z-score (n - 1) of ``column`` within each group of ``keys``.

    The mean and deviation are a grouped aggregate joined back on the keys,
    rather than a window over the whole group, so a group holding a third of the
    rows is still reduced partially in every input partition; the small side of
    the join is broadcast at run time only when its measured size is small.
    Groups of one row or of equal values give a null score.

    ``df`` is needed twice, for the statistics and for the scores. If it is itself an
    aggregate, Spark computes it once and reuses its shuffle, provided that both sides read
    the same columns of it; ``measured``, an expression equal to ``column`` that mentions the
    others, sees to that.
    """
    mean, dev = "__group_mean", "__group_stddev"
    stats = df.groupBy(*keys).agg(*(f(column if measured is None else measured).alias(c) for f, c in ((F.avg, mean), (F.stddev_samp, dev))))
    joined = df.join(stats, on=list(keys), how="left")
    z: Column = F.when(F.col(dev) != 0, (F.col(column) - F.col(mean)) / F.col(dev))
    return joined.withColumn(name, z).drop(mean, dev)
