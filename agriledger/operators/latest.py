"""Revision handling: keep the latest row per key, drop the oldest version, first row per key.

Keeping the latest row is a window partitioned by the key, one shuffle on the key;
``row_number() == 1`` lets Spark insert a ``WindowGroupLimit`` that already keeps one
row per key inside each input partition before the shuffle, so repeated revisions and
duplicates do not travel. Dropping the oldest version and the first row per key are
grouped aggregates (joined back for the former), which combine inside each partition
before their shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def latest_order(order: Sequence[str], tie_break: Sequence[str] = ()) -> str:
    """SQL sort list, descending with nulls first, for "sorts last ascending with nulls last"."""
    return ", ".join(f"{quoted(c)} DESC NULLS FIRST" for c in list(order) + list(tie_break))


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that sorts last by ``order`` ascending with nulls
    after all values, so a null wins.

    Rows that tie on ``order`` are decided by the ``tie_break`` columns (default:
    every other column, in column order), the greatest winning, so the result
    never depends on input order or partitioning. Null is a key value of its own.
    The window is written as SQL text so that a wide row costs one call to build.
    """
    if tie_break is None:
        used = set(keys) | set(order)
        tie_break = [c for c in df.columns if c not in used]
    rank = "__latest_rank"
    window = (f"row_number() OVER (PARTITION BY {', '.join(quoted(k) for k in keys)} "
              f"ORDER BY {latest_order(order, tie_break)}) AS {rank}")
    return df.selectExpr("*", window).where(f"{rank} = 1").drop(rank)


def latest_rows(df: DataFrame, keys: Sequence[str], version: str = "version") -> DataFrame:
    """All rows of each key at its highest version; a null version counts as highest.

    The highest version is a grouped aggregate joined back, so a key with very many rows is
    combined in every partition and split by adaptive execution's skew-join handling.
    """
    rank = F.coalesce(F.col(version), F.lit(2 ** 63 - 1))
    named = [F.col(k).alias(f"__key_{k}") for k in keys]
    highest = df.groupBy(*named).agg(F.max(rank).alias("__highest"))
    same = [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys]
    return df.join(highest, [*same, rank == F.col("__highest")], "left_semi")


def drop_oldest_version(df: DataFrame, key: str = "transaction_id",
                        version: str = "version", keep: str = "newer") -> DataFrame:
    """For a key having any version above 1, remove its rows at its smallest version.

    {1,2,3} leaves {2,3}; {1,2} leaves {2}; {1} stays; a lone {2} leaves nothing.
    Rows with a null key or a null version are kept and do not count toward the
    minimum. Not idempotent: applying it twice removes another version.
    With ``keep="max"`` only the rows at each key's highest version are kept instead
    (idempotent, and a lone {2} stays).
    """
    # The versions to remove are a grouped aggregate (combined in every partition before the
    # shuffle) with a row per revised key only, so the side that rows are checked against grows
    # with the revisions and not with the table. Adaptive execution broadcasts it while it is
    # small and splits a key that holds a large share of the rows.
    lo, hi, k = "__min_version", "__max_version", "__bound_key"
    bounds = (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(k))
              .agg(F.min(version).alias(lo), F.max(version).alias(hi)))
    if keep == "max":
        return df.join(bounds.where(f"{lo} < {hi}"), (F.col(key) == F.col(k)) & (F.col(version) < F.col(hi)), "left_anti")
    return df.join(bounds.where(f"{hi} > 1"), (F.col(key) == F.col(k)) & (F.col(version) == F.col(lo)), "left_anti")


def first_per_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per key holding the smallest non-null ``value`` (null when all are null)."""
    return df.groupBy(*keys).agg(F.min(value).alias(value))
