"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def number_rows(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``: numbers from 0, without gaps, within each value of ``group``.

    A group is dealt into parts by a hash of ``order``; parts are counted, numbered inside
    and shifted by what lies before them, so no group has to pass through one task. Rows
    that agree in ``order`` take neighbouring numbers. ``rows`` is read twice: pass a table.
    """
    parts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy("_group").orderBy("_before").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_before")).agg(F.count("*").alias("n"))
              .withColumn("_shift", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (dealt.withColumn("_inside", inside)
            .join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_before")))
            .withColumn(name, F.col("_inside") + F.col("_shift")).select(*rows.columns, name))
