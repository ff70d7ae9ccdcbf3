"""Stacking unlike tables into one sparse wide table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; a column a frame lacks is null; columns in first-seen order."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_to_template(frames: Sequence[DataFrame], columns: Sequence[str],
                      types: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Union by name onto ``columns`` (typed nulls where every frame lacks one); columns
    outside the template are kept after it, in first-seen order."""
    stacked = union_all(frames)
    types = types or {}
    head = [F.col(c) if c in stacked.columns else F.lit(None).cast(types.get(c, T.StringType())).alias(c)
            for c in columns]
    rest = [F.col(c) for c in stacked.columns if c not in set(columns)]
    return stacked.select(*head, *rest)
