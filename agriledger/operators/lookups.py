"""Lookups that label fact rows from small dimensions without multiplying them.

A dimension is first reduced to one row per key. Adaptive execution broadcasts it when its
measured size allows that, and joins by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriledger.operators.latest import first_per_key

def hub_branch(users: DataFrame) -> DataFrame:
    """One branch per hub: the smallest non-null branch of its rows (null when none)."""
    return first_per_key(users.select("user_id", "branch"), ["user_id"], "branch")


def franchise_access_email(access: DataFrame) -> DataFrame:
    """One access email per franchisee text: the smallest non-null email (null when none)."""
    return first_per_key(access.select("franchisee", "email"), ["franchisee"], "email")


def attach_branch(df: DataFrame, users: DataFrame, user_column: str = "user_id",
                  unknown: str = "Unknown") -> DataFrame:
    """Add ``branch`` by the row's user id (compared as text); ``Unknown`` when the user is
    not in the dimension, null when the user's branch is null. Row count is unchanged."""
    branches = hub_branch(users).select(
        F.col("user_id").cast("string").alias("__branch_user"), "branch",
        F.lit(True).alias("__branch_found"))
    joined = df.join(branches,
                     F.col(user_column) == F.col("__branch_user"), "left")
    return (joined.withColumn("branch", F.when(F.col("__branch_found").isNull(), F.lit(unknown))
                              .otherwise(F.col("branch")))
            .drop("__branch_user", "__branch_found"))


def attach_access_email(df: DataFrame, access: DataFrame, franchisee_column: str = "franchisee") -> DataFrame:
    """Add ``email``, the franchisee's access email (exact text match), null when absent.
    Filters nothing and never multiplies rows."""
    emails = franchise_access_email(access).select(
        F.col("franchisee").alias("__access_franchisee"), "email")
    joined = df.join(emails,
                     F.col(franchisee_column) == F.col("__access_franchisee"), "left")
    return joined.drop("__access_franchisee")
