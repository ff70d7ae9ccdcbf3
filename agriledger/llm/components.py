"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriledger.session import work_dir


def stage(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder in the cluster's shared folder and read them back.

    This cuts the lineage: work before it is not repeated, also after executors are lost.
    Shuffle files of stages before stay on disk until the driver's JVM collects the plans that
    they belong to. A driver with little to do may not collect for long, so it is asked to.
    """
    spark.sparkContext._jvm.System.gc()
    path = work_dir(spark, name, fresh=True)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def small_batches(spark: SparkSession, size: int = 8 << 20) -> None:
    """Hand rows to Python in batches of at most ``size`` bytes, or fewer where the session says so.

    A worker holds a batch several times over: as it came, as strings and as what is made of it.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(name).rstrip("b")) > size:
        spark.conf.set(name, size)


def components(spark: SparkSession, links: DataFrame, name: str = "components") -> DataFrame:
    """The component of every linked node: ``node`` and ``root``, its smallest member.

    ``links`` has two columns of one sortable type, the linked nodes. Each turn first links
    the larger neighbours of every node to its smallest neighbour, then its smaller ones;
    stars around the smallest members remain after about as many turns as the logarithm of
    the longest chain. Nodes with any number of links are joined, never gathered in a list.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    edges = stage(spark, edges, name)
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
                    .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))))
        edges = stage(spark, small.distinct(), name)
