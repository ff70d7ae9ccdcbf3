"""Nearest neighbours of many query vectors, by products of quantised tiles.

Queries and vectors meet in tiles. Both are rounded to 8-bit integers with a scale each, and
one matrix product gives the distances of all rounded pairs. By the triangle inequality a
true distance differs from that by at most the two rounding errors, so most pairs are ruled
out for certain; the others are computed anew from the original vectors. Every task keeps a
heap per query, and the tasks' heaps are merged. The result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agriledger.session import work_dir

NEAREST = 10
#: Vectors of a tile, and bytes of query vectors that are sent to the tasks at once.
TILE = 2048
BLOCK_BYTES = 16 << 20
#: Columns in which products of 8-bit integers add up exactly in single precision.
EXACT = 1024


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rounded vectors (whole numbers up to 127), their scales and their rounding errors."""
    scale = np.abs(x).max(1) / 127
    rounded = np.rint(x / scale[:, None])
    return rounded.astype(np.int8), scale, np.sqrt(((x - rounded * scale[:, None]) ** 2).sum(1))


class Tiles:
    """A block of queries with the nearest vectors seen so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, nearest: int) -> None:
        self.ids, self.queries, self.nearest = ids, queries.astype(np.float64), nearest
        self.rounded, self.scale, self.error = quantise(self.queries)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]

    def distances(self, rounded: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """Distances between all rounded queries and vectors."""
        product = np.zeros((len(self.ids), len(rounded)))
        for low in range(0, rounded.shape[1], EXACT):
            part = slice(low, low + EXACT)
            product += self.rounded[:, part].astype(np.float32) @ rounded[:, part].astype(np.float32).T
        lengths = [(r.astype(np.float64) ** 2).sum(1) * s * s for r, s in ((self.rounded, self.scale), (rounded, scale))]
        product *= -2 * self.scale[:, None] * scale
        product += lengths[0][:, None] + lengths[1]
        return np.sqrt(np.maximum(product, 0, out=product), out=product)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare a tile of vectors with all queries."""
        vectors = vectors.astype(np.float64)
        rounded, scale, error = quantise(vectors)
        about = self.distances(rounded, scale)
        doubt = (self.error[:, None] + error) * (1 + 1e-6) + 1e-6 * about
        worst = np.array([-heap[0][0] if len(heap) == self.nearest else np.inf for heap in self.heaps])
        about[self.ids[:, None] == ids] = np.inf  # rows of the query itself, however many, take no place
        if about.shape[1] >= self.nearest:
            worst = np.minimum(worst, np.partition(about + doubt, self.nearest - 1, axis=1)[:, self.nearest - 1])
        query, vector = np.nonzero(about - doubt <= worst[:, None])
        for low in range(0, len(query), 1 << 14):
            q, v = query[low:low + (1 << 14)], vector[low:low + (1 << 14)]
            exact = np.sqrt(((self.queries[q] - vectors[v]) ** 2).sum(1))
            for i, distance, found in zip(q.tolist(), exact.tolist(), ids[v].tolist()):
                if found != self.ids[i]:
                    (heappush if len(self.heaps[i]) < self.nearest else heappushpop)(self.heaps[i], (-distance, -found))

    def result(self) -> pa.RecordBatch:
        rows = [(i, -v, -d) for i, heap in zip(self.ids.tolist(), self.heaps) for d, v in heap]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
            (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def search(ids: np.ndarray, queries: np.ndarray, nearest: int) -> Callable:
    """The nearest vectors of a partition to every query of a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, any_rows = Tiles(ids, queries, nearest), False
        for batch in batches:
            for low in range(0, batch.num_rows, TILE):
                part = batch.slice(low, TILE)
                tiles.add(part["vec_id"].to_numpy(), matrix(part["embedding"], queries.shape[1]))
                any_rows = True
        if any_rows:
            yield tiles.result()
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """Each query's nearest vectors by Euclidean distance.

    Both tables need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (the distance in double precision), ties to the smaller vec_id.
    Vectors that are null, empty or zero, or that hold null or non-finite numbers, take no
    part, nor do rows without vec_id; vectors of other lengths than a query's are not
    compared with it. A vector is no neighbour of a query with its own vec_id. Repeated
    rows are neighbours each; of queries with one vec_id, one counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    spark, schema = vectors.sparkSession, "query_id long, vec_id long, score double"
    vectors, queries = (t.select("vec_id", "embedding").where(usable) for t in (vectors, queries))
    path = work_dir(spark, "neighbours", fresh=True)
    spark.createDataFrame([], schema).write.parquet(path)
    for row in queries.groupBy(F.size("embedding").alias("width")).count().orderBy("width").collect():
        width, blocks = row["width"], row["count"] * row["width"] * 8 // BLOCK_BYTES + 1
        alike = F.size("embedding") == width
        for number in range(blocks):
            block = (queries.where(alike & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number))
                     .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).toArrow().combine_chunks())
            if block.num_rows:
                # Written block by block, so that the driver never holds more than one.
                vectors.where(alike).mapInArrow(
                    search(block["vec_id"].to_numpy(), matrix(block["embedding"].combine_chunks(), width), nearest),
                    schema).write.mode("append").parquet(path)
    found = spark.read.schema(schema).parquet(path)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest rows of ``embeddings`` to every row whose vec_id is divisible by 100."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
