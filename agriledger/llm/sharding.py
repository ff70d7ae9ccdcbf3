"""Shards of near-equal size that keep copies of a text together.

Groups of equal texts are indivisible. They are packed into bins of a fixed capacity by
best-fit decreasing: the largest group first, each into the bin whose remaining room is the
tightest that still holds it. Open bins stand in a balanced tree ordered by their room.

A corpus has far more groups than one machine can sort, but few different sizes, once sizes
are rounded to about three digits. What is packed is how many groups there are of each size;
every group then finds its bin by its number among those of its size.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriledger.llm.components import stage
from agriledger.llm.numbering import number_rows

SHARDS = 8
#: Sizes between a power of two and the next that groups are told apart by.
STEPS = 512


class Rooms:
    """A balanced search tree (a treap) of open bins, ordered by (room, bin)."""

    def __init__(self) -> None:
        self.root = None

    def _split(self, node: tuple | None, key: tuple) -> tuple:
        """Parts with keys below ``key``, and from it."""
        if node is None:
            return None, None
        rank, here, left, right = node
        if here < key:
            low, high = self._split(right, key)
            return (rank, here, left, low), high
        low, high = self._split(left, key)
        return low, (rank, here, high, right)

    def _merge(self, low: tuple | None, high: tuple | None) -> tuple | None:
        if low is None or high is None:
            return low or high
        if low[0] > high[0]:
            return low[0], low[1], low[2], self._merge(low[3], high)
        return high[0], high[1], self._merge(low, high[2]), high[3]

    def add(self, room: int, number: int) -> None:
        low, high = self._split(self.root, (room, number))
        rank = crc32(b"%d" % number)
        self.root = self._merge(self._merge(low, (rank, (room, number), None, None)), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            return None
        found = high
        while found[2] is not None:
            found = found[2]
        _, rest = self._split(high, (found[1][0], found[1][1] + 1))
        self.root = self._merge(low, rest)
        return found[1]


def fill_bins(classes: list[tuple[int, int]], capacity: int) -> list[list[tuple[int, int]]]:
    """Best-fit decreasing for many items of few sizes.

    ``classes`` are pairs of a size and its number of items. Returns for each class the bins that
    its items go to, with how many go there. Once an item is in the tightest bin, that bin is the
    tightest for the next one of its size too, so it takes as many as it holds at once. An item
    larger than ``capacity`` gets a bin of its own.
    """
    rooms, runs, used = Rooms(), [[] for _ in classes], 0
    for i in sorted(range(len(classes)), key=lambda i: (-classes[i][0], i)):
        size, left = classes[i]
        while left:
            room, number = rooms.take(size) or (max(capacity, size), used)
            used += number == used
            count = min(left, room // size)
            runs[i].append((number, count))
            left -= count
            rooms.add(room - count * size, number)
    return runs


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of every single item."""
    return [runs[0][0] for runs in fill_bins([(size, 1) for size in sizes], capacity)]


def even_bins(classes: list[tuple[int, int]], count: int) -> list[list[tuple[int, int]]]:
    """``count`` bins of near-equal size: the least capacity at which that many are enough.

    Items larger than an even share first take a bin each.
    """
    left, own, first = [n for _, n in classes], [[] for _ in classes], 0
    rest = sum(size * n for size, n in classes)
    for i in sorted(range(len(classes)), key=lambda i: -classes[i][0]):
        while left[i] and first < count - 1 and classes[i][0] * (count - first) > rest:
            own[i].append((first, 1))
            rest, left[i], first = rest - classes[i][0], left[i] - 1, first + 1
    if not any(left):
        return own
    remaining = [(size, n) for (size, _), n in zip(classes, left)]
    largest = max(size for size, n in remaining if n)
    low, high = -(-rest // (count - first)) - 1, -(-rest // (count - first)) + largest
    best = fill_bins(remaining, high)
    while high - low > max(1, rest >> 20):
        middle = (low + high) // 2
        tried = fill_bins(remaining, middle)
        if max(number for runs in tried for number, _ in runs) < count - first:
            high, best = middle, tried
        else:
            low = middle
    return [mine + [(first + number, n) for number, n in runs] for mine, runs in zip(own, best)]


def size_class(size: F.Column, steps: int) -> F.Column:
    """``size`` rounded up to one of ``steps`` values between a power of two and the next."""
    width = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(size)) - F.lit(steps.bit_length() - 1), F.lit(0)))
    return (F.ceil(size / width) * width).cast("long")


def shard(spark: SparkSession, docs: DataFrame, shards: int = SHARDS, steps: int = STEPS) -> DataFrame:
    """The shard of every document, equal texts together and sizes near equal.

    Returns ``doc_id``, ``size`` (bytes of the text in UTF-8, plus 1), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (the place in the shard, from 0 without gaps). A null
    text has size 1, and null texts are one group. Repeated rows are copies like others.
    A group larger than an even share fills a shard of its own, and the others share the
    rest evenly. An empty table gives an empty result.
    """
    sized = stage(spark, docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64("text").alias("key")), "shards")
    groups = stage(spark, sized.groupBy("key").agg(size_class(F.sum("size"), steps).alias("class")), "shards")
    classes = [(r["class"], r["count"]) for r in groups.groupBy("class").count().orderBy("class").collect()]
    ranges = []
    for (size, _), runs in zip(classes, even_bins(classes, shards)):
        low = 0
        for number, count in runs:
            ranges.append((size, low, low + count, number))
            low += count
    places = F.broadcast(spark.createDataFrame(ranges, "of_class long, low long, high long, shard int"))
    inside = (F.col("class") == F.col("of_class")) & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high"))
    placed = number_rows(groups, "class", ["key"], "number").join(places, inside).select("key", "shard")
    return number_rows(sized.join(placed, "key").select("doc_id", "size", "text_crc32", "shard"), "shard", ["doc_id", "text_crc32", "size"], "slot")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All ``documents`` dealt into eight shards of near-equal bytes."""
    dealt = shard(spark, spark.read.parquet(f"{tables}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
