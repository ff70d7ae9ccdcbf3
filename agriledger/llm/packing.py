"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one window; what is left to place are the pieces
that do not fill a window alone. Their lengths form a histogram of bounded size. All
shallow combinations of lengths that fill a window are listed, and a non-negative least
squares fit tells how often to repeat each so that together they use up the histogram.
Repeat counts are rounded down, and what remains is packed greedily. The plan depends on
the histogram alone; Spark then deals every piece its place by its number among its equals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agriledger.llm.components import small_batches, stage
from agriledger.llm.numbering import number_rows
from agriledger.llm.tokens import WORD_BPE, encoder, tokenizer_path
from agriledger.llm.words import batches_of

WINDOW = 2048
#: The id that ends every document.
END = 1
#: Length classes a window is divided into, and pieces a listed combination has at most.
CLASSES = 128
DEPTH = 3


def tokenise(tokenizer: str, window: int, end: int) -> Callable:
    """Cut every document's ids into pieces of ``window`` ids and a rest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stop = np.array([end], "<u4").tobytes()
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in batches_of(texts, 1 << 20):
                ids = [found + stop for found in encoder(tokenizer).encode(texts[part])]
                rows, starts, pieces = [], [], []
                for i, found in enumerate(ids):
                    for start in range(0, len(found), window * 4):
                        rows.append(part.start + i)
                        starts.append(start // 4)
                        pieces.append(found[start:start + window * 4])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(rows)), pa.array(starts, pa.int64()),
                    pa.array([len(p) // 4 for p in pieces], pa.int64()),
                    pa.array([len(ids[i - part.start]) // 4 for i in rows], pa.int64()), pa.array(pieces, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end: int = END) -> DataFrame:
    """The documents' tokens in pieces of at most ``window``: ``doc_id``, ``start`` (the
    document's ids before the piece), ``length``, ``doc_tokens`` and ``ids`` (little-endian
    unsigned 32-bit integers). Every document ends with the id ``end``; a null or empty text
    has that one only.
    """
    small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        tokenise(tokenizer, window, end), "doc_id long, start long, length long, doc_tokens long, ids binary")


def combinations(classes: int, depth: int) -> np.ndarray:
    """All ways to fill ``classes`` with at most ``depth`` whole numbers, as counts of each."""
    found = []

    def extend(parts: list[int], room: int) -> None:
        if room == 0:
            found.append(np.bincount(parts, minlength=classes + 1))
        elif len(parts) < depth:
            last = len(parts) == depth - 1
            for part in range(room if last else 1, min(room, parts[-1] if parts else room) + 1):
                extend([*parts, part], room - part)

    extend([], classes)
    return np.array(found, float)[:, 1:].T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x`` of no negative entries that brings ``a @ x`` closest to ``b`` (active sets)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(4 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[active] = 0
        if slope.max() <= 1e-9 * max(1.0, b.max()):
            break
        active[slope.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (best <= 0)
            if not below.any():
                x = best
                break
            step = np.min(x[below] / np.maximum(x[below] - best[below], 1e-300))
            x = x + step * (best - x)
            active &= x > 1e-12
            x[~active] = 0
            if not active.any():
                break
    return x


def plan(histogram: np.ndarray, depth: int = DEPTH) -> list[tuple[np.ndarray, int]]:
    """Combinations (pieces of each length class) and repeats that use up ``histogram``."""
    left, out = histogram.astype(np.int64), []
    ways = combinations(len(left), depth)
    repeats = non_negative_least_squares(ways, left.astype(float))
    for way in np.argsort(-repeats):
        parts = ways[:, way].astype(np.int64)
        times = min(int(repeats[way] + 1e-6), int((left[parts > 0] // parts[parts > 0]).min()))
        if times > 0:
            out.append((parts, times))
            left = left - parts * times
    while left.any():
        parts, room = np.zeros_like(left), len(left)
        for length in range(len(left), 0, -1):
            fit = min(left[length - 1], room // length)
            parts[length - 1], room = fit, room - fit * length
        times = int((left[parts > 0] // parts[parts > 0]).min())
        out.append((parts, times))
        left = left - parts * times
    return out


def pack(spark: SparkSession, pieces: DataFrame, window: int = WINDOW, classes: int = CLASSES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their places in sequences of ``window``.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to ``window``) and keeps its other
    columns. It is read twice: pass a written table. Offsets have no gaps and start at 0.
    """
    width = -(-window // classes)
    kinds = -(-window // width)
    sized = pieces.withColumn("_class", F.ceil(F.col("length") / width).cast("int"))
    histogram = np.zeros(kinds, np.int64)
    for row in sized.groupBy("_class").count().collect():
        histogram[row["_class"] - 1] = row["count"]
    ranges, used, sequence = [], np.zeros(kinds, np.int64), 0
    for parts, times in plan(histogram):
        for kind in np.flatnonzero(parts):
            count = int(parts[kind])
            ranges.append((int(kind) + 1, int(used[kind]), int(used[kind]) + count * times, count, sequence))
            used[kind] += count * times
        sequence += times
    places = F.broadcast(spark.createDataFrame(ranges, "class int, low long, high long, each long, first long"))
    numbered = number_rows(sized, "_class", ["doc_id", "start", "length"], "_number")
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("_class"), "_number")
              .rowsBetween(Window.unboundedPreceding, -1))
    inside = (F.col("_class") == F.col("class")) & (F.col("_number") >= F.col("low")) & (F.col("_number") < F.col("high"))
    return (numbered.join(places, inside)
            .withColumn("sequence_id", F.col("first") + F.floor((F.col("_number") - F.col("low")) / F.col("each")))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``
    and ``offset``. Null texts count as empty; repeated rows are packed each.
    """
    pieces = token_pieces(docs, tokenizer or tokenizer_path(WORD_BPE))
    written = stage(spark, pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "packing")
    return pack(spark, written)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(spark, spark.read.parquet(f"{tables}/documents.parquet"))
