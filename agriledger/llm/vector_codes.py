"""Short codes for vectors: product quantisation in whole numbers, the same on every machine.

Components become integers, vectors are cut into equal parts, and every part is replaced by
the nearest entry of a codebook for its place. Distances come from matrix products that are
exact: integers are broken into limbs so small that products of limbs, summed over a part,
stay below 2**53 and double precision holds them; the limbs' products are put together again
in 64-bit integers. No rounding means that ties and codebooks never depend on how Spark deals
the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Steps that a unit of a component is divided into.
SCALE = 256
#: Largest integer that a component may become; squared distances then fit 64 bits up to 8,000 components.
LARGEST = 1 << 24
#: Vectors that are compared with the codebooks at once.
TILE = 4096


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as sums of limbs times powers of 2**bits, lowest first; the last has the sign."""
    out = []
    while len(values) and max(-int(values.min()), int(values.max())) >= 1 << bits:
        out.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*out, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of ``a`` and the transpose of ``b``, both of 64-bit integers.

    A limb has so many bits that a whole row's products of limbs add up below 2**53. The
    result is right whenever it fits 64 bits.
    """
    bits = (53 - int(a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, left in enumerate(limbs(a, bits)):
        for j, right in enumerate(limbs(b, bits)):
            total += (left @ right.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``part``, the first nearest entry of ``book`` and its squared distance."""
    distance = exact_products(part, book)
    distance *= -2
    distance += (book * book).sum(1)
    code = distance.argmin(1)
    return code, distance[np.arange(len(part)), code] + (part * part).sum(1)


def integers(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as whole numbers: (vector, part, place in the part)."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(column), parts, -1)


def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, TILE):
            yield batch.slice(low, TILE)


def sum_members(books: np.ndarray) -> Callable:
    """Per part and entry, the number and the sum of the vectors that are nearest to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for tile in tiles(batches):
            for p, (part, book) in enumerate(zip(integers(tile["embedding"], len(books)).transpose(1, 0, 2), books)):
                code, _ = nearest_entries(part, book)
                order = np.argsort(code, kind="stable")
                used, first = np.unique(code[order], return_index=True)
                sums[p, used] += np.add.reduceat(part[order], first)
                counts[p] += np.bincount(code, minlength=len(book))
        yield from member_rows(counts, sums)
    return run


def member_rows(counts: np.ndarray, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    part, entry = np.nonzero(counts)
    if len(part):
        found = sums[part, entry]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(counts[part, entry]),
             pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * sums.shape[2]), pa.array(found.ravel()))],
            ["part", "entry", "n", "total"])


def merge_members(shape: tuple[int, int, int]) -> Callable:
    """Add up what several tasks found for the same entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(shape[:2], np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            at = batch["part"].to_numpy(), batch["entry"].to_numpy()
            np.add.at(counts, at, batch["n"].to_numpy())
            np.add.at(sums, at, batch["total"].flatten().to_numpy().reshape(-1, shape[2]))
        yield from member_rows(counts, sums)
    return run


def assign(books: np.ndarray) -> Callable:
    """Every vector's code and squared distance from what the code stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in tiles(batches):
            codes, error = np.empty((tile.num_rows, len(books)), np.uint8), np.zeros(tile.num_rows, np.int64)
            for p, (part, book) in enumerate(zip(integers(tile["embedding"], len(books)).transpose(1, 0, 2), books)):
                codes[:, p], away = nearest_entries(part, book)
                error += away
            text, width = codes.tobytes().hex(), 2 * len(books)
            rest = [c for c, name in zip(tile.columns, tile.schema.names) if name != "embedding"]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array([text[i:i + width] for i in range(0, len(text), width)], pa.string()), pa.array(error)],
                [*(name for name in tile.schema.names if name != "embedding"), "code", "error"])
    return run


def usable_vectors(vectors: DataFrame, parts: int) -> tuple[DataFrame, int]:
    """The rows that can be coded, and their common length (0 if there are none)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    first = rows.select("vec_id", F.size("embedding").alias("width")).orderBy(F.col("vec_id").asc_nulls_last(), "width").first()
    width = first["width"] if first else 0
    return rows.where(F.size("embedding") == width), width


def learn_codebooks(vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, place) for vectors of one ``width``.

    They start as the vectors with the smallest ids. In every round each entry moves to the
    mean of the parts nearest to it, rounded down; entries that nothing is near to stay.
    """
    start = vectors.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    books = np.ascontiguousarray(integers(start["embedding"].combine_chunks(), parts).transpose(1, 0, 2))
    schema = "part int, entry int, n long, total array<long>"
    for _ in range(rounds):
        found = (vectors.select("embedding").mapInArrow(sum_members(books), schema)
                 .repartition("part", "entry").mapInArrow(merge_members(books.shape), schema).toArrow())
        total = found["total"].combine_chunks().flatten().to_numpy().reshape(-1, width // parts)
        books[found["part"].to_numpy(), found["entry"].to_numpy()] = total // found["n"].to_numpy()[:, None]
    return books


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """A code for every vector, two hexadecimal digits a part (so at most 256 ``entries``).

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Returns ``vec_id``, ``code``, ``error`` (squared distance between the vector and what its
    code stands for, in steps of 1/256), ``label_error`` (``error`` summed over the rows
    of a label, null being one label) and ``codebooks_sha256`` (of all entries' components in
    decimal, joined by commas).

    Vectors that are null or empty, or that hold null or non-finite numbers, are left out, and
    so are those whose length ``parts`` does not divide or differs from that of the smallest
    vec_id. Components beyond 65,536 count as 65,536; a label's sum beyond 64 bits is null. Repeated rows are coded each, and each
    counts in the means. A null vec_id comes after all others. An empty table gives none.
    """
    rows, width = usable_vectors(vectors.select("vec_id", "embedding", "label"), parts)
    if not width:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    books = learn_codebooks(rows, width, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    label = rows.schema["label"].dataType.simpleString()
    coded = rows.select("vec_id", "label", "embedding").mapInArrow(
        assign(books), f"vec_id long, label {label}, code string, error long")
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return (coded.join(sums, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes for all rows of ``embeddings``."""
    return encode_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
