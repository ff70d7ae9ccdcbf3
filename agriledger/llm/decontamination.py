"""Training documents that hold test items of a benchmark, also edited ones.

Test items are cut into passages, and every run of three words in a passage is a seed. Seeds
are counted in all documents. The rare ones join parts of documents with passages, and the
words of both are aligned (Smith-Waterman), so that copies with words changed, left out or
put in still score high. Common seeds serve only passages that have too few rare ones.

Documents are read twice, however large the benchmark is: to count the seeds, and to fetch
the parts in which a chosen one occurs. All else are joins that grow with these parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agriledger.llm.components import small_batches, stage
from agriledger.llm.words import batches_of, hash_words, shingles

#: Words of a seed.
SEED_WORDS = 3
#: Words of a passage at most; longer items are cut into several.
PASSAGE = 200
#: Words of a part of a document; every copy of up to half as many words is whole in one.
PART = 600
#: A seed that occurs in at most so many places of all documents is rare.
RARE = 1000
#: Share of a passage's seeds, the rarest first, that are used even if they are not rare.
ALWAYS = 0.5
#: Least alignment score as a share of the passage's words.
LEAST = 0.4
#: Documents are sifted with a Bloom filter of 2 ** SIEVE_BITS bits at most (32 MB).
SIEVE_BITS = 28
#: The filter's probes take the bits of a hash from these places on.
PROBES = (0, 12, 24, 36)
#: Bits that one row of the filter holds while Spark makes it.
ROW_BITS = 1 << 15


def pieces(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces of ``length`` words that overlap by half: text number, start and end."""
    step, sizes = length // 2, np.diff(offsets)
    counts = np.where(sizes > 0, np.maximum(-(-(sizes - step) // step), 1), 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = offsets[owner] + step * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    return owner, start, np.minimum(start + length, offsets[owner + 1])


def lists(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.ListArray:
    """One list per range of ``values``; ranges may overlap."""
    ends = np.concatenate([[0], np.cumsum(end - start)])
    at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], end - start)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[at].view(np.int64)))


def cut_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of test items with their words and seeds."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        for part in batches_of(texts):
            words, offsets = hash_words(texts[part])
            grams, cuts = shingles(words, offsets, SEED_WORDS)
            owner, start, end = pieces(offsets, PASSAGE)
            first = cuts[owner] + start - offsets[owner]
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"].take(pa.array(owner + part.start)), lists(words, start, end),
                 lists(grams, first, first + np.maximum(end - start - SEED_WORDS + 1, 1))], ["item_id", "own", "seeds"])


def sieve_of(seeds: DataFrame) -> tuple[np.ndarray, int]:
    """A Bloom filter of the hashes in ``gram``, and how many bits of a hash a probe takes.

    The more seeds, the larger the filter, up to its bound; a fuller one only lets more through.
    """
    bits = min(SIEVE_BITS, max(15, (64 * seeds.count()).bit_length()))
    probes = seeds.select(F.explode(F.array(*(F.shiftrightunsigned(F.shiftleft("gram", p), 64 - bits) for p in PROBES))).alias("bit"))
    rows = probes.groupBy(F.floor(F.col("bit") / ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(F.col("bit") % ROW_BITS).alias("bits"))
    table = np.zeros(((1 << bits) // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row in rows.toLocalIterator():
        table[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel(), bits


def sift(table: np.ndarray, bits: int, grams: np.ndarray) -> np.ndarray:
    """Places of the hashes that may be seeds."""
    places = np.arange(len(grams))
    for probe in PROBES:
        bit = (grams[places] << np.uint64(probe)) >> np.uint64(64 - bits)
        places = places[(table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
    return places


def count_seeds(table: np.ndarray, bits: int) -> Callable:
    """How often each hash that may be a seed occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in batches_of(texts):
                grams, _ = shingles(*hash_words(texts[part]), SEED_WORDS)
                found, times = np.unique(grams[sift(table, bits, grams)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["gram", "times"])
    return run


def fetch_parts(table: np.ndarray, bits: int) -> Callable:
    """The parts of documents that may hold a seed: their words, the seeds and their places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in batches_of(texts):
                words, offsets = hash_words(texts[part])
                grams, cuts = shingles(words, offsets, SEED_WORDS)
                places = sift(table, bits, grams)
                owner, start, end = pieces(offsets, PART)
                first = cuts[owner] + start - offsets[owner]
                low = np.searchsorted(places, first)
                high = np.searchsorted(places, first + np.maximum(end - start - SEED_WORDS + 1, 1))
                held = np.flatnonzero(high > low)
                owner, start, end, first, low, high = (x[held] for x in (owner, start, end, first, low, high))
                at = lists(places, low, high)
                inside = at.values.to_numpy() - np.repeat(first, high - low)
                rows = batch.select(["doc_id", "text_key"]).take(pa.array(owner + part.start))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, lists(words, start, end), lists(grams[places], low, high),
                     pa.ListArray.from_arrays(at.offsets, pa.array(inside))], ["doc_id", "text_key", "words", "gram", "at"])
    return run


def align(passages: list[np.ndarray], windows: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of pairs of word sequences, all pairs at once.

    A common word counts 1; a differing, missing or additional one counts -1.
    """
    rows, columns = max(map(len, passages)), max(map(len, windows))
    a, b = np.zeros((len(passages), rows), np.uint64), np.ones((len(windows), columns), np.uint64)
    for table, texts in ((a, passages), (b, windows)):
        for line, words in zip(table, texts):
            line[:len(words)] = words
    score, best, step = np.zeros((len(a), columns + 1), np.int32), np.zeros(len(a), np.int32), np.arange(columns + 1, dtype=np.int32)
    for i in range(rows):
        new = np.maximum(score - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], score[:, :-1] + np.where(b == a[:, i, None], 1, -1))
        score = np.maximum.accumulate(new + step, axis=1) - step
        best = np.maximum(best, score.max(1))
    return best


def score_pairs(least: float) -> Callable:
    """Align each passage with the words around its seeds; keep scores of at least ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = []
            for i, (low, high, own, words) in enumerate(zip(*(batch[c] for c in ("low", "high", "own", "words")))):
                own, words = (x.values.to_numpy().view(np.uint64) for x in (own, words))
                slack = len(own) // 4 + 4
                window = words[max(low.as_py() - slack, 0):high.as_py() + len(own) + slack]
                if np.isin(own, window).sum() >= least * len(own):  # else no alignment can reach the score
                    likely.append((len(own), i, own, window))
            likely.sort(key=lambda pair: pair[:2])
            for start in range(0, len(likely), 512):
                lengths, rows, owns, windows = zip(*likely[start:start + 512])
                score = align(owns, windows) / np.array(lengths)
                good = score >= least
                found = batch.select(["doc_id", "text_key", "item_id"]).take(pa.array(np.array(rows)[good]))
                yield pa.RecordBatch.from_arrays([*found.columns, pa.array(score[good])], [*found.schema.names, "score"])
    return run


def leaks(docs: DataFrame, benchmark: DataFrame, least: float) -> DataFrame:
    """``doc_id``, ``text_key`` (``xxhash64(text)``), ``item_id`` and ``score`` of every leak."""
    spark = docs.sparkSession
    small_batches(spark)
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    passages = stage(spark, items.mapInArrow(cut_items, "item_id long, own array<long>, seeds array<long>")
                     .withColumn("passage", F.monotonically_increasing_id()), "benchmark-leaks")
    seeds = passages.select("passage", F.posexplode("seeds").alias("place", "gram"))
    docs = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    times = (docs.select("text").mapInArrow(count_seeds(*sieve_of(seeds.select("gram").distinct())), "gram long, times long")
             .groupBy("gram").agg(F.sum("times").alias("times")))
    rank = F.percent_rank().over(Window.partitionBy("passage").orderBy("times"))
    chosen = stage(spark, seeds.join(times, "gram").withColumn("rank", rank)
                   .where((F.col("times") <= RARE) | (F.col("rank") <= ALWAYS)).select("gram", "passage", "place"), "benchmark-leaks")
    parts = stage(spark, docs.mapInArrow(
        fetch_parts(*sieve_of(chosen.select("gram").distinct())),
        "doc_id long, text_key long, words array<long>, gram array<long>, at array<long>")
        .withColumn("part", F.monotonically_increasing_id()), "benchmark-leaks")
    shift = F.col("at") - F.col("place")
    pairs = (parts.select("part", F.inline(F.arrays_zip("gram", "at"))).join(chosen, "gram")
             .groupBy("part", "passage").agg(F.min(shift).alias("low"), F.max(shift).alias("high")))
    return (pairs.join(parts.drop("gram", "at"), "part").join(passages.drop("seeds"), "passage")
            .select("doc_id", "text_key", "item_id", "low", "high", "own", "words")
            .mapInArrow(score_pairs(least), "doc_id long, text_key long, item_id long, score double"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST) -> DataFrame:
    """Pairs of documents and test items that they hold: ``doc_id``, ``item_id``, ``score``.

    ``score`` is the alignment score as a share of the item's words (of its best passage, if
    it is long), from ``least`` to 1. A pair has one row, however often it occurs, also in
    repeated rows. Null and wordless texts match nothing; an empty table on either side gives
    an empty result. Other columns are ignored.
    """
    return leaks(docs, benchmark, least).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST) -> DataFrame:
    """``docs`` without the documents that hold a test item; all columns and other rows are kept."""
    found = leaks(docs, benchmark, least).select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).distinct()
    found = stage(docs.sparkSession, found, "benchmark-leaks")  # so that Spark knows its size and can spare the texts a shuffle
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_doc"]) & (F.xxhash64(docs["text"]) == found["_key"]), "left_anti")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The items of ``benchmark`` that rows of ``documents`` hold, also edited."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
