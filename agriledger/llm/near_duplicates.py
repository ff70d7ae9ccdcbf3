"""Near-duplicate documents: a similarity join on word n-grams.

Two texts are linked when the sets of their runs of five words have a Jaccard similarity of
at least 0.8. MinHash signatures are cut into bands; texts that agree in a whole band are
candidates, and every candidate pair is verified on the full n-gram sets. Numbers of bands
and rows follow from the wanted recall at the threshold.

Large groups stay bounded everywhere. Equal texts are one text with a number of copies. A
band's bucket is dealt into blocks, each pair of blocks is compared where it lands, and only
sums of links and one link per text to its group leave a comparison, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agriledger.llm.components import components, small_batches, stage
from agriledger.llm.words import batches_of, hash_words, mix, shingles

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.998
#: Most MinHash values a text may have; more rows a band mean fewer false candidates.
MOST_HASHES = 96
#: Texts a block holds on average; two blocks are compared in one piece of work.
BLOCK_TEXTS = 512
#: N-grams a block holds on average; long texts make blocks of fewer texts.
BLOCK_GRAMS = 1 << 18


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows a band: the most rows with which ``most`` hashes reach ``recall``.

    A pair of similarity ``s`` agrees in one of ``b`` bands of ``r`` rows with probability
    ``1 - (1 - s**r)**b``.
    """
    for rows in range(most, 0, -1):
        agree = min(similarity ** rows, 1 - 1e-12)
        bands = int(np.ceil(np.log1p(-recall) / np.log1p(-agree)))
        if bands * rows <= most:
            return bands, rows
    raise ValueError(f"{most} hashes cannot reach a recall of {recall}")


def band_hashes(grams: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per text and band; every text must have n-grams."""
    out = np.zeros((len(offsets) - 1, bands), np.uint64)
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    for k, factor in enumerate(factors):
        value = grams * factor
        value ^= value >> np.uint64(32)
        lowest = np.minimum.reduceat(value, offsets[:-1])
        band = k // rows
        out[:, band] = mix(out[:, band] + lowest + np.uint64(band + 1))
    return out


def sign(bands: int, rows: int, n: int) -> Callable:
    """Per text with words: ``words_key`` (equal for equal words in order), number of n-grams and band hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in batches_of(texts):
                words, offsets = hash_words(texts[part])
                full = np.flatnonzero(np.diff(offsets))
                if not len(full):
                    continue
                grams, ends = shingles(words, offsets, n)
                hashed = band_hashes(grams, np.append(ends[full], ends[-1]), bands, rows).view(np.int64)
                place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
                key = mix(np.add.reduceat(mix(words + mix(place.astype(np.uint64))), offsets[full])).view(np.int64)
                kept = batch.select(["doc_id", "text_key"]).take(pa.array(full + part.start))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(key), pa.array(np.diff(np.append(ends[full], ends[-1]))), pa.ListArray.from_arrays(
                        pa.array(np.arange(len(full) + 1) * bands, pa.int32()), pa.array(hashed.ravel()))],
                    ["doc_id", "text_key", "words_key", "grams", "bands"])
    return run


def similar(sets: list[np.ndarray], others: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of n-gram sets have at least this Jaccard similarity."""
    sizes, other_sizes = np.array([len(s) for s in sets]), np.array([len(s) for s in others])
    ids, place, counts = np.unique(np.concatenate(sets + others), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets) + len(others)), np.concatenate([sizes, other_sizes]))
    shared = counts[place] > 1
    place, owner = (np.cumsum(counts > 1) - 1)[place[shared]], owner[shared]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(sets), len(others)), np.float32)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        a, b = np.searchsorted(place, [low, low + 4096])
        table = np.zeros((len(sets) + len(others), int(place[b - 1]) + 1 - low), np.float32)
        table[owner[a:b], place[a:b] - low] = 1
        common += table[: len(sets)] @ table[len(sets):].T
    return common >= similarity * (sizes[:, None] + other_sizes[None] - common) - 1e-4


def roots_of(linked: np.ndarray) -> np.ndarray:
    """The smallest member of each row's connected component in a symmetric link matrix."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label[None], len(label)).min(1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def compare(n: int, similarity: float) -> Callable:
    """Link the texts of each pair of blocks; rows come sorted by bucket and blocks."""
    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("words_key")
        words, offsets = hash_words(group["text"].tolist())
        grams, ends = shingles(words, offsets, n)
        sets = [np.unique(grams[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        linked = similar(sets, sets, similarity)
        np.fill_diagonal(linked, False)
        bands = np.stack(group["bands"].to_numpy())
        block, band = group["block"].to_numpy(), int(group["band"].iloc[0])
        own = linked.copy()
        if group["low"].iloc[0] != group["high"].iloc[0]:
            own &= block[:, None] != block[None]
        for earlier in range(band):
            own &= bands[:, None, earlier] != bands[None, :, earlier]
        keys = group["words_key"].to_numpy()
        out = pd.DataFrame({"words_key": keys, "links": own.sum(1), "root": keys[roots_of(linked)]})
        return out[(out["links"] > 0) | (out["root"] != out["words_key"])]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            cuts = np.flatnonzero((batch[["bucket", "low", "high"]].diff() != 0).any(axis=1).to_numpy()[1:]) + 1
            for piece in np.split(np.arange(len(batch)), cuts):
                piece = batch.iloc[piece]
                if held and tuple(held[0][["bucket", "low", "high"]].iloc[0]) != tuple(piece[["bucket", "low", "high"]].iloc[0]):
                    yield links(pd.concat(held))
                    held = []
                held.append(piece)
        if held:
            yield links(pd.concat(held))
    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS,
                    recall: float = RECALL) -> DataFrame:
    """The class of near duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    input row: ``doc_id``, ``text_key`` (``xxhash64(text)``), ``class_id`` (the smallest
    doc_id of its class), ``links`` (how many texts with other words are similar to it),
    ``copies`` (rows with the same words) and ``stays`` (true for the class's first
    document by doc_id, then text_key). Letter case and punctuation do not count.

    A null text, or one without words, resembles nothing: its class is its own. Texts of
    fewer than ``words`` words are compared whole. Repeated rows are copies of each other,
    and all of them carry the same values. An empty table gives an empty result.
    """
    small_batches(spark)
    bands, rows = choose_bands(similarity, recall)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = stage(spark, docs.mapInArrow(
        sign(bands, rows, words), "doc_id long, text_key long, words_key long, grams long, bands array<long>"), "near-duplicates")
    first = F.struct("doc_id", "text_key")
    texts = stage(spark, signed.groupBy("words_key").agg(
        F.min(first).alias("first"), F.count("*").alias("copies"), F.first("grams").alias("grams"), F.first("bands").alias("bands")), "near-duplicates")

    # A bucket holds the texts that agree in a band. Buckets with the same members are one;
    # a pair is counted in the first band that it agrees in.
    members = texts.select("words_key", "grams", F.posexplode("bands").alias("band", "bucket"))
    held = F.xxhash64("words_key")
    buckets = (members.groupBy("band", "bucket")
               .agg(F.count("*").alias("texts"), F.sum("grams").alias("grams"), F.bit_xor(held).alias("x"), F.bit_xor(F.xxhash64(held)).alias("y"))
               .where("texts > 1").groupBy("texts", "grams", "x", "y").agg(F.min(F.struct("band", "bucket")).alias("b"))
               .select("b.*", F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("grams") / BLOCK_GRAMS)).alias("blocks")))
    block = F.pmod(held, F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    wanted = (members.join(buckets, ["band", "bucket"])
              .select("words_key", "band", "bucket", block.alias("block"), other.alias("other"))
              .select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    needed = (texts.join(wanted.select("words_key"), "words_key", "left_semi")
              .select("words_key", "bands", F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key")))
    sources = (docs.join(needed, docs["doc_id"].eqNullSafe(needed["id"]) & (docs["text_key"] == needed["key"]))
               .select("words_key", "bands", "text").dropDuplicates(["words_key"]))
    found = (wanted.join(sources, "words_key")
             .select("words_key", "text", "bands", "band", "bucket", "block", "low", "high")
             .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
             .mapInPandas(compare(words, similarity), "words_key long, links long, root long"))
    found = stage(spark, found, "near-duplicates")

    groups = components(spark, found.select("words_key", "root"), "near-duplicates")
    degree = found.groupBy("words_key").agg(F.sum("links").alias("links"))
    texts = (texts.select("words_key", "first", "copies").join(degree, "words_key", "left")
             .join(groups.withColumnRenamed("node", "words_key"), "words_key", "left")
             .withColumn("root", F.coalesce("root", "words_key")))
    heads = texts.groupBy("root").agg(F.min("first").alias("head"))
    known = signed.select("doc_id", "text_key", "words_key").join(texts.join(heads, "root"), "words_key").select(
        "doc_id", "text_key", F.col("head.doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"),
        "copies", (F.col("head") == first).alias("stays"))
    wordless = ~F.coalesce(F.regexp_like("text", F.lit(r"[\p{L}\p{M}\p{N}]")), F.lit(False))
    return known.unionByName(docs.where(wordless).select(
        "doc_id", "text_key", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links"),
        F.lit(1).cast("long").alias("copies"), F.lit(True).alias("stays")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, all columns kept.

    The document with the smallest doc_id stays; of repeated rows, one. Null and wordless
    texts all stay, but for repeated rows.
    """
    kept = (near_duplicates(spark, docs).where("stays").select("doc_id", "text_key").distinct()
            .select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")))
    text_key = F.xxhash64("text")
    same = docs["doc_id"].eqNullSafe(kept["_doc"]) & (text_key == kept["_key"])
    turn = F.row_number().over(Window.partitionBy("_doc", "_key").orderBy("_doc"))
    return docs.join(kept, same).withColumn("_turn", turn).where("_turn = 1").select(docs.columns)


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class and number of similar texts of every row of ``documents``."""
    return near_duplicates(spark, spark.read.parquet(f"{tables}/documents.parquet")).drop("text_key")
