"""Near-duplicate documents by an inverted join on signature coordinates.

A document's set of four-word shingles gets a MinHash signature. Each pair of a coordinate and
its value is a posting list of the documents that have it. Similar sets collide in most
coordinates, so pairs that collide in fewer than a least number are passed over; that number
follows from the wanted recall. To reach it, two documents must meet outside their longest
lists too: each is posted under its shortest lists only, and the long ones are skipped. What
remains is confirmed on the full sets.

A list of thousands of copies is never compared pair by pair. First every member meets the
list's head alone. Lists whose members are then all connected are settled; only in the others
are the members that are still apart compared, in blocks, where they land.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriledger.llm.components import components, small_batches, stage
from agriledger.llm.near_duplicates import roots_of, similar
from agriledger.llm.words import BLOCK_CHARS, mix, powers, shingles

WORDS = 4
SIMILARITY = 0.8
RECALL = 0.9999
COORDINATES = 32
#: Shingles of a block, where each set counts as SET_COST more; two blocks are compared at once.
BLOCK_SHINGLES = 1 << 17
SET_COST = 256

#: A byte's part in a word's hash: A-Z count as a-z.
LETTERS = np.arange(1, 257, dtype=np.uint64)
LETTERS[65:91] += np.uint64(32)


def least_matches(coordinates: int = COORDINATES, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The most collisions that can be asked for without losing more than ``1 - recall`` of the similar pairs."""
    reached, matches = 0.0, coordinates + 1
    while reached < recall and matches > 1:
        matches -= 1
        reached += comb(coordinates, matches) * similarity ** matches * (1 - similarity) ** (coordinates - matches)
    return matches


def separators(data: np.ndarray) -> np.ndarray:
    """Which bytes part words: the space and the control characters from tab to carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def hash_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts that lie one after another in ``data``, and where each text's begin.

    ``starts`` has the texts' first bytes and the end of the last one. Texts are worked through
    in blocks of whole words, however long they are.
    """
    hashes, begins, low, end = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], int(starts[0]), int(starts[-1])
    first_bytes = np.zeros(end - low + 1, bool)
    first_bytes[starts - low] = True
    offset = low
    while low < end:
        high = min(low + BLOCK_CHARS, end)
        while high < end and not (first_bytes[high - offset] or separators(data[high:high + 1])[0]):
            high += 1
        part = data[low:high]
        inside = ~separators(part)
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | first_bytes[low - offset + 1:high - offset]
        at = np.flatnonzero(opens)
        if len(at):
            first = np.cumsum(inside)[at] - 1
            letters = LETTERS[part[inside]]
            lengths = np.diff(first, append=len(letters))
            letters *= powers(0x9E3779B97F4A7C15, int(lengths.max()))[np.arange(len(letters)) - np.repeat(first, lengths)]
            hashes.append(mix(np.add.reduceat(letters, first)))
            begins.append(at + low)
        low = high
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), starts)


def shingle_sets(texts: pa.Array, n: int, size: int = 1 << 20) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, as sorted hashes; none for null texts and texts without words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + size)))
        high = min(high, len(texts))
        grams, ends = shingles(*hash_words(data, starts[low:high + 1]), n)
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            yield np.unique(grams[a:b])
        low = high


def sign(n: int, coordinates: int) -> Callable:
    """Per text ``n_shingles``, ``set_key`` (equal for equal sets) and ``tokens``, one a coordinate and value."""
    factors = mix(np.arange(1, coordinates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.uint64)
            tokens = np.zeros((batch.num_rows, coordinates), np.uint64)
            for i, grams in enumerate(shingle_sets(batch["text"], n)):
                if len(grams):
                    counts[i], keys[i] = len(grams), mix(grams).sum()
                    for low in range(0, len(grams), 4096):
                        values = grams[None, low:low + 4096] * factors[:, None]
                        values ^= values >> np.uint64(32)
                        lowest = values.min(1)
                        tokens[i] = np.minimum(tokens[i], lowest) if low else lowest
            tokens, width = mix(tokens + factors).view(np.int64), np.where(counts > 0, coordinates, 0)
            rest = [batch["doc_id"], batch["text_key"]]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(counts), pa.array(keys.view(np.int64)), pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(width)]).astype(np.int32)), pa.array(tokens[counts > 0].ravel()))],
                ["doc_id", "text_key", "n_shingles", "set_key", "tokens"])
    return run


def confirm(n: int, similarity: float) -> Callable:
    """The pairs of sets that are similar, by their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, held = None, None
        for batch in batches:
            heads, alike = batch["head"].to_numpy(), np.zeros(batch.num_rows, bool)
            for i, own in enumerate(shingle_sets(batch["text"], n)):
                if head != heads[i]:
                    head, held = heads[i], next(shingle_sets(batch["head_text"].slice(i, 1), n))
                common = len(np.intersect1d(own, held, assume_unique=True))
                alike[i] = common >= similarity * (len(own) + len(held) - common) - 1e-6
            yield pa.RecordBatch.from_arrays([batch["set_key"], batch["head"]], ["set_key", "head"]).filter(pa.array(alike))
    return run


def join_apart(n: int, similarity: float, matches: int) -> Callable:
    """Compare the members of blocks that are still apart; rows come sorted by list and blocks."""
    def links(group: pa.Table) -> pa.RecordBatch:
        keys, roots = group["set_key"].to_numpy(), group["root"].to_numpy()
        tokens = group["tokens"].combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
        collisions = np.zeros((len(keys), len(keys)), np.int16)
        for column in tokens.T:
            collisions += column[:, None] == column
        wanted = (collisions >= matches) & (roots[:, None] != roots)
        some = np.flatnonzero(wanted.any(1))
        lowest = np.arange(len(some))
        if len(some):
            sets = list(shingle_sets(group["text"].take(pa.array(some)).combine_chunks(), n))
            lowest = roots_of(similar(sets, sets, similarity))
        apart = lowest != np.arange(len(some))
        return pa.RecordBatch.from_arrays([pa.array(keys[some[apart]]), pa.array(keys[some[lowest[apart]]])], ["set_key", "head"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            places = np.stack([batch[c].to_numpy() for c in ("token", "low", "high")], 1)
            cuts = [0, *(np.flatnonzero((np.diff(places, axis=0) != 0).any(1)) + 1).tolist(), len(places)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b > a:
                    if held and tuple(places[a]) != last:
                        yield links(pa.Table.from_batches(held))
                        held = []
                    held.append(batch.slice(a, b - a))
                    last = tuple(places[a])
        if held:
            yield links(pa.Table.from_batches(held))
    return run


def short_lists(texts: DataFrame, coordinates: int, matches: int) -> DataFrame:
    """The posting lists (``token``, ``set_key``) in which similar sets are sure to meet.

    Of a set's lists with other members, the ``matches - 1`` longest are skipped: two sets that
    collide in ``matches`` coordinates have a list in common among the others. A set with fewer
    such lists has nothing similar.
    """
    posted = texts.select("set_key", F.explode("tokens").alias("token"))
    lengths = posted.groupBy("token").agg(F.count("*").alias("length")).where("length > 1")
    lists = F.sort_array(F.collect_list(F.struct("length", "token")))
    return (posted.join(lengths, "token").groupBy("set_key").agg(lists.alias("lists")).where(F.size("lists") >= matches)
            .select("set_key", F.explode(F.slice("lists", 1, F.size("lists") - (matches - 1))).alias("list"))
            .select("set_key", F.col("list.token").alias("token")))


def similar_documents(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS,
                      recall: float = RECALL, coordinates: int = COORDINATES) -> DataFrame:
    """The connected component of every document under similarity of its shingle sets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row per input
    row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the smallest doc_id that
    links lead to, its own included) and ``kept`` (whether that is its own). Words are what white
    space parts; A-Z count as a-z. Documents are linked where the sets' intersection has at
    least ``similarity`` of their union.

    A text of fewer than ``words`` words is one shingle; null texts and texts without words have
    none and are linked with nothing. Repeated rows are in one component and all kept or all not.
    A null doc_id names no component unless nothing else can. An empty table gives none.
    """
    small_batches(spark)
    matches = least_matches(coordinates, similarity, recall)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = stage(spark, docs.mapInArrow(
        sign(words, coordinates), "doc_id long, text_key long, n_shingles long, set_key long, tokens array<long>"), "similar-documents")
    full = signed.where("n_shingles > 0")
    texts = stage(spark, full.groupBy("set_key").agg(
        F.min("doc_id").alias("smallest"), F.min(F.struct("doc_id", "text_key")).alias("source"),
        F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens")), "similar-documents")
    posted = stage(spark, short_lists(texts, coordinates, matches), "similar-documents")

    def texts_of(keys: DataFrame) -> DataFrame:
        """One text for each of the sets in ``keys``."""
        wanted = texts.join(keys.select("set_key").distinct(), "set_key", "left_semi").select("set_key", "source.*")
        wanted = wanted.withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"})
        found = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_doc"]) & (docs["text_key"] == wanted["_key"]))
        return found.select("set_key", "text").dropDuplicates(["set_key"])

    heads = posted.groupBy("token").agg(F.min("set_key").alias("head"))
    tokens = texts.select("set_key", "tokens")
    pairs = posted.join(heads, "token").where("set_key <> head").select("set_key", "head").distinct()
    pairs = (pairs.join(tokens, "set_key").join(tokens.toDF("head", "head_tokens"), "head")
             .where(F.size(F.array_intersect("tokens", "head_tokens")) >= matches).select("set_key", "head"))
    pairs = stage(spark, pairs, "similar-documents")
    needed = stage(spark, texts_of(pairs.select("set_key").union(pairs.select("head"))), "similar-documents")
    links = (pairs.join(needed, "set_key").join(needed.toDF("head", "head_text"), "head")
             .select("set_key", "head", "text", "head_text").mapInArrow(confirm(words, similarity), "set_key long, head long"))
    groups = components(spark, links, "similar-documents")

    apart = stage(spark, unsettled(posted, groups, texts), "similar-documents")
    if apart.take(1):
        found = (apart.join(tokens, "set_key").join(texts_of(apart), "set_key").repartition("token", "low", "high")
                 .sortWithinPartitions("token", "low", "high").select("token", "low", "high", "set_key", "root", "tokens", "text")
                 .mapInArrow(join_apart(words, similarity, matches), "set_key long, head long"))
        found = stage(spark, found, "similar-documents")
        if found.take(1):
            groups = components(spark, groups.toDF("set_key", "head").union(found), "similar-documents")

    named = texts.select("set_key", "smallest").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "root", F.coalesce("root", "set_key"))
    ids = named.groupBy("root").agg(F.min("smallest").alias("component_id"))
    known = full.select("doc_id", "n_shingles", "set_key").join(named.join(ids, "root").select("set_key", "component_id"), "set_key")
    alone = signed.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")]
    return known.select(*columns).unionByName(alone.select(*columns))


def unsettled(posted: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Members of the lists that hold several components, dealt into pairs of blocks (``low``, ``high``)."""
    members = (posted.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
               .withColumn("root", F.coalesce("root", "set_key")).join(texts.select("set_key", "n_shingles"), "set_key"))
    held = F.xxhash64("set_key")
    lists = (members.groupBy("token").agg(
        F.count("*").alias("n"), F.sum(F.col("n_shingles") + SET_COST).alias("size"), F.min("root").alias("a"), F.max("root").alias("b"),
        F.bit_xor(held).alias("x"), F.bit_xor(F.xxhash64(held)).alias("y"))
        .where("a <> b").groupBy("n", "size", "x", "y").agg(F.min("token").alias("token"))  # lists of the same members are one
        .select("token", F.ceil(F.col("size") / BLOCK_SHINGLES).alias("blocks")))
    block = F.pmod(held, F.col("blocks"))
    return (members.join(lists, "token")
            .select("token", "set_key", "root", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
            .select("token", "set_key", "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """The component of similar texts of every row of ``documents``."""
    return similar_documents(spark, spark.read.parquet(f"{tables}/documents.parquet"))
