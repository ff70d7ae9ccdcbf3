"""A manifest of a dataset's documents: a tree of digests that proves each of them.

Every document is a leaf, every source a tree over its documents by id, and one more tree
stands over the sources. Up to three neighbours share a parent, the digest of theirs. Whoever
knows the root alone can check a single document against it, given the digests beside its way up.

Trees are cut into aligned subtrees of a fixed height. Each is built in one piece and stored
as one row; the subtrees' roots are the leaves of the next level of subtrees, so a source of
any size is spread over many tasks. Inside a row the nodes stand in van Emde Boas order: the
upper half of the tree first, then the trees below it one after another, each ordered in the
same way, so that a way up touches few stretches of memory, whatever their size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agriledger.llm.components import stage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node, and levels of a stored subtree above its leaves.
FAN = 3
HEIGHT = 6
RESULT = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest_of(*columns: str) -> F.Column:
    """The digest of a row: each column's length in bytes, a colon and its text; ``-`` if null."""
    def field(name: str) -> F.Column:
        text = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def combine(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def size_of(levels: int) -> int:
    """Nodes of a full tree of so many levels."""
    return (FAN ** levels - 1) // (FAN - 1)


def places(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where nodes stand in van Emde Boas order: the ``index``-th ones of level ``depth`` (the root's is 0)."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return places(depth, index, upper)
    below = FAN ** (depth - upper)
    return size_of(upper) + index // below * size_of(levels - upper) + places(depth - upper, index % below, levels - upper)


@lru_cache(maxsize=HEIGHT + 1)
def level_places(levels: int) -> list[list[int]]:
    """The places of all nodes, level by level from the leaves up."""
    return [places(d, np.arange(FAN ** d), levels).tolist() for d in range(levels - 1, -1, -1)]


def levels_of(leaves: int, number: int) -> int:
    """Levels of a subtree: full height beside others; alone, up to its single root."""
    levels = 1
    while (number > 0 and levels <= HEIGHT) or FAN ** (levels - 1) < leaves:
        levels += 1
    return levels


def grow(leaves: list[str], number: int) -> tuple[bytes, str]:
    """A subtree's nodes in van Emde Boas order, 32 bytes each, and its root."""
    levels = levels_of(len(leaves), number)
    nodes = bytearray(32 * size_of(levels))
    for k, at in enumerate(level_places(levels)):
        if k:
            leaves = [combine("".join(leaves[i:i + FAN])) for i in range(0, len(leaves), FAN)]
        for place, node in zip(at, leaves):
            nodes[32 * place:32 * place + 32] = bytes.fromhex(node)
    return bytes(nodes), leaves[0]


def read_levels(nodes: bytes, leaves: int, number: int) -> list[list[str]]:
    """The digests of a stored subtree, level by level from the leaves up."""
    text, out = nodes.hex(), []
    for at in level_places(levels_of(leaves, number)):
        out.append([text[64 * place:64 * place + 64] for place in at[:leaves]])
        leaves = -(-leaves // FAN)
    return out


def siblings(levels: list[list[str]], leaf: int) -> list[str]:
    """For each level below the root, the digests left and right of a leaf's way up."""
    out = []
    for level in levels[:-1]:
        start = leaf - leaf % FAN
        out += ["".join(level[start:leaf]), "".join(level[leaf + 1:start + FAN])]
        leaf //= FAN
    return out


def fold(digest: str, path: list[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in zip(path[::2], path[1::2]):
        digest = combine(left + digest + right)
    return digest


def groups_of(column: pa.Array) -> Iterator[list[list]]:
    """Each row's array of structs, as one list a field."""
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)).tolist()
    fields = [f.to_pylist() for f in column.flatten().flatten()]
    for start, end in zip([0, *ends], ends):
        yield [f[start:end] for f in fields]


def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``nodes`` and ``root`` to subtrees that have their leaves only."""
    for batch in batches:
        grown = [grow(digests, number) for number, (_, digests, *_) in zip(batch["number"].to_pylist(), groups_of(batch["leaves"]))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([n for n, _ in grown], pa.binary()), pa.array([r for _, r in grown], pa.string())],
                                         [*batch.schema.names, "nodes", "root"])


def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way up from every leaf of subtrees whose own way up is known."""
    for batch in batches:
        trees, numbers, paths = [], [], []
        for tree, number, nodes, path, (at, *_) in zip(*(batch[c].to_pylist() for c in ("tree", "number", "nodes", "path")), groups_of(batch["leaves"])):
            levels = read_levels(nodes, len(at), number)
            trees += [tree] * len(at)
            numbers += at
            paths += [siblings(levels, i) + path for i in range(len(at))]
        yield pa.RecordBatch.from_arrays([pa.array(trees, pa.string()), pa.array(numbers, pa.int64()), pa.array(paths, pa.list_(pa.string()))],
                                         ["tree", "number", "path"])


def prove(root: str) -> Callable:
    """Check every document of the lowest subtrees against ``root``."""
    names = [c.split()[0] for c in RESULT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = (batch[c].to_pylist() for c in ("number", "nodes", "path", "subroot"))
            for number, nodes, path, subroot, (_, leaves, ids, received) in zip(*columns, groups_of(batch["leaves"])):
                levels, above = read_levels(nodes, len(leaves), number), "".join(path)
                ends = {}  # roots that follow from what comes out of this subtree
                for i, (doc_id, leaf, other) in enumerate(zip(ids, leaves, received)):
                    way = siblings(levels, i)
                    out = fold(other, way)
                    if out not in ends:
                        ends[out] = fold(out, path)
                    rows.append((doc_id, leaf, subroot, root, combine("".join(way) + above), ends[out], ends[out] == root))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
    return run


def number_in_order(spark: SparkSession, rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position``, counted from 0 within each ``group`` (null is one) by ``order``.

    Rows are dealt to tasks by ranges, so a group of any size is numbered by many of them.
    """
    by = [F.col(c).asc_nulls_first() for c in (group, *order)]
    dealt = stage(spark, rows.repartitionByRange(*by).sortWithinPartitions(*by)
                  .withColumn("_at", F.monotonically_increasing_id()), "manifest")
    dealt = dealt.withColumn("_part", F.shiftright("_at", 33))
    before = Window.partitionBy("_group").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_from")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
              .withColumn("_shift", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")))
    return (dealt.join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_from")))
            .select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("position")))


def plant(spark: SparkSession, leaves: DataFrame) -> list[DataFrame]:
    """The levels of subtrees over ``leaves`` (tree, position, digest and what else they carry).

    On the last level every tree has one subtree, with the tree's root.
    """
    out, rest = [], [c for c in leaves.columns if c not in ("tree", "position", "digest")]
    while True:
        subtree = F.floor(F.col("position") / FAN ** HEIGHT)
        grouped = leaves.groupBy("tree", subtree.alias("number")).agg(
            F.sort_array(F.collect_list(F.struct("position", "digest", *rest))).alias("leaves"))
        kind = grouped.schema["leaves"].dataType.simpleString()
        out.append(stage(spark, grouped.mapInArrow(build, f"tree string, number long, leaves {kind}, nodes binary, root string"), "manifest"))
        if not out[-1].where("number > 0").take(1):
            return out
        leaves, rest = out[-1].select("tree", F.col("number").alias("position"), F.col("root").alias("digest")), []


def with_paths(subtrees: DataFrame, paths: DataFrame) -> DataFrame:
    """Subtrees with the ways up from their roots."""
    paths = paths.withColumnsRenamed({"tree": "_tree", "number": "_number"})
    return subtrees.join(paths, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("number") == F.col("_number"))).drop("_tree", "_number")


def ways_up(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """From the ways up of whole trees (tree, number, path) to those of their lowest subtrees."""
    for level in reversed(levels[1:]):
        paths = with_paths(level, paths).select("tree", "number", "leaves", "nodes", "path").mapInArrow(
            spread, "tree string, number long, path array<string>")
    return paths


def verify_documents(spark: SparkSession, docs: DataFrame, received: str = "text") -> DataFrame:
    """Build the manifest of ``docs`` and check what was received of each document against it.

    ``docs`` needs the columns in ``FIELDS``; ``received`` names the column with the text as it
    arrived. Returns a row per document: ``doc_id``, its ``leaf``, the ``subroot`` of its source,
    the ``root``, ``proof_sha256`` (digest of the siblings on its way up), ``folded_root`` (what
    follows from the received document and those siblings) and whether it is ``verified``.

    Null sources are one source, the first; null columns count as such, so a null text and an
    empty one differ. Documents of a source stand by doc_id (null first), then by digest;
    repeated rows are a leaf each. Other columns are ignored. An empty table gives none.
    """
    changed = [received if c == "text" else c for c in FIELDS]
    leaves = docs.select(F.col("source").alias("tree"), "doc_id", digest_of(*FIELDS).alias("digest"), digest_of(*changed).alias("received"))
    sources = plant(spark, number_in_order(spark, leaves, "tree", ["doc_id", "digest"]))
    subroots = sources[-1].select(F.lit(None).cast("string").alias("tree"), F.col("root").alias("digest"), F.col("tree").alias("source"))
    subroots = number_in_order(spark, subroots, "tree", ["source"])
    forest = plant(spark, subroots)
    top = forest[-1].first()
    if top is None:
        return spark.createDataFrame([], RESULT)
    whole = forest[-1].select("tree", "number", F.array().cast("array<string>").alias("path"))
    below = with_paths(forest[0], ways_up(forest, whole)).select("tree", "number", "leaves", "nodes", "path").mapInArrow(
        spread, "tree string, number long, path array<string>")
    named = subroots.select("source", "position", F.col("digest").alias("subroot"))
    paths = stage(spark, below.join(named, F.col("number") == F.col("position")).select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("number"), "path", "subroot"), "manifest")
    found = with_paths(sources[0], ways_up(sources, paths.drop("subroot"))).join(
        paths.select(F.col("tree").alias("_tree"), "subroot"), F.col("tree").eqNullSafe(F.col("_tree")))
    return found.select("number", "leaves", "nodes", "path", "subroot").mapInArrow(prove(top["root"]), RESULT)
