"""Token counts that follow edits without encoding whole documents again.

A document's text is divided into leaves of some hundred characters. Over them stand two
segment trees, of characters and of tokens. An edit finds its leaves by the sums of
characters; only they are encoded again, and the sums above them are updated. Leaves meet
where a visible character is followed by white space. No token crosses such a place, so the
total is always that of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from agriledger.llm.tokens import tokenizer_path

BYTE_BPE = "byte_bpe_50k.tiktoken"
#: The pattern that splits texts before this vocabulary's merges apply.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512
# White space to the pattern as well as here.
LEAF = re.compile(r"(?s).{%d,}?(?<=[^\s\x1c-\x1f\x85])(?=[ \n\t])|.+" % LEAF_CHARS)


@lru_cache(maxsize=2)
def encoding(path: str):
    """One encoding a file in every worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class CountedText:
    """A text with segment trees of its leaves' characters and tokens.

    The trees are arrays: node ``i`` has the children ``2 i`` and ``2 i + 1``, and the leaves
    are the second half. ``encoded`` counts the characters encoded so far.
    """

    def __init__(self, text: str, path: str, trees: tuple[np.ndarray, np.ndarray] | None = None) -> None:
        self.text, self.path, self.encoded = text, path, 0
        if trees is None:
            leaves = LEAF.findall(text)
            size = 1 << max(0, len(leaves) - 1).bit_length()
            trees = np.zeros(2 * size, np.int64), np.zeros(2 * size, np.int64)
            trees[0][size:size + len(leaves)] = [len(leaf) for leaf in leaves]
            trees[1][size:size + len(leaves)] = [self._count(leaf) for leaf in leaves]
            for tree in trees:
                for node in range(size - 1, 0, -1):
                    tree[node] = tree[2 * node] + tree[2 * node + 1]
        self.chars, self.tokens = trees
        self.size = len(self.chars) // 2

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return len(encoding(self.path).encode_ordinary(text))

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def _leaf(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        more = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += more[0]
            self.tokens[leaf] += more[1]
            leaf //= 2

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end``.

        The leaves from the one with the last character before the edit to the one with
        the first after it are encoded as one; their outer edges are as they were.
        """
        last = len(self.text)
        start = min(max(start, 0), last)
        end = min(max(end, start), last)
        low, begin = self._leaf(max(start - 1, 0))
        high, stop = self._leaf(max(min(end, last - 1), 0))
        stop += int(self.chars[high])
        self.text = self.text[:start] + new + self.text[end:]
        region = self.text[begin:stop + len(new) - (end - start)]
        for leaf in range(low + 1, high + 1):
            if self.chars[leaf]:
                self._set(leaf, 0, 0)
        self._set(low, len(region), self._count(region))


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, others are kept) with the trees of their token counts.

    Adds ``char_tree`` and ``token_tree``; the second entry of each is the whole text's sum.
    A null text counts as empty.
    """
    path = tokenizer or tokenizer_path(BYTE_BPE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [CountedText(text.as_py() or "", path) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(
                pa.array([getattr(c, tree) for c in counted], pa.list_(pa.int64())) for tree in ("chars", "tokens"))],
                [*batch.schema.names, "char_tree", "token_tree"])

    docs = docs.drop("char_tree", "token_tree")
    return docs.mapInArrow(run, StructType([*docs.schema, *(
        StructField(tree, ArrayType(LongType())) for tree in ("char_tree", "token_tree"))]))


def apply_edits(counted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Apply every document's ``edits`` and bring its counts up to date.

    ``counted`` comes from :func:`count_tokens` and has ``edits``, an array of ``start``,
    ``end`` and ``text``: characters that a new text replaces. They apply one after another,
    each to the text as the ones before left it; places beyond a text are its end. Returns
    ``doc_id``, ``text``, the trees, ``tokens_before``, ``tokens_after`` and
    ``chars_encoded``, what had to be encoded again. Null edits change nothing.
    """
    path = tokenizer or tokenizer_path(BYTE_BPE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[name] for name in ("text", "char_tree", "token_tree", "edits")]
            rows = []
            for text, chars, tokens, edits in zip(*columns):
                one = CountedText(text.as_py() or "", path, tuple(
                    t.values.to_numpy(zero_copy_only=False).copy() for t in (chars, tokens)))
                before = one.total
                for edit in edits.as_py() or ():
                    if edit and edit["start"] is not None and edit["end"] is not None:
                        one.edit(edit["start"], edit["end"], edit["text"] or "")
                rows.append((one.text, one.chars, one.tokens, before, one.total, one.encoded))
            kinds = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))],
                ["doc_id", "text", "char_tree", "token_tree", "tokens_before", "tokens_after", "chars_encoded"])

    return counted.select("doc_id", "text", "char_tree", "token_tree", "edits").mapInArrow(
        run, "doc_id long, text string, char_tree array<long>, token_tree array<long>, "
        "tokens_before long, tokens_after long, chars_encoded long")
