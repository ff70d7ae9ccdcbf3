"""Words of many texts as 64-bit hashes, computed over whole batches with numpy."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Characters hashed at once; bounds a task's memory, whatever a text's length.
BLOCK_CHARS = 1 << 18


@lru_cache(maxsize=1)
def word_characters() -> np.ndarray:
    """For every code point, whether it belongs to words: letters, marks and digits."""
    return np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit integers evenly (the finishing step of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def blocks(texts: list[str | None], size: int = BLOCK_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Deal texts into blocks of about ``size`` characters, as (text numbers, pieces).

    A text longer than a block is cut at white space, so no word is cut.
    """
    numbers, pieces, held = [], [], 0
    for i, text in enumerate(texts):
        start, end = 0, len(text or "")
        while start < end:
            stop = end
            if end - start > size:
                stop = start + size
                while stop < end and not text[stop].isspace():
                    stop += 1
            numbers.append(i)
            pieces.append(text[start:stop] if start or stop < end else text)
            held += stop - start
            start = stop
            if held >= size:
                yield numbers, pieces
                numbers, pieces, held = [], [], 0
    if pieces:
        yield numbers, pieces


def code_points(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The pieces' code points, a line break after each piece, and where each piece ends."""
    codes = np.frombuffer(("\n".join(pieces) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1)


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of word characters."""
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = word_characters()[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hash_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in order, and where each text's begin.

    The second array has one entry more than there are texts: text ``i`` owns the hashes
    from ``offsets[i]`` to ``offsets[i + 1]``. Null and wordless texts own none.
    """
    counts = np.zeros(len(texts), np.int64)
    hashes = [np.empty(0, np.uint64)]
    for numbers, pieces in blocks(texts):
        codes, ends = code_points([p.lower() for p in pieces])
        starts, stops = word_spans(codes)
        np.add.at(counts, numbers, np.diff(np.searchsorted(starts, ends), prepend=0))
        if not len(starts):
            continue
        lengths = stops - starts
        first = np.cumsum(lengths) - lengths
        letters = codes[word_characters()[codes]].astype(np.uint64) + np.uint64(1)
        place = np.arange(len(letters)) - np.repeat(first, lengths)
        letters *= powers(0x9E3779B97F4A7C15, int(lengths.max()))[place]
        hashes.append(mix(np.add.reduceat(letters, first)))
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(counts)])


def shingles(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside one text, with offsets like the words'.

    A text of fewer words (but at least one) has one shingle, made of all its words.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - n + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(out[-1]) - np.repeat(out[:-1] - offsets[:-1], counts)
    last = np.repeat(offsets[1:], counts)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    for k, factor in enumerate(powers(0xD6E8FEB86659FD93, n)):
        total += np.where(at + k < last, padded[at + k], np.uint64(0)) * factor
    return mix(total), out


def batches_of(texts: Iterable[str | None], chars: int = 1 << 20) -> Iterator[slice]:
    """Slices of a list of texts that hold about ``chars`` characters each."""
    start, held, i = 0, 0, -1
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= chars:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start <= i:
        yield slice(start, i + 1)
