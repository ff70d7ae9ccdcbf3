"""Token ids of whole texts, by way of a tokenizer's answers for single words."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

WORD_BPE = "word_bpe_49k.json"
#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000
#: Stands between the words that are encoded in one call; it is a single token.
BREAK = "\x00"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts exactly as the tokenizer in a file does.

    It is for tokenizers that drop white space: there a text's ids are those of its words
    one after another. Words come back often, so their ids are remembered.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ids = self._ids(f" {BREAK} \n")
        if len(ids) != 1:
            raise ValueError(f"{path} keeps white space")
        self.stop, self.known = ids[0], {}
        self.marks = {"": b"", ",": self._ids(",").tobytes(), ".": self._ids(".").tobytes()}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    @staticmethod
    def _stem(word: str) -> tuple[str, str]:
        """A word whose ids are known sooner, and the mark that was taken off its end.

        The tokenizer parts marks from letters and lower-cases every letter by itself, which
        is the same as for whole words but for a capital sigma, and for a letter that becomes
        two characters: a mark may then belong to the second.
        """
        mark = word[-1:] if word[-1:] in (",", ".") and word[-2:-1].isalpha() and word[-2:-1].lower().isalpha() else ""
        stem = word[:-1] if mark else word
        return (stem.lower() if stem.isalpha() and "\u03a3" not in stem else stem), mark

    def _learn(self, words: list[str]) -> None:
        ids = self._ids(f" {BREAK} ".join(words))
        ends = [*(np.flatnonzero(ids == self.stop) * 4).tolist(), len(ids) * 4]
        held, start = ids.tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            self.known[word] = held[start:end]
            start = end + 4

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for a null text."""
        split = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        missing = {word for words in split for word in words}.difference(self.known)
        parts = {word: self._stem(word) for word in missing}
        stems = {stem for stem, _ in parts.values()}.difference(self.known)
        odd = [stem for stem in stems if BREAK in stem]
        for stem in odd:
            self.known[stem] = self._ids(stem).tobytes()
        stems = list(stems.difference(odd))
        for start in range(0, len(stems), 2_000):
            self._learn(stems[start:start + 2_000])
        for word, (stem, mark) in parts.items():
            self.known[word] = self.known[stem] + self.marks[mark]
        known = self.known
        return [b"".join([known[word] for word in words]) for words in split]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder a file in every worker."""
    return Encoder(path)
