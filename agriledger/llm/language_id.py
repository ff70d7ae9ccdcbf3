"""Languages of documents, word by word, with a linear-chain conditional random field.

Every word gets scores from its letter n-grams (those at its edges are its affixes) and from
a lexicon of whole words; learned transitions tie neighbouring words together. Forward and
backward passes give each word's probabilities, so a text that switches between languages
is labelled in parts; a document's language is the one with the largest share of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agriledger.llm.components import small_batches
from agriledger.llm.words import batches_of, blocks, code_points, mix, word_characters, word_spans

UNDETERMINED = "und"
#: Hashed features of each kind.
BUCKETS = 1 << 15
#: Texts a language at most that the model is fitted on, and characters taken from each.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 600
#: Words of one chain in training, and words that are swept together in a document.
CHAIN = 64


@dataclass
class Model:
    """Feature weights (kind, language, bucket), transitions and start scores of languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    start: np.ndarray


def features(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of lower-cased pieces: (start, end, n-gram buckets, lexicon buckets).

    A word's n-grams stand at the places from before its first letter up to its last one:
    row 0 has the pairs of characters, row 1 the threes. What is no letter counts as 0.
    """
    codes, _ = code_points(["", *(p.lower() for p in pieces)])
    starts, ends = word_spans(codes)
    letters = np.where(word_characters()[codes], codes, 0).astype(np.uint64)
    letters = np.append(letters, [0, 0]).astype(np.uint64)
    two = letters[:-2] * np.uint64(0x1F123BB5) + letters[1:-1] * np.uint64(0x9E3779B1)
    three = two * np.uint64(31) + letters[2:] * np.uint64(0x85EBCA77)
    grams = np.stack([(x ^ (x >> np.uint64(17))) & np.uint64(BUCKETS - 1) for x in (two, three)]).astype(np.int64)
    if not len(starts):
        return starts, ends, grams, np.empty(0, np.int64)
    whole = np.add.reduceat(three * (three >> np.uint64(7)), np.stack([starts - 1, ends], 1).ravel())[::2]
    return starts, ends, grams, (mix(whole) & np.uint64(BUCKETS - 1)).astype(np.int64)


def scores(model: Model, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' scores for every language, and the place of each word's first letter."""
    starts, ends, grams, lexicon = features(pieces)
    if not len(starts):
        return np.empty((0, len(model.languages)), np.float32), starts
    spans, share = np.stack([starts - 1, ends], 1).ravel(), (1 / (ends - starts + 1)).astype(np.float32)
    total = np.empty((len(starts), len(model.languages)), np.float32)
    for language, (two, three, whole) in enumerate(model.weights.transpose(1, 0, 2)):
        total[:, language] = np.add.reduceat(two.take(grams[0]) + three.take(grams[1]), spans)[::2] * share + whole.take(lexicon)
    return total, starts


def probabilities(scores_: np.ndarray, first: np.ndarray, transitions: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Each word's probability of every language given its whole chain (forward-backward).

    ``first`` marks the words that begin a chain. The words are cut into rows of ``CHAIN``
    words; all rows are swept at once, once to find how each row passes probabilities on,
    and again with what truly enters it, so the result is that of one long sweep.
    """
    n, k = scores_.shape
    rows = -(-n // CHAIN)
    seen = np.ones((rows * CHAIN, k), np.float32)
    seen[:n] = np.exp(scores_ - scores_.max(1, keepdims=True))
    seen = np.ascontiguousarray(seen.reshape(rows, CHAIN, k).transpose(1, 2, 0))  # word, language, row
    begins = np.ones(rows * CHAIN, bool)
    begins[:n] = first
    begins = [np.flatnonzero(x) for x in begins.reshape(rows, CHAIN).T]
    move, enter = np.exp(transitions).astype(np.float32), np.exp(start).astype(np.float32)[:, None]

    passed = np.repeat(np.eye(k, dtype=np.float32)[:, :, None], rows, 2)  # language at the end, at the start, row
    for word, new in zip(seen, begins):
        fresh = enter[:, None] * passed[:, :, new].sum(0)
        passed = (move.T @ passed.reshape(k, -1)).reshape(k, k, rows)
        passed[:, :, new] = fresh
        passed *= word[:, None]
        passed /= passed.sum(0).sum(0)
    into, out, whole = np.full((rows, k), 1 / k), np.full((rows, k), 1 / k), passed.transpose(2, 0, 1).astype(float)
    for r in range(1, rows):
        value = whole[r - 1] @ into[r - 1]
        into[r] = value / value.sum()
    for r in range(rows - 2, -1, -1):
        value = out[r + 1] @ whole[r + 1]
        out[r] = value / value.sum()

    ahead = np.empty_like(seen)
    state = into.T.astype(np.float32)
    for j, (word, new) in enumerate(zip(seen, begins)):
        fresh = enter * state[:, new].sum(0)
        state = move.T @ state
        state[:, new] = fresh
        state *= word
        state /= state.sum(0)
        ahead[j] = state
    state = out.T.astype(np.float32)
    for j in range(CHAIN - 1, -1, -1):
        ahead[j] *= state
        state = state * seen[j]
        fresh = (enter * state[:, begins[j]]).sum(0)
        state = move @ state
        state[:, begins[j]] = fresh
        state /= state.sum(0)
    ahead /= ahead.sum(1, keepdims=True)
    return ahead.transpose(2, 0, 1).reshape(-1, k)[:n]


def fit(texts: list[str], languages: list[str], epochs: int = 12, rate: float = 0.4, seed: int = 1) -> Model | None:
    """Learn from texts of one language each; None if there are none.

    Every epoch splices stretches of 4 to 40 words of all texts into new chains, so the
    transitions learn that languages change now and then. Weights move by adaptive
    gradient steps on the likelihood of the words' labels.
    """
    names = sorted(set(languages))
    starts, ends, grams, lexicon = features(texts)
    if not len(starts):
        return None
    k, n, rng = len(names), len(starts), np.random.default_rng(seed)
    limits = np.cumsum([len(t.lower()) + 1 for t in texts]) + 1
    label = np.searchsorted(names, languages)[np.searchsorted(limits, starts, side="right")]
    lengths = ends - starts + 1
    model = Model(names, np.zeros((3, k, BUCKETS), np.float32), np.zeros((k, k), np.float32), np.zeros(k, np.float32))
    past = [np.full_like(x, 1e-3) for x in (model.weights, model.transitions, model.start)]
    for _ in range(epochs):
        cuts = np.cumsum(rng.integers(4, 41, n // 4 + 1))
        stretches = np.split(np.arange(n), cuts[cuts < n])
        rng.shuffle(stretches)
        order = np.concatenate(stretches)
        for words in np.array_split(order, max(1, n // (CHAIN * 64))):
            m = lengths[words]
            at = np.repeat(starts[words] - 1 - np.cumsum(m) + m, m) + np.arange(m.sum())
            owner, share = np.repeat(np.arange(len(words)), m), np.repeat(1 / m, m).astype(np.float32)
            found = np.stack([np.add.reduceat((two[grams[0][at]] + three[grams[1][at]]) * share, np.cumsum(m) - m)
                              + whole[lexicon[words]] for two, three, whole in model.weights.transpose(1, 0, 2)], 1)
            first = np.arange(len(words)) % CHAIN == 0
            truth = np.eye(k, dtype=np.float32)[label[words]]
            error = truth - probabilities(found, first, model.transitions, model.start)
            slope = np.zeros_like(model.weights)
            for language in range(k):
                value = error[owner, language] * share
                slope[0, language] = np.bincount(grams[0][at], value, BUCKETS)
                slope[1, language] = np.bincount(grams[1][at], value, BUCKETS)
                slope[2, language] = np.bincount(lexicon[words], error[:, language], BUCKETS)
            guess = truth - error
            inner = ~first[1:]
            moves = truth[:-1][inner].T @ truth[1:][inner] - guess[:-1][inner].T @ guess[1:][inner]
            slopes = (slope - 1e-3 * model.weights, moves, error[first].sum(0))
            for value, step, total in zip((model.weights, model.transitions, model.start), slopes, past):
                total += step * step
                value += rate * step / np.sqrt(total)
    return model


def label_words(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of all words of the texts, and where each text's words begin."""
    counts, found = np.zeros(len(texts), np.int64), [np.empty((0, len(model.languages)), np.float32)]
    for numbers, pieces in blocks(texts):
        values, starts = scores(model, pieces)
        ends = np.cumsum([len(p.lower()) + 1 for p in pieces]) + 1
        np.add.at(counts, numbers, np.diff(np.searchsorted(starts, ends), prepend=0))
        found.append(values)
    offsets, found = np.concatenate([[0], np.cumsum(counts)]), np.concatenate(found)
    if not len(found):
        return found, offsets
    first = np.zeros(len(found), bool)
    first[offsets[:-1][counts > 0]] = True
    return probabilities(found, first, model.transitions, model.start), offsets


def predict(model: Model | None) -> Callable:
    """Per document its language and that language's share of its words.

    The text is in ``text``, or else in the field of that name in ``row``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (batch["text"] if "text" in batch.schema.names else pc.struct_field(batch["row"], "text")).to_pylist()
            names, shares = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for part in batches_of(texts) if model else ():
                found, offsets = label_words(model, texts[part])
                full = np.flatnonzero(np.diff(offsets))
                if len(full):
                    share = np.add.reduceat(found, offsets[full], dtype=np.float64) / np.diff(offsets)[full, None]
                    for i, language, value in zip(full + part.start, share.argmax(1), share.max(1)):
                        if texts[i].isalpha() or any(map(str.isalpha, texts[i])):
                            names[i], shares[i] = model.languages[language], min(1.0, value)
            rest = [c for i, c in enumerate(batch.columns) if batch.schema.names[i] != "text"]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(names), pa.array(shares)],
                                             [*(c for c in batch.schema.names if c != "text"), "lang_pred", "score"])
    return run


def train(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> Model | None:
    """Fit a model on a bounded sample of ``labelled`` (text, lang).

    Of each language, ``texts`` different texts are taken by the order of their hashes, and
    from each a stretch of ``chars`` characters. Rows lacking text or language do not count.
    """
    key = F.xxhash64("text")
    begin = F.pmod(key, F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    rows = labelled.where("text is not null and lang is not null").withColumn("key", key)
    chosen = rows.select("lang", "key").distinct().withColumn("part", F.pmod("key", F.lit(64)))
    for among in (["lang", "part"], ["lang"]):  # most rows drop out before all of a language's meet
        chosen = chosen.withColumn("turn", F.row_number().over(Window.partitionBy(*among).orderBy("key"))).where(F.col("turn") <= texts)
    chosen = chosen.drop("part")
    sample = (rows.join(F.broadcast(chosen), ["lang", "key"]).groupBy("lang", "turn")
              .agg(F.min(F.substring("text", begin.cast("int"), F.lit(chars))).alias("text")).orderBy("lang", "turn").collect())
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def held_out() -> F.Column:
    """Documents kept out of training: a third of them, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """The language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.

    Only the text decides. ``score`` is the share of words, from 0 to 1, in the language
    found. Null texts and texts without letters are ``und`` with score 0, and so is every
    text where there was nothing to learn from. Repeated rows each get the same answer.
    """
    small_batches(docs.sparkSession)
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        predict(model), "doc_id long, held_out boolean, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` without those whose language is undetermined (no text or no letters).

    All columns are kept; where ``lang`` is null, it becomes the language found. Without a
    model, as no languages were known to learn from, every text with letters stays as it is.
    """
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    small_batches(docs.sparkSession)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double"
    known = rows.mapInArrow(predict(model), schema).where(F.col("lang_pred") != UNDETERMINED)
    return known.select(*(F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`").alias(c)
                          for c in docs.columns))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every row of ``documents``, learned from those that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return identify(docs, train(docs.where(~held_out())))
