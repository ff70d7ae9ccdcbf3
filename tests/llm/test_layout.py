"""Sharding and packing: every row and token has one place."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from agriledger.llm import packing, sharding
from agriledger.llm.tokens import WORD_BPE, Encoder, tokenizer_path

from .helpers import ODD, documents, prose

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(3)
    sizes = [rng.randint(1, 60) for _ in range(300)]
    rooms, expected = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fitting = [(room, b) for b, room in enumerate(rooms) if room >= sizes[i]]
        if not fitting:
            rooms.append(100)
            fitting = [(100, len(rooms) - 1)]
        expected[i] = min(fitting)[1]
        rooms[expected[i]] -= sizes[i]
    assert sharding.best_fit_decreasing(sizes, 100) == expected


def test_shards_are_even_and_keep_copies_together(spark):
    docs = documents(spark, [prose(i % 150, 20 + i % 150) for i in range(400)])
    rows = sharding.shard(spark, docs, 4).collect()
    sizes, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        places[r["text_crc32"]].add(r["shard"])
    assert len(rows) == 400 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())


def test_shards_of_odd_rows(spark):
    docs = documents(spark, ODD).selectExpr("*", "7 as shard", "8 as size")
    assert sharding.shard(spark, docs).count() == len(ODD)
    assert sharding.shard(spark, docs.limit(0)).count() == 0


def test_least_squares_is_optimal():
    rng = np.random.default_rng(1)
    for _ in range(20):
        a, b = rng.normal(size=(8, 12)), rng.normal(size=8) * 5
        x = packing.non_negative_least_squares(a, b)
        slope = a.T @ (b - a @ x)
        assert (x >= 0).all() and slope.max() < 1e-6 and abs(slope[x > 0]).max(initial=0) < 1e-6


def test_plan_uses_up_the_histogram():
    histogram = np.random.default_rng(2).integers(0, 500, 32)
    plan = packing.plan(histogram)
    assert (sum(parts * times for parts, times in plan) == histogram).all()
    assert all(parts @ np.arange(1, 33) <= 32 for parts, _ in plan)
    assert packing.plan(np.zeros(32, int)) == []


@needs_tokenizers
def test_encoder_matches_the_tokenizer_on_random_texts():
    encoder, rng = Encoder(tokenizer_path(WORD_BPE)), random.Random(4)
    texts = ["".join(rng.choice("aZİıßΣσé̇ .,,.'-3\n漢") for _ in range(rng.randint(1, 12))) for _ in range(20_000)]
    ids = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(found, "<u4").tolist() for found in encoder.encode(texts)] == ids


@needs_tokenizers
def test_encoder_matches_the_tokenizer():
    encoder = Encoder(tokenizer_path(WORD_BPE))
    for text in [prose(1), "a  b \n\n c\t d", "don't. Stop, <|ENDOFTEXT|>. <|endoftext|>", "ΑΣ. ΑΣ İs. ab..", "x\x00y \x00", "é. é, 5.", " \n", ""]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == ids


@needs_tokenizers
def test_every_token_is_packed_once(spark):
    docs = documents(spark, [*ODD, *[prose(i, 10 + 40 * i) for i in range(40)]]).selectExpr("*", "1 as start")
    pieces = packing.token_pieces(docs, tokenizer_path(WORD_BPE), 256).withColumn("ids_crc32", F.crc32("ids")).cache()
    packed = packing.pack(spark, pieces, 256, 64).collect()
    assert len(packed) == pieces.count()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(r["length"] for r in packed) > 0.95 * 256 * len(sequences) * 0.95
    assert packing.pack_documents(spark, docs.limit(0)).count() == 0
