import random

import pytest

from agriledger.llm import near_duplicates as nd
from agriledger.llm.components import components

from .helpers import ODD, documents, prose


def shingle_set(text, n=5):
    words = "".join(c.lower() if c.isalnum() else " " for c in text).split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def edited(text, changes, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), changes):
        words[i] = f"new{i}"
    return " ".join(words)


def test_links_and_classes_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", 3)  # so that buckets are dealt into blocks
    texts = [prose(s, 150) for s in range(6)]
    texts += [edited(texts[s % 3], c, 10 * s + c) for s in range(8) for c in (1, 2, 3)] + [texts[0], texts[0].upper()]
    sets = [shingle_set(t) for t in texts]
    linked = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    found = {r["doc_id"]: r for r in nd.near_duplicates(spark, documents(spark, texts), recall=0.9999).collect()}
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[b] for b in range(len(texts)) if linked(a, b)) for a in range(len(texts))]
    for a in range(len(texts)):
        others = {frozenset(sets[b]) for b in range(len(texts)) if linked(a, b)} - {frozenset(sets[a])}
        assert (found[a]["class_id"], found[a]["links"]) == (label[a], len(others))
        assert found[a]["stays"] == (label[a] == a)
    assert found[0]["copies"] == 3


def test_odd_rows(spark):
    docs = documents(spark, ODD).selectExpr("*", "1 as links", "'c' as class_id")
    assert nd.near_duplicates(spark, docs).count() == len(ODD)
    kept = nd.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())
    assert ids == sorted({(i or 0, t or "") for i, t in ODD})
    assert nd.drop_near_duplicates(spark, docs.limit(0)).count() == 0


def test_bands_reach_the_wanted_recall():
    for similarity, recall in ((0.8, 0.99), (0.8, 0.998), (0.6, 0.95)):
        bands, rows = nd.choose_bands(similarity, recall)
        assert 1 - (1 - similarity ** rows) ** bands >= recall and bands * rows <= nd.MOST_HASHES
    with pytest.raises(ValueError):
        nd.choose_bands(0.1, 0.999999, 4)


def test_components_join_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
