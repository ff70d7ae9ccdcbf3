import random
import re

import numpy as np
import pyarrow as pa
import pytest

from agriledger.llm import signature_join as sj

from .helpers import ODD, documents, prose


def shingle_set(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_components(rows):
    """Compare all pairs of (doc_id, text)."""
    sets = {i: shingle_set(text) for i, text in rows}
    label = {i: i for i in sets}
    near = {a: [b for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])] for a in sets}
    while True:
        lower = {a: min([label[a], *(label[b] for b in near[a])]) for a in sets}
        if lower == label:
            return {(i, len(sets[i]), label[i], label[i] == i) for i in sets}
        label = lower


def edited(text, changes, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), changes):
        words[i] = f"new{seed}-{i}"
    return " ".join(words)


def test_components_match_all_pairs(spark):
    rng = random.Random(5)
    bases = [prose(s, 120) for s in range(6)]
    texts = bases + [edited(rng.choice(bases), rng.randint(1, 9), s) for s in range(120)]
    chain = [bases[0]]  # each resembles the one before it, the ends do not resemble each other
    for s in range(12):
        chain.append(edited(chain[-1], 2, 1000 + s))
    texts += chain + [bases[1].upper(), bases[2].replace(" ", "\n\t"), "one", "One", "one two", "É a", "é a"]
    rng.shuffle(texts)
    found = sj.similar_documents(spark, documents(spark, texts).repartition(5)).collect()
    assert {tuple(r) for r in found} == plain_components(list(enumerate(texts)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_all_pairs(spark, data_root, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert {tuple(r) for r in sj.document_components(spark, f"{data_root}/{folder}").collect()} == plain_components(rows)


def test_members_apart_are_joined_in_blocks():
    """A list whose head resembles nobody, though others resemble each other."""
    texts = [prose(1, 200), prose(2, 200), edited(prose(2, 200), 2, 1), prose(3, 200)]
    signed = next(sj.sign(4, 32)(iter([pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "text_key": [1, 2, 3, 4], "text": texts})])))
    rows = pa.RecordBatch.from_arrays(
        [*(pa.array([0] * 4) for _ in range(3)), pa.array([1, 2, 3, 4]), pa.array([1, 2, 3, 4]), signed["tokens"], pa.array(texts)],
        ["token", "low", "high", "set_key", "root", "tokens", "text"])
    found = pa.Table.from_batches(sj.join_apart(4, 0.8, 17)(iter([rows.slice(0, 2), rows.slice(2)])))
    assert found.to_pydict() == {"set_key": [3], "head": [2]}


def test_words_do_not_depend_on_blocks(monkeypatch):
    texts = pa.array(["Ab  cd\tef", None, "", "x" * 70 + " y z", " lead", "ab cd ef"])
    whole = [s.tolist() for s in sj.shingle_sets(texts, 2)]
    monkeypatch.setattr(sj, "BLOCK_CHARS", 4)
    assert [s.tolist() for s in sj.shingle_sets(texts, 2, size=5)] == whole
    assert [len(s) for s in whole] == [2, 0, 0, 2, 1, 2] and whole[0] == whole[5]
    assert [s.tolist() for s in sj.shingle_sets(texts.slice(3, 2), 2)] == whole[3:5]


def test_odd_rows(spark):
    docs = documents(spark, ODD).selectExpr("*", "1 as token", "'c' as set_key", "2 as root")
    found = sj.similar_documents(spark, docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == sorted((i or 0, i or 0, True) for i, _ in ODD)
    assert sj.similar_documents(spark, docs.limit(0)).count() == 0


def test_least_matches():
    assert sj.least_matches(1, 0.5, 0.4) == 1
    rng, matches = np.random.default_rng(1), sj.least_matches()
    assert ((rng.random((200_000, sj.COORDINATES)) < sj.SIMILARITY).sum(1) >= matches).mean() > 0.9997
