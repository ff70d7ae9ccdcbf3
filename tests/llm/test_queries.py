"""What the queries over whole tables return, against direct versions without Spark."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from agriledger.llm import licenses, packing, personal_data, sharding, web_archives
from agriledger.llm.tokens import WORD_BPE, tokenizer_path

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def texts_of(spark, tables):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def test_document_shards(spark, tables):
    texts, rows = texts_of(spark, tables), sharding.document_shards(spark, tables).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()} and len(rows) == len(texts)
    slots, sizes, places = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        places[texts[r["doc_id"]]].add(r["shard"])
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values()) and all(len(p) == 1 for p in places.values())


@needs_tokenizers
def test_packed_documents(spark, tables):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts_of(spark, tables).items()}
    ends, sequences = defaultdict(int), defaultdict(list)
    for r in sorted(packing.packed_documents(spark, tables).collect(), key=lambda r: (r["doc_id"], r["start"])):
        own = ids[r["doc_id"]]
        assert r["start"] == ends[r["doc_id"]] and r["doc_tokens"] == len(own) and r["length"] > 0
        ends[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == zlib.crc32(own[r["start"]:ends[r["doc_id"]]].tobytes())
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert ends == {i: len(own) for i, own in ids.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]] and sum(n for _, n in pieces) <= 2048
    assert sum(map(len, ids.values())) > 0.95 * 2048 * (len(sequences) - 1)


def test_document_licenses(spark, tables):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    texts, rows = texts_of(spark, tables), licenses.document_licenses(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        base = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i:i + len(phrase)]) == phrase]
        places, labels = [i for i, _ in base], {label for _, label in base}
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(words), len(base), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))
        found = r["labels"].split(",") if r["labels"] else []
        assert found == sorted(set(found)) and labels <= set(found) and 0 <= r["score"] <= 1


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_document_personal_data(spark, tables):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    texts, rows = texts_of(spark, tables), personal_data.document_personal_data(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = sorted((m.start(), k, m.end()) for k, (_, pattern, good) in enumerate(kinds)
                       for m in re.finditer(pattern, texts[r["doc_id"]] or "") if good(m[0]))
        listed = [f"{kinds[k][0]}:{start}:{end}" for start, k, end in spans]
        assert [r[f"n_{kind}"] for kind, *_ in kinds] == [sum(k == i for _, k, _ in spans) for i in range(4)]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(","))


def test_archived_pages(spark, tables):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "html").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    expected = {i: (len(p), hashlib.sha256(p).hexdigest(), *(("revisit", first[p]) if len(p) >= 100 and first[p] != i else ("response", None)))
                for i, p in pages.items()}
    assert {r[0]: tuple(r)[1:5] for r in web_archives.archived_pages(spark, tables).collect()} == expected
