import corpus_pipeline
import numpy as np

from agriledger.llm import language_id as li

from .helpers import ODD, documents, prose

SOUNDS = {"aa": ("ba", "ne", "tor", "lin"), "bb": ("sche", "ung", "pfe", "keit"), "cc": ("ción", "ña", "ez", "do")}


def corpus(seed, count):
    return [(prose(seed * 1000 + i, 60, sounds), lang) for i in range(count) for lang, sounds in SOUNDS.items()]


def test_forward_backward_matches_plain_sweeps():
    rng = np.random.default_rng(0)
    scores, moves, start = rng.normal(size=(300, 3)).astype(np.float32) * 2, rng.normal(size=(3, 3)), rng.normal(size=3)
    first = np.zeros(300, bool)
    first[[0, 5, 6, 130]] = True
    found = li.probabilities(scores, first, moves, start)
    for a, b in zip(*(lambda cuts: (cuts, [*cuts[1:], 300]))(np.flatnonzero(first))):
        seen = np.exp(scores[a:b].astype(float))
        ahead, behind = [np.exp(start) * seen[0]], [np.ones(3)]
        for t in range(1, b - a):
            ahead.append(ahead[-1] @ np.exp(moves) * seen[t])
            ahead[-1] /= ahead[-1].sum()
        for t in range(b - a - 1, 0, -1):
            behind.insert(0, np.exp(moves) @ (seen[t] * behind[0]))
            behind[0] /= behind[0].sum()
        both = np.array(ahead) * behind
        np.testing.assert_allclose(found[a:b], both / both.sum(1, keepdims=True), atol=1e-5)


def test_held_out_texts_and_switches():
    model = li.fit(*zip(*corpus(1, 40)))
    texts, truth = zip(*corpus(2, 30))
    found, offsets = li.label_words(model, list(texts))
    best = [model.languages[found[a:b].sum(0).argmax()] for a, b in zip(offsets[:-1], offsets[1:])]
    assert np.mean([a == b for a, b in zip(best, truth)]) > 0.98
    mixed, _ = li.label_words(model, [prose(1, 30, SOUNDS["aa"]) + " " + prose(2, 30, SOUNDS["bb"])])
    assert (mixed.argmax(1) == [0] * 30 + [1] * 30).mean() > 0.9


def test_odd_rows(spark):
    docs = documents(spark, ODD, "en").selectExpr("*", "1 as score", "'x' as lang_pred")
    model = li.train(docs)
    found = li.identify(docs, model).collect()
    assert len(found) == len(ODD)
    assert {r["lang_pred"] for r in found if r["doc_id"] in (1, 2, 3)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in found)
    kept = li.keep_known_languages(docs.withColumn("lang", docs["lang_pred"].substr(9, 1)), model)
    assert kept.columns == docs.columns and kept.count() == 5
    assert li.train(docs.limit(0)) is None
    assert {r["lang_pred"] for r in li.identify(docs, None).collect()} == {"und"}


def test_texts_stay_where_no_language_is_known(spark):
    docs = documents(spark, [*ODD, (20, "123 é")], None)
    kept = corpus_pipeline.languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["lang"]) for r in kept.collect()) == [(0, None), (4, None), (4, None), (4, None), (9, None), (20, None)]


def test_copies_count_once_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(li, "fit", lambda texts, languages: sorted(texts))
    texts = [prose(i, 20) for i in range(4)]
    assert li.train(documents(spark, texts * 5), texts=4) == sorted(texts)
