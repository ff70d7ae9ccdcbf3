"""Licences, personal data, benchmark leaks and token counts. All texts are made up."""

import os
import random
import re
import time

import pytest

from agriledger.llm import decontamination, licenses, personal_data, token_counts

from .helpers import ODD, documents, prose


def test_licence_phrases_and_suppression():
    count, base, found = licenses.scan("Under the Apache License, Version 2.0; MIT license mit-LICENSE é9")
    assert count == 12
    assert base == [("apache", 2), ("mit", 7), ("mit", 9)]
    labels = [label for *_, label, _ in found]
    assert "apache-2.0" in labels and "apache" not in labels and "mit" in labels
    assert licenses.scan("SPDX-License-Identifier: GPL-3.0-only")[2][0][3] == "gpl-3.0"
    assert len(licenses.rules()) > 300


def test_notices_and_texts_without_the_word_licence():
    labels = lambda text: [label for *_, label, _ in licenses.scan(text)[2]]
    assert labels("It is released under the MPL 2.0.") == ["mpl-2.0"]
    assert labels("distributed under the GPL") == ["gpl"]
    assert labels("Slides are available under CC BY 4.0") == ["cc-by-4.0"]
    assert labels("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted") == ["bsd"]
    assert labels("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\")") == ["mit"]
    assert labels("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted, provided that the above copyright notice") == ["isc"]
    assert labels("Permission to use, copy, modify, distribute, and sell this software and its documentation for any "
                  "purpose is hereby granted without fee") == ["hpnd"]
    assert all(words in clause for _, words, clause in licenses.CLAUSES)
    assert labels("They met under the bridge, in source and binary forms.") == []


def test_versions_written_together_and_ordinary_words():
    labels = lambda text: [label for *_, label, _ in licenses.scan(text)[2]]
    assert labels("It is licensed under GPLv3.") == ["gpl-3.0"]
    assert labels("GPLv2 or later") == ["gpl-2.0"]
    assert labels("under the terms of LGPLv2.1+") == ["lgpl-2.1"]
    assert labels("released under artistic control, provided under boost pressure") == []
    assert labels("released under the Artistic License; distributed under Boost 1.0") == ["artistic", "bsl-1.0"]


def test_licences_in_a_very_long_text():
    text = "Some code is under the MIT license, other code under GPLv3. " * 100_000
    started = time.monotonic()
    count, base, found = licenses.scan(text)
    assert (count, len(base), base[-1], len(found)) == (1_100_000, 100_000, ("mit", 1_099_994), 200_000)
    assert time.monotonic() - started < 30


def test_licences_of_odd_rows(spark):
    rows = licenses.scan_licenses(documents(spark, ODD).selectExpr("*", "1 as n_words")).collect()
    assert len(rows) == len(ODD) and {r["n_words"] for r in rows if r["doc_id"] in (1, 2, 3)} == {0}


def plain_spans(text):
    """The well-formed spans by one regular expression a kind."""
    digits = personal_data.digits_of
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), m.end(), kind) for kind, pattern, good in kinds for m in re.finditer(pattern, text) if good(m[0]))


def test_well_formed_spans_match_plain_patterns():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice("a12.@ +-(5%\n") for _ in range(40))
        assert sorted(personal_data.well_formed(text)) == plain_spans(text)


def test_disguised_addresses_are_proposed():
    for text in ["JANE (AT) SITE (DOT) COM", "jane [at] site.org", "Jane At Site Dot Com", "jane(at]site.org"]:  # made up
        assert (0, len(text), 0) in personal_data.proposals(text)


def test_added_spans_on_held_out_examples():
    model, limits = personal_data.judge()
    hits = {True: [], False: []}
    for text, start, end, kind in personal_data.examples(1500, 77):
        hits[kind is not None].append(any(a < end and b > start for a, b, *_ in personal_data.find(text, model, limits)))
    assert sum(hits[True]) > 0.9 * len(hits[True]) and sum(hits[False]) < 0.05 * len(hits[False])


def test_kinds_in_sentences_written_by_hand():
    """All persons, numbers and keys are made up."""
    model, limits = personal_data.judge()
    personal = [
        ("Hi, my ssn is 123-45-6789, please update the file.", "123-45-6789", "id"),
        ("Her social security number: 078-05-1121.", "078-05-1121", "id"),
        ("Please transfer it to IBAN DE44 5001 0517 5407 3249 31 by Friday.", "DE44 5001 0517 5407 3249 31", "id"),
        ("You can call Maria on (212) 555-0147 after six.", "(212) 555-0147", "phone"),
        ("Mobile: 415-555-0199", "415-555-0199", "phone"),
        ("Just write to jane.doe (at) example (dot) org if unsure", "jane.doe (at) example (dot) org", "email"),
        ("export API_KEY=9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c", "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c", "secret"),
        ("She paid with her visa card 4000 1234 5678 9011 yesterday.", "4000 1234 5678 9011", "card"),
    ]
    for text, span, kind in personal:
        assert [(text[a:b], k) for a, b, k, *_ in personal_data.find(text, model, limits)] == [(span, kind)], text
    for text in ["The war lasted from 1914-1918 and changed Europe.", "Your order 4471120 has shipped.", "We met on 12.05.2021 in Lyon.",
                 "See ISBN 978-03-1234-567-1 for details.", "Upgrade to version 10.15.700 first.", "We had lunch at noon."]:
        assert personal_data.find(text, model, limits) == [], text


def test_redaction_keeps_all_else(spark):
    docs = documents(spark, [*ODD, (20, "Mail a.b@c.org or +1 (555) 010-9999 now")]).selectExpr("*", "1 as new")
    found = personal_data.redact_personal_data(docs)
    rows = found.collect()
    assert found.columns == docs.columns and len(rows) == len(ODD) + 1
    assert [(r["text"], r["n_chars"]) for r in rows if r["doc_id"] == 20] == [("Mail [EMAIL] or [PHONE] now", 27)]
    assert sorted(str(r["text"]) for r in rows if r["doc_id"] != 20) == sorted(str(t) for _, t in ODD)


def test_leaks_are_found_although_edited(spark):
    items = [(i, prose(500 + i, 40)) for i in range(12)] + [(90, None), (91, "")]
    edited = lambda text: " ".join(w for k, w in enumerate(text.split()) if k % 9).replace(text.split()[13], "other")
    docs = documents(spark, [*ODD, *((100 + i, f"{prose(i)} {edited(text)} {prose(70 + i)}") for i, text in items[:12])])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(100 + i, i) for i in range(12)}
    kept = decontamination.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(ODD)
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_with_every_few_words_changed(spark):
    items = [(step * 100 + i, prose(900 + step * 100 + i, 20 + i)) for step in (5, 6, 7, 8) for i in range(20)]
    changed = lambda text, step: " ".join(f"new{k}" if k % step == step - 1 else w for k, w in enumerate(text.split()))
    docs = documents(spark, [(i, f"{prose(i)} {changed(text, i // 100)} {prose(i + 50)}") for i, text in items])
    # Short parts of the items in other texts make the seeds that survive the changes common.
    parts = [(-1, " ".join(text.split()[k:k + 4])) for i, text in items for k in range(0, 40, i // 100)]
    found = decontamination.find_leaks(docs.union(documents(spark, parts * 3)), spark.createDataFrame(items, "item_id long, text string"))
    assert {(i, i) for i, _ in items} <= {(r["doc_id"], r["item_id"]) for r in found.where("doc_id >= 0").collect()}


def test_leaks_of_common_passages_and_clashing_names(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "RARE", 2)  # so that a passage in many texts has no rare seed
    items = [(1, prose(1, 30)), (2, prose(2, 450)), (2, prose(2, 450)), (3, prose(1, 30)), (None, prose(3, 30)), (5, "two words")]
    texts = [(i, f"{prose(100 + i, 40 * i)} {items[0][1]} {prose(200 + i)}") for i in range(30)] + [(50, items[1][1]), (51, "Two words!"), (51, "else")]
    docs = documents(spark, texts).selectExpr("*", "1 as item_id", "2 as words", "3 as _doc", "4 as part")
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "0 as doc_id", "0 as passage")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {**{(i, item): 1.0 for i in range(30) for item in (1, 3)}, (50, 2): 1.0, (51, 5): 1.0}
    kept = decontamination.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and [(r["doc_id"], r["text"]) for r in kept.collect()] == [(51, "else")]
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_counts_follow_edits(spark):
    path, rng = token_counts.tokenizer_path(token_counts.BYTE_BPE), random.Random(2)
    count = lambda text: len(token_counts.encoding(path).encode_ordinary(text))
    for text in [prose(1, 900), prose(2).replace(" ", "\n \n"), "", "a", "  \n x"]:
        one = token_counts.CountedText(text, path)
        assert one.total == count(text)
        for _ in range(25):
            start = rng.randrange(len(one.text) + 1)
            new = rng.choice(["", " ", "x", "\n\n", " new words", ". ' ll", " 's\t"])
            text = one.text[:start] + new + one.text[(end := start + rng.choice([0, 1, 3, 900])):]
            one.edit(start, end, new)
            assert (one.text, one.total) == (text, count(text))
    docs = documents(spark, ODD).selectExpr("*", "array(named_struct('start', 0L, 'end', 3L, 'text', 'new ')) as edits")
    for r in token_counts.apply_edits(token_counts.count_tokens(docs)).collect():
        assert r["tokens_after"] == count(r["text"]) and r["text"].startswith("new ")
