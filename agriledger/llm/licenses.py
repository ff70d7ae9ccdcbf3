"""Licence notices in documents, found by ordered signature rules.

A text is reduced to its words; signatures are regular expressions over words, several for
every known licence's name, and one for the opening clause of each licence text that does not
name itself. Keywords decide which licences' rules run at all. Where detections
overlap, one that lies inside another of the same or higher priority is suppressed, so that
"Apache License, Version 2.0" is not also reported as some Apache licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriledger.llm.components import small_batches

#: Phrases that always count, wherever their words stand one after another.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Names a licence goes by in running text, as lower-case words, and its known versions.
LICENSES = {
    "mit": (["mit", "expat"], []),
    "apache": (["apache", "apache software"], ["1.0", "1.1", "2.0"]),
    "gpl": (["gnu gpl", "gpl", "gnu general public"], ["1.0", "2.0", "3.0"]),
    "lgpl": (["gnu lgpl", "lgpl", "gnu lesser general public", "gnu library general public"], ["2.0", "2.1", "3.0"]),
    "agpl": (["gnu agpl", "agpl", "gnu affero general public", "affero general public"], ["1.0", "3.0"]),
    "gfdl": (["gnu free documentation", "gfdl"], ["1.1", "1.2", "1.3"]),
    "bsd": (["bsd", "berkeley software distribution"], ["2 clause", "3 clause", "4 clause"]),
    "mpl": (["mozilla public", "mpl"], ["1.0", "1.1", "2.0"]),
    "epl": (["eclipse public", "epl"], ["1.0", "2.0"]),
    "cddl": (["common development and distribution", "cddl"], ["1.0", "1.1"]),
    "eupl": (["european union public", "eupl"], ["1.1", "1.2"]),
    "osl": (["open software", "osl"], ["2.1", "3.0"]),
    "afl": (["academic free", "afl"], ["2.1", "3.0"]),
    "ecl": (["educational community", "ecl"], ["1.0", "2.0"]),
    "artistic": (["artistic", "perl artistic"], ["1.0", "2.0"]),
    "bsl": (["boost software", "boost"], ["1.0"]),
    "isc": (["isc", "internet systems consortium"], []),
    "zlib": (["zlib", "zlib libpng"], []),
    "wtfpl": (["wtfpl", "do what the fuck you want to public"], ["2.0"]),
    "unlicense": (["unlicense", "the unlicense"], []),
    "python": (["python software foundation", "psf"], ["2.0"]),
    "php": (["php"], ["3.0", "3.01"]),
    "postgresql": (["postgresql"], []),
    "ofl": (["sil open font", "open font"], ["1.0", "1.1"]),
    "odbl": (["open database", "odbl"], ["1.0"]),
    "odc-by": (["open data commons attribution", "odc by"], ["1.0"]),
    "cc0": (["cc0", "creative commons zero"], ["1.0"]),
    "cc-by": (["cc by", "creative commons attribution"], ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    "cc-by-sa": (["cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"],
                 ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    "cc-by-nc": (["cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial"],
                 ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    "cc-by-nd": (["cc by nd", "creative commons attribution noderivatives", "creative commons attribution no derivatives"],
                 ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    "cc-by-nc-sa": (["cc by nc sa", "creative commons attribution noncommercial sharealike"], ["2.0", "3.0", "4.0"]),
    "cc-by-nc-nd": (["cc by nc nd", "creative commons attribution noncommercial noderivatives"], ["2.0", "3.0", "4.0"]),
}

#: How notices name a licence, most telling first: what stands before and after the name,
#: the rule's priority and how sure a detection is.
SIGNATURES = [
    ("spdx license identifier ", "", 3, 1.0),
    ("(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?(?:conditions of )?(?:the )?",
     "(?: licen[cs]e)?", 2, 0.95),
    ("licen[cs]e (?:type |name |is )?(?:the )?", "", 1, 0.7),
    ("", " licen[cs]e", 1, 0.8),
]
#: Names that are ordinary words as well: only "licence" or a version makes them a licence's.
ORDINARY = {"artistic", "boost", "open software", "academic free", "open font", "open database", "educational community"}
#: Opening clauses of licence texts that need not name the licence: label, words that always
#: occur, and the whole clause.
CLAUSES = [
    ("mit", "to any person obtaining a copy of this software and associated documentation files",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "in source and binary forms", "redistribution and use (?:of this software )?in source and binary forms with or without modification"),
    ("isc", "with or without fee is hereby granted provided that",
     "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "with or without fee is hereby granted the software is provided",
     "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("hpnd", "this software and its documentation for any purpose",
     "permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation for any purpose (?:and without fee )?is hereby granted"),
    ("postgresql", "without fee and without a written agreement is hereby granted",
     "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "arising from the use of this software permission is granted to anyone to use this software",
     "arising from the use of this software permission is granted to anyone to use this software for any purpose"),
    ("bsl", "any person or organization obtaining a copy of the software and accompanying documentation",
     "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl", "any person obtaining a copy of the font software",
     "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("unlicense", "free and unencumbered software released into the public domain",
     "this is free and unencumbered software released into the public domain"),
    ("cc0", "waived all copyright and related or neighboring rights", "has waived all copyright and related or neighboring rights"),
]
#: A detection that names the version is surer by this much in priority.
VERSIONED = 4

# Lower-cases A to Z and puts a space for every other ASCII character but digits and letters.
WORDS = bytes(c if c >= 128 or chr(c).isdigit() else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    score: float


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """The signatures of every licence, name and version, highest priority first."""
    out = [Rule(label, f" {words} ".encode(), re.compile(f" {clause}(?= )".encode()), 3, 0.95) for label, words, clause in CLAUSES]
    for label, (names, versions) in LICENSES.items():
        # An abbreviation with its version, as in GPLv3, names a licence without any words around it.
        for name, version in ((n, v) for n in names if " " not in n and n not in ORDINARY for v in versions if "." in v):
            written = f"{name}v{version[0]}"
            more = re.sub(r"^ 0$", "(?: 0)?", version[1:].replace(".", " ")) + "(?: only| or later)?(?: licen[cs]e)?"
            out += [Rule(f"{label}-{version.replace(' ', '-')}", f" {written} ".encode(), re.compile(f" {before}{written}{more}(?= )".encode()),
                         priority + VERSIONED, score) for before, priority, score in [(SIGNATURES[1][0], 2, 0.95), ("", 1, 0.8)]]
        for name in names:
            for before, after, priority, score in SIGNATURES:
                for version in [None, *versions]:
                    follows = " licen[cs]e" if name in ORDINARY and not version and priority < 3 else after
                    words, mark, tag = name, "", label
                    if version:
                        number = version.replace(".", " ")
                        mark = "(?: version| v)? v?" + re.sub(r" 0$", "(?: 0)?", number) + "(?: only| or later)?"
                        tag, priority_, score_ = f"{label}-{version.replace(' ', '-')}", priority + VERSIONED, score
                    else:
                        priority_, score_ = priority, score * 0.9
                    text = f" {before}{words}{follows}{mark}(?= )"
                    out.append(Rule(tag, f" {name} ".encode(), re.compile(text.encode()), priority_, score_))
    return sorted(out, key=lambda r: -r.priority)


@lru_cache(maxsize=1)
def by_keyword() -> dict[bytes, list[Rule]]:
    found: dict[bytes, list[Rule]] = {}
    for rule in rules():
        found.setdefault(rule.keyword, []).append(rule)
    return found


def resolve(found: list[tuple[int, int, int, str, float]]) -> list[tuple[int, int, int, str, float]]:
    """Detections (start, end, priority, label, score) that no other one suppresses.

    One is suppressed by any that covers it with the same or a higher priority.
    """
    kept, reach = [], {}
    for one in sorted(found, key=lambda d: (d[0], -d[1], -d[2], d[3])):
        start, end, priority, *_ = one
        if max((e for p, e in reach.items() if p >= priority), default=-1) < end:
            kept.append(one)
        reach[priority] = max(reach.get(priority, -1), end)
    return kept


def scan(text: str | None) -> tuple[int, list[tuple[str, int]], list[tuple[int, int, int, str, float]]]:
    """A text's number of words, its base phrases (label, first word) and its detections.

    Places are numbers of words, from 0; ends are exclusive.
    """
    plain = (text or "").encode("utf-8", "surrogatepass").translate(WORDS)
    inside = np.frombuffer(b" " + plain, np.uint8) != 32
    count = int(np.count_nonzero(inside[1:] & ~inside[:-1]))
    words = b" " + b" ".join(plain.split()) + b" "
    base = [(m.start(), label) for phrase, label in PHRASES.items() if b"license" in words
            for m in re.finditer(f" {phrase}(?= )".encode(), words)]
    found = [(m.start(), m.end(), rule) for keyword, known in by_keyword().items() if keyword in words
             for rule in known for m in rule.pattern.finditer(words)]
    if not base and not found:
        return count, [], []
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    at = lambda places: np.searchsorted(spaces, np.array(places, np.int64)).tolist()
    phrases = sorted(zip(at([p for p, _ in base]), (label for _, label in base)))
    return count, [(label, word) for word, label in phrases], resolve(
        [(a, b, rule.priority, rule.label, rule.score)
         for a, b, (*_, rule) in zip(at([a for a, *_ in found]), at([b for _, b, _ in found]), found)])


BASE = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
FOUND = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, bases, detections = [], [], []
        for text in batch["text"]:
            count, base, found = scan(text.as_py())
            counts.append(count)
            bases.append([{"label": label, "word": word} for label, word in base])
            detections.append([{"label": label, "first": a, "end": b, "score": score} for a, b, _, label, score in found])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(bases, BASE), pa.array(detections, FOUND)],
            ["doc_id", "n_words", "phrases", "detections"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Every document's number of words, base phrases and licence detections.

    Returns ``doc_id``, ``n_words``, ``phrases`` (label, word) and ``detections`` (label,
    first, end, score), places counted in words. Null texts count as empty and have none;
    repeated rows each get the same answer. An empty table gives none.
    """
    small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        scan_batches, "doc_id long, n_words long, phrases array<struct<label string, word long>>, "
        "detections array<struct<label string, first long, end long, score double>>")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and labels of every row of ``documents``."""
    found = scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
    join = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.array_max(F.concat(F.col("detections.score"), F.transform("phrases", lambda _: F.lit(0.8))))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        join(F.col("phrases.label")).alias("base_labels"),
        join(F.concat(F.col("phrases.label"), F.col("detections.label"))).alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"))
