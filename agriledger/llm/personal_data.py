"""Personal data and secrets in documents, and their redaction.

Well-formed e-mail addresses, IP addresses, card and phone numbers are always found. Beside
them, generous generators propose anything that looks like a number, an address in disguise
or a key; spans may overlap. Boosted trees judge by a proposal's format and the words before
it whether it is personal data of the proposed kind, so of several proposals for one span the
right kind wins. A threshold per kind, set on held-out examples, decides which ones count.

No corpus comes with labelled personal data. The trees learn from examples that are written
from formats and typical contexts, of personal data as well as of harmless look-alikes such
as order numbers, dates and versions.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriledger.llm.boosting import BoostedTrees, fit_trees
from agriledger.llm.components import small_batches

#: Kinds in the order in which spans with one start are listed.
KINDS = ["email", "ip", "card", "phone", "secret", "id"]
#: Wanted share of true spans among those added, on held-out examples.
PRECISION = 0.98
EXAMPLES = 6000

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so the look-behind changes no result.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: What proposes spans beside the well-formed kinds: kind and pattern.
GENERATORS = [
    ("email", re.compile(r"\b[\w.+-]{1,64}(?: ?[\[(]at[\])] ?| at |@)[\w-]{1,64}(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,64}){1,4}", re.I)),
    ("phone", re.compile(r"(?<![\w.])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,5}){1,5}(?![\w])")),
    ("card", re.compile(r"(?<![\w.])[0-9](?:[ -]?[0-9]){12,18}(?![\w])")),
    ("id", re.compile(r"(?<![\w])(?:[A-Z]{1,2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{0,2}[0-9]{7,12})(?![\w])")),
    ("secret", re.compile(r"(?<![\w+/-])(?=[\w+/-]{0,128}[0-9])[\w+/-]{12,512}={0,2}(?![\w+/=-])")),
]
#: Words that speak for a kind, or against all, when they stand shortly before a span.
CONTEXTS = [
    r"phone|tel\b|call|mobile|cell|fax|whatsapp|contact",
    r"card|visa|mastercard|amex|credit|debit",
    r"iban|account|passport|social security|ssn|tax id|licen[cs]e no|national id",
    r"key|token|secret|passw|pwd|credential|auth",
    r"e-?mail|write to|reach|contact",
    r"order|invoice|ticket|tracking|isbn|version|build|page|figure|table|section|sku|part no|item|commit|sha|checksum|hash|date|on the|from|since|until",
]
CONTEXTS_RE = [re.compile(c, re.I) for c in CONTEXTS]
ANY_DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def well_formed(text: str) -> list[tuple[int, int, str]]:
    """All well-formed spans (start, end, kind), leftmost and not overlapping within a kind."""
    found, at, place = [], 0, text.find("@")
    while place >= 0:
        start = place
        while start > at and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, place + 1) if start < place else None
        if domain:
            at = domain.end()
            found.append((start, at, "email"))
        place = text.find("@", max(place + 1, at))
    if ANY_DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), m.end(), "ip"))
        for m in CARD.finditer(text):
            if 14 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), "card"))
        for m in PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(digits_of(m[0])) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return found


def proposals(text: str) -> list[tuple[int, int, int]]:
    """Spans that generators propose: start, end and the generator's number."""
    low = text.lower()
    at = any(sign in low for sign in ("@", " at ", "at)", "at]"))  # every address has one of them
    digit = ANY_DIGIT.search(text) is not None
    return [(m.start(), m.end(), g) for g, (kind, pattern) in enumerate(GENERATORS)
            if (at if kind == "email" else digit) for m in pattern.finditer(text)]


def describe(text: str, start: int, end: int, generator: int) -> list[float]:
    """Features of a proposed span: its format and its context."""
    span, before = text[start:end], text[max(0, start - 40):start]
    digits = digits_of(span)
    counts = np.unique(list(span), return_counts=True)[1] / len(span)
    groups = [len(g) for g in re.split(r"\D+", span) if g] or [0]
    letters = sum(map(str.isalpha, span))
    return [
        *(float(generator == g) for g in range(len(GENERATORS))), len(span), len(digits), len(digits) / len(span),
        letters / len(span), sum(map(str.isupper, span)) / len(span), sum(c in "0123456789abcdef" for c in span) / len(span),
        -float((counts * np.log2(counts)).sum()), float(13 <= len(digits) <= 19 and luhn(digits)), len(groups), groups[0],
        groups[-1], max(groups), float("(" in span), span.count("-"), span.count("."), span.count("/"), span.count(" "),
        float("at" in span.lower() and "dot" in span.lower()), float("@" in span), float(before[-1:] in "\"'"), float("=" in before[-4:] or ":" in before[-4:]),
        *(float(len(before) - max((m.end() for m in c.finditer(before)), default=-99)) for c in CONTEXTS_RE),
    ]


def examples(count: int, seed: int) -> Iterator[tuple[str, int, int, str | None]]:
    """Made-up sentences with one span each: text, start, end and its kind if it is personal data."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9)))
    hexes = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    base64 = lambda n: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n))
    area = lambda: rng.choice(["{}-{}-{}", "({}) {}-{}", "{} {} {}", "{}.{}.{}"]).format(digits(3), digits(3), digits(4))
    personal = [
        ("phone", ["call me at ", "phone: ", "Tel. ", "mobile ", "fax ", ""], area),
        ("phone", ["phone ", "Tel: ", "call "], lambda: f"0{digits(2)} {digits(4)} {digits(4)}"),
        ("email", ["write to ", "e-mail: ", "contact ", ""], lambda: f"{word()}{rng.choice([' at ', ' (at) ', '[at]'])}{word()}{rng.choice([' dot ', ' (dot) ', '[dot]'])}com"),
        ("card", ["credit card ", "my visa ", "card no. "], lambda: " ".join(digits(4) for _ in range(4))),
        ("id", ["SSN ", "social security ", "ssn: ", ""], lambda: f"{digits(3)}-{digits(2)}-{digits(4)}"),
        ("id", ["IBAN ", "account ", "iban: "], lambda: f"{rng.choice(['DE', 'FR', 'GB', 'ES'])}{digits(2)} {digits(4)} {digits(4)} {digits(4)} {digits(4)}"),
        ("id", ["passport ", "national id "], lambda: f"{rng.choice('ABCXK')}{digits(8)}"),
        ("secret", ["token = \"", "api_key: ", "secret=", "password: ", "auth token "], lambda: rng.choice([hexes, base64])(rng.choice([16, 20, 32, 40, 64]))),
    ]
    harmless = [
        (None, ["order ", "invoice no. ", "ticket ", "tracking ", "item ", ""], lambda: digits(rng.randint(6, 16))),
        (None, ["on the ", "since ", "date: ", "from ", ""], lambda: rng.choice(["{}.{}.20{}", "{}/{}/20{}", "{}-{}-20{}"]).format(digits(2), digits(2), digits(2))),
        (None, ["version ", "build ", "section "], lambda: f"{digits(2)}.{digits(2)}.{digits(3)}"),
        (None, ["ISBN ", "isbn: "], lambda: f"978-{digits(2)}-{digits(4)}-{digits(3)}-{digits(1)}"),
        (None, ["commit ", "sha ", "checksum ", ""], lambda: hexes(rng.choice([12, 32, 40, 64]))),
        (None, ["from ", "", "pages "], lambda: f"{digits(4)}-{digits(4)}"),
        (None, ["", "table ", "data "], lambda: " ".join(digits(rng.randint(2, 4)) for _ in range(rng.randint(3, 6)))),
        (None, ["look ", "we were ", ""], lambda: f"{word()} at {word()}.{word()}"),
        (None, ["", "see "], lambda: f"{word()}-{word()}-{digits(2)}-{word()}"),
        (None, ["", "of "], lambda: word() + word() + digits(rng.randint(1, 3)) + word()),
        (None, ["part no ", "sku ", ""], lambda: f"{rng.choice('ABC')}{digits(2)} {base64(4).upper()} {base64(4).upper()}"),
    ]
    for i in range(count):
        kind, before, make = rng.choice(personal if i % 2 else harmless)
        lead = " ".join(word() for _ in range(rng.randint(0, 6))) + " " + rng.choice(before)
        span = make()
        yield f"{lead}{span}{rng.choice([' ', '. ', ', ', chr(34) + ' '])}{word()} {word()}", len(lead), len(lead) + len(span), kind


def labelled(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of what generators propose in made-up sentences, and whether the kind is right."""
    rows, truth = [], []
    for text, start, end, kind in examples(count, seed):
        for a, b, generator in proposals(text):
            if min(b, end) - max(a, start) > 0.6 * (max(b, end) - min(a, start)):
                rows.append(describe(text, a, b, generator))
                truth.append(float(kind == GENERATORS[generator][0]))
    return np.array(rows), np.array(truth)


@lru_cache(maxsize=1)
def judge() -> tuple[BoostedTrees, np.ndarray]:
    """The trees and each generator's threshold for the wanted precision."""
    model = fit_trees(*labelled(EXAMPLES, 1))
    x, y = labelled(EXAMPLES // 2, 2)
    p, limits = model.probability(x), np.ones(len(GENERATORS))
    for g in range(len(GENERATORS)):
        own = x[:, g] == 1
        order = np.argsort(-p[own])
        right = np.cumsum(y[own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= PRECISION)
        limits[g] = max(0.5, p[own][order][good[-1]]) if len(good) else 2.0
    return model, limits


def find(text: str | None, model: BoostedTrees, limits: np.ndarray) -> list[tuple[int, int, str, bool, float]]:
    """All spans of a text (start, end, kind, well-formed, score), by start and kind.

    Of added spans that overlap, the most probable one counts, and none overlaps a
    well-formed one.
    """
    text = text or ""
    spans = [(a, b, kind, True, 1.0) for a, b, kind in well_formed(text)]
    if proposed := proposals(text):
        taken = sorted((a, b) for a, b, *_ in spans)
        free, i = [], 0
        for a, b, g in sorted(proposed):
            while i < len(taken) and taken[i][1] <= a:
                i += 1
            if not any(t[0] < b and t[1] > a for t in taken[i:i + 4]):
                free.append((a, b, g))
        p = model.probability(np.array([describe(text, *c) for c in free])) if free else []
        likely = [(a, b, GENERATORS[g][0], False, float(q)) for (a, b, g), q in zip(free, p) if q >= limits[g]]
        last = None
        for one in likely:  # by start
            if last and one[0] < last[1]:
                last = max(last, one, key=lambda c: c[4])
                spans[-1] = last
            else:
                last = one
                spans.append(one)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redact(text: str | None, spans: list[tuple]) -> str | None:
    """``text`` with every span replaced by its kind in brackets; overlapping spans once."""
    out, at = [], 0
    for start, end, kind, *_ in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_()), ("score", pa.float64())]))


def mark(model: BoostedTrees, limits: np.ndarray, redacted: bool) -> Callable:
    """Replace ``text`` by its spans or by the redacted text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch["text"]] if redacted else (t.as_py() for t in batch["text"])
            found = [find(t, model, limits) for t in texts]
            new = (pa.array([redact(t, s) for t, s in zip(texts, found)], pa.string()) if redacted else
                   pa.array([[{"kind": k, "start": a, "end": b, "base": w, "score": q} for a, b, k, w, q in s] for s in found], SPANS))
            yield pa.RecordBatch.from_arrays([batch.column(0), new], [batch.schema.names[0], "new"])
    return run


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The spans of personal data in every document: ``doc_id`` and ``spans``.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive), ``base`` (true for
    well-formed ones) and ``score``. Null texts count as empty; repeated rows each get the
    same answer.
    """
    small_batches(docs.sparkSession)
    span = "struct<kind string, start long, end long, base boolean, score double>"
    return docs.select("doc_id", "text").mapInArrow(mark(*judge(), False), f"doc_id long, new array<{span}>").withColumnRenamed("new", "spans")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; ``n_chars``, where
    there is such a column, follows the new text. Nothing else changes."""
    small_batches(docs.sparkSession)
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in rest)).alias("row"), "text")
    done = rows.mapInArrow(mark(*judge(), True), f"row {rows.schema['row'].dataType.simpleString()}, new string")
    changed = {"text": F.col("new"), "n_chars": F.length("new").cast("long")}
    return done.select(*(changed[c].alias(c) if c in changed else F.col(f"row.`{c}`") for c in docs.columns))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every row of ``documents``."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    base = F.filter("spans", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind in KINDS[:4]), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
