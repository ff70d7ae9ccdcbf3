import hashlib
import math
import random

import numpy as np

from agriledger.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts, entries, rounds):
    """The same codes with Python's own integers, one vector after another."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows)
    w = len(kept[0][1]) // parts
    cut = lambda v: [v[p * w:(p + 1) * w] for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in kept[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min((away(part, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for _, v, _ in kept:
                members.setdefault(nearest(p, cut(v)[p])[1], []).append(cut(v)[p])
            for k, found in members.items():
                books[p][k] = [sum(c) // len(found) for c in zip(*found)]
    out = {i: [nearest(p, part) for p, part in enumerate(cut(v))] for i, v, _ in kept}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    error = {i: sum(d for d, _ in found) for i, found in out.items()}
    label_of = {i: label for i, _, label in kept}
    return {(i, "".join(f"{k:02x}" for _, k in found), error[i],
             sum(e for j, e in error.items() if label_of[j] == label_of[i]), digest) for i, found in out.items()}


def test_codes_match_plain_integers(spark):
    rng = random.Random(3)
    value = lambda: float(np.float32(rng.choice([rng.gauss(0, 0.3), 0.5, -0.25, rng.gauss(0, 9000)])))
    rows = [(i, [value() for _ in range(12)], rng.choice([None, 1, 2])) for i in rng.sample(range(1000), 150)]
    found = vc.encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=7)
    assert {tuple(r) for r in found.collect()} == plain_codes(rows, 4, 7, 2)


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for largest in (3, 1 << 20, 1 << 28):
        a, b = rng.integers(-largest, largest, (20, 24)), rng.integers(-largest, largest, (9, 24))
        assert (vc.exact_products(a, b) == (a.astype(object) @ b.T.astype(object))).all()


def test_odd_vectors(spark):
    nan, good = float("nan"), [0.5] * 16
    rows = [(1, None, 1), (2, [nan] * 16, 1), (3, [None] * 16, 1), (4, [float("inf")] * 16, 1), (5, [], 1), (6, [1.0] * 15, 1),
            (7, good, None), (7, good, None), (8, [3e38] * 16, 2), (9, [1.0] * 32, 1), (None, good, 3)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as code", "1 as error", "2 as part")
    found = vc.encode_vectors(table)
    assert sorted((r["vec_id"] or 0, r["error"]) for r in found.collect()) == [(0, 0), (7, 0), (7, 0), (8, 0)]
    assert vc.encode_vectors(table.limit(0)).dtypes == found.dtypes
    assert vc.encode_vectors(table.limit(0)).count() == 0
