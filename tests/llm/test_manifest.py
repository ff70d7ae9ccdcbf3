import random
from hashlib import sha256

import numpy as np
import pytest

from agriledger.llm import manifest

from .helpers import ODD, documents, prose


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    values = [row[c] if c != "text" else text for c in manifest.FIELDS]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, at):
    """The root over ``nodes`` and the siblings on the way up from the ``at``-th one."""
    beside = []
    while len(nodes) > 1:
        start = at - at % 3
        beside.append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 3])))
        nodes, at = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], beside


def plain_manifest(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        trees.setdefault(row["source"], []).append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf_of(r, r["text"]) for r in trees[s]] for s in order}
    subroots = [climb(leaves[s], 0)[0] for s in order]
    out = {}
    for k, source in enumerate(order):
        root, above = climb(subroots, k)
        for i, row in enumerate(trees[source]):
            beside = climb(leaves[source], i)[1] + above
            folded = leaf_of(row, row["received"])
            for left, right in beside:
                folded = digest(left, folded, right)
            out[row["doc_id"]] = (leaves[source][i], subroots[k], root, digest(*(x for pair in beside for x in pair)), folded, folded == root)
    return out


@pytest.mark.parametrize("height", [1, 2, 6])
def test_proofs_match_a_plain_tree(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)  # so that small trees have several levels of subtrees
    build, spread, prove = manifest.build, manifest.spread, manifest.prove

    def lower(run):  # workers import the module anew
        def inner(batches):
            manifest.HEIGHT = height
            yield from run(batches)
        return inner
    monkeypatch.setattr(manifest, "build", lower(build))
    monkeypatch.setattr(manifest, "spread", lower(spread))
    monkeypatch.setattr(manifest, "prove", lambda root: lower(prove(root)))
    rng = random.Random(height)
    sources = [None, "", "ä", "b"] + ["hot"] * 12 + [f"s{k}" for k in range(7)]
    rows = []
    for i in rng.sample(range(10_000), 90):
        text = rng.choice([None, "", prose(i, 5), prose(i, 3) + "\n" + prose(i + 1, 2)])
        rows.append({"doc_id": i, "source": rng.choice(sources), "lang": rng.choice([None, "en"]), "n_chars": rng.choice([None, 7]),
                     "text": text, "received": text and text.replace("\n", "")})
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received string")
    found = {r["doc_id"]: tuple(r)[1:] for r in manifest.verify_documents(spark, table, "received").collect()}
    assert found == plain_manifest(rows)
    assert {r[-1] for r in found.values()} == {True, False}


def test_places_are_a_van_emde_boas_order():
    for levels in range(1, 8):
        found = np.concatenate([manifest.places(d, np.arange(3 ** d), levels) for d in range(levels)])
        assert sorted(found) == list(range(manifest.size_of(levels)))
    # four levels: the upper two, then nine trees of two levels
    assert manifest.places(1, np.arange(3), 4).tolist() == [1, 2, 3]
    assert manifest.places(2, np.arange(3), 4).tolist() == [4, 8, 12]
    assert manifest.places(3, np.arange(4), 4).tolist() == [5, 6, 7, 9]


def test_odd_rows(spark):
    docs = documents(spark, ODD).selectExpr("*", "'x' as root", "1 as position", "2 as number")
    found = manifest.verify_documents(spark, docs).collect()
    assert len(found) == len(ODD) and all(r["verified"] for r in found)
    assert manifest.verify_documents(spark, docs.limit(0)).count() == 0
    one = manifest.verify_documents(spark, docs.where("doc_id = 2")).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"]
