import gzip
import json
import random

import numpy as np

from agriledger.llm import neighbours, web_archives


def test_neighbours_match_all_distances(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE", 50)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 24)).astype(np.float32)
    x[7], x[9] = x[3], x[3]  # ties
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, [1.0]), (None, [1.0] * 24), (1005, [])]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0 or vec_id = 3"), 10).collect()
    assert len(found) == 50
    for q in (0, 3, 100, 200, 300):
        distance = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(400), distance))[:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [v for _, v, _ in own] == best.tolist()
        np.testing.assert_allclose([s for *_, s in own], distance[best], rtol=1e-12)
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_query_rows_take_no_places():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 16))
    ids, x = np.concatenate([np.arange(300), np.zeros(20, int)]), np.concatenate([x, np.repeat(x[:1], 20, 0)])
    order = rng.permutation(320)
    tiles = neighbours.Tiles(np.array([0]), x[:1], 10)
    for part in np.split(order, 4):
        tiles.add(ids[part], x[part])
    distance = np.sqrt(((x[1:300] - x[0]) ** 2).sum(1))
    assert sorted(tiles.result()["vec_id"].to_pylist()) == sorted((np.argsort(distance)[:10] + 1).tolist())


def test_archives_return_what_was_written(spark, tmp_path):
    long = random.Random(1).choice("ab") * 300
    pages = spark.createDataFrame(
        [(5, "u", long), (3, "u", long), (3, "u", long), (4, "v\r\nX: y", "short"), (6, "w", "short"), (7, None, None), (8, "z", "é\r\n\r\n" * 40)],
        "page_id long, url string, html string")
    whole = web_archives.write_archives(spark, pages, f"file://{tmp_path}/whole")
    index = web_archives.normalise_archives(spark, whole, f"file://{tmp_path}/members")
    found = sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"] or 0) for r in web_archives.read_archives(index).collect())
    assert found == [(3, 300, "response", 0), (3, 300, "revisit", 3), (4, 5, "response", 0), (5, 300, "revisit", 3),
                     (6, 5, "response", 0), (7, 0, "response", 0), (8, 240, "response", 0)]
    for archive in (tmp_path / "members").glob("*.warc.gz"):
        data = archive.read_bytes()
        lines = [json.loads(line) for line in (archive.parent / f"{archive.name}.index").read_text().splitlines()]
        members = [gzip.decompress(data[r["offset"]:r["offset"] + r["length"]]) for r in lines]
        assert b"".join(members) == gzip.decompress((tmp_path / "whole" / archive.name).read_bytes())
    empty = web_archives.write_archives(spark, pages.limit(0), f"file://{tmp_path}/none")
    assert web_archives.read_archives(web_archives.normalise_archives(spark, empty, f"file://{tmp_path}/none2")).count() == 0
