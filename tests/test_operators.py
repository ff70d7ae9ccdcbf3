from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agriledger.operators.aggregates import group_sum, group_zscore, module_counts, value_counts
from agriledger.operators.latest import drop_oldest_version, keep_latest
from agriledger.operators.lookups import attach_access_email, attach_branch
from agriledger.operators.rows import route, sample_rows, split_threshold, update_where
from agriledger.operators.union import union_all, union_to_template


def test_keep_latest_sorts_user_id_as_text(spark):
    # user "9" sorts after user "10" as text, so version 1 wins.
    df = spark.createDataFrame([("t", "9", 1), ("t", "10", 2)], "k string, user_id string, version long")
    assert keep_latest(df, ["k"], ["user_id", "version"]).first()["version"] == 1


def test_keep_latest_null_sorts_last_and_wins(spark):
    df = spark.createDataFrame([("t", None, 1), ("t", "P", 2)], "k string, parent string, version long")
    assert keep_latest(df, ["k"], ["parent", "version"]).first()["version"] == 1


def test_keep_latest_line_dropped_in_later_version_survives(spark):
    df = spark.createDataFrame([("t", "A", 1), ("t", "B", 1), ("t", "A", 2)], "t string, p string, version long")
    got = sorted(tuple(r) for r in keep_latest(df, ["t", "p"], ["version"]).collect())
    assert got == [("t", "A", 2), ("t", "B", 1)]


def test_keep_latest_null_key_is_its_own_value(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("x", 1)], "k string, version long")
    got = {r.k: r.version for r in keep_latest(df, ["k"], ["version"]).collect()}
    assert got == {None: 2, "x": 1}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(1, 3)), st.integers(0, 5)),
                min_size=1, max_size=25), st.randoms())
def test_keep_latest_ignores_input_order_and_is_idempotent(spark, rows, rnd):
    schema = "k long, version long, amount long"
    df = spark.createDataFrame(rows, schema)
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    other = spark.createDataFrame(shuffled, schema).repartition(3)
    once = keep_latest(df, ["k"], ["version"])
    a = sorted(tuple(r) for r in once.collect())
    b = sorted(tuple(r) for r in keep_latest(other, ["k"], ["version"]).collect())
    c = sorted(tuple(r) for r in keep_latest(once, ["k"], ["version"]).collect())
    assert a == b == c
    expected = {}
    for k, v, amt in rows:
        key = ((v is None), v or 0, amt)
        if k not in expected or key > expected[k][0]:
            expected[k] = (key, (k, v, amt))
    assert a == sorted(x[1] for x in expected.values())


def test_drop_oldest_version_removes_only_the_minimum(spark):
    rows = [(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3), (4, 2), (5, None), (None, 1)]
    df = spark.createDataFrame(rows, "t long, version long")
    got = sorted(drop_oldest_version(df, "t").collect(), key=lambda r: (r[0] or 0, r[1] or 0))
    assert [tuple(r) for r in got] == [(None, 1), (1, 1), (2, 2), (3, 2), (3, 3), (5, None)]


def test_route_and_split_threshold(spark):
    df = spark.createDataFrame([(10000.0, 10000.0), (10001.0, 10001.0), (10001.0, 5.0), (5.0, None),
                                (-20000.0, 5.0)], "r double, c double")
    got = [x[0] for x in df.select(route(["r", "c"])).collect()]
    assert got == ["clean", "anomaly", "rejected", "rejected", "clean"]
    clean, anomaly, rejected = split_threshold(df, ["r", "c"])
    assert (clean.count(), anomaly.count(), rejected.count()) == (2, 1, 2)


def test_update_where_null_condition_changes_nothing(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, -1)], "a long, b long")
    out = update_where(df, F.col("b") < 0, {"a": 0})
    assert [r[0] for r in out.orderBy("b").collect()] == [1, 0, 2]


def test_group_sum_drops_null_keys_and_zero_for_all_null(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, 5.0), ("b", 1.5)], "k string, v double")
    assert sorted(tuple(r) for r in group_sum(df, ["k"], ["v"]).collect()) == [("a", 0.0), ("b", 1.5)]


def test_group_zscore_needs_enough_totals(spark):
    flagged = spark.createDataFrame([("u", 1.0)] * 10 + [("u", 1000.0)], "u string, s double")
    z = group_zscore(flagged, ["u"], "s").where(F.abs("z_score") > 3).collect()
    assert len(z) == 1 and abs(z[0]["z_score"] - 3.0151) < 1e-4
    few = spark.createDataFrame([("u", 1.0)] * 9 + [("u", 1000.0), ("v", 3.0), ("w", 2.0), ("w", 2.0)],
                                "u string, s double")
    scored = group_zscore(few, ["u"], "s")
    assert scored.where(F.abs("z_score") > 3).count() == 0
    assert scored.where(F.col("u").isin("v", "w") & F.col("z_score").isNotNull()).count() == 0


def test_lookups_keep_row_count(spark):
    # Franchisees, branches and emails are made up for the test.
    facts = spark.createDataFrame([("1", "F1"), ("2", "F2"), ("3", None), ("1", "F1")], "user_id string, franchisee string")
    users = spark.createDataFrame([(1, "B"), (1, "A"), (2, None), (2, None)], "user_id long, branch string")
    access = spark.createDataFrame([("F1", None), ("F1", "z@x"), ("F1", "a@x"), ("F1 ", "q@x")],
                                   "franchisee string, email string")
    out = attach_access_email(attach_branch(facts, users), access)
    assert out.count() == 4
    got = sorted((r.user_id, r.branch, r.email) for r in out.collect())
    assert got == [("1", "A", "a@x"), ("1", "A", "a@x"), ("2", None, None), ("3", "Unknown", None)]


def test_union_to_template_and_module_counts(spark):
    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([(2, 1.5)], "id long, b double")
    out = union_to_template([a, b], ["id", "z", "a"])
    assert out.columns == ["id", "z", "a", "b"]
    assert out.count() == 2
    counts = {r.module: (r.row_count, r.column_count) for r in module_counts({"a": a, "e": a.limit(0)}).collect()}
    assert counts == {"a": (1, 2), "e": (0, 2)}
    assert union_all([a, a]).count() == 2


def test_value_counts_skips_null(spark):
    df = spark.createDataFrame([("Robi",), ("Robi",), (None,), ("Kharif I",)], "season string")
    assert [tuple(r) for r in value_counts(df, "season").collect()] == [("Robi", 2), ("Kharif I", 1)]


def test_sample_rows_is_repeatable_and_bounded(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(30)], "g long, v long")
    a = sorted(tuple(r) for r in sample_rows(df, 2, seed=5, by="g").collect())
    b = sorted(tuple(r) for r in sample_rows(df.repartition(4), 2, seed=5, by="g").collect())
    assert a == b and len(a) == 6
    assert set(a) <= {tuple(r) for r in df.collect()}
    assert sample_rows(df.limit(1), 5, seed=1).count() == 1


def test_drop_oldest_version_keep_max_option(spark):
    rows = [(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3), (4, 2)]
    df = spark.createDataFrame(rows, "t long, version long")
    got = sorted(tuple(r) for r in drop_oldest_version(df, "t", keep="max").collect())
    assert got == [(1, 1), (2, 2), (3, 3), (4, 2)]


def test_sort_rows_and_head(spark):
    from agriledger.operators.rows import head, sort_rows

    df = spark.createDataFrame([(2, "b"), (None, "a"), (1, "c")], "k long, v string")
    assert [r.k for r in sort_rows(df, ["k"]).collect()] == [1, 2, None]
    assert [r.v for r in head(df, ["v"], 2).collect()] == ["a", "b"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(-3e4, 3e4, allow_nan=False)),
                          st.one_of(st.none(), st.floats(-3e4, 3e4, allow_nan=False))), min_size=1, max_size=30))
def test_every_row_routes_to_exactly_one_part(spark, rows):
    df = spark.createDataFrame(rows, "r double, c double")
    clean, anomaly, rejected = split_threshold(df, ["r", "c"])
    parts = [sorted(map(tuple, p.collect()), key=repr) for p in (clean, anomaly, rejected)]
    assert sorted(parts[0] + parts[1] + parts[2], key=repr) == sorted(rows, key=repr)
    assert all(r is not None and c is not None and r <= 10000 and c <= 10000 for r, c in parts[0])
    assert all(r > 10000 and c > 10000 for r, c in parts[1])
