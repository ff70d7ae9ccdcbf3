import datetime as dt

import pytest

from agriledger.functions import scalars as S


def one_column(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_round_half_even_matches_numpy_rounding(spark):
    df = one_column(spark, [0.03125, 0.00015, 2.5e-5, -0.03125, None], "double")
    got = [r[0] for r in df.select(S.round_half_even("x", 4)).collect()]
    assert got == [0.0312, 0.0001, 0.0, -0.0312, None]


def test_to_usd_is_null_for_zero_or_null_rate(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, None), (None, 5.0), (10.0, 8.0)], "a double, r double")
    got = [r[0] for r in df.select(S.to_usd("a", "r", 4)).collect()]
    assert got == [None, None, None, 1.25]


@pytest.mark.parametrize("text", ["2022/01/05", "2022-01-05", "2022/1/5"])
def test_parse_date_accepts_both_separators(spark, text):
    df = one_column(spark, [text], "string")
    assert df.select(S.parse_date("x")).first()[0] == dt.datetime(2022, 1, 5)


def test_to_int_truncates_toward_zero(spark):
    df = one_column(spark, [2.7, -2.7, None], "double")
    assert [r[0] for r in df.select(S.to_int("x")).collect()] == [2, -2, None]
    text = one_column(spark, ["2.7", "-2.7"], "string")
    from pyspark.sql import types as T
    assert [r[0] for r in text.select(S.to_int("x", T.StringType())).collect()] == [2, -2]


def test_id_string_turns_null_into_text(spark):
    df = one_column(spark, [7, None], "bigint")
    assert [r[0] for r in df.select(S.id_string("x")).collect()] == ["7", "None"]


def test_floored_profit(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, -1.0), (10.0, 4.0), (None, None), (0.0, None)],
                               "rev double, prof double")
    got = [r[0] for r in df.select(S.floored("prof", "rev", "prof")).collect()]
    assert got == [0.0, 0.0, 4.0, None, 0.0]


def test_season_by_month(spark):
    days = [dt.datetime(2022, m, 1) for m in (3, 4, 6, 7, 9, 10)] + [None]
    df = one_column(spark, days, "timestamp_ntz")
    got = [r[0] for r in df.select(S.season("x")).collect()]
    assert got == ["Robi", "Kharif I", "Kharif I", "Kharif II", "Kharif II", "Robi", None]


def test_transaction_type_matches_exact_text_only(spark):
    df = one_column(spark, ["Crop", "crop", None, " Crop", "Machinery"], "string")
    got = [r[0] for r in df.select(S.transaction_type("x")).collect()]
    assert got == [S.CROP_TYPE, S.AGRI_INPUTS_TYPE, S.AGRI_INPUTS_TYPE, S.AGRI_INPUTS_TYPE, S.MACHINERY_TYPE]


def test_override_region_needs_both_to_match(spark):
    df = spark.createDataFrame([("A", "r1"), ("A", "r2"), ("B", "r1"), (None, "r1")], "f string, r string")
    got = [r[0] for r in df.select(S.override_region("r", "f", [("A", "r1", "new")])).collect()]
    assert got == ["new", "r2", "r1", "r1"]


def test_exceeds_is_strict_and_null_safe(spark):
    df = one_column(spark, [3.0, 3.0001, -4.0, None], "double")
    assert [r[0] for r in df.select(S.exceeds("x", 3)).collect()] == [False, True, True, False]


def test_scaled_sum_is_exact_and_zero_for_all_null(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", None)], "k string, v double")
    got = dict(df.groupBy("k").agg(S.scaled_sum("v").alias("s")).collect())
    assert got == {"a": 0.3, "b": 0.0}


def test_month_start(spark):
    df = one_column(spark, [dt.datetime(2022, 5, 17, 13, 0)], "timestamp_ntz")
    assert df.select(S.month_start("x")).first()[0] == dt.date(2022, 5, 1)
