"""Column functions on the worked examples of their definitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopflow.functions import age_in_365_day_years, mask_name, mask_phone, tokens
from shopflow.functions.dates import has_datetime_prefix, parse_exact_date
from shopflow.functions.images import image_payload, image_value


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_mask_phone_examples(spark):
    got = one_column(spark, ["13912345678", "+8613912345678", "139-1234-5678", "1391234567", None,
                             "1391234567813912345678"], mask_phone)
    assert got == ["139****5678", "+861****345678", "139-1234-5678", "1391234567", None,
                   "139****5678139****5678"]


def test_mask_name_examples(spark):
    assert one_column(spark, ["Alice", "王丽", "", None, " Bo", "😀x"], mask_name) == [
        "A***", "王***", "***", None, " ***", "😀***"]


def test_tokens_example(spark):
    got = one_column(spark, ["云岚Play手机 4GB+64GB", None, "  ", "ＡＢ red-Widget"], tokens)
    assert got == [["云", "岚", "play", "手", "机", "4gb", "64gb"], None, [], ["ａｂ", "red", "widget"]]


def test_age_examples(spark):
    df = spark.createDataFrame([(dt.date(2004, 1, 20),), (dt.date(2004, 1, 21),), (dt.date(1994, 1, 22),),
                                (dt.date(1994, 1, 23),), (None,)], "b date")
    got = [r[0] for r in df.select(age_in_365_day_years("b", F.lit(dt.date(2024, 1, 15)))).collect()]
    assert got == [20, 19, 30, 29, None]


def test_exact_dates_and_times(spark):
    assert one_column(spark, ["2024-06-03", "2024/06/03", "", None, "2024-02-30", " 2024-06-03"],
                      parse_exact_date) == [dt.date(2024, 6, 3), None, None, None, None, None]
    assert one_column(spark, ["2024-06-01 00:10:38", "2024-06-01 00:10:38.5", "2024-06-01", None,
                              "2024-06-01 25:00:00", "bad"], has_datetime_prefix) == [
        True, True, False, False, False, False]


def test_image_value_and_payload_last_name_wins(spark):
    df = spark.sql("""SELECT array(named_struct('name', 'id', 'value', '1'),
                                   named_struct('name', 'x', 'value', CAST(NULL AS STRING)),
                                   named_struct('name', 'id', 'value', '2')) AS img""")
    row = df.select(image_value("img", "id"), image_value("img", "missing"), image_payload("img")).first()
    assert row[0] == "2" and row[1] is None
    import json
    assert json.loads(row[2]) == {"id": "2", "x": None}
