"""Column functions on small hand-made values, including odd ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfline.functions.keys import key_month, key_year, lake_key, surrogate_key
from shelfline.operators.ranking import running_total
from shelfline.functions.text import cell_at, csv_fields, csv_raw_fields, parse_number, parse_period, strip_bom


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_csv_fields_keep_empty_cells_and_quotes(spark):
    rows = [",a,,b,", '"x,y",z', '"a""b",c', "single", '  sp ,"",x', '""']
    got = one_column(spark, rows, csv_fields)
    assert got == [["", "a", "", "b", ""], ["x,y", "z"], ['a"b', "c"], ["single"], ["  sp ", "", "x"], [""]]


def test_cell_at_picks_unquotes_and_nulls(spark):
    df = spark.createDataFrame([('1,"x,y",,  z ',)], "t string").select(csv_raw_fields(F.col("t")).alias("c"))
    got = df.select(*[cell_at(F.col("c"), F.lit(i)) for i in range(5)] + [cell_at(F.col("c"), F.lit(None).cast("int"))]).first()
    assert list(got) == ["1", "x,y", None, "  z ", None, None]


def test_strip_bom_only_leading(spark):
    assert one_column(spark, ["﻿,Период", "a﻿"], strip_bom) == [",Период", "a﻿"]


NUMBERS = {
    "1.5": 1.5,
    " 2.5 ": 2.5,
    "1e3": 1000.0,
    "-7.000e+00": -7.0,
    ".5": 0.5,
    "1,5": None,
    "1 234": None,
    "abc": None,
    "н/д": None,
    "#ЗНАЧ!": None,
    "-": None,
    "1d": None,
    "NaN": math.nan,
    "nan": math.nan,
    "inf": math.inf,
    "-inf": -math.inf,
    "+Infinity": math.inf,
    "\u00a07\t": 7.0,
    "7\u2028": None,
    "+nan": None,
    "": None,
}


def test_parse_number(spark):
    got = one_column(spark, list(NUMBERS), parse_number)
    for raw, value in zip(NUMBERS, got):
        expected = NUMBERS[raw]
        if isinstance(expected, float) and math.isnan(expected):
            assert value is not None and math.isnan(value), raw
        else:
            assert value == expected, raw


def test_parse_period_exact_dates_only(spark):
    raws = ["2024-10-15", "01.09.2024", "2024-02-30", "2024-9-1", "2024-09-01 00:00:00", " 2024-01-01", "2024-13-01"]
    assert one_column(spark, raws, parse_period) == ["2024-10-15", None, None, None, None, None, None]


@pytest.mark.parametrize(
    "name,key",
    [
        ("okey_september_2024.csv", "2024/september/okey"),
        ("kolosok-01002_May_2024.csv", "2024/May/kolosok-01002"),
        ("okey_may_2024.CSV", None),
        ("notes.txt", None),
        ("okey_2024.csv", None),
        ("okey_may_2024_v2.csv", None),
        ("_may_2024.csv", None),
    ],
)
def test_lake_key(spark, name, key):
    assert one_column(spark, [name], lake_key) == [key]


@pytest.mark.parametrize(
    "key,year,month",
    [
        ("2024/september/okey", 2024, 9),
        ("2024/Ceptember/okey", 2024, 9),
        ("2023/may/2024", 2024, 5),
        ("2024/09/okey", 2024, None),
        ("misc/okey", None, None),
    ],
)
def test_key_period(spark, key, year, month):
    assert one_column(spark, [key], key_year) == [year]
    assert one_column(spark, [key], key_month) == [month]


def test_surrogate_key_is_sha256_of_compact_json(spark):
    import hashlib
    import json

    values = ("Чипсы", None, 'a"b')
    df = spark.createDataFrame([values], "a string, b string, c string")
    got = df.select(surrogate_key("a", "b", "c")).first()[0]
    text = json.dumps(list(values), ensure_ascii=False, separators=(",", ":"))
    assert got == hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_pack_grams_reads_units_and_decimal_commas(spark):
    from shelfline.operators.analytics import normalized_chain, pack_grams

    raws = ["90", "90 г", "0,090 кг", "0,070 кг", " 1.5 kg ", "250g", "90 г.", "abc", None]
    assert one_column(spark, raws, pack_grams) == [90.0, 90.0, 90.0, 70.0, 1500.0, 250.0, None, None, None]
    chains = ["Пятёрочка", "Пятерочка ", "ПЯТЁРОЧКА", None]
    assert one_column(spark, chains, normalized_chain) == ["пятерочка", "пятерочка", "пятерочка", None]


def test_long_quoted_cells_and_text_after_a_closing_quote(spark):
    long_cell = "x" * 100_000
    texts = [f'a,"{long_cell}",b', '"' + '""' * 50_000 + '",b', '"ab"cd,e', '"a ""b"" c",']
    rows = [spark.createDataFrame([(t,)], "t string").select(csv_fields(F.col("t"))).first()[0] for t in texts]
    assert rows == [["a", long_cell, "b"], ['"' * 50_000, "b"], ['"ab"cd', "e"], ['a "b" c', ""]]


def test_running_total_does_not_need_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(0, 200_000, 1, 8).select("id", F.lit(1.0).alias("v"), F.hash("id").alias("extra"))
        got = running_total(df, [F.col("extra"), F.col("id")], "v", "total")
        place = got.orderBy("extra", "id").select("total").toPandas()["total"]
        assert (place == range(1, 200_001)).all()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
