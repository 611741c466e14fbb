"""Loads, table replacement, streaming and the JSON and bronze formats on small
deliveries built here (all names and values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from table_helpers import bag, data_dir
from shelfline.contract import SILVER_NAMES
from shelfline.operators.conform import Conformance
from shelfline.plans import loads
from shelfline.plans.inputs import load_inputs
from shelfline.plans.store import any_of
from shelfline.plans.workspace import new_workspace
from shelfline.sources import bronze, jsonlines
from shelfline.sources.landing import land_winners

T0 = dt.datetime(2024, 10, 1, 12, 0, 0)

# file_id -> (file name, delivery time, lines)
FILES = {
    1: ("okey_september_2024.csv", T0, [",Период,Сеть,Бренд,\"Продажи, шт\",\"Продажи, руб\"", "0,2024-09-01,Окей,A,2,100", "1,2024-08-01,Окей,B,1,50"]),
    2: ("lenta_ceptember_2024.csv", T0, ["Retail,brand ,Sales Units,Город", "Лента,A, 3 ,C1", "", "Лента,\"A, B\",1,C2"]),
    3: ("bad_september_2024.csv", T0, ["Сеть,Бренд,Скидка", "X,A,1"]),
    4: ("dup_september_2024.csv", T0, ["Сеть,Бренд,Brand", "X,A,B"]),
    5: ("okey_september_2024.csv", T0 - dt.timedelta(days=3), [",Сеть,Бренд", "0,Old,Z"]),
    6: ("empty_may_2024.csv", T0, []),
}


def landing(spark, files=FILES):
    meta = [(fid, name, sum(len(t.encode()) + 1 for t in lines), ts) for fid, (name, ts, lines) in files.items()]
    lines = [(fid, i + 1, t) for fid, (_, _, ls) in files.items() for i, t in enumerate(ls)]
    lf = spark.createDataFrame(meta, "file_id long, file_name string, size_bytes long, modified_at timestamp")
    fl = spark.createDataFrame(lines, "file_id long, line_no int, text string")
    return lf, fl


def aliases(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "column_aliases.parquet"))


def conformance(spark, files=FILES):
    lf, fl = landing(spark, files)
    return Conformance(land_winners(lf), fl, aliases(spark))


def rows_by_file(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["source_file"], []).append(r.asDict())
    return out


def test_headers_match_by_case_and_spaces_and_bad_files_are_quarantined(spark):
    c = conformance(spark)
    problems = {(r["source_file"], r["header"], r["problem"]) for r in c.header_problems().collect()}
    assert problems == {
        ("2024/september/bad", "Скидка", "unknown"),
        ("2024/september/dup", "Бренд", "duplicate_target"),
        ("2024/september/dup", "Brand", "duplicate_target"),
    }
    got = rows_by_file(c.silver)
    assert set(got) == {"2024/september/okey", "2024/ceptember/lenta"}
    okey = sorted(got["2024/september/okey"], key=lambda r: r["id"])
    # the later delivery of the key wins; the period column decides year and month
    assert [(r["brand"], r["year"], r["month"], r["sales_rub"]) for r in okey] == [("A", 2024, 9, 100.0), ("B", 2024, 8, 50.0)]
    lenta = sorted(got["2024/ceptember/lenta"], key=lambda r: r["city"])
    # no period column: year and month from the key ('ceptember' is 9)
    assert [(r["brand"], r["sales_units"], r["city"], r["year"], r["month"], r["period"]) for r in lenta] == [
        ("A", 3.0, "C1", 2024, 9, None),
        ("A, B", 1.0, "C2", 2024, 9, None),
    ]


def test_full_refresh_is_repeatable_append_doubles_and_failed_write_keeps_table(spark):
    store = new_workspace(spark).store
    c = conformance(spark)
    first = bag(loads.full_refresh(store, c).silver.collect())
    second = bag(loads.full_refresh(store, c).silver.collect())
    assert first == second and sum(first.values()) == 4

    doubled = bag(loads.append(store, c).silver.collect())
    assert doubled == {row: 2 * n for row, n in first.items()}

    before = bag(store.read(loads.SILVER_TABLE).collect())
    broken = c.silver.withColumn("brand", F.when(F.col("brand").isNotNull(), F.raise_error(F.lit("disk full"))))
    with pytest.raises(Exception):
        store.replace(loads.SILVER_TABLE, broken, loads.PARTITION_COLUMNS)
    assert bag(store.read(loads.SILVER_TABLE).collect()) == before


def test_silver_table_is_partitioned_and_prunes(spark):
    store = new_workspace(spark).store
    loads.full_refresh(store, conformance(spark))
    plan = store.read(loads.SILVER_TABLE).where(F.col("retail_chain") == "Окей")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(retail_chain" in plan


def test_incremental_load_replaces_changed_files_and_is_idempotent(spark):
    store = new_workspace(spark).store
    lf, fl = landing(spark)
    ledger = spark.createDataFrame(
        [(10, "okey_september_2024.csv", 17, T0 - dt.timedelta(days=3), T0, "ok")],
        "entry_id long, file_name string, size_bytes long, modified_at timestamp, loaded_at timestamp, status string",
    )
    old = {5: FILES[5]}
    old_lf, old_fl = landing(spark, old)
    loads.full_refresh(store, Conformance(land_winners(old_lf), old_fl, aliases(spark)))
    loads.ensure_ledger(store, ledger)

    batch = {r["key"]: r["reason"] for r in loads.incremental_load(store, land_winners(lf), fl, aliases(spark)).collect()}
    assert batch["2024/september/okey"] == "changed" and batch["2024/ceptember/lenta"] == "new"
    full = bag(conformance(spark).silver.collect())
    assert bag(store.read(loads.SILVER_TABLE).collect()) == full
    # one entry per attempt; files with a bad header count as failed
    rejected = {"2024/september/bad", "2024/september/dup"}
    statuses = [r["status"] for r in store.read(loads.LEDGER_TABLE).collect()]
    assert sorted(statuses) == ["failed"] * len(rejected) + ["ok"] * (len(batch) - len(rejected) + 1)

    again = loads.incremental_load(store, land_winners(lf), fl, aliases(spark)).collect()
    assert {r["key"] for r in again} == rejected
    assert bag(store.read(loads.SILVER_TABLE).collect()) == full

    # once its header is known, a rejected file is loaded; the other stays listed
    known = aliases(spark).union(spark.createDataFrame([("Скидка", "city", "string")]))
    loads.incremental_load(store, land_winners(lf), fl, known)
    assert store.read(loads.SILVER_TABLE).where(F.col("source_file") == "2024/september/bad").count() == 1
    assert {r["source_file"] for r in store.read(loads.QUARANTINE_TABLE).collect()} == {"2024/september/dup"}


def test_quarantine_report_keeps_files_outside_the_batch(spark):
    store = new_workspace(spark).store
    loads.full_refresh(store, conformance(spark))
    loads.append(store, conformance(spark, {2: FILES[2]}))
    assert {r["source_file"] for r in store.read(loads.QUARANTINE_TABLE).collect()} == {"2024/september/bad", "2024/september/dup"}


def test_delivery_without_lines_stays_in_the_lake(spark, tmp_path):
    lf, fl = landing(spark)
    bronze.land_to_bronze(land_winners(lf), fl.where("file_id != 1"), str(tmp_path / "lake"))
    manifest = {r["key"]: r["size_bytes"] for r in bronze.lake_manifest(spark, str(tmp_path / "lake")).collect()}
    assert manifest["2024/september/okey"] > 0 and manifest["2024/may/empty"] == 0


def test_landing_again_leaves_stored_deliveries_alone(spark, tmp_path):
    lake = str(tmp_path / "lake")
    corrected = {**FILES, 7: ("okey_september_2024.csv", T0 + dt.timedelta(days=1), FILES[1][2][:2])}

    def land(files):
        lf, fl = landing(spark, files)
        bronze.land_to_bronze(land_winners(lf), fl, lake)
        stored = bronze.read_lake(spark, lake)
        assert bag(stored.select("file_id", "line_no", "text").collect()) == bag(fl.join(land_winners(lf), "file_id").select("file_id", "line_no", "text").collect())
        return {(r.key, r.file) for r in stored.select("key", F.input_file_name().alias("file")).distinct().collect()}

    first, second, third = land(FILES), land(corrected), land(FILES)
    assert {key for key, _ in first - second} == {key for key, _ in second - third} == {"2024/september/okey"}


def test_json_numbers_are_plain_text_in_string_columns(spark):
    lf, fl = landing(spark, {1: ("okey_may_2024.json", T0, [
        '\ufeff{"Brand": 12345678.5, "Sales Units": 1e7}', '{"Brand": "1.0E7"}', '{"Sales Units": 1e30, "Brand": "big"}', '{"Brand": "two"} {"Brand": "objects"}', '{"Brand": "A"} x', '[1]', 'text',
    ])})
    rows = jsonlines.json_to_silver(jsonlines.json_winners(lf), fl, aliases(spark)).collect()
    assert sorted((r["brand"], r["sales_units"]) for r in rows if r["sales_units"]) == [("12345678.5", 1e7), ("big", 1e30)]
    assert sorted(r["brand"] for r in rows) == ["1.0E7", "12345678.5", "big"]
    assert {r["sales_units"] for r in rows if r["brand"] == "big"} == {1e30}


def test_new_files_are_added_without_rewriting_their_partitions(spark):
    store, other = new_workspace(spark).store, spark.newSession()  # streams write from a session of their own
    schema = "source_file string, value int, chain string, year int"

    def replace(rows):
        rows = other.createDataFrame(rows, schema)
        store.replace_rows_of("t", "source_file", rows.select("source_file"), rows, ("chain", "year"))
        return set(store.read("t").inputFiles())

    store.create_if_absent("t", spark.createDataFrame([], schema), ("chain", "year"))
    first = replace([("a", 1, "X", 2024), ("a", 2, None, None), ("b", 3, "X", None)])
    assert first < replace([("c", 4, "X", 2024), ("c", 5, None, None)])
    # replaced rows leave partitions with other files' rows, and partitions of their own
    replace([("a", 6, "Y", None), ("a", 7, "X", 2024), ("b", 8, "Y", 2023)])
    expected = {("c", 4, "X", 2024), ("c", 5, None, None), ("a", 6, "Y", None), ("a", 7, "X", 2024), ("b", 8, "Y", 2023)}
    assert bag(store.read("t").collect()) == bag(expected)


def test_bronze_round_trip_equals_direct_conformance(spark, tmp_path):
    lf, fl = landing(spark)
    winners = land_winners(lf)
    root = str(tmp_path / f"bronze-{uuid.uuid4().hex[:6]}")
    bronze.bronze_to_parquet(winners, fl, root)
    rows = bronze.read_bronze(spark, root)
    cells = {(r["source_file"], r["line_no"]): r["cells"] for r in rows.collect()}
    assert cells[("2024/september/okey", 2)] == {"_c0": "0", "Период": "2024-09-01", "Сеть": "Окей", "Бренд": "A", "Продажи, шт": "2", "Продажи, руб": "100"}
    assert cells[("2024/september/dup", 2)] == {"Сеть": "X", "Бренд": "A", "Brand": "B"}
    silver, problems = bronze.conform_bronze(rows, aliases(spark), files=winners)
    assert bag(silver.collect()) == bag(conformance(spark).silver.collect())
    assert {r["source_file"] for r in problems.collect()} == {"2024/september/bad", "2024/september/dup"}


def test_json_lines_conform_like_csv(spark):
    files = {
        # made-up export lines, one object per line
        7: ("okey_october_2024.json", T0, [
            '{"Retail": "Окей", "Period": "2024-10-01", "Brand": "A", "Sales Units": "2.0", "Sales RUB": 10.5, "Grammage": 90}',
            '{"Retail": "Окей", "Brand": null, "Sales Units": " 1,5 ", "Unknown": 1}',
            "[1, 2]",
            "",
        ]),
    }
    lf, fl = landing(spark, files)
    got = jsonlines.json_to_silver(jsonlines.json_winners(lf), fl, aliases(spark)).collect()
    rows = sorted((r.asDict() for r in got), key=lambda r: r["period"] or "")
    assert len(rows) == 2
    no_period, dated = rows
    assert (dated["brand"], dated["sales_units"], dated["sales_rub"], dated["grammage"], dated["year"], dated["month"]) == ("A", 2.0, 10.5, "90", 2024, 10)
    assert (no_period["brand"], no_period["sales_units"], no_period["year"], no_period["month"]) == (None, None, 2024, 10)
    assert all(r["source_file"] == "2024/october/okey" for r in rows)
    assert list(got[0].asDict()) == SILVER_NAMES


def test_approximate_reports_stay_within_their_error(spark):
    inputs = load_inputs(spark, data_dir("sf0.01"))
    from shelfline.operators import analytics

    silver = inputs.silver
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in silver.groupBy("retail_chain", "year", "month").agg(F.count_distinct("uni_product_name")).collect()
    }
    approx = {(r[0], r[1], r[2]): r[3] for r in analytics.approx_distinct_products(silver).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for k, n in exact.items() if (n == 0) == (approx[k] == 0) and abs(approx[k] - n) <= math.ceil(0.05 * n))
    assert close >= 0.95 * len(exact)

    q = analytics.approx_unit_price_quantiles(silver).collect()
    usable = silver.where((F.col("sales_units") > 0) & ~F.isnan("sales_units") & F.col("sales_rub").isNotNull() & ~F.isnan("sales_rub"))
    usable = usable.where(F.abs("sales_rub") < float("inf"))
    prices = {}
    for r in usable.select("brand", (F.col("sales_rub") / F.col("sales_units")).alias("p")).collect():
        prices.setdefault(r["brand"], []).append(r["p"])
    for r in q:
        values = sorted(prices[r["brand"]])
        assert r["prices"] == len(values)
        for quantile, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact_rank = next(i for i, v in enumerate(values) if i + 1 >= quantile * len(values))
            assert got in values
            ranks = [i for i, v in enumerate(values) if v == got]
            assert min(abs(i - exact_rank) for i in ranks) <= max(1, 0.01 * len(values))


def test_header_is_the_first_line_that_is_not_blank(spark):
    late = {
        1: ("okey_september_2024.csv", T0, ["", "  ", ",Сеть,Бренд,Sales Units", "0,Окей,A,1.", "", "1,Окей,B,.5"]),
        2: ("lenta_may_2024.csv", T0, ["﻿", "Сеть,Бренд", "Лента,C"]),
        3: ("blank_may_2024.csv", T0, ["", " "]),
    }
    for few in (200_000, 0):
        found = conformance(spark, late)
        found.max_broadcast_rows = few
        rows = {(r.source_file, r.brand): r.sales_units for r in found.silver.collect()}
        assert rows == {("2024/september/okey", "A"): 1.0, ("2024/september/okey", "B"): 0.5, ("2024/may/lenta", "C"): None}
        assert found.header_problems().count() == 0
    lf, fl = landing(spark, late)
    cells = bronze.csv_cells(land_winners(lf), fl).where("header = 'Бренд'").collect()
    assert sorted((r.line_no, r.header, r.value) for r in cells) == [(3, "Бренд", "C"), (4, "Бренд", "A"), (6, "Бренд", "B")]


def test_a_thousand_conditions_can_be_planned(spark):
    wanted = any_of([F.col("id").eqNullSafe(F.lit(i)) & (F.col("id") >= 0) for i in range(1000)])
    assert spark.range(1500).where(wanted).count() == 1000


@pytest.mark.parametrize("condition", ["sales_units IS NOT NULL AND sales_rub IS NOT NULL", "year IS NOT NULL AND month IS NOT NULL"])
def test_filters_on_silver_do_not_split_lines_again(spark, condition):
    silver = conformance(spark).silver

    def splits(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all")

    assert splits(silver.where(condition)) == splits(silver)
