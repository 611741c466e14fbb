"""Refreshes of stored tables on small deliveries made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from test_loads import FILES, T0, aliases, conformance, landing
from shelfline.operators.conform import Conformance
from shelfline.operators.restatements import restated_months
from shelfline.plans import builds, formats, loads
from shelfline.plans.workspace import new_workspace
from shelfline.sources import bronze
from shelfline.sources.jsonlines import json_winners, key_problems
from shelfline.sources.landing import land_winners

TABLES = (loads.SILVER_TABLE, loads.QUARANTINE_TABLE, builds.STAGING_TABLE, builds.PRODUCT_MART, builds.LOCATION_MART)


def files_and_rows(df):
    return sorted((r.source_file, r.brand) for r in df.collect())


def test_stopped_publication_is_finished_by_the_next(spark, monkeypatch):
    store = new_workspace(spark).store
    store.replace("a", spark.range(1))
    store.replace("b", spark.range(1))
    staged = {name: (store.stage(name, spark.range(5)), ["id"]) for name in ("a", "b")}
    with monkeypatch.context() as patch:
        point = store.point
        patch.setattr(store, "point", lambda name, *rest: point(name, *rest) if name == "a" else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.publish(staged)
    store.publish({"c": (store.stage("c", spark.range(2)), ["id"])})
    assert [store.read(name).count() for name in "abc"] == [5, 5, 2]


def test_restated_months_compare_rows_as_a_bag(spark):
    silver = conformance(spark).silver.cache()
    assert restated_months(silver, silver.repartition(3)).count() == 0
    twice = restated_months(silver, silver.union(silver.where("brand = 'A' and month = 9")))
    assert sorted((r.retail_chain, r.month, r.rows_before, r.rows_after, r.rub_after, r.change) for r in twice.collect()) == [
        ("Лента", 9, 2, 3, None, "restated"), ("Окей", 9, 1, 2, 200.0, "restated"),
    ]
    swapped = silver.withColumns({"region": F.col("city"), "city": F.lit(None).cast("string")})
    assert restated_months(silver, swapped).count() == 1


def test_withdrawn_deliveries_stay_out(spark):
    store = new_workspace(spark).store
    lf, fl = landing(spark)
    loads.full_refresh(store, conformance(spark))
    gone = spark.createDataFrame([(1,), (3,), (99,)], "file_id long")
    for _ in range(2):
        silver = loads.withdraw(store, gone, lf, fl, aliases(spark))
        assert files_and_rows(silver) == [("2024/ceptember/lenta", "A"), ("2024/ceptember/lenta", "A, B"), ("2024/september/okey", "Z")]
    assert {r.source_file for r in store.read(loads.QUARANTINE_TABLE).collect()} == {"2024/september/dup"}
    assert {r.file_id for r in loads.deliveries_in_force(store, lf).collect()} == {2, 4, 5, 6}
    loads.withdraw(store, gone.where("false").union(spark.createDataFrame([(5,)], gone.schema)), lf, fl, aliases(spark))
    assert {s for s, _ in files_and_rows(store.read(loads.SILVER_TABLE))} == {"2024/ceptember/lenta"}


def test_added_column_releases_files(spark):
    files = FILES | {
        7: ("sale_may_2024.csv", T0, ["Сеть,Бренд,  скидка, %,", "X,A,1,2"]),
        8: ("cut_may_2024.csv", T0, ['Сеть,Бренд,"скидка, % "', "X,A,12.5", "X,B,н/д"]),
        9: ("both_may_2024.csv", T0, ['Сеть,discount_pct,"Скидка, %"', "X,1,2"]),
    }
    store, given = new_workspace(spark).store, conformance(spark, files)
    before = loads.full_refresh(store, given).silver.collect()
    for _ in range(2):
        after = loads.add_column(store, "discount_pct", "double", ["Скидка, %"], given)
        assert after.columns[-2:] == ["trade_point", "discount_pct"]
        assert sorted(map(str, after.where("source_file not like '%cut'").drop("discount_pct").collect())) == sorted(map(str, before))
        assert sorted((r.brand, r.discount_pct) for r in after.where("source_file like '%cut'").collect()) == [("A", 12.5), ("B", None)]
        held = {r.source_file.split("/")[-1] for r in store.read(loads.QUARANTINE_TABLE).collect()}
        assert held == {"bad", "dup", "sale", "both"}


def test_latest_delivery_of_any_format_counts(spark):
    later = T0 + dt.timedelta(days=1)
    files = {
        1: ("okey_may_2024.csv", T0, ["Сеть,Бренд", "Окей,old"]),
        2: ("okey_may_2024.json", later, ['{"Retail": "Окей", "Brand": "new"}', "[]", '{"cut": ']),
        3: ("lenta_may_2024.json", T0, ['{"Brand": "old"}']),
        4: ("lenta_may_2024.csv", later, ["Бренд", "new"]),
        5: ("both_may_2024.csv", T0, ["Бренд", "older"]),
        6: ("both_may_2024.json", later, ['{"Brand": "x", "бренд ": null}', '{"Brand": "y", "Note": 1}']),
        7: ("apart_may_2024.json", T0, ['{"Brand": "x"}', '{"Бренд": "y"}']),
    }
    folders = landing(spark, files)
    store = new_workspace(spark).store
    silver = formats.refresh_all_formats(store, folders, aliases(spark))
    assert files_and_rows(silver) == [("2024/may/apart", "x"), ("2024/may/apart", "y"), ("2024/may/lenta", "new"), ("2024/may/okey", "new")]
    assert {(r.source_file, r.header) for r in store.read(loads.QUARANTINE_TABLE).collect()} == {("2024/may/both", "Brand"), ("2024/may/both", "бренд ")}
    problems = key_problems(json_winners(folders[0]), folders[1], aliases(spark)).collect()
    assert sorted((r.source_file[9:], r.json_key, r.problem, r.objects) for r in problems) == [
        ("apart", "Brand", "duplicate_target", 0), ("apart", "Бренд", "duplicate_target", 0),
        ("both", "Brand", "duplicate_target", 1), ("both", "Note", "unknown", 1), ("both", "бренд ", "duplicate_target", 1),
    ]


def test_deliveries_with_lost_values_are_held_back(spark):
    later = T0 + dt.timedelta(days=1)
    good = ["Бренд,Sales Units", *(f"B{i},{i}" for i in range(60))]
    files = {
        1: ("okey_may_2024.csv", T0, good),
        2: ("okey_may_2024.csv", later, [*good[:59], "B,н/д", "C,1 000"]),
        3: ("lenta_may_2024.csv", T0, good[:3]),
        4: ("lenta_may_2024.csv", later, [*good, "odd,н/д"]),
        5: ("lenta_may_2024.csv", later + dt.timedelta(days=1), ["Бренд"]),
        6: ("cut_may_2024.csv", T0, ["Что это", "1"]),
        7: ("none_may_2024.csv", T0, []),
    }
    lf, fl = landing(spark, files)
    store = new_workspace(spark).store
    report = {r.file_id: (r.rows, r.verdict, r.in_force) for r in loads.audited_refresh(store, lf, fl, aliases(spark)).collect()}
    assert report == {
        1: (60, "accepted", True), 2: (60, "lost_values", False), 3: (2, "accepted", False), 4: (61, "accepted", True),
        5: (0, "empty", False), 6: (1, "header", False), 7: (0, "empty", False),
    }
    silver = store.read(loads.SILVER_TABLE).groupBy("source_file").count().collect()
    assert sorted(silver) == [("2024/may/lenta", 61), ("2024/may/okey", 60)]


def test_both_ways_into_silver_refuse_repeated_headers(spark, tmp_path):
    lf, fl = landing(spark, {1: FILES[1], 2: ("twice_may_2024.csv", T0, ["Бренд,Бренд", "A,B"]), 3: ("blank_may_2024.csv", T0, [",Бренд,", "1,A,2"])})
    bronze.bronze_to_parquet(land_winners(lf), fl, str(tmp_path / "bronze"))
    silver, problems = bronze.conform_bronze(bronze.read_bronze(spark, str(tmp_path / "bronze")), aliases(spark))
    direct = Conformance(land_winners(lf), fl, aliases(spark))
    assert sorted(map(str, silver.collect())) == sorted(map(str, direct.silver.collect()))
    assert {(r.source_file, r.problem) for r in problems.collect()} == {(r.source_file, r.problem) for r in direct.header_problems().collect()}
