"""Conformance against the plain-Python statement of the rules."""

from __future__ import annotations

import pytest

from table_helpers import bag, data_dir, table_rows
from bruteforce import conform as brute_conform
from shelfline.operators.analytics import average_unit_price
from shelfline.plans.inputs import load_inputs

JIT_LIMIT = 8000  # bytes of a method's code; larger ones run interpreted


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_silver_matches_bruteforce(spark, folder):
    root = data_dir(folder)
    expected = brute_conform(
        table_rows(spark, root, "landing_files"),
        table_rows(spark, root, "file_lines"),
        table_rows(spark, root, "column_aliases"),
    )
    got = load_inputs(spark, root).silver.collect()
    assert len(got) == len(expected)
    assert bag(got) == bag(expected)


def test_parsing_code_is_small_enough_to_compile(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = average_unit_price(load_inputs(spark, data_dir("sf0.001")).silver)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(plan)
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert 0 < max(sizes) <= JIT_LIMIT


def test_rows_are_copied_once_for_parsing(spark):
    given = load_inputs(spark, data_dir("sf0.001")).conformance
    given.resolve_headers()
    plan = given.silver.where("month = 5 and sales_rub > 0")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate ") == 1
    assert plan.count("regexp_extract_all") == 1
