"""Updates of the stored star schema, on small deliveries made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from table_helpers import bag
from test_loads import FILES, T0, conformance
from shelfline.operators import star
from shelfline.plans import star_updates
from shelfline.plans.builds import STAR_TABLES
from shelfline.plans.workspace import new_workspace

LATER = {
    **FILES,
    7: ("okey_september_2024.csv", T0 + dt.timedelta(days=1), FILES[1][2][:2]),  # corrected: the row of August is gone
    8: ("lenta_may_2024.csv", T0, ["Retail,brand", "Лента,New", "Лента,New"]),
}


def changes(report):
    return {r.table_name: tuple(r)[1:] for r in report.collect()}


def test_updates_equal_a_rebuild(spark):
    store = new_workspace(spark).store
    first = changes(star_updates.update_star_schema(store, conformance(spark)))
    assert first["fact_sales"] == (0, 4, 4, 0)
    report = star_updates.update_star_schema(store, conformance(spark, LATER))
    second = changes(report)
    assert second["fact_sales"] == (4, 5, 2, 1)  # the row of September is the same in both
    silver = conformance(spark, LATER).silver
    for name in STAR_TABLES:
        assert bag(store.read(name).collect()) == bag(getattr(star, name)(silver).collect())
        rows_before, rows_after, added, removed = second[name]
        assert rows_before + added - removed == rows_after == store.read(name).count()
    third = changes(star_updates.update_star_schema(store, conformance(spark, LATER)))
    assert all(added == removed == 0 for _, _, added, removed in third.values())
    assert changes(report) == second


def test_failed_update_changes_no_table(spark, monkeypatch):
    store = new_workspace(spark).store
    star_updates.update_star_schema(store, conformance(spark))
    versions = {name: store.current_version(name) for name in (*STAR_TABLES, star_updates.LOADED_TABLE)}
    with monkeypatch.context() as patch:
        patch.setattr(star, "dim_date", lambda months: months.selectExpr("raise_error('no calendar today') AS date_key"))
        with pytest.raises(Exception, match="no calendar today"):
            star_updates.update_star_schema(store, conformance(spark, LATER))
    assert versions == {name: store.current_version(name) for name in versions}
