"""The derived store: rebuilding is idempotent and views reflect the stored tables."""

import datetime
import os

import pytest

from staffline import jobs
from staffline.model import OPEN
from staffline.plans import warehouse
from staffline.sources import store
from tests.hrdata import raw_tables


def test_rebuild_twice_gives_the_same_tables(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    first = sorted(warehouse.rebuild_repaired_store(spark, source, namespace="store_test").collect())
    second = sorted(warehouse.rebuild_repaired_store(spark, source, namespace="store_test").collect())
    assert first == second
    tables = {t.name for t in spark.catalog.listTables("store_test") if not t.isTemporary}
    assert tables == {
        "employee", "department", "title", "salary", "department_employee", "department_manager", "unique_key_audit",
    }
    assert spark.table("store_test.unique_key_audit").count() == 7


def test_stopped_rebuild_leaves_the_earlier_store(spark, data_root, monkeypatch):
    source = os.path.join(data_root, "sf0.001")
    before = sorted(warehouse.rebuild_repaired_store(spark, source, namespace="stop_test").collect())
    write, calls = warehouse.materialize_table, []

    def stops_at_the_fourth(*args):
        calls.append(args)
        if len(calls) == 4:
            raise RuntimeError("stopped")
        write(*args)

    monkeypatch.setattr(warehouse, "materialize_table", stops_at_the_fourth)
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.rebuild_repaired_store(spark, source, namespace="stop_test")
    monkeypatch.undo()
    assert sorted((name, spark.table(f"stop_test.{name}").count()) for name, _ in before) == before
    warehouse.rebuild_repaired_store(spark, source, namespace="stop_test")
    assert len([t for t in spark.catalog.listTables("stop_test") if not t.isTemporary]) == 7


def test_published_views_match_their_queries(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    warehouse.rebuild_repaired_store(spark, source, namespace="views_test")
    counts = {r.view_name: r.row_count for r in warehouse.publish_analytics_views(spark, "views_test").collect()}
    assert len(counts) == 10
    assert counts["current_employee_snapshot"] == spark.table("current_employee_snapshot").count()
    assert counts["employee_deep_dive"] <= counts["historic_employee_records"]
    rows = lambda df: sorted(map(str, df.collect()))
    for name in ("company_level_dashboard", "current_employee_snapshot"):
        assert rows(spark.table(name)) == rows(getattr(jobs, name)(spark, source))


def test_files_follow_the_buckets(spark, tmp_path):
    from staffline.sources.store import materialize_table

    table = spark.range(0, 20_000, 1, 16).withColumnRenamed("id", "employee_id")
    materialize_table(table, "files_test", str(tmp_path / "files"), ["employee_id"], 4)
    assert len(list((tmp_path / "files").glob("part-*"))) == 4
    assert spark.table("files_test").count() == 20_000


def test_audit_alone_leaves_its_table(spark, data_root):
    from staffline.plans.warehouse import DEFAULT_NAMESPACE

    returned = jobs.unique_key_audit(spark, os.path.join(data_root, "sf0.001")).collect()
    assert returned and returned == spark.table(f"{DEFAULT_NAMESPACE}.unique_key_audit").collect()


def test_history_layout_keeps_every_row(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    out = {r.history: r for r in warehouse.history_layout_by_key(spark, source, namespace="layout_test").collect()}
    assert out["salary"].row_count == jobs.repair_salary_dates(spark, source).count()
    assert out["title"].row_count == jobs.repair_title_dates(spark, source).count()


def test_a_stop_between_any_two_catalog_changes_leaves_a_complete_store(spark, tmp_path, monkeypatch):
    def write(values):
        with store.NewVersion(spark, "switch_test", str(tmp_path)) as version:
            for name in ("one", "two"):
                store.materialize_table(spark.createDataFrame([(v,) for v in values], "v long"), version.name(name), f"{version.folder}/{name}")
                version.add(name)
            version.publish()

    def read():
        store.open_store(spark, "switch_test", str(tmp_path))
        return [sorted(r.v for r in spark.table(f"switch_test.{name}").collect()) for name in ("one", "two")]

    write([0])
    run, stops = type(spark).sql, 0
    for stop_at in range(1, 30):
        seen = []

        def stopping(self, query, *args, **kwargs):
            seen.append(query)
            if len(seen) == stop_at:
                raise RuntimeError("stopped")
            return run(self, query, *args, **kwargs)

        before = read()
        monkeypatch.setattr(type(spark), "sql", stopping)
        try:
            write([stop_at, stop_at + 1])
            finished = True
        except RuntimeError:
            finished = False
        monkeypatch.setattr(type(spark), "sql", run)
        assert read() in (before, [[stop_at, stop_at + 1]] * 2)
        if finished:
            break
        stops += 1
    assert finished and stops > 5


def test_a_store_is_found_by_a_catalog_that_does_not_know_it(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    counts = sorted(warehouse.rebuild_repaired_store(spark, source, "found_test", str(tmp_path)).collect())
    store._drop_namespace(spark, "found_test")
    tables = warehouse.stored_tables(spark, "found_test", str(tmp_path)).as_dict()
    assert sorted((name, df.count()) for name, df in tables.items()) == counts
    # the layout is known again too: an aggregation by person needs no shuffle
    plan = tables["salary"].groupBy("employee_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_tables_of_others_are_not_dropped(spark, tmp_path):
    spark.sql("CREATE NAMESPACE others_test")
    spark.range(3).write.saveAsTable("others_test.theirs")
    with pytest.raises(ValueError, match="theirs"):
        store._drop_namespace(spark, "others_test")
    assert spark.table("others_test.theirs").count() == 3


def test_load_new_export_counts_whole_rows(spark, tmp_path):
    d = datetime.date
    person = (1, d(1980, 1, 1), "A", "B", "F", d(2010, 1, 1))
    old = raw_tables(spark, [person], title=[(1, "Staff", d(2010, 1, 1), OPEN)], salary=[(1, 5, d(2010, 1, 1), OPEN)])
    new = raw_tables(
        spark,
        [person, person],
        title=[(1, "Staff", d(2010, 1, 1), OPEN)],
        salary=[(1, 5, d(2010, 1, 1), d(2011, 1, 1)), (1, 6, d(2011, 1, 1), OPEN)],
    )
    root = str(tmp_path)
    warehouse.store_export(old, "load_test", root)
    changes = lambda: {r.table_name: tuple(r)[1:] for r in warehouse.load_new_export(new, "load_test", root).collect()}
    found = changes()
    assert found["salary"] == (0, 2, 1)
    assert found["title"] == found["employee"] == (1, 0, 0) and found["department_manager"] == (0, 0, 0)
    loaded = {name: sorted(map(str, df.collect())) for name, df in warehouse.stored_tables(spark, "load_test", root).as_dict().items()}
    version = store.latest_version(spark, "load_test", root)
    assert {name: row[1:] for name, row in changes().items()} == {name: (0, 0) for name in loaded}
    assert store.latest_version(spark, "load_test", root) == version
    warehouse.store_export(new, "full_test", root)
    full = warehouse.stored_tables(spark, "full_test", root).as_dict()
    assert loaded == {name: sorted(map(str, df.collect())) for name, df in full.items()}


def test_stored_views_are_read_by_another_session(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    dictionary = jobs.stored_analytics_views(spark, source).collect()
    other = spark.newSession()
    for name in warehouse.VIEW_ORDER:
        view = warehouse.stored_view(other, name)
        rows, mine = view.collect(), sorted(r for r in dictionary if r.view_name == name)
        mine.sort(key=lambda r: r.column_position)
        assert [(r.column_name, r.column_type) for r in mine] == view.dtypes
        assert [r.null_count for r in mine] == [sum(row[c] is None for row in rows) for c in view.columns]
    direct = jobs.employee_deep_dive(spark, source)
    assert sorted(map(str, warehouse.stored_view(other, "employee_deep_dive").collect())) == sorted(map(str, direct.collect()))
