"""Jobs that write and publish the derived store.

* :func:`rebuild_repaired_store` repairs the six raw tables and makes them the
  whole store (histories bucketed by ``employee_id``, department histories also
  partitioned by ``department_id``), with the unique-key audit beside them.
* :func:`load_new_export` brings that store up to a newer export and reports
  what changed.
* :func:`history_layout_by_key` writes only the four repaired histories in that
  layout.
* :func:`publish_analytics_views` registers the ten analytic views over a stored
  store, in dependency order, replacing all of them together;
  :func:`store_analytics_views` keeps them as tables that other sessions read.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.model import DEFAULT_AS_OF, HISTORY_NAMES, SCHEMAS, TABLE_NAMES, HrTables
from staffline.operators.repair import repair_tables
from staffline.plans import dashboards as dash
from staffline.plans.audits import unique_key_audit
from staffline.plans.records import employee_deep_dive, historic_employee_records
from staffline.plans.snapshot import current_employee_snapshot
from staffline.sources.raw import read_raw_tables
from staffline.sources.store import (
    NewVersion,
    cut_lineage,
    latest_version,
    materialize_table,
    new_run_folder,
    open_store,
    publish_view,
    store_root,
)

DEFAULT_NAMESPACE = "hr_store"
LAYOUT_NAMESPACE = "hr_layout"
VIEWS_NAMESPACE = "hr_views"
# Side tables of reports and audits.
REPORTS_NAMESPACE = "hr_reports"

PLAIN = ((), (), ())

# How each stored table is laid out: (bucket key, sort key, directory partitions).
LAYOUT = {
    "employee": (("id",), ("id",), ()),
    "department": PLAIN,
    "title": (("employee_id",), ("employee_id", "from_date"), ()),
    "salary": (("employee_id",), ("employee_id", "from_date"), ()),
    "department_employee": (("employee_id",), ("employee_id", "from_date"), ("department_id",)),
    "department_manager": (("employee_id",), ("employee_id", "from_date"), ("department_id",)),
}


def _buckets(spark: SparkSession, buckets: int | None) -> int:
    return buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))


def _write_tables(version: NewVersion, tables: dict[str, DataFrame], buckets: int) -> None:
    """Write tables into a version in their layout."""
    for name, df in tables.items():
        bucket_by, sort_by, partition_by = LAYOUT.get(name, PLAIN)
        layout = (bucket_by, buckets, sort_by, partition_by)
        materialize_table(df, version.name(name), f"{version.folder}/{name}", *layout)
        version.add(name, *layout)


def _tables_in(spark: SparkSession, namespace: str) -> HrTables:
    return HrTables(
        **{name: spark.table(f"`{namespace}`.`{name}`").select(*SCHEMAS[name].fieldNames()) for name in TABLE_NAMES}
    )


def stored_tables(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> HrTables:
    """The stored repaired tables, columns in model order."""
    if open_store(spark, namespace, store_root(spark, root)) is None:
        raise ValueError(f"there is no store {namespace}; rebuild_repaired_store writes one")
    return _tables_in(spark, namespace)


def _row_counts(spark: SparkSession, namespace: str, names, label: str) -> DataFrame:
    frames = [
        spark.table(f"`{namespace}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, frames)


def rebuild_repaired_store(
    spark: SparkSession,
    source_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    root: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Rebuild the derived store from the raw tables in ``source_dir``; returns ``table_name, row_count``."""
    return store_export(read_raw_tables(spark, source_dir), namespace, root, buckets)


def store_export(
    export: HrTables, namespace: str = DEFAULT_NAMESPACE, root: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Repair six raw tables and make them the whole store; returns ``table_name, row_count``.

    All tables and their unique-key audit are written as a new version, which takes over at once:
    a run that stops at any point leaves the earlier store complete, and after a complete run no
    table of an earlier one is left in the namespace.
    """
    spark = export.employee.sparkSession
    with NewVersion(spark, namespace, store_root(spark, root)) as version:
        _write_tables(version, repair_tables(export).as_dict(), _buckets(spark, buckets))
        _write_tables(version, {"unique_key_audit": unique_key_audit(_tables_in(spark, version.staging))}, 0)
        version.publish()
    return _row_counts(spark, namespace, TABLE_NAMES, "table_name")


CHANGE_COLUMNS = "table_name string, kept_count bigint, added_count bigint, removed_count bigint"


def load_new_export(
    export: HrTables, namespace: str = DEFAULT_NAMESPACE, root: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Bring the store up to a newer export of the six raw tables; report what changed in each.

    Whole repaired rows are compared, so a period that was closed in between counts as one removed
    and one added row.  Only tables that changed are written again; the new version takes the files
    of the others as they are, and if nothing changed the store is left alone.  One row for each
    table: ``table_name, kept_count, added_count, removed_count``.
    """
    spark = export.employee.sparkSession
    before = stored_tables(spark, namespace, root).as_dict()
    files = {table.name: table for table in latest_version(spark, namespace, store_root(spark, root)).tables}
    after = repair_tables(export).as_dict()
    report = [(name, *_compare(before[name], after[name])) for name in TABLE_NAMES]
    changed = [name for name, _, added, removed in report if added or removed]
    if changed:
        with NewVersion(spark, namespace, store_root(spark, root)) as version:
            _write_tables(version, {name: after[name] for name in changed}, _buckets(spark, buckets))
            for name in TABLE_NAMES:
                if name not in changed:
                    version.keep(files[name])
            current = {name: spark.table(version.name(name)) if name in changed else before[name] for name in TABLE_NAMES}
            _write_tables(version, {"unique_key_audit": unique_key_audit(HrTables(**current))}, 0)
            version.publish()
    return spark.createDataFrame(report, CHANGE_COLUMNS)


def _compare(before: DataFrame, after: DataFrame) -> tuple[int, int, int]:
    """How many distinct rows are in both tables, only in ``after`` and only in ``before``."""
    sides = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    rows = sides.groupBy(*before.columns).agg(F.bool_or("_new").alias("_after"), F.bool_and("_new").alias("_added"))
    counts = rows.agg(
        F.count_if(F.col("_after") & ~F.col("_added")), F.count_if("_added"), F.count_if(~F.col("_after"))
    )
    return tuple(counts.first())


def store_unique_key_audit(
    spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE, root: str | None = None
) -> DataFrame:
    """Audit the repaired raw tables, keep the result as a table beside the store and return it."""
    return keep_beside_store(
        unique_key_audit(repair_tables(read_raw_tables(spark, source_dir))), "unique_key_audit", namespace, root
    )


def keep_beside_store(
    df: DataFrame, name: str, namespace: str = DEFAULT_NAMESPACE, root: str | None = None
) -> DataFrame:
    """Write a result as a table of the store's namespace, replacing an earlier one, and return that table."""
    spark = df.sparkSession
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    materialize_table(df, f"`{namespace}`.`{name}`", f"{new_run_folder(store_root(spark, root), namespace)}/{name}")
    return spark.table(f"`{namespace}`.`{name}`")


def history_layout_by_key(
    spark: SparkSession,
    source_dir: str,
    namespace: str = LAYOUT_NAMESPACE,
    root: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the four repaired histories clustered by person (and department).

    Returns ``history, row_count, employee_count`` read back from the written tables.
    """
    repaired = repair_tables(read_raw_tables(spark, source_dir)).as_dict()
    with NewVersion(spark, namespace, store_root(spark, root)) as version:
        _write_tables(version, {name: repaired[name] for name in HISTORY_NAMES}, _buckets(spark, buckets))
        version.publish()
    frames = [
        spark.table(f"`{namespace}`.`{name}`")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("employee_id").alias("employee_count"))
        .select(F.lit(name).alias("history"), "row_count", "employee_count")
        for name in HISTORY_NAMES
    ]
    return reduce(DataFrame.unionByName, frames)


VIEW_ORDER = (
    "current_employee_snapshot",
    "company_level_dashboard",
    "department_level_dashboard",
    "title_level_dashboard",
    "tenure_benchmark",
    "gender_benchmark",
    "department_benchmark",
    "title_benchmark",
    "historic_employee_records",
    "employee_deep_dive",
)


def publish_analytics_views(
    spark: SparkSession,
    namespace: str = DEFAULT_NAMESPACE,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Register the ten analytic views over the stored tables; returns ``view_name, row_count``.

    Views are registered in dependency order and each dependent view is built
    on the view just published, so publishing again replaces a view together
    with everything built on it.
    """
    hr = stored_tables(spark, namespace)
    publish_view(current_employee_snapshot(hr, as_of), "current_employee_snapshot")
    snapshot = spark.table("current_employee_snapshot")
    publish_view(dash.company_level_dashboard(snapshot), "company_level_dashboard")
    publish_view(dash.department_level_dashboard(snapshot), "department_level_dashboard")
    publish_view(dash.title_level_dashboard(snapshot), "title_level_dashboard")
    publish_view(dash.tenure_benchmark(snapshot), "tenure_benchmark")
    publish_view(dash.gender_benchmark(snapshot), "gender_benchmark")
    publish_view(dash.department_benchmark(snapshot), "department_benchmark")
    publish_view(dash.title_benchmark(snapshot), "title_benchmark")
    # The event history is the deepest plan; materialize it once for it and the deep dive.
    publish_view(cut_lineage(historic_employee_records(hr, as_of)), "historic_employee_records")
    publish_view(employee_deep_dive(spark.table("historic_employee_records")), "employee_deep_dive")
    frames = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in VIEW_ORDER
    ]
    return reduce(DataFrame.unionByName, frames)


def store_analytics_views(
    spark: SparkSession,
    namespace: str = DEFAULT_NAMESPACE,
    views_namespace: str = VIEWS_NAMESPACE,
    root: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> None:
    """Store the ten analytic views over the store, with a data dictionary, for any session to read.

    Dashboards and benchmarks are built on the stored snapshot and the deep dive on the stored event
    history.  All tables are one version, so earlier views and everything built on them are replaced
    together.  :func:`stored_view` reads them.
    """
    hr = stored_tables(spark, namespace, root)
    with NewVersion(spark, views_namespace, store_root(spark, root)) as version:
        _write_tables(version, {"current_employee_snapshot": current_employee_snapshot(hr, as_of)}, 0)
        snapshot = spark.table(version.name("current_employee_snapshot"))
        _write_tables(version, {name: getattr(dash, name)(snapshot) for name in VIEW_ORDER[1:8]}, 0)
        _write_tables(version, {"historic_employee_records": historic_employee_records(hr, as_of)}, 0)
        records = spark.table(version.name("historic_employee_records"))
        _write_tables(version, {"employee_deep_dive": employee_deep_dive(records)}, 0)
        views = {name: spark.table(version.name(name)) for name in VIEW_ORDER}
        _write_tables(version, {"data_dictionary": data_dictionary(views)}, 0)
        version.publish()


def stored_view(
    spark: SparkSession, name: str, views_namespace: str = VIEWS_NAMESPACE, root: str | None = None
) -> DataFrame:
    """A stored analytic view, or ``data_dictionary``, as of the last time they were stored."""
    if open_store(spark, views_namespace, store_root(spark, root)) is None:
        raise ValueError(f"there are no stored views in {views_namespace}; store_analytics_views writes them")
    return spark.table(f"`{views_namespace}`.`{name}`")


def data_dictionary(views: dict[str, DataFrame]) -> DataFrame:
    """Every column of the views: ``view_name, column_position, column_name, column_type, null_count``."""

    def describe(name: str, view: DataFrame) -> DataFrame:
        columns = [
            F.struct(
                F.lit(name).alias("view_name"),
                F.lit(place).cast("bigint").alias("column_position"),
                F.lit(column).alias("column_name"),
                F.lit(kind).alias("column_type"),
                F.count_if(F.col(column).isNull()).alias("null_count"),
            )
            for place, (column, kind) in enumerate(view.dtypes, start=1)
        ]
        return view.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))

    return reduce(DataFrame.unionByName, [describe(name, view) for name, view in views.items()])
