"""Writing the derived store: versions of a set of tables, their layout and published views.

Every run writes a new version: a fresh folder with all tables of a namespace.  The version becomes
the store when one row naming its tables is appended to the namespace's list of versions.  That row
is a single small file, which file systems show whole or not at all, so readers find either the
earlier complete store or the new one, wherever a run stops.

The catalog follows the list.  :func:`open_store` compares the two and, if they differ, drops the
namespace and creates it again with exactly the tables of the latest version.  All tables are
external, so this changes catalog entries only: files of earlier runs are never deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

VERSION_SCHEMA = (
    "version bigint, run string, tables array<struct<name: string, path: string, columns: string, "
    "partition_by: array<string>, bucket_by: array<string>, sort_by: array<string>, buckets: int>>"
)


def store_root(spark: SparkSession, root: str | None = None) -> str:
    """Where derived data goes: ``root`` or the session's shared warehouse folder."""
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_folder(root: str, prefix: str) -> str:
    """A folder name no earlier run has used."""
    return f"{root}/{prefix}/run-{uuid.uuid4().hex}"


@dataclass
class NewVersion:
    """A version being written: its folder, and a namespace of its own that lasts until it is published."""

    spark: SparkSession
    namespace: str
    root: str
    folder: str = ""
    staging: str = ""
    tables: dict[str, Row] = field(default_factory=dict)

    def __enter__(self) -> "NewVersion":
        self.folder = new_run_folder(self.root, self.namespace)
        self.staging = f"{self.namespace}_{self.folder.rsplit('-', 1)[-1]}"
        self.spark.sql(f"CREATE NAMESPACE `{self.staging}`")
        return self

    def __exit__(self, *exc) -> None:
        """Forget the names used while writing; the files stay."""
        _drop_namespace(self.spark, self.staging)

    def name(self, table: str) -> str:
        """The name to write ``table`` under."""
        return f"`{self.staging}`.`{table}`"

    def add(
        self,
        table: str,
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
        sort_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Take a table written under :meth:`name` into the version."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.table(self.name(table)).schema)
        self.tables[table] = Row(
            name=table, path=f"{self.folder}/{table}", columns=columns, partition_by=list(partition_by),
            bucket_by=list(bucket_by), sort_by=list(sort_by), buckets=buckets if bucket_by else 0,
        )

    def keep(self, table: Row) -> None:
        """Take an unchanged table of an earlier version as it is."""
        self.tables[table.name] = table

    def publish(self) -> None:
        """Make this the store, in one step, and show it in the catalog."""
        latest = latest_version(self.spark, self.namespace, self.root)
        row = ((latest.version if latest else 0) + 1, self.folder.rsplit("-", 1)[-1], list(self.tables.values()))
        line = self.spark.createDataFrame([row], VERSION_SCHEMA).coalesce(1)
        line.write.mode("append").json(_versions_path(self.root, self.namespace))
        open_store(self.spark, self.namespace, self.root)


def _versions_path(root: str, namespace: str) -> str:
    return f"{root}/{namespace}/versions"


def latest_version(spark: SparkSession, namespace: str, root: str) -> Row | None:
    """The version that is the store now, or None before the first."""
    try:
        versions = spark.read.schema(VERSION_SCHEMA).json(_versions_path(root, namespace))
        return versions.orderBy(F.desc("version"), "run").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def open_store(spark: SparkSession, namespace: str, root: str) -> Row | None:
    """Bring the catalog to the latest version, if it shows another, and return that version."""
    latest = latest_version(spark, namespace, root)
    if latest is None:
        return None
    mark = f"version {latest.version} of run {latest.run}"
    shown = spark.catalog.getDatabase(namespace).description if spark.catalog.databaseExists(namespace) else None
    if shown != mark:
        _drop_namespace(spark, namespace)
        spark.sql(f"CREATE NAMESPACE `{namespace}`")
        for table in latest.tables:
            _register(spark, namespace, table)
        spark.sql(f"COMMENT ON NAMESPACE `{namespace}` IS '{mark}'")
    for table in latest.tables:
        spark.catalog.refreshTable(f"`{namespace}`.`{table.name}`")
    return latest


def _register(spark: SparkSession, namespace: str, table: Row) -> None:
    """Create a catalog entry for the files of a stored table."""
    names = lambda columns: ", ".join(f"`{c}`" for c in columns)
    layout = f" PARTITIONED BY ({names(table.partition_by)})" if table.partition_by else ""
    if table.bucket_by:
        order = f" SORTED BY ({names(table.sort_by)})" if table.sort_by else ""
        layout += f" CLUSTERED BY ({names(table.bucket_by)}){order} INTO {table.buckets} BUCKETS"
    full_name = f"`{namespace}`.`{table.name}`"
    spark.sql(f"CREATE TABLE {full_name} ({table.columns}) USING parquet{layout} LOCATION '{table.path}'")
    if table.partition_by:
        spark.catalog.recoverPartitions(full_name)


def _drop_namespace(spark: SparkSession, namespace: str) -> None:
    """Remove a namespace of external tables from the catalog; their files stay.

    A table that owns its files was not written here, so it stops the run rather than lose its rows.
    """
    if not spark.catalog.databaseExists(namespace):
        return
    tables = [t for t in spark.catalog.listTables(namespace) if not t.isTemporary]
    owned = [t.name for t in tables if t.tableType == "MANAGED"]
    if owned:
        raise ValueError(f"namespace {namespace} holds tables of others: {', '.join(owned)}")
    for table in tables:
        spark.sql(f"DROP TABLE `{namespace}`.`{table.name}`")
    spark.sql(f"DROP NAMESPACE `{namespace}`")


def materialize_table(
    df: DataFrame,
    name: str,
    path: str,
    bucket_by: Sequence[str] = (),
    buckets: int | None = None,
    sort_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` by overwrite as an external Parquet table ``name`` stored at ``path``.

    With ``bucket_by`` the rows are hashed into ``buckets`` files per partition
    on that key (and sorted by ``sort_by``), so later joins and aggregations on
    the key can skip the shuffle; ``partition_by`` adds directory partitions for
    partition pruning. Rows are dealt out by bucket first, so that the number of
    files follows the buckets; adaptive execution splits a bucket that a heavy
    key makes much larger than the others.
    """
    if bucket_by:
        df = df.hint("rebalance", buckets or 8, *bucket_by)
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets or 8, *bucket_by)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    writer.saveAsTable(name)


def temp_table(df: DataFrame, name: str) -> DataFrame:
    """Keep a result for the session under ``name`` (persisted, recomputable from lineage)."""
    kept = df.persist()
    kept.createOrReplaceTempView(name)
    return kept


def publish_view(df: DataFrame, name: str) -> None:
    """Create or replace a session view."""
    df.createOrReplaceTempView(name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so later reads do not replay its whole lineage.

    Uses a reliable ``checkpoint`` into the folder the session names in
    ``spark.checkpoint.dir`` (shared storage on a cluster).  Without one, the
    result is persisted to memory and disk, which Spark recomputes from lineage
    if an executor is lost.
    """
    if df.sparkSession.conf.get("spark.checkpoint.dir", None):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
