"""Tables in a Spark catalog database whose data lives under one root folder.

Replacing a table never exposes an empty or partial table: the new rows are
written to a fresh folder, and only after the write has succeeded is the table
pointed at it with ``ALTER TABLE ... SET LOCATION``. A failed write leaves the
previous rows in place. Appends and partition overwrites go through Spark's
commit protocol, so a failed job leaves no visible files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreline.schemas import TableSpec

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Bind ``df``'s columns to the spec's columns by position, renaming and casting."""
    if len(df.columns) != len(spec.columns):
        raise ValueError(f"{spec.name}: {len(df.columns)} columns given, "
                         f"{len(spec.columns)} declared")
    return df.toDF(*spec.names).select(
        *[F.col(n).cast(t).alias(n) for n, t in spec.columns])


def require_not_null(df: DataFrame, columns, table: str) -> DataFrame:
    """Fail the job when a row has NULL in one of ``columns``.

    The check sits in a filter, where Catalyst cannot prune it away.
    """
    if not columns:
        return df
    bad = None
    for c in columns:
        cond = F.col(c).isNull()
        bad = cond if bad is None else (bad | cond)
    message = F.lit(f"NULL in a NOT NULL column of {table} ({', '.join(columns)})")
    return df.where(F.when(bad, F.raise_error(message)).isNull())


class TableStore:
    """Named tables of one catalog database under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "scoreline"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = _check_name(database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                  f"LOCATION '{self.root}/_catalog'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_check_name(name)}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{_check_name(name)}")

    def _new_location(self, name: str) -> str:
        return f"{self.root}/{name}/v-{uuid.uuid4().hex}"

    def create(self, spec: TableSpec, name: str | None = None) -> None:
        """Create an empty table with the declared schema unless it exists."""
        name = name or spec.name
        if self.exists(name):
            return
        self._create(name, spec.schema, spec.partition_by, self._new_location(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        raise ValueError(f"no location for {name}")

    def replace(self, name: str, df: DataFrame, spec: TableSpec | None = None,
                partition_by: tuple[str, ...] = (), bucket_by: tuple[int, str] | None = None,
                sort_by: tuple[str, ...] = ()) -> None:
        """Replace the table's schema and rows in one switch.

        With ``spec`` the columns are bound to it by position first. With
        ``bucket_by=(n, column)`` the table is bucketed (and sorted by ``sort_by``)
        so that later joins and windows on that column read without a shuffle.
        """
        _check_name(name)
        if spec is not None:
            df = conform(df, spec)
            partition_by = partition_by or spec.partition_by
        elif not partition_by and bucket_by is None and self.exists(name):
            # A table keeps its partitioning unless its columns change.
            kept = tuple(c.name for c in self.spark.catalog.listColumns(f"{self.database}.{name}")
                         if c.isPartition)
            partition_by = kept if set(self.read(name).columns) == set(df.columns) else ()
        location = self._new_location(name)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by is not None:
            # Bucketing lives in the catalog, so the rows are written through a
            # staging table at the new location; an existing table with the same
            # layout is then switched to that location in one step.
            staging = f"{name}_staging_{uuid.uuid4().hex[:12]}"
            writer = writer.bucketBy(bucket_by[0], bucket_by[1])
            if sort_by:
                writer = writer.sortBy(*sort_by)
            writer.option("path", location).saveAsTable(f"`{self.database}`.`{staging}`")
            staged = f"`{self.database}`.`{staging}`"
            if self.exists(name) and self._same_buckets(name, staging):
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(f"{self.database}.{name}")
                # The staging entry is external: dropping it keeps the files.
                self.spark.sql(f"DROP TABLE {staged}")
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
                self.spark.sql(f"ALTER TABLE {staged} RENAME TO {self.qualified(name)}")
            return
        writer.save(location)
        if self.exists(name) and self._same_layout(name, df, partition_by):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(f"{self.database}.{name}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            self._create(name, df.schema, partition_by, location)

    def _create(self, name: str, schema: StructType, partition_by, location: str) -> None:
        """Register a table over ``location``. Its partitions are found by their folders, not
        listed in the catalog, so that one change of its location exchanges them all."""
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
        with self._setting("spark.sql.hive.manageFilesourcePartitions", "false"):
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({cols}) USING parquet"
                           f"{parts} LOCATION '{location}'")

    @contextmanager
    def _setting(self, key: str, value: str) -> Iterator[None]:
        """A session setting that holds for some statements only."""
        previous = self.spark.conf.get(key)
        self.spark.conf.set(key, value)
        try:
            yield
        finally:
            self.spark.conf.set(key, previous)

    def publish(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Make ``df`` what the view ``name`` shows, columns and rows, in one switch.

        Every call writes a table of its own, and only then is the view pointed at it. A
        read begun before the switch goes on in the old table, which stays for the
        caller to drop; a failed call changes nothing that readers see.
        """
        version = f"{_check_name(name)}_{uuid.uuid4().hex}"
        self.replace(version, df, partition_by=partition_by)
        columns = ", ".join(f"`{c}`" for c in df.columns)
        # Replacing a view would drop it first; altering it is one change of the catalog.
        change = "ALTER" if self.exists(name) else "CREATE"
        self.spark.sql(f"{change} VIEW {self.qualified(name)} AS SELECT {columns} FROM {self.qualified(version)}")

    def _same_layout(self, name: str, df: DataFrame, partition_by) -> bool:
        current = self.read(name)
        # The catalog lists partition columns last, wherever they were.
        declared = sorted(df.schema.fields, key=lambda f: f.name in partition_by)
        if [(f.name, f.dataType) for f in current.schema.fields] != \
                [(f.name, f.dataType) for f in declared]:
            return False
        meta = self.spark.catalog.listColumns(f"{self.database}.{name}")
        parts = tuple(c.name for c in meta if c.isPartition)
        buckets = any(c.isBucket for c in meta)
        return parts == tuple(partition_by) and not buckets

    def _same_buckets(self, name: str, other: str) -> bool:
        def layout(table):
            meta = self.spark.catalog.listColumns(f"{self.database}.{table}")
            cols = [(c.name, c.dataType) for c in meta]
            info = {r["col_name"]: r["data_type"] for r in self.spark.sql(
                f"DESCRIBE TABLE EXTENDED `{self.database}`.`{table}`").collect()}
            return cols, info.get("Num Buckets"), info.get("Bucket Columns"), \
                info.get("Sort Columns")
        return layout(name) == layout(other)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows, binding columns by position; existing rows are not checked."""
        df.write.insertInto(self.qualified(name), overwrite=False)

    def overwrite_partitions(self, name: str, df: DataFrame) -> None:
        """Overwrite only the partitions that ``df`` has rows for (columns matched
        by name)."""
        df = df.select(*self.read(name).columns)
        # insertInto takes the mode from the session, not from writer options.
        with self._setting("spark.sql.sources.partitionOverwriteMode", "dynamic"):
            df.write.insertInto(self.qualified(name), overwrite=True)
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
