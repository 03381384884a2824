"""Warehouse tables in a database of the session's catalog.

Every table is a view that any SQL reader can query by name. Behind it stands a
catalog table with one partition per load. A load's files are written first, by
Spark's own writers and under a path of their own; naming that path in the catalog
then adds them all at once. So readers see a table as it was before a load or after
it, and a failed load leaves no trace in it.

A load that runs twice, even at the same time, names the same partition, and its
rows count once. Replacing a table builds a new catalog table and points the view
at it. Jobs that change the same table with different data at the same time need a
transactional table format; this module doesn't order them.

Files of earlier versions stay until the warehouse's owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.sources.tables import source_tag, work_root

#: Formats that keep every column type of the stored tables.
FORMATS = ("parquet", "orc")

LOAD = "loaded_from"
#: The load that a table is built from.
FIRST_LOAD = "extract"
_STORED_AS = "stored_as"


def _name(*parts: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """The tables of ``database``, which is created at ``location`` if it isn't there."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None, fmt: str = "parquet"):
        if fmt not in FORMATS:
            raise ValueError(f"unknown table format {fmt}; choose one of {', '.join(FORMATS)}")
        self.spark, self.database, self.fmt = spark, database, fmt
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_name(database)}" + (f" LOCATION {_text(location)}" if location else ""))
        self.root = spark.catalog.getDatabase(database).locationUri.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """The published rows of ``name``."""
        if not self.has(name):
            raise KeyError(f"table {name} is not published in {self.database}")
        return self.spark.table(_name(self.database, name))

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(_name(self.database, name))

    def _stored_as(self, name: str) -> str:
        return self.spark.sql(f"SHOW TBLPROPERTIES {_name(self.database, name)} ({_text(_STORED_AS)})").first()["value"]

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` for table ``name`` under a path of its own, which is returned. Readers don't see it yet."""
        path = f"{self.root}/files/{name}/{uuid.uuid4().hex}"
        df.write.format(self.fmt).option("compression", "zstd").save(path)
        return path

    def read(self, path: str) -> DataFrame:
        """What ``write`` stored under ``path``."""
        return self.spark.read.format(self.fmt).load(path)

    def _add_partition(self, stored: str, load: str, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {_name(self.database, stored)} ADD IF NOT EXISTS "
                       f"PARTITION ({LOAD} = {_text(load)}) LOCATION {_text(path)}")
        # Spark takes a table without a size for a huge one, and would move all fact rows to look up a small dimension.
        self.spark.sql(f"ANALYZE TABLE {_name(self.database, stored)} COMPUTE STATISTICS NOSCAN")

    def publish(self, paths: Mapping[str, str], load: str = FIRST_LOAD) -> None:
        """Make the written ``paths`` the whole content of their tables, one after
        the other in the order given. Other tables stay as they are."""
        for name, path in paths.items():
            fields = self.read(path).schema
            stored = f"{name}_{uuid.uuid4().hex}"
            columns = ", ".join(f"{_name(f.name)} {f.dataType.simpleString()}" for f in fields)
            self.spark.sql(f"CREATE TABLE {_name(self.database, stored)} ({columns}, {LOAD} STRING) "
                           f"USING {self.fmt} PARTITIONED BY ({LOAD})")
            self._add_partition(stored, load, path)
            self.spark.sql(f"CREATE OR REPLACE VIEW {_name(self.database, name)} TBLPROPERTIES ({_text(_STORED_AS)} = {_text(stored)}) "
                           f"AS SELECT {', '.join(_name(f.name) for f in fields)} FROM {_name(self.database, stored)}")

    def replace(self, tables: Mapping[str, DataFrame], check: Iterable[tuple[str, int]] = ()) -> dict[str, int]:
        """Write every table, count its stored rows, then publish them. Returns
        the counts. ``check`` lists ``(table, expected rows)``; if one differs,
        nothing is published."""
        paths = {name: self.write(name, df) for name, df in tables.items()}
        rows = {name: self.read(path).count() for name, path in paths.items()}
        for name, expected in check:
            if rows[name] != expected:
                raise AssertionError(f"{name}: {rows[name]} rows stored, {expected} expected; not published")
        self.publish(paths)
        return rows

    def loads(self, name: str) -> set[str]:
        """The loads whose rows table ``name`` holds."""
        if not self.has(name):
            return set()
        listed = self.spark.sql(f"SHOW PARTITIONS {_name(self.database, self._stored_as(name))}")
        return {r.load for r in listed.select(F.url_decode(F.replace(
            F.substring_index("partition", "=", -1), F.lit("+"), F.lit("%2B"))).alias("load")).collect()}

    def without_load(self, name: str, load: str) -> DataFrame:
        """The rows that ``name`` has from other loads than ``load``."""
        return self._rows(name, F.col(LOAD) != load)

    def of_load(self, name: str, load: str) -> DataFrame:
        """The rows that ``name`` has from ``load``."""
        return self._rows(name, F.col(LOAD) == load)

    def _rows(self, name: str, which) -> DataFrame:
        return self.spark.table(_name(self.database, self._stored_as(name))).where(which).drop(LOAD)

    def add(self, name: str, rows: DataFrame | str, load: str) -> None:
        """Add ``rows``, or what is written at that path, to table ``name`` as the
        rows of ``load``. Other rows are neither read nor written."""
        path = rows if isinstance(rows, str) else self.write(name, rows)
        if self.has(name):
            self._add_partition(self._stored_as(name), load, path)
        else:
            self.publish({name: path}, load)


def work_warehouse(spark: SparkSession, source_dir: str, purpose: str, fmt: str = "parquet") -> Warehouse:
    """The warehouse that jobs of one ``purpose`` keep for one source folder,
    stored under the cluster's shared folder."""
    return Warehouse(spark, f"{purpose}_{source_tag(source_dir)}", work_root(spark, source_dir, purpose), fmt)
