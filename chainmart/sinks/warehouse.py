"""Raw and mart tables as Parquet folders, replaced a version at a time.

Chain tables are partitioned by the day of their timestamp. Every write goes to a new version
folder; a small state file, put in place last by a rename, says which version holds each day. A
write that fails or is stopped leaves the table as it was, and a reader keeps the version it began
with. An upsert writes only the days that gain or lose rows: those of the incoming rows and those the
replaced rows lived on (a correction can move a row to another day).

A table has one writer at a time. Replaced versions stay until an operator removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainmart.runtime import path_join

# Folder of a table's state files; the highest number is the present state.
STATES = "_states"
# Sub-folder of a warehouse with notes on its tables' states, as at the beginning of each step of a stream.
STEPS = "_steps"
# Sub-folder of a warehouse holding this run's intermediate (staging) tables.
STAGING = "_staging"
# How the name of a version begins whose days were copied as they were adopted.
COPIED = "copied"


@dataclass(frozen=True)
class TableLayout:
    """Where a table lives and how it is split on disk."""

    name: str
    schema: T.StructType
    # Derived partition column and the timestamp (or date) column it comes from; None = unpartitioned.
    day_column: str | None = None
    day_source: str | None = None
    # Columns stored beside the declared ones that say where a row came from; null if not known.
    origin: T.StructType = T.StructType()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def stored_fields(self) -> list[T.StructField]:
        return [*self.schema.fields, *self.origin.fields]


class Warehouse:
    """A folder of tables, one subfolder per table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._adopted: dict[str, DataFrame] = {}
        # The latest state read of each table and its rows, so that files are listed once for each state.
        self._listed: dict[str, tuple[T.StructType, dict[str, str], DataFrame]] = {}

    def path(self, name: str) -> str:
        return path_join(self.root, name)

    def _file_system(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()), hadoop_path

    def _children(self, path: str) -> list[str]:
        fs, hadoop_path = self._file_system(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []

    def finished(self, folder: str) -> list[str]:
        """Sub-folders of ``folder`` whose rows were written to the end."""
        return [n for n in self._children(self.path(folder)) if "_SUCCESS" in self._children(path_join(self.path(folder), n))]

    def state(self, name: str) -> dict[str, str] | None:
        """The version that holds each partition (one named "" if there are none); None if never written."""
        states = [n for n in self._children(path_join(self.path(name), STATES)) if n.endswith(".json")]
        if not states:
            return None
        return self._json(path_join(self.path(name), STATES, states[-1]))

    def _json(self, path: str):
        fs, hadoop_path = self._file_system(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _put_state(self, name: str, state: dict[str, str] | None) -> None:
        folder = path_join(self.path(name), STATES)
        number = 1 + max([int(n[:-5]) for n in self._children(folder) if n.endswith(".json")], default=0)
        if not self._put_json(folder, f"{number:012d}.json", state):
            raise OSError(f"another writer has changed table {name}")

    def _put_json(self, folder: str, name: str, value) -> bool:
        """Write a small file that appears whole or not at all; false if it is there already."""
        fs, written = self._file_system(path_join(folder, f"{uuid.uuid4().hex}.tmp"))
        stream = fs.create(written)
        stream.write(bytearray(json.dumps(value).encode()))
        stream.close()
        return fs.rename(written, self._file_system(path_join(folder, name))[1])

    def begin_step(self, step: str, names: Sequence[str]) -> None:
        """Begin a step that changes the tables ``names``, perhaps again after a stop.

        The first time, their states are noted down. If the step was begun before and then stopped, at
        whatever point, they go back to that state, so that the step takes effect once.
        """
        folder = path_join(self.root, STEPS)
        if f"{step}.json" in self._children(folder):
            before = self._json(path_join(folder, f"{step}.json"))
            for name, state in before.items():
                if self.state(name) != state:
                    self._put_state(name, state)
        else:
            self._put_json(folder, f"{step}.json", {name: self.state(name) for name in names})

    def remember(self, mark: str, names: Sequence[str]) -> None:
        """Note down under ``mark`` which versions the tables ``names`` hold now."""
        folder = path_join(self.root, STEPS, mark)
        self._put_json(folder, f"{len(self._children(folder)):012d}.json", {name: self.state(name) for name in names})

    def remembered(self, mark: str) -> dict[str, dict[str, str] | None]:
        """The latest note under ``mark``: each table's state then, for ``read_with_day``."""
        folder = path_join(self.root, STEPS, mark)
        return self._json(path_join(folder, self._children(folder)[-1]))

    def adopt(self, layout: TableLayout, rows: DataFrame) -> None:
        """Begin the table from ``rows``, read in place, unless it is already stored.

        The first write stores the whole table, merged rows included; nothing is copied before.
        """
        self._adopted[layout.name] = rows

    def is_adopted(self, layout: TableLayout) -> bool:
        return layout.name in self._adopted

    def is_stored(self, layout: TableLayout) -> bool:
        return self.state(layout.name) is not None

    def read(self, layout: TableLayout) -> DataFrame:
        """The table's rows with exactly its declared columns; a table never written or adopted is empty."""
        return self.read_with_day(layout).select(*layout.columns)

    def read_named(self, name: str, partition_column: str | None = "part_date") -> DataFrame:
        """A stored table by name with the columns it was written with (partition column dropped)."""
        df = self._reader(name).parquet(*self._folders(name, self.state(name)))
        return df.drop("stored_version", *([partition_column] if partition_column else []))

    def _reader(self, name: str):
        return self.spark.read.option("basePath", self.path(name))

    def _folders(self, name: str, state: dict[str, str]) -> list[str]:
        return [path_join(self.path(name), f"stored_version={version}", part) for part, version in sorted(state.items())]

    def read_with_day(self, layout: TableLayout, *earlier: dict[str, str] | None) -> DataFrame:
        """The table's rows plus its origin and partition columns; filters on the latter prune partitions.

        Given an ``earlier`` state, the rows are those that the table held then.
        """
        state = earlier[0] if earlier else self.state(layout.name)
        if not state:
            rows = self._adopted.get(layout.name) if state is None else None
            rows = self.conform(layout, self.spark.createDataFrame([], layout.schema) if rows is None else rows)
            return self._with_day(layout, rows) if layout.day_column else rows
        schema = T.StructType(list(layout.stored_fields))
        if layout.day_column:
            schema = schema.add(layout.day_column, T.DateType())
        listed = self._listed.get(layout.name)
        if not listed or listed[:2] != (schema, state):  # stored versions never change
            rows = self._reader(layout.name).schema(schema).parquet(*self._folders(layout.name, state))
            listed = self._listed[layout.name] = (schema, state, rows)
        return listed[2].select(*schema.names)

    def _with_day(self, layout: TableLayout, df: DataFrame) -> DataFrame:
        return df.withColumn(layout.day_column, F.to_date(F.col(layout.day_source)))

    @staticmethod
    def conform(layout: TableLayout, df: DataFrame) -> DataFrame:
        """``df`` with exactly the table's columns, cast to the declared types; origin columns may be missing.

        Loads validate bounds before writing, so the casts never truncate; they keep every
        file of a table on one physical schema.
        """
        known = set(df.columns) | set(layout.columns)
        return df.select(*[(F.col(f.name) if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name) for f in layout.stored_fields])

    def _write_version(self, layout: TableLayout, df: DataFrame, kind: str = "v") -> dict[str, str]:
        """Write ``df`` as a new version and return the partitions it holds.

        Rows are dealt out by day; adaptive execution splits large days over several tasks and lets one
        task write several small ones.
        """
        version = f"{kind}{uuid.uuid4().hex}"
        folder = path_join(self.path(layout.name), f"stored_version={version}")
        rows = self.conform(layout, df)
        if not layout.day_column:
            rows.write.parquet(folder)
            return {"": version}
        self._with_day(layout, rows).hint("rebalance", layout.day_column).write.partitionBy(layout.day_column).parquet(folder)
        return {part: version for part in self._children(folder) if part.startswith(f"{layout.day_column}=")}

    def overwrite(self, layout: TableLayout, df: DataFrame) -> None:
        """Replace the whole table with ``df``, split into day partitions when partitioned."""
        self._put_state(layout.name, self._write_version(layout, df))

    def store_adopted(self, layout: TableLayout, copied: DataFrame, merged: DataFrame) -> None:
        """Write an adopted table for the first time: ``copied`` has the days that stay as adopted, ``merged`` all others."""
        self._put_state(layout.name, self._write_version(layout, copied, COPIED) | self._write_version(layout, merged))

    def unchanged_days(self, layout: TableLayout, before: dict[str, str] | None) -> list[str]:
        """Days whose rows are known, without reading them, to be those of the state ``before`` (None: as adopted)."""
        now = self.state(layout.name) or {}
        same = (part for part, version in now.items() if (version.startswith(COPIED) if before is None else before.get(part) == version))
        return sorted(part.split("=", 1)[1] for part in same if part)

    def replace_partitions(self, layout: TableLayout, new_rows: DataFrame, touched_days: list) -> None:
        """Make the partitions of ``touched_days`` hold exactly ``new_rows``, which may be read from this table."""
        touched = {f"{layout.day_column}={day.isoformat()}" for day in touched_days}
        kept = {part: version for part, version in self.state(layout.name).items() if part not in touched}
        self._put_state(layout.name, kept | self._write_version(layout, new_rows))

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a staging table under the warehouse and read it back.

        This cuts the lineage (later rewrites of the source tables cannot disturb it) and,
        unlike ``DataFrame.checkpoint``, computes ``df`` once: the files are written by the
        same job that computes them. Staging tables live in this run's folder on the
        shared checkpoint storage, so they survive the loss of any executor.
        """
        path = path_join(self.root, STAGING, uuid.uuid4().hex)
        df.write.mode("errorifexists").parquet(path)
        self._staged = True
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_staging(self) -> None:
        """Remove the staging tables this warehouse wrote in this run.

        Call it only once nothing still reads them (results read from the stored tables).
        """
        if not getattr(self, "_staged", False):
            return
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path_join(self.root, STAGING))
        jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
        self._staged = False
