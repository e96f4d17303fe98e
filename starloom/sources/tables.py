"""Reading and writing warehouse tables.

Tables live as Parquet folders under a warehouse root, by layer (``bronze``,
``silver``, ``gold``).  A small file per *release* lists the folders that make up
each table.  A job writes new folders first and then one new release, which
switches all of its tables at once: readers get the tables of one release, and a
failed load changes nothing.  Readers of the release before the current one are
not cut off.  Folders that neither of the two uses are removed if this process wrote
them, so a long stream of loads stays bounded; :func:`unused_folders` lists those of earlier
processes, for whoever runs the warehouse to delete.  One job at a time may write to a root.

Extract tables delivered as Parquet can be read straight from a data folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.operators.cleanse import conform_table
from starloom.schemas import BRONZE

LAYERS = ("bronze", "silver", "gold")
#: A table that grows by additions is rewritten as one folder beyond this many.
MOST_FOLDERS = 20
#: Table folders that this process wrote. Only these are ever removed.
_written_here: set[str] = set()


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw extract stored as ``<data_dir>/<name>.parquet``, read with its declared bronze schema.

    Declaring the schema skips Spark's footer-reading schema inference job.
    """
    return conform_table(spark.read.schema(BRONZE[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet"),
                         BRONZE[name])


def read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All six raw extracts of a data folder, keyed by table name."""
    return {name: read_extract(spark, data_dir, name) for name in BRONZE}


# Declared schemas of delivered tables that are not extracts.
OTHER_SCHEMAS = {"landing_lines": "file_name string, line_no bigint, line string"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``, with its declared schema when it has one."""
    reader = spark.read.schema(OTHER_SCHEMAS[name]) if name in OTHER_SCHEMAS else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Release:
    """Which folders, relative to the root, hold each table (``layer/name``)."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)


def _files(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def releases(spark: SparkSession, root: str, most: int = 1) -> list[Release]:
    """The latest releases under a warehouse root, newest first; an empty one if there is none."""
    folder, files = _files(spark, f"{root.rstrip('/')}/releases")
    names = sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []
    found = []
    for name in [n for n in reversed(names) if n.endswith(".json")][:most]:
        stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(folder, name))
        try:
            found.append(Release(int(name[:-5]), json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))))
        finally:
            stream.close()
    return found or [Release()]


def unused_folders(spark: SparkSession, root: str, most: int = 2) -> list[str]:
    """Full paths of table folders under a root that none of the latest ``most`` releases uses."""
    root = root.rstrip("/")
    used = {f"{root}/{'/'.join(f.split('/')[:3])}" for release in releases(spark, root, most)
            for folders in release.tables.values() for f in folders}
    found = []
    for layer in LAYERS:
        path, files = _files(spark, f"{root}/{layer}")
        for table in files.listStatus(path) if files.exists(path) else []:
            found += [f"{root}/{layer}/{table.getPath().getName()}/{f.getPath().getName()}"
                      for f in files.listStatus(table.getPath()) if f.isDirectory()]
    return sorted(set(found) - used)


def remove_unused(spark: SparkSession, root: str, most: int = 2) -> list[str]:
    """Remove those of the :func:`unused_folders` that this process wrote; returns the others."""
    left = []
    for folder in unused_folders(spark, root, most):
        if folder in _written_here:
            path, files = _files(spark, folder)
            files.delete(path, True)
            _written_here.discard(folder)
        else:
            left.append(folder)
    return left


def _key(layer: str, name: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return f"{layer}/{name}"


class Change:
    """New contents for some tables, which readers see together once :meth:`publish` is called.

    :meth:`scan` reads the tables as they will be then.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        current = releases(spark, root)[0]
        self.number, self.tables = current.number, dict(current.tables)

    def _write(self, df: DataFrame, key: str, *parts: str) -> tuple[str, int]:
        """Write ``df`` into a new folder; the folder and the number of rows, counted by the write itself."""
        folder = f"{key}/{self.number + 1:09d}-{uuid.uuid4().hex[:12]}"
        _written_here.add(f"{self.root}/{folder}")
        counted = Observation(f"rows_{uuid.uuid4().hex[:12]}")
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.partitionBy(*parts) \
            .parquet(f"{self.root}/{folder}", compression="zstd")
        return folder, int(counted.get["rows"])

    def replace(self, df: DataFrame, layer: str, name: str) -> int:
        """Let a table hold the rows of ``df``; returns their number."""
        folder, rows = self._write(df, _key(layer, name))
        self.tables[_key(layer, name)] = [folder]
        return rows

    def add(self, df: DataFrame, layer: str, name: str, merged: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> int:
        """Add the rows of ``df`` to a table, which need not exist yet; returns their number.

        The rows get a folder of their own.  A table of ``MOST_FOLDERS`` folders is first brought into one,
        with what ``merged`` leaves of its rows.
        """
        key = _key(layer, name)
        if len(self.tables.get(key, [])) >= MOST_FOLDERS:
            self.replace(merged(self.scan(layer, name)), layer, name)
        folder, rows = self._write(df, key)
        self.tables[key] = [*self.tables.get(key, []), folder]
        return rows

    def replace_parts(self, df: DataFrame, layer: str, name: str, part: str, whole: bool = False) -> int:
        """Let ``df`` take the place of those parts of a table that it has rows for; returns their number.

        Column ``part`` says which part a row belongs to; it is not kept as a column.  Other parts stay where
        they are, or go if ``df`` is the ``whole`` table.
        """
        key = _key(layer, name)
        folder, rows = self._write(df.repartition(part), key, part)
        path, files = _files(self.spark, f"{self.root}/{folder}")
        written = [f.getPath().getName() for f in files.listStatus(path)]
        parts = {f.rsplit("/", 1)[1]: f for f in self.tables.get(key, []) if f"/{part}=" in f and not whole}
        parts |= {name: f"{folder}/{name}" for name in written if name.startswith(f"{part}=")}
        self.tables[key] = sorted(parts.values()) or [folder]
        return rows

    def scan_parts(self, layer: str, name: str, part: str, values: list) -> DataFrame | None:
        """The given parts of a table, or None if it has none of them."""
        ends = tuple(f"/{part}={v}" for v in values)
        folders = [f for f in self.tables.get(_key(layer, name), []) if f.endswith(ends)]
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders]) if folders else None

    def scan(self, layer: str, name: str) -> DataFrame:
        """Read a layer's table."""
        folders = self.tables.get(_key(layer, name))
        if not folders:
            raise FileNotFoundError(f"no {layer} table {name} under {self.root}")
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders])

    def has(self, layer: str, name: str) -> bool:
        return _key(layer, name) in self.tables

    def publish(self, catalog: str | None = None) -> None:
        """Make the new tables the current ones, all at once.

        With ``catalog``, each table is then also found by name, as
        ``<catalog><layer>.<name>`` in the session's catalog.
        """
        path, files = _files(self.spark, f"{self.root}/releases/{self.number + 1:09d}.json")
        waiting, _ = _files(self.spark, f"{self.root}/releases/{uuid.uuid4().hex}.waiting")
        stream = files.create(waiting)
        stream.write(bytearray(json.dumps(self.tables, indent=1), "utf-8"))
        stream.close()
        if files.exists(path) or not files.rename(waiting, path):
            raise RuntimeError(f"another job changed {self.root} at the same time")
        self.number += 1
        if catalog is not None:
            publish_names(self.spark, self.root, catalog)
        remove_unused(self.spark, self.root)


def scan_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Read a layer's table as the latest release has it; for several tables that belong together, use one :class:`Change`."""
    return Change(spark, root).scan(layer, name)


def full_refresh(df: DataFrame, root: str, layer: str, name: str) -> int:
    """Replace a layer's table with the rows of ``df`` once all are written; returns their number."""
    change = Change(df.sparkSession, root)
    rows = change.replace(df, layer, name)
    change.publish()
    return rows


def append_rows(df: DataFrame, root: str, layer: str, name: str) -> None:
    """Add the rows of ``df`` to a layer's table, which need not exist yet."""
    change = Change(df.sparkSession, root)
    change.add(df, layer, name)
    change.publish()


def publish_names(spark: SparkSession, root: str, catalog: str = "", layers: tuple[str, ...] = LAYERS) -> None:
    """Let ``<catalog><layer>.<name>`` in the session's catalog show the current tables under a root.

    Names of tables that changed switch one after the other, in milliseconds, as
    all their files are there already.
    """
    for key, folders in releases(spark, root)[0].tables.items():
        layer, name = key.split("/")
        if layer not in layers:
            continue
        database, paths = f"{catalog}{layer}", [f"{root.rstrip('/')}/{f}" for f in folders]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        files = ", ".join(f"SELECT * FROM parquet.`{p}`" for p in paths).replace(", SELECT", " UNION ALL SELECT")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {files}")
