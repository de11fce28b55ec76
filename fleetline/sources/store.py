"""Versioned Parquet tables with atomic publication.

Plain Parquet has no MERGE, DELETE or safe overwrite-while-reading, so every
write goes to a fresh directory and becomes visible only when a commit file
names it. A commit maps each table to the directories that make it up:
either one directory per extraction run (raw tables, appended run by run)
or a single directory (rebuilt tables such as the fact). Readers follow the
newest commit, so an interrupted job leaves nothing visible, a restarted
job replaces, never duplicates, a run, and nothing is ever deleted.

File-system calls go through Hadoop's FileSystem API, so the same code works
on local disk, HDFS or object stores.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


class TableStore:
    """Tables under one root folder, published by numbered commit files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # File-system helpers -------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _write_text(self, path: str, text: str) -> None:
        tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        out = self._fs.create(self._Path(tmp), False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self._fs.rename(self._Path(tmp), self._Path(path)):
            raise RuntimeError(f"commit {path} already exists; another writer published first")

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def _commit_numbers(self) -> list[int]:
        folder = f"{self.root}/{COMMITS}"
        if not self._exists(folder):
            return []
        numbers = []
        for status in self._fs.listStatus(self._Path(folder)):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                numbers.append(int(name[:-5]))
        return sorted(numbers)

    # Commits ---------------------------------------------------------------
    def manifest(self) -> dict:
        """The newest commit: ``{"tables": {name: {part: path}}, "meta": {...}}``."""
        numbers = self._commit_numbers()
        if not numbers:
            return {"tables": {}, "meta": {}}
        return json.loads(self._read_text(f"{self.root}/{COMMITS}/{numbers[-1]:08d}.json"))

    def commit(self, changes: Mapping[str, Mapping[str, str]], replace: bool = False, meta: Mapping | None = None) -> int:
        """Publish new table parts in one step.

        ``changes`` maps a table to ``{part: path}``; parts replace parts of
        the same name (a rerun of a run replaces it). With ``replace`` a table
        is set to exactly the given parts.
        """
        current = self.manifest()
        tables = {name: dict(parts) for name, parts in current["tables"].items()}
        for name, parts in changes.items():
            if replace or name not in tables:
                tables[name] = dict(parts)
            else:
                tables[name].update(parts)
        numbers = self._commit_numbers()
        number = (numbers[-1] + 1) if numbers else 1
        body = {"tables": tables, "meta": {**current.get("meta", {}), **(meta or {})}}
        self._write_text(f"{self.root}/{COMMITS}/{number:08d}.json", json.dumps(body, sort_keys=True))
        return number

    # Tables ------------------------------------------------------------------
    def write(self, table: str, df: DataFrame, part: str, partition_by: str | None = None) -> str:
        """Write ``df`` to a fresh directory for ``table``/``part``; invisible until committed."""
        path = f"{self.root}/{table}/{part}/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return path

    def parts(self, table: str) -> dict[str, str]:
        return dict(self.manifest()["tables"].get(table, {}))

    def read(self, table: str) -> DataFrame | None:
        """The published table, or None if it has never been committed."""
        parts = self.parts(table)
        if not parts:
            return None
        paths = [parts[k] for k in sorted(parts)]
        if len(paths) == 1:
            return self.spark.read.parquet(paths[0])
        return self.spark.read.option("mergeSchema", "true").parquet(*paths)

    def meta(self, key: str, default=None):
        return self.manifest().get("meta", {}).get(key, default)


def materialize(store: TableStore | None, df: DataFrame, name: str, kind: str = "table") -> DataFrame:
    """Publish a model for later models: a temporary view, or a rebuilt table in the store.

    A view stays lazy and is folded into the plans that read it; a table is
    written once and read back, cutting the lineage.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind != "table" or store is None:
        raise ValueError("kind must be 'view', or 'table' with a store")
    path = store.write(name, df, "current")
    store.commit({name: {"current": path}}, replace=True)
    return store.read(name)
