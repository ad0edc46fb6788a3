"""Versioned table sets on any Hadoop-compatible file system.

A dataset is a folder of named Parquet tables.  Each build writes a new
version folder; the version becomes visible only when its manifest (with
provenance) is written last.  Readers open the newest complete version, so
nobody ever sees a half-written dataset, and a crashed build leaves only an
invisible folder behind.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_MANIFEST.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder, without hidden ones."""
    fs, p = _fs(spark, path)
    names = [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if n[0] not in "._")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    return bool(fs.rename(s, d))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Identity of input files: path, size and modification time of each file."""
    digest = hashlib.sha1()
    for path in paths:
        fs, p = _fs(spark, path)
        digest.update(f"{path}\n".encode())
        if fs.exists(p):
            files = fs.listFiles(p, True)
            found = []
            while files.hasNext():
                status = files.next()
                found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}\n")
            digest.update("".join(sorted(found)).encode())
    return digest.hexdigest()[:16]


class TableSet:
    """One version of a named set of tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, version: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version
        self.path = f"{self.root}/{version}"
        self._tables: dict[str, list[str]] | None = None

    def _table_map(self) -> dict[str, list[str]]:
        if self._tables is None:
            manifest_path = f"{self.path}/{MANIFEST}"
            stored = (
                json.loads(read_text(self.spark, manifest_path)).get("tables", {})
                if exists(self.spark, manifest_path)
                else {}
            )
            self._tables = {k: [v] if isinstance(v, str) else list(v) for k, v in stored.items()}
        return self._tables

    def paths(self, name: str) -> list[str]:
        """The folders holding a table: one after a rewrite, several after appends."""
        return self._table_map().get(name, [f"{self.path}/{name}"])

    def table_path(self, name: str) -> str:
        return self.paths(name)[0]

    def names(self) -> list[str]:
        return sorted(self._table_map())

    def link(self, name: str, other: "TableSet") -> None:
        """Include another version's table in this version without copying it."""
        self._table_map()[name] = list(other.paths(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a (linked) table as a new segment, leaving earlier segments untouched."""
        path = f"{self.path}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.mode("overwrite").parquet(path)
        self._table_map().setdefault(name, []).append(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.paths(name))

    def has(self, name: str) -> bool:
        return exists(self.spark, self.table_path(name))

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = f"{self.path}/{name}"
        writer.parquet(path)
        self._table_map()[name] = [path]
        return self.read(name)

    def write_all(
        self, tables: Mapping[str, DataFrame], parallel: int = 4, partition_by: Mapping[str, list[str]] | None = None
    ) -> dict[str, DataFrame]:
        """Write independent tables as concurrent Spark jobs; returns them read back.

        Small tables leave most of a cluster idle when written one after
        another; concurrent jobs share the executors.
        """
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = {name: pool.submit(self.write, name, df, (partition_by or {}).get(name)) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def drop(self, name: str) -> None:
        """Delete a working table this version wrote itself."""
        for path in self._table_map().pop(name):
            if path.startswith(self.path + "/"):
                delete_own(self.spark, path)

    def manifest(self) -> dict:
        return json.loads(read_text(self.spark, f"{self.path}/{MANIFEST}"))

    def publish(self, provenance: Mapping[str, object]) -> None:
        """Make this version visible: the manifest is the last file written."""
        body = dict(provenance)
        body.setdefault("published_at", time.time())
        body["version"] = self.version
        body["tables"] = self._table_map()
        write_text(self.spark, f"{self.path}/{MANIFEST}", json.dumps(body, sort_keys=True, default=str))


def new_version(spark: SparkSession, root: str) -> TableSet:
    """A fresh, not yet visible version folder; names sort by creation time."""
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    return TableSet(spark, root, version)


def latest_complete(spark: SparkSession, root: str) -> TableSet | None:
    """The newest version of ``root`` whose manifest has been written."""
    for version in reversed(list_dirs(spark, root)):
        if exists(spark, f"{root.rstrip('/')}/{version}/{MANIFEST}"):
            return TableSet(spark, root, version)
    return None
