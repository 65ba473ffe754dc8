"""Partitioned Parquet tables that change in one step.

Plain Parquet folders have no transactions: an overwrite removes a partition
before its new files are in place, and a job killed in between has lost the
old rows.  Here every write goes to a folder of its own, ``version=<id>``, and
counts only once a small commit file names, for each partition, the version
that holds it.  Readers follow the newest commit, so they see a write wholly or
not at all, and a writer may read the partitions that it is about to replace.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Commit:
    """The state of a table: the version of each partition folder, and ``marks``
    that the writer left with it, such as the last batch applied."""

    number: int = 0
    versions: dict[str, str] = field(default_factory=dict)
    marks: dict = field(default_factory=dict)


class VersionedTable:
    """The table under ``path``, partitioned by ``column`` (dates or numbers).

    One writer at a time: a commit whose number is taken fails.  Versions that
    this object wrote are deleted once neither of the last two commits names
    them; those of earlier runs stay until the storage's own rules remove them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, column: str = "day"):
        self.spark, self.path, self.schema, self.column = spark, path.rstrip("/"), schema, column
        self._written: set[str] = set()
        self._previous: set[str] = set()

    def _file(self, name: str = ""):
        """A path below the table, and its file system."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}".rstrip("/"))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def current(self) -> Commit:
        """The newest commit; number 0 when the table does not exist."""
        folder, fs = self._file("_commits")
        if not fs.exists(folder):
            return Commit()
        numbers = [int(s.getPath().getName()) for s in fs.listStatus(folder) if s.getPath().getName().isdigit()]
        if not numbers:
            return Commit()
        newest, _ = self._file(f"_commits/{max(numbers):012d}")
        stream = fs.open(newest)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Commit(max(numbers), **json.loads(text))

    def folder(self, value) -> str:
        return f"{self.column}={value}"

    def read(self, values: list | None = None) -> DataFrame:
        """All rows, or those of the partitions ``values``."""
        return self.read_commit(self.current(), values)

    def read_commit(self, commit: Commit, values: list | None = None) -> DataFrame:
        some = commit.versions if values is None else {self.folder(v) for v in values} & commit.versions.keys()
        paths = [f"{self.path}/version={commit.versions[f]}/{f}" for f in sorted(some)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        return rows.select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, values: list | None, marks: dict | None = None) -> Commit:
        """Make the partitions ``values`` (None: the whole table) hold exactly
        ``rows``, also where there are none, and keep the others.  ``rows`` may
        read this table.  New ``marks`` are added to the old ones."""
        before = self.current()
        version = uuid.uuid4().hex
        self._written.add(version)
        rows.select(*self.schema.fieldNames()).write.partitionBy(self.column).parquet(f"{self.path}/version={version}")
        written, fs = self._file(f"version={version}")
        found = [s.getPath().getName() for s in fs.listStatus(written) if s.isDirectory() and not s.getPath().getName().startswith("_")]
        gone = before.versions.keys() if values is None else {self.folder(v) for v in values}
        kept = {f: v for f, v in before.versions.items() if f not in gone}
        after = Commit(before.number + 1, kept | dict.fromkeys(found, version), before.marks | (marks or {}))
        self._publish(after)
        self._forget(set(after.versions.values()))
        return after

    def _publish(self, commit: Commit) -> None:
        """Write the commit file beside its place and move it there, which is
        one step for the file system."""
        place, fs = self._file(f"_commits/{commit.number:012d}")
        draft, _ = self._file(f"_commits/_{uuid.uuid4().hex}")
        out = fs.create(draft)
        try:
            out.writeBytes(json.dumps({"versions": commit.versions, "marks": commit.marks}))
        finally:
            out.close()
        if fs.exists(place) or not fs.rename(draft, place):
            raise RuntimeError(f"another writer has made commit {commit.number} of {self.path}")

    def _forget(self, named: set[str]) -> None:
        for version in self._written - named - self._previous:
            folder, fs = self._file(f"version={version}")
            fs.delete(folder, True)
            self._written.discard(version)
        self._previous = named
