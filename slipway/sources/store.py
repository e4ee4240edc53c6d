"""Stored tables on plain Parquet with atomic, resumable commits.

A stored table is a folder holding immutable data folders and a commit log::

    <root>/data/<commit-id>/...                 Parquet written by one commit
    <root>/_commits/<version, 20 digits>.json   {"paths": [...], "progress": ...}

Readers see only the data folders named by the newest commit file, so a job that stops
while writing leaves no visible rows, and the old table stays readable while a new
version is written. A commit file is first written under a temporary name and then
renamed, which is atomic on HDFS and POSIX file systems. ``progress`` records how far an
incremental load got, so a restarted load resumes at the first uncommitted batch.

Tables that only make sense together form a :class:`TableGroup`, whose commit file names
the data folders of all of them, so readers see all of a refresh or none of it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    """One stored table rooted at ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._io = jvm.org.apache.commons.io.IOUtils
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._read: tuple[tuple, DataFrame] | None = None

    def _path(self, p: str):
        return self._path_cls(p)

    @property
    def log_dir(self) -> str:
        return f"{self.root}/_commits"

    def _versions(self) -> list[int]:
        log = self._path(self.log_dir)
        if not self._fs.exists(log):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(log)]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def latest(self) -> dict | None:
        """The newest commit record, or None for a table never committed."""
        versions = self._versions()
        if not versions:
            return None
        stream = self._fs.open(self._path(f"{self.log_dir}/{versions[-1]:020d}.json"))
        try:
            record = json.loads(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()
        record["version"] = versions[-1]
        return record

    def progress(self):
        record = self.latest()
        return None if record is None else record.get("progress")

    def new_data_dir(self) -> str:
        """A fresh folder for the data of the next commit.

        Folders are named ``commit=c<hex>`` so that several committed folders, each
        possibly partitioned itself, read back as one table under ``<root>/data``.
        """
        return f"{self.data_root}/commit=c{uuid.uuid4().hex}"

    def new_batch_dir(self) -> str:
        """A fresh folder for an intermediate batch that no commit names."""
        return f"{self.root}/batches/{uuid.uuid4().hex}"

    @property
    def data_root(self) -> str:
        return f"{self.root}/data"

    def read(self, merge_schema: bool = False) -> DataFrame | None:
        """The committed table, or None before the first commit.

        ``merge_schema`` unions the column sets of all files, as does a table whose
        commits say that its columns changed; otherwise the schema comes from one footer.
        """
        record = self.latest()
        if record is None or not record["paths"]:
            return None
        merge_schema = merge_schema or record.get("mixed", False)
        # Committed files never change, so one listing of the folders serves every read.
        content = (merge_schema, *record["paths"])
        if self._read is None or self._read[0] != content:
            reader = self.spark.read.option("mergeSchema", str(merge_schema).lower()).option("basePath", self.data_root)
            self._read = content, reader.parquet(*record["paths"]).drop("commit")
        return self._read[1]

    def commit(self, paths: list[str], progress=None, after: int | None = None, **extra) -> dict:
        """Publish ``paths`` as the table's content in one atomic step.

        ``after`` is the version that ``paths`` was built from (0: none). If another writer
        committed since, the commit fails instead of hiding that writer's data.
        """
        if after is None:
            after = max(self._versions(), default=0)
        version = after + 1
        record = {"paths": list(paths), "progress": progress, **extra}
        self._fs.mkdirs(self._path(self.log_dir))
        tmp = self._path(f"{self.log_dir}/.{version:020d}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            out.close()
        name = self._path(f"{self.log_dir}/{version:020d}.json")
        if self._fs.exists(name) or not self._fs.rename(tmp, name):
            raise RuntimeError(f"another writer committed version {version} of {self.root}")
        record["version"] = version
        return record

    def leaf_dirs(self, data_dir: str) -> list[str]:
        """The partition folders (``name=value``) directly under ``data_dir``."""
        statuses = self._fs.listStatus(self._path(data_dir))
        return sorted(
            f"{data_dir}/{st.getPath().getName()}" for st in statuses if st.isDirectory() and "=" in st.getPath().getName()
        )

    def replace_partitions(self, data_dir: str, touched: set[str], progress=None, mixed: bool = False) -> dict:
        """Commit the partition folders under ``data_dir`` in place of the committed
        folders whose partition value is in ``touched``; other partitions stay.
        ``mixed`` says that the new files may have other columns than the stored ones."""
        record = self.latest() or {"paths": [], "version": 0}
        kept = [p for p in record["paths"] if p.rsplit("=", 1)[-1] not in touched]
        return self._extend(record, kept + self.leaf_dirs(data_dir), progress, mixed)

    def append(self, data_dir: str, progress=None, mixed: bool = False) -> dict:
        """Commit the current paths plus ``data_dir`` (``mixed`` as above)."""
        record = self.latest() or {"paths": [], "version": 0}
        return self._extend(record, record["paths"] + [data_dir], progress, mixed)

    def _extend(self, record: dict, paths: list[str], progress, mixed: bool) -> dict:
        return self.commit(paths, progress, after=record["version"], mixed=mixed or record.get("mixed", False))

    def replace(self, data_dir: str, progress=None) -> dict:
        """Commit ``data_dir`` as the whole table."""
        return self.commit([data_dir], progress)


class TableGroup:
    """Tables under ``root`` that are published together in one atomic step.

    Each table is used like any :class:`TableStore`, but what is committed to it stays a
    candidate, seen only through this object, until :meth:`publish` makes the candidates
    of all tables visible at once. A refresh that stops before that leaves the published
    tables as they were, and the next one starts from them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = TableStore(spark, root)
        self.published = self.log.latest() or {"tables": {}, "version": 0}
        self.members: dict[str, GroupedTable] = {}

    def table(self, name: str) -> GroupedTable:
        return self.members.setdefault(name, GroupedTable(self, name))

    def publish(self) -> None:
        """Make every candidate visible. Fails, changing nothing, if another writer
        published the group since this object read it."""
        candidates = {name: table.candidate for name, table in self.members.items() if table.candidate}
        if candidates:
            self.published = self.log.commit([], after=self.published["version"], tables=self.published["tables"] | candidates)
            for table in self.members.values():
                table.candidate = None


class GroupedTable(TableStore):
    """One table of a :class:`TableGroup`."""

    def __init__(self, group: TableGroup, name: str):
        super().__init__(group.spark, f"{group.log.root}/{name}")
        self.group = group
        self.name = name
        self.candidate: dict | None = None

    def latest(self) -> dict | None:
        """The candidate if there is one, else what the group has published."""
        return self.candidate or self.group.published["tables"].get(self.name)

    def commit(self, paths: list[str], progress=None, after: int | None = None, **extra) -> dict:
        version = (self.latest() or {"version": 0})["version"] + 1
        self.candidate = {"paths": list(paths), "progress": progress, "version": version, **extra}
        return self.candidate
