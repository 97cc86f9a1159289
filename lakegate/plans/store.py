"""A folder convention for publishing table versions together.

Parquet has no transactions, and overwriting a table that is being read
deletes its data first.  So every batch writes each changed table to a new
folder, and only then one small pointer file that names the current folder of
every table.  Readers follow the newest pointer.  A batch that dies before
leaves folders nobody reads; a retry writes them again.  Pointers also record
the batch (such as a landing slice), so one that was already published is
recognised and not applied twice.  One writer per store is assumed.

File system calls go through Hadoop's ``FileSystem`` of the session, so the
same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs as stores
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakegate.operators.merge import replay_upserts, upsert
from lakegate.session import side_by_side
from lakegate.specs import TEMP_SUFFIX

MANIFESTS = "_published"
# Column ordering several batches that are published at once.
ORDER = "_batch_order"
# Calls at a time to a file system that only the driver can reach, and files or folders that one task sees to.
CALLS_AT_ONCE = 16
NAMES_PER_TASK = 500
# Folder name that Spark gives to a partition without a value, and the characters that it writes as %XX in others.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
# Arrow batches that make up one row group of a Parquet file.
BATCHES_PER_GROUP = 20


def _entries(store: stores.FileSystem, path: str, files: bool) -> list[tuple[str, int | None]]:
    """Relative path and size of all files below a folder, or of the folders in it; Hadoop's checksums of local files are left out."""
    wanted = stores.FileType.File if files else stores.FileType.Directory
    found = store.get_file_info(stores.FileSelector(path, allow_not_found=True, recursive=files))
    kept = (f for f in found if f.type == wanted and not (f.base_name.startswith(".") and f.base_name.endswith(".crc")))
    return [(f.path.removeprefix(f"{path}/"), f.size) for f in kept]


def _stretches(batches: Iterator[pa.RecordBatch], by: Sequence[str]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Rows in the order of ``by``, cut where one of these columns changes: the partition's folder and its other columns."""
    for batch in batches:
        ends = {end for c in by for end in pc.run_end_encode(batch.column(c)).run_ends.to_pylist()}
        rest = batch.select([c for c in batch.schema.names if c not in by])
        for start, end in pairwise([0, *sorted(ends)]):
            values = (str(v) if (v := batch.column(c)[start].as_py()) not in (None, "") else None for c in by)
            names = (NO_VALUE if v is None else ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", v) for v in values)
            yield "/".join(f"{c}={name}" for c, name in zip(by, names, strict=True)), rest.slice(start, end - start)


def write_new_partitions(df: DataFrame, path: str, by: Sequence[str]) -> bool:
    """Write rows to partitions that don't exist yet, where the folder is on a disk; otherwise returns False and writes nothing.

    On disks Hadoop starts a process for the permissions of every file and
    folder, which takes far longer than writing a partition of some hundred
    rows.  Here tasks write the files themselves.  A file gets its name when
    it is whole, and a repeated task gives the same names, so no row is there
    twice.
    """
    root, load = Fs(df.sparkSession).qualified(path), uuid.uuid4().hex
    if not root.startswith("file:"):
        return False

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = stores.FileSystem.from_uri(root)
        task = TaskContext.get().partitionId()
        for i, (folder, found) in enumerate(groupby(_stretches(batches, by), itemgetter(0))):
            name, rows = f"part-{task:05d}-{i:05d}-{load}.parquet", map(itemgetter(1), found)
            half = f"{base}/{folder}/.{name}.{uuid.uuid4().hex}{TEMP_SUFFIX}"
            store.create_dir(f"{base}/{folder}")
            group = list(islice(rows, BATCHES_PER_GROUP))
            with pq.ParquetWriter(half, group[0].schema, filesystem=store) as file:
                while group:
                    file.write_table(pa.Table.from_batches(group))
                    group = list(islice(rows, BATCHES_PER_GROUP))
            store.move(half, f"{base}/{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"folder": [folder]})

    rows = df.hint("rebalance", *by).sortWithinPartitions(*by)
    rows.mapInArrow(written, "folder string").write.format("noop").mode("overwrite").save()
    return True


class Fs:
    """Minimal Hadoop file system access for markers and manifests."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def list(self, p: str) -> list[str]:
        """Names of the entries of a folder; empty when it does not exist."""
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs(p).listStatus(self._path(p)))

    def files(self, p: str) -> Iterator[tuple[str, int]]:
        """Paths below a folder, as ``folder/.../name`` relative to it, and sizes of all files, hidden ones included."""
        root = self._fs(p).makeQualified(self._path(p)).toUri().getPath().rstrip("/")
        found = self._fs(p).listFiles(self._path(p), True)
        while found.hasNext():
            status = found.next()
            yield status.getPath().toUri().getPath().removeprefix(f"{root}/"), status.getLen()

    def write_text(self, p: str, text: str) -> None:
        """Write a small file atomically: write a hidden sibling, then rename."""
        path = self._path(p)
        fs = self._fs(p)
        tmp = self._path(f"{path.getParent().toString()}/.{path.getName()}.{uuid.uuid4().hex}")
        out = fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, path):
            fs.delete(tmp, False)
            raise OSError(f"could not publish {p}")

    def read_text(self, p: str) -> str:
        fs = self._fs(p)
        stream = fs.open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def touch(self, p: str) -> None:
        self._fs(p).create(self._path(p), True).close()

    def qualified(self, p: str) -> str:
        """The whole URI of a path, with the scheme of its file system."""
        return self._fs(p).makeQualified(self._path(p)).toUri().toString()

    def _for_tasks(self, root: str) -> str | None:
        """A folder's name that tasks can open; none for file systems that only Hadoop knows."""
        qualified = self.qualified(root)
        try:
            stores.FileSystem.from_uri(qualified)
        except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
            return None
        return qualified

    def _dealt(self, names: Sequence[str]) -> DataFrame:
        return self._spark.createDataFrame([(n,) for n in names], "name string").repartition(-(-len(names) // NAMES_PER_TASK))

    def below(self, root: str, folders: Sequence[str], files: bool = True) -> DataFrame:
        """What many folders of ``root`` hold: ``folder``, relative ``name`` and ``size_bytes`` of all files below, or of the folders in them.

        Tasks ask for it, since a lake has more partitions than one process can list in time.
        """
        columns, shared = "folder string, name string, size_bytes bigint", self._for_tasks(root)
        if not folders:
            return self._spark.createDataFrame([], columns)
        if shared is None:
            def asked(folder: str) -> list[tuple]:
                path = f"{root}/{folder}"
                found = self.files(path) if files and self.exists(path) else [(name, None) for name in self.list(path)]
                return [(folder, *entry) for entry in found]

            with ThreadPoolExecutor(CALLS_AT_ONCE) as pool:
                return self._spark.createDataFrame([entry for found in pool.map(asked, folders) for entry in found], columns)

        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = stores.FileSystem.from_uri(shared)
            schema = pa.schema([("folder", pa.string()), ("name", pa.string()), ("size_bytes", pa.int64())])
            for batch in batches:
                asked = batch.column(0).to_pylist()
                rows = [(folder, *entry) for folder in asked for entry in _entries(store, f"{base}/{folder}".rstrip("/"), files)]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

        return self._dealt(folders).mapInArrow(listed, columns)

    def touch_all(self, root: str, names: Sequence[str]) -> None:
        """Create many empty files below ``root``, in tasks; their folders exist."""
        shared = self._for_tasks(root)
        if not names:
            return
        if shared is None:
            with ThreadPoolExecutor(CALLS_AT_ONCE) as pool:
                list(pool.map(lambda name: self.touch(f"{root}/{name}"), names))
            return

        def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = stores.FileSystem.from_uri(shared)
            for batch in batches:
                for name in batch.column(0).to_pylist():
                    store.open_output_stream(f"{base}/{name}").close()
                yield batch

        self._dealt(names).mapInArrow(touched, "name string").write.format("noop").mode("overwrite").save()


class VersionedStore:
    """Tables published together as numbered versions under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = Fs(spark)

    def _names(self) -> list[str]:
        """Pointer file names, oldest first: ``<version>.<batch>.json``."""
        return [n for n in self.fs.list(f"{self.root}/{MANIFESTS}") if n.endswith(".json") and not n.startswith(".")]

    def _pointer(self, name: str) -> dict:
        return json.loads(self.fs.read_text(f"{self.root}/{MANIFESTS}/{name}"))

    def latest(self) -> dict | None:
        return next(self.versions(), None)

    def versions(self) -> Iterator[dict]:
        """What was published, newest first."""
        return map(self._pointer, reversed(self._names()))

    def published_batch(self, batch: str) -> dict | None:
        """What was published as ``batch``, if anything."""
        found = [n for n in self._names() if n.split(".", 1)[1] == f"{batch}.json"]
        return self._pointer(found[-1]) if found else None

    def initialise(self, tables: Mapping[str, str]) -> None:
        """Publish version 0 pointing at existing table folders (nothing is copied)."""
        if self.latest() is None:
            start = {name: {"folder": path, "rows": self.spark.read.parquet(path).count()} for name, path in tables.items()}
            self._publish(0, start, "initial", {})

    def _current(self) -> dict:
        current = self.latest()
        if current is None:
            raise ValueError(f"no published version under {self.root}")
        return current

    def folder(self, name: str) -> str:
        """The published folder of a table."""
        return self._current()["tables"][name]["folder"]

    def rows(self, name: str) -> int:
        """The number of rows of a table, as counted while it was written."""
        return self._current()["tables"][name]["rows"]

    def read(self, name: str, version: dict | None = None) -> DataFrame:
        """A table as last published, or as of another of the ``versions``."""
        return self.spark.read.parquet((version or self._current())["tables"][name]["folder"])

    def publish(self, tables: Mapping[str, DataFrame], batch: str, info: Mapping | None = None) -> dict:
        """Write new versions of the given tables and publish them together; ``info`` is kept with them."""
        current = self._current()
        version = current["version"] + 1

        def written(name: str) -> dict:
            folder, counted = f"{self.root}/{name}/v={version:08d}", Observation()
            rows = tables[name].observe(counted, F.count(F.lit(1)).alias("rows"))
            rows.write.mode("overwrite").parquet(folder)
            return {"folder": folder, "rows": counted.get["rows"]}

        new = dict(zip(tables, side_by_side(written, tables), strict=True))
        return self._publish(version, current["tables"] | new, batch, dict(info or {}))

    def publish_upserts(
        self,
        staged: Mapping[str, DataFrame],
        keys: Mapping[str, Sequence[str]],
        batch: str,
        order: Column | None = None,
        info: Mapping | None = None,
        onto: dict | None = None,
    ) -> dict:
        """Publish delete-then-insert upserts of ``staged`` rows to all given tables together.

        Each staged frame holds at most one row per non-null key for each
        value of ``order`` (an integer column ordering several batches
        published at once, such as landing slices; default one batch).
        Columns are matched by name to the table's.  ``onto`` is the version
        that the upserts start from, by default the last one.
        """

        def upserted(name: str) -> DataFrame:
            base = self.read(name, onto)
            if order is None:
                return upsert(base, staged[name], list(keys[name]))
            rows = staged[name].withColumn(ORDER, order)
            return replay_upserts(base, rows.select(*base.columns, ORDER), list(keys[name]), ORDER)

        return self.publish({name: upserted(name) for name in staged}, batch, info)

    def _publish(self, version: int, tables: dict, batch: str, info: dict) -> dict:
        pointer = {"version": version, "tables": tables, "batch": batch, "info": info}
        self.fs.write_text(f"{self.root}/{MANIFESTS}/{version:08d}.{batch}.json", json.dumps(pointer, sort_keys=True))
        return pointer


class PublishedFolders:
    """Folders of rows that count once an empty marker file names them.

    Appending Parquet files to a table is not atomic: a job that dies while it
    commits leaves some of its rows visible.  Here a load writes a folder of
    its own, and readers only see it when its marker exists.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = Fs(spark)

    def new(self) -> str:
        """The name of a new folder, to be written and then published."""
        return uuid.uuid4().hex

    def path(self, name: str, part: str) -> str:
        return f"{self.root}/{part}/load={name}"

    def publish(self, name: str) -> None:
        self.fs.touch(f"{self.root}/{MANIFESTS}/{name}")

    def read(self, part: str, schema: str) -> DataFrame:
        """The rows of ``part`` of every published folder; none when nothing is published."""
        paths = [self.path(n, part) for n in self.fs.list(f"{self.root}/{MANIFESTS}") if not n.startswith(".")]
        none = self.spark.createDataFrame([], schema)
        if not paths:
            return none
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{part}").parquet(*paths).select(*none.columns)
