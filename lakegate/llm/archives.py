"""Web archives inside ZIP packages: writing them, and reading single records in place.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``
with one gzip member per record, and ``indexes/index.cdxj`` with one line per
record: its key, and its offset and length in the archive member.  As members
are stored, a record's bytes lie at a known place of the package, and the
reader fetches just them: it reads the package's end, the central directory
(ZIP64 ones too) and the index, and then one range per record.  Nothing is
extracted.

Records whose payload equals that of a record with a smaller id are written
as ``revisit`` records, which name that record and carry only headers.

Defined results: a null payload is an empty payload; of rows that share the
smallest id of a payload, each is a response; rows without an id are
responses unless a row with an id has their payload; compressed members and
payloads that do not match their digest are errors; no pages give no records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.session import work_folder

DATA = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
PACKAGE_BYTES = 64 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC records state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_first_copies(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html") -> DataFrame:
    """The columns id, url, payload, and ``refers_to``: the smallest id with the same payload, where that is another one."""
    rows = pages.select(F.col(id_col).alias("id"), "url", F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    copied = rows.groupBy("digest", "size").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    rows = rows.join(copied.drop("n"), ["digest", "size"], "left")
    other = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    return rows.select("id", "url", "payload", F.when(other, F.col("first")).alias("refers_to"))


def write_packages(rows: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write rows (id, url, payload, refers_to) as packages in ``folder``; one row (path, records) each.

    Evaluate the result once and keep it: packages of failed or repeated
    attempts stay unlisted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        data, index = io.BytesIO(), []

        def flush() -> pa.RecordBatch:
            path = f"{root}/{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                package.writestr(DATA, data.getbuffer())
                package.writestr(INDEX, "".join(index))
            return pa.RecordBatch.from_pylist([{"path": path, "records": len(index)}])

        for batch in batches:
            for id_, url, payload, first in zip(*(batch.column(i) for i in range(4)), strict=True):
                record = gzip.compress(_record(id_.as_py(), url.as_py() or "", payload.as_py().encode(), first.as_py()), 1)
                index.append(json.dumps({"id": id_.as_py(), "offset": data.tell(), "length": len(record)}) + "\n")
                data.write(record)
                if data.tell() >= package_bytes:
                    yield flush()
                    data, index = io.BytesIO(), []
        if index:
            yield flush()

    return rows.select("id", "url", "payload", "refers_to").mapInArrow(run, "path string, records long")


def _record(id_: object, url: str, payload: bytes, first: object) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if id_ is None else id_}>",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{first}>"}
    block = http + (payload if first is None else b"")
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and size of the data of every stored member of a ZIP package."""
    size = file.size()
    tail_at = max(0, size - 22 - 65535)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, locator + 8)
        length, start = struct.unpack("<QQ", file.read_at(16, at + 40))
    directory = file.read_at(length, start)
    found, at = {}, 0
    while directory[at : at + 4] == b"PK\x01\x02":
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, whole, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        packed, header = _large(extra, packed, whole, header)
        if method:
            raise ValueError(f"{name} is compressed; only stored members can be read in place")
        own_name, own_extra = struct.unpack("<HH", file.read_at(4, header + 26))
        found[name] = (header + 30 + own_name + own_extra, packed)
        at += 46 + name_size + extra_size + note_size
    return found


def _large(extra: bytes, packed: int, whole: int, header: int) -> tuple[int, int]:
    """Size and header offset, from the ZIP64 field where the short fields are full."""
    at, full = 0, 0xFFFFFFFF
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            if whole == full:
                next(values)
            packed = next(values) if packed == full else packed
            header = next(values) if header == full else header
        at += 4 + size
    return packed, header


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the packages (column ``path``), read by its range.

    Columns: ``id``, ``url``, ``record_type``, ``refers_to``, ``payload``
    (null for revisits), and the full payload's ``payload_bytes`` and
    ``payload_digest``.  Ids are text.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_file(path) as file:
                    inside = members(file)
                    start, size = inside[INDEX]
                    lines = [json.loads(x) for x in file.read_at(size, start).splitlines()]
                base = inside[DATA][0]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path] * len(lines), pa.string()),
                        pa.array([base + x["offset"] for x in lines], pa.int64()),
                        pa.array([x["length"] for x in lines], pa.int64()),
                    ],
                    ["path", "offset", "length"],
                )

    schema = pa.schema(
        {"id": pa.string(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "payload": pa.binary(),
         "payload_bytes": pa.int64(), "payload_digest": pa.string()}
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        path, file = None, None
        for batch in batches:
            rows, size = [], 0
            for at, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if at != path:
                    path, file = at, store.open_input_file(at)
                rows.append(_parsed(gzip.decompress(file.read_at(length, offset))))
                size += rows[-1]["payload_bytes"]
                if size > 16 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    records = packages.select("path").mapInArrow(locate, "path string, offset long, length long")
    # Neighbouring records go to one task, which then reads forward; a large package is shared out.
    records = records.repartition("path", F.expr("offset div 8388608")).sortWithinPartitions("path", "offset")
    return records.mapInArrow(
        fetch,
        "id string, url string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string",
    )


def _parsed(record: bytes) -> dict:
    top, _, block = record.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
    block = block[: int(head["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?mi)^content-length: *(\d+)", http)[1])
    revisit = head["WARC-Type"] == "revisit"
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {head['WARC-Record-ID']} does not match its digest")
    key = {k: head[k][len("<urn:page:") : -1] or None for k in ("WARC-Record-ID", "WARC-Refers-To") if k in head}
    return {
        "id": key["WARC-Record-ID"],
        "url": head["WARC-Target-URI"],
        "record_type": head["WARC-Type"],
        "refers_to": key.get("WARC-Refers-To"),
        "payload": None if revisit else payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``pages`` table written to packages in the shared folder, and what is read back from them."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    target = work_folder(spark, "archives")
    write_packages(with_first_copies(pages), _made(f"{target}/packages")).write.parquet(f"{target}/list")
    back = read_packages(spark.read.parquet(f"{target}/list"), target)
    kind = pages.schema["page_id"].dataType
    return back.select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def _made(folder: str) -> str:
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return folder
