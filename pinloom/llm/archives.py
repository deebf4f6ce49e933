"""Web pages as WARC archives: written in order and in shards, and read back.

Pages are dealt out by ranges of ids that depend on the pages alone, so the same pages give
the same files. Each range is written in order to files under temporary names; a new one
starts when a file is full. Only files of tasks that succeeded get their
final names and a place in the manifest, so a task that ran twice leaves nothing behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinloom.llm.work import cut, shared_folder

#: A file is full at this many compressed bytes.
FILE_BYTES = 1 << 30
#: A task writes a range of pages with about so many bytes before they are compressed.
PART_BYTES = 1 << 26
#: The date of records whose pages have none, so that files come out the same each time.
DATE = "1970-01-01T00:00:00Z"
_MANIFEST = "name string, path string, records long, bytes long, sha256 string"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record: a response, or a revisit of the page `refers_to`, which leaves
    the payload out but keeps its length and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = _digest(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}:{refers_to}')}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c for c in url or "" if c.isprintable()).strip() or f"urn:page:{page_id}",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Page-Id": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "Refers-To-Page-Id": refers_to}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of an unpacked archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))


def _marked(pages: DataFrame, least_bytes: int) -> DataFrame:
    """The pages, and beside each one that repeats a payload a row without html that
    names the first page with that payload."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    meta = rows.where("page_id is not null").select("page_id", F.sha1("html").alias("digest"), F.length("html").alias("size"))
    meta = meta.where(F.col("size") >= least_bytes)
    first = meta.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = cut(meta.join(first, "digest").select("page_id", "digest", "first").distinct())
    return rows.select("page_id", F.sha1("html").alias("digest"), F.lit(None).cast("long").alias("first"), "url", "html").unionByName(
        repeats.withColumns({"url": F.lit(None).cast("string"), "html": F.lit(None).cast("binary")}))


def _in_parts(rows: DataFrame, part_bytes: int) -> DataFrame:
    """Adds `part`: ranges of page_id, in order, with about `part_bytes` bytes each. They follow
    from the pages alone, so the same pages are always parted alike.

    Bytes are summed up in at most 65,536 cells of equal width, and parts are made of
    neighbouring cells; a cell isn't split."""
    low, high = rows.agg(F.min("page_id"), F.max("page_id")).first()
    width = 1 if low is None else (high - low) // 65536 + 1
    cell = F.coalesce(F.expr(f"(cast(page_id as decimal(20)) - {low or 0}) div {width}"), F.lit(0)).cast("int")
    size = F.coalesce(F.length("html"), F.lit(0)).cast("long") + 1000
    held = rows.groupBy(cell.alias("cell")).agg(F.sum(size).alias("bytes")).toPandas().sort_values("cell")
    held["part"] = ((held["bytes"].cumsum() - held["bytes"]) // part_bytes).astype("int32")
    parts = rows.sparkSession.createDataFrame(held[["cell", "part"]], "cell int, part int")
    return rows.withColumn("cell", cell).join(F.broadcast(parts), "cell").drop("cell")


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, least_bytes: int = 0,
                   part_bytes: int = PART_BYTES) -> list[dict]:
    """Write a record for each row of `pages` (page_id, url, html) to `folder`, in order
    of page_id, and return the manifest, which is also stored there as manifest.json.

    Of equal payloads of at least `least_bytes`, the page with the smallest id is a
    response and the others revisit it. A null html is empty. Rows without an id are
    responses. Of rows with the same id and html, one is a response unless an earlier page
    has the payload. `folder` must be one that all executors reach through pyarrow."""
    spark = pages.sparkSession
    pending = f"{folder}/pending-{uuid.uuid4().hex}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(pending_path := f"{path}/{pending.rpartition('/')[2]}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        attempt, done, out, last, first, seen, at, number = uuid.uuid4().hex, [], None, None, None, 0, None, 0

        def close() -> None:
            if out is not None:
                out.close()
                done[-1]["sha256"] = done[-1]["sha256"].hexdigest()

        for batch in batches:
            for page_id, digest, marker, url, html, part in zip(*(column.to_pylist() for column in batch.columns)):
                if html is None:
                    last, first, seen = (page_id, digest), marker, 0
                    continue
                refers_to = first if last == (page_id, digest) and (first != page_id or seen) else None
                seen += 1
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = packer.compress(record(page_id, url, html, refers_to)) + packer.flush()
                if part != at or done[-1]["bytes"] + len(data) > file_bytes:
                    close()
                    at, number = part, number + 1 if part == at else 0
                    name = f"pages-{part:06d}-{number:05d}.warc.gz"
                    done.append({"name": name, "path": f"{pending_path}/{attempt}-{name}", "records": 0, "bytes": 0,
                                 "sha256": hashlib.sha256()})
                    out = store.open_output_stream(done[-1]["path"], compression=None)
                out.write(data)
                done[-1]["sha256"].update(data)
                done[-1]["records"] += 1
                done[-1]["bytes"] += len(data)
        close()
        if done:
            yield pa.RecordBatch.from_pylist(done)

    rows = _in_parts(_marked(pages, least_bytes), part_bytes)
    rows = rows.repartition("part").sortWithinPartitions("part", "page_id", "digest", F.col("html").isNotNull())
    files = [row.asDict() for row in rows.mapInArrow(write, _MANIFEST).collect()]  # a row for each file
    files.sort(key=lambda file: file["name"])
    for file in files:
        store.move(file["path"], f"{path}/{file['name']}")
        file["path"] = f"{folder}/{file['name']}"
    with store.open_output_stream(f"{pending_path}/manifest.json") as out:
        out.write(json.dumps(files, indent=1).encode())
    store.move(f"{pending_path}/manifest.json", f"{path}/manifest.json")
    store.delete_dir(pending_path)  # made above; holds what failed attempts left
    return files


def read_archives(spark: SparkSession, files: list[dict]) -> DataFrame:
    """One row for each record of the archives of a manifest: page_id, payload_bytes,
    payload_digest, record_type and refers_to. Payloads are checked against digests."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    found = []
                    for fields, block in records(io.BufferedReader(stream)):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if fields["WARC-Type"] == "response" and _digest(payload) != digest:
                            raise ValueError(f"{uri}: the payload of {fields['WARC-Record-ID']} differs from its digest")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        number = {name: int(fields[name]) if name in fields else None for name in ("Page-Id", "Refers-To-Page-Id")}
                        found.append((number["Page-Id"], size, digest, fields["WARC-Type"], number["Refers-To-Page-Id"]))
                        if len(found) == 10_000:
                            yield _rows(found)
                            found = []
                    if found:
                        yield _rows(found)

    paths = spark.createDataFrame([(file["path"],) for file in files], "path string")
    return paths.repartition(max(1, len(files))).mapInArrow(read, _RECORD)


def _rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
    names = [column.split()[0] for column in _RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)], names)


def round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the pages to archives in a new folder, by default under the shared one, and
    return what the archives hold."""
    spark = pages.sparkSession
    folder = folder or f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    return read_archives(spark, write_archives(pages, folder))
