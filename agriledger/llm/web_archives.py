"""Web archives (WARC) of pages, and their repair for random access.

Archives are often one gzip stream, which can only be read from the start. The normaliser
inflates such a file once, in small pieces, writes every record again as a gzip member of
its own, and lists where each begins in an index beside the archive. Any record can then be
read alone. Pages with equal content are stored once; the others refer to that record.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agriledger.llm.components import stage
from agriledger.session import work_dir

#: Shorter payloads are always stored, whether they repeat or not.
LEAST_BYTES = 100
#: Hexadecimal digits of a digest that tell which pages may repeat.
PREFIX = 5
DATE = "1970-01-01T00:00:00Z"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def place(path: str) -> tuple[FileSystem, str]:
    """The file system and path behind a URI or local path."""
    return FileSystem.from_uri(path)


def record(page: str, turn: int, url: str, payload: bytes, digest: str, first: str | None) -> bytes:
    """One WARC record; with ``first``, a revisit of that page's record without payload."""
    body = b"" if first else HTTP + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if first else 'response'}", f"WARC-Record-ID: <urn:page:{page}:{turn}>",
             f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', url)}", f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha256:{digest}",
             f"WARC-Payload-Length: {len(payload)}"]
    if first:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}:1>"]
    head = "\r\n".join([*lines, "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"])
    return head.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def headers(head: bytes) -> dict[str, str]:
    """The named fields of a record's head, names in lower case."""
    return {name.strip().lower(): value.strip() for name, _, value in
            (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an inflated archive: headers and the record's bytes, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while head[-1].strip():
            head.append(stream.readline())
            if not head[-1]:
                raise ValueError("the archive ends inside a record's head")
        head = b"".join(head)
        fields = headers(head)
        size = int(fields["content-length"])
        body = stream.read(size)
        if len(body) < size:
            raise ValueError("the archive ends inside a record")
        yield fields, head + body + b"\r\n\r\n"


def write_whole(folder: str) -> Callable:
    """Write each partition's pages as one archive of a single gzip stream; gives its path."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, out, count = TaskContext.get(), None, 0
        files, base = place(folder)
        name = f"pages-{task.partitionId():06d}.warc.gz"
        own = f"{base}/_{name}.{task.taskAttemptId()}"
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "turn", "url", "html", "digest", "first", "revisit"))):
                page, turn, url, html, digest, first, revisit = (v.as_py() for v in row)
                if out is None:
                    raw = files.open_output_stream(own, compression=None)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", mtime=0, compresslevel=3)
                out.write(record(str(page), turn, url or "", (html or "").encode(), digest, str(first) if revisit else None))
                count += 1
        if out is not None:
            out.close()
            raw.close()
            files.move(own, f"{base}/{name}")  # a repeated task replaces its file as a whole
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], ["path", "records"])
    return run


def normalise(folder: str) -> Callable:
    """Rewrite archives into ``folder``, a gzip member per record, each with an index file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = place(folder)
        attempt = TaskContext.get().taskAttemptId()
        for path in (p.as_py() for batch in batches for p in batch["path"]):
            name, at, rows = path.rsplit("/", 1)[-1], 0, []
            source, source_path = place(path)
            own = f"{base}/_{name}.{attempt}"
            with (source.open_input_stream(source_path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream,
                  files.open_output_stream(own, compression=None) as out):
                for fields, whole in records(stream):
                    member = gzip.compress(whole, 3, mtime=0)
                    out.write(member)
                    rows.append({"path": f"{folder}/{name}", "offset": at, "length": len(member),
                                 "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type")})
                    at += len(member)
            with files.open_output_stream(f"{own}.index", compression=None) as out:
                for row in rows:
                    out.write((json.dumps({k: v for k, v in row.items() if k != "path"}) + "\n").encode())
            files.move(own, f"{base}/{name}")
            files.move(f"{own}.index", f"{base}/{name}.index")
            for start in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_pylist(rows[start:start + 10_000])
    return run


def read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read single records by their place in the index."""
    path, source = None, None
    for batch in batches:
        rows = []
        for name, offset, length in zip(*(batch[c].to_pylist() for c in ("path", "offset", "length"))):
            if name != path:
                if source:
                    source.close()
                files, inner = place(name)
                path, source = name, files.open_input_file(inner)
            whole = zlib.decompress(source.read_at(length, offset), 31)
            head, _, body = whole.partition(b"\r\n\r\n")
            fields = headers(head)
            digest, size = fields["warc-payload-digest"].partition(":")[2], int(fields["warc-payload-length"])
            if fields["warc-type"] == "response":
                payload = body[:-4].partition(b"\r\n\r\n")[2]
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            number = lambda field: None if (part := fields.get(field, "::None:").split(":")[2]) == "None" else int(part)
            rows.append((number("warc-record-id"), size, digest, fields["warc-type"], number("warc-refers-to")))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
            ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    if source:
        source.close()


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives of one gzip stream each.

    Of pages with equal content of at least 100 bytes, the one with the smallest page_id is
    stored and the others refer to it; of repeated page_ids, one row. Null html is empty.
    Returns the archives' ``path`` and number of ``records``. An empty table has none.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    keys = pages.where(F.octet_length("html") >= LEAST_BYTES).groupBy("digest", "page_id").agg(F.count("*").alias("n"))
    first = stage(spark, keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.sum("n").alias("n")).where("n > 1").drop("n"), "archives")

    # Only pages that may repeat are shuffled. The first five hexadecimal digits of repeating
    # digests tell which; there are about a million of them at most.
    start = F.substring("digest", 1, PREFIX).alias("prefix")
    starts = F.broadcast(first.select(start).distinct())
    pages = pages.select("*", start)
    single = pages.join(starts, "prefix", "left_anti").withColumns(
        {"turn": F.lit(1), "first": F.lit(None).cast("long"), "revisit": F.lit(False)})
    known = keys.drop("n").join(first, "digest").select(F.col("digest").alias("d"), F.col("page_id").alias("p"), "first", F.lit(True).alias("repeats"))
    turn = F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url"))
    several = pages.join(starts, "prefix", "left_semi")
    several = (several.join(known, several["page_id"].eqNullSafe(known["p"]) & (several["digest"] == known["d"]), "left").withColumn("turn", turn)
               .withColumn("revisit", F.coalesce("repeats", F.lit(False)) & ~(F.col("page_id").eqNullSafe(F.col("first")) & (F.col("turn") == 1))))
    columns = ["page_id", "turn", "url", "html", "digest", "first", "revisit"]
    rows = single.select(columns).unionByName(several.select(columns))
    files, base = place(folder)
    files.create_dir(base, recursive=True)
    return stage(spark, rows.mapInArrow(
        write_whole(folder), "path string, records long"), "archives")


def normalise_archives(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archives at ``path`` into ``folder`` for random access.

    Each archive becomes one of the same name with a gzip member per record, and an index
    (``.index``, a JSON object a line) beside it. Returns the index: ``path``, ``offset``,
    ``length``, ``record_id`` and ``record_type``. One task handles one archive.
    """
    files, base = place(folder)
    files.create_dir(base, recursive=True)
    tasks = max(1, archives.count())
    return stage(spark, archives.select("path").repartition(tasks, "path").mapInArrow(
        normalise(folder), "path string, offset long, length long, record_id string, record_type string"), "archives")


def read_archives(index: DataFrame) -> DataFrame:
    """The pages of indexed archives: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` (response or revisit) and ``refers_to`` (the page a revisit refers to)."""
    return index.select("path", "offset", "length").mapInArrow(
        read_members, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All ``pages`` written to archives, made fit for random access and read back."""
    folder = work_dir(spark, "archives", fresh=True)
    whole = write_archives(spark, spark.read.parquet(f"{tables}/pages.parquet"), f"{folder}/whole")
    return read_archives(normalise_archives(spark, whole, f"{folder}/records"))
