"""Web archives: write pages as WARC records, and read archives back even where they are damaged.

Writing deduplicates payloads: of pages with equal payloads one is stored in
full and the others point to it. Each record is a gzip member of its own.

The reader checks every record (version line, declared length, payload
digest). Where a check fails it looks for the next gzip member or version line
that starts a valid record, goes on from there, and reports the bytes it had to
leave out as a gap. A gzip member may hold many records: the same search runs in
its content, as far as that can be decompressed.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_corpus
from matchlab.session import scratch_path

ARCHIVE_BYTES = 16 << 20  # an archive is closed once it is this large, so that one fits in a task's memory
LEAST_REVISIT_BYTES = 0
GZIP, VERSION = b"\x1f\x8b\x08", b"WARC/1."
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PAGE_URN = "urn:x-page:"


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response with the same payload."""
    block = HTTP_HEAD if refers_to is not None else HTTP_HEAD + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "urn:x-unknown")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{PAGE_URN}{'' if page_id is None else page_id}>"),
            ("WARC-Date", date), ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{digest_of(payload)}"), ("X-Payload-Length", len(payload))]
    if refers_to is not None:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<{PAGE_URN}{refers_to}>")]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def full_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` in the file system that Spark itself would use for it, so that workers write where Spark reads; a plain path if that is local."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return "/" + full.removeprefix("file:").lstrip("/") if full.startswith("file:") else full


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> int:
    """Write page_id, url and html of every row as records into new archives in ``folder``; returns their number.

    Of rows with equal payloads of at least ``least_revisit_bytes``, those with
    the largest page_id become responses and the others revisits. An archive
    gets its final name when it is complete, so what a lost task has begun is
    never read, and its repetition replaces what it had finished.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    repeated = (pages.where(F.octet_length("html") >= least_revisit_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("first"), F.count("*").alias("rows")).where("rows > 1").select("digest", "first"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    records = pages.join(repeated, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    target = full_uri(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(target)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        written, members, size, archives = 0, [], 0, 0

        def close() -> None:
            nonlocal members, size, archives
            name = f"{task.partitionId():06d}-{archives:05d}.warc.gz"
            begun = f"{root}/_{task.taskAttemptId()}-{name}"
            with store.open_output_stream(begun, compression=None) as out:
                out.write(b"".join(members))
            store.move(begun, f"{root}/{name}")
            members, size, archives = [], 0, archives + 1

        for batch in batches:
            for page_id, url, html, refers_to in zip(*[batch.column(c) for c in ("page_id", "url", "html", "refers_to")]):
                record = record_bytes(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)
                members.append(zlib.compress(record, 1, 31))
                size += len(members[-1])
                written += 1
                if size >= ARCHIVE_BYTES:
                    close()
        if members:
            close()
        yield pa.record_batch([pa.array([written], pa.int64())], ["records"])

    return records.mapInArrow(write, "records long").agg(F.sum("records")).first()[0] or 0


class Found(NamedTuple):
    """A stretch of an archive: a record with its headers and payload, or a gap with the reason it was left out.

    All that lies in one gzip member has the member's start and end.
    """

    start: int
    end: int
    headers: dict[str, str] | None
    payload: bytes
    problem: str | None


def parse_record(data: bytes, start: int = 0) -> tuple[int, dict[str, str], bytes]:
    """End, headers and payload of the record at ``start``; raises ValueError if a check fails."""
    if not data.startswith(VERSION, start):
        raise ValueError("no version line")
    body = data.find(b"\r\n\r\n", start) + 4
    if body < 4:
        raise ValueError("headers don't end")
    lines = data[start:body - 4].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no length")
    end = body + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("length doesn't match")
    payload = data[body:end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    declared = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and declared.startswith("sha1:") and declared[5:] != digest_of(payload):
        raise ValueError("payload digest doesn't match")
    return end + 4, headers, payload


def read_member(data: bytes, start: int) -> tuple[int, bytes, str | None]:
    """End and content of the gzip member at ``start``; where it is damaged or cut off, what comes before that, and the problem."""
    member, parts, at, step = zlib.decompressobj(31), [], start, 65536
    while not member.eof:
        if at >= len(data):
            return at, b"".join(parts), "gzip member is cut off"
        before = member.copy()
        try:
            parts.append(member.decompress(data[at:at + step]))
        except zlib.error as error:
            if step == 1:
                return at, b"".join(parts), f"gzip member is damaged: {error}"
            member, step = before, step // 2  # an error discards its whole step, so close in on the damaged byte
            continue
        at += step
    return min(at, len(data)) - len(member.unused_data), b"".join(parts), None


def salvage_content(content: bytes) -> Iterator[Found]:
    """Every valid record of decompressed content and the gaps between them, in order."""
    at = gap = 0
    problem = None
    while at < len(content):
        try:
            end, headers, payload = parse_record(content, at)
        except ValueError as error:
            problem = problem or str(error)
            at = content.find(VERSION, at + 1)
            if at < 0:
                break
            continue
        if gap < at:
            yield Found(gap, at, None, b"", problem)
        problem = None
        yield Found(at, end, headers, payload, None)
        at = gap = end
    if gap < len(content):
        yield Found(gap, len(content), None, b"", problem)


def salvage(data: bytes) -> Iterator[Found]:
    """Every valid record of an archive, compressed or not, and the gaps between them, in order."""
    def next_start(at: int) -> int:
        return min((i for i in (data.find(GZIP, at), data.find(VERSION, max(at, read))) if i >= 0), default=len(data))

    at = gap = read = 0  # deflate can store records as they are, so version lines before ``read`` may be of records already found
    problem = None
    while at < len(data):
        try:
            if data.startswith(GZIP, at):
                end, content, damage = read_member(data, at)
                found = list(salvage_content(content))
                if damage:  # what reaches the damage counts as damaged
                    found = [f for f in found if f.end < len(content)]
                if not any(f.headers is not None for f in found) and (found or damage):
                    raise ValueError(damage or found[0].problem)
                if damage:
                    read = end
                    end = next_start(at + 1)
                    found.append(Found(at, end, None, b"", damage))
            else:
                end, headers, payload = parse_record(data, at)
                found = [Found(at, end, headers, payload, None)]
        except ValueError as error:
            problem = problem or str(error)
            at = next_start(at + 1)
            continue
        if gap < at:
            yield Found(gap, at, None, b"", problem)
        problem = None
        yield from (f._replace(start=at, end=end) for f in found)
        at = gap = end
    if gap < len(data):
        yield Found(gap, len(data), None, b"", problem)


RECORD = ("archive string, start long, end long, problem string, record_type string, page_id long, refers_to long, uri string, "
          "payload_bytes long, payload_digest string")


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """Records and gaps of all archives in ``folder``; a gap has a ``problem`` and no record columns.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also
    for revisits. ``with_payload`` adds the stored payload itself.
    """
    def page(urn: str | None) -> int | None:
        number = re.search(rf"{PAGE_URN}(-?\d+)>", urn or "")
        return int(number[1]) if number else None

    schema = RECORD + (", payload binary" if with_payload else "")
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for f in salvage(content.as_py()):
                    h = f.headers or {}
                    size = h.get("x-payload-length") if h.get("warc-type") == "revisit" else len(f.payload)
                    described = (int(size) if size is not None else None, h.get("warc-payload-digest", "").removeprefix("sha1:") or digest_of(f.payload))
                    rows.append((archive.as_py(), f.start, f.end, f.problem, h.get("warc-type"), page(h.get("warc-record-id")), page(h.get("warc-refers-to")),
                                 h.get("warc-target-uri"), *(described if f.headers is not None else (None, None)), f.payload))
                columns = list(zip(*rows)) or [()] * len(kinds)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns[:len(names)], kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder)
    return files.select("path", "content").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and describe each page's record."""
    folder = scratch_path(spark, "archives")
    write_archives(read_corpus(spark, base_dir, "pages"), folder)
    records = read_archives(spark, folder).where("problem is null")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
