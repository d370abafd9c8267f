"""Web archives (WARC): written one gzip member per record, read back in byte ranges.

A reading task scans its range for the gzip signature, accepts a candidate once its first bytes
inflate to a WARC header, and owns the records that start inside the range, however far they
reach.  Archive files can so be split like any other splittable format.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.batches import map_rows
from riverbed.session import new_work_dir

GZIP_SIGNATURE = b"\x1f\x8b\x08"
BLOCK = 4 << 20
PIECE = 64 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("id string, url string, record_type string, refers_to string, payload binary, "
                 "payload_bytes bigint, payload_digest string")


# Schemes of folders that archives can be written to, and what Arrow calls them.
SCHEMES = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs", "gcs": "gs",
           "abfs": "abfs", "abfss": "abfss"}


def arrow_uri(uri: str) -> str:
    """A folder's URI as Arrow spells it; paths without a scheme stay as they are."""
    scheme = re.match(r"([a-zA-Z][\w+.-]*):", uri)
    if not scheme:
        return uri
    if scheme[1].lower() not in SCHEMES:
        raise ValueError(f"archives cannot be kept at {uri}: use one of {', '.join(SCHEMES)}, or a mounted folder")
    return SCHEMES[scheme[1].lower()] + re.sub(r"^:/(?!/)", ":///", uri[scheme.end(1):])


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    uri = arrow_uri(uri)
    return fs.FileSystem.from_uri(uri) if re.match(r"[a-zA-Z][\w+.-]*:", uri) else (fs.LocalFileSystem(), uri)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: str | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One archived HTTP response, or a revisit of the response ``refers_to`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _urn(page_id),
            "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA`` from an inflated record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = rest[:int(fields.get("Content-Length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields.get("WARC-Type")
    out = {"url": fields.get("WARC-Target-URI"), "record_type": kind}
    for name, header in (("id", "WARC-Record-ID"), ("refers_to", "WARC-Refers-To")):
        page = re.fullmatch("<urn:page:(.*)>", fields.get(header, ""))
        out[name] = page and page[1]
    if kind == "revisit":
        length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        return out | {"payload": None, "payload_bytes": length and int(length[1]),
                      "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None}
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": sha1_base32(payload)}


class ByteRange:
    """The records of one archive file that start in ``[start, end)``."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file, self.start, self.end = file, start, end
        self.block, self.block_at = b"", 0

    def piece(self, at: int) -> bytes:
        """Up to 64 KiB from position ``at``; empty at the end of the file."""
        if not self.block_at <= at < self.block_at + len(self.block):
            self.file.seek(at)
            self.block, self.block_at = self.file.read(BLOCK), at
        return self.block[at - self.block_at:at - self.block_at + PIECE]

    def next_signature(self, at: int) -> int:
        """Position of the first gzip signature from ``at``; ``end`` if none starts before it."""
        tail = b""
        while at - len(tail) < self.end and (piece := self.piece(at)):
            found = (tail + piece).find(GZIP_SIGNATURE)
            if found >= 0:
                return min(self.end, at - len(tail) + found)
            tail, at = (tail + piece)[-2:], at + len(piece)
        return self.end

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The inflated record at ``at`` and its length in the file; None if no record is there."""
        unpack, out, size, begun = zlib.decompressobj(31), [], 0, False
        while not unpack.eof:
            piece = self.piece(at + size)
            try:
                out.append(unpack.decompress(piece))
            except zlib.error:
                piece = b""
            begun = begun or b"".join(out[:2])[:5] == b"WARC/"
            if not begun and (not piece or sum(map(len, out)) >= 5 or unpack.eof):
                return None
            if not piece:
                raise ValueError(f"damaged record at byte {at}")
            size += len(piece)
        return b"".join(out), size - len(unpack.unused_data)

    def records(self) -> Iterator[bytes]:
        at = self.next_signature(self.start)
        while at < self.end:
            found = self.member(at)
            if found:
                yield found[0]
            at = self.next_signature(at + (found[1] if found else 1))


def link_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int) -> DataFrame:
    """Name, for each page that repeats a payload, the page whose record keeps it (``refers_to``)."""
    rows = pages.withColumn("payload", F.coalesce(F.col(payload_col), F.lit("")).cast("binary"))
    rows = rows.withColumn("same", F.when(F.octet_length("payload") >= min_bytes, F.sha2("payload", 256)))
    kept = (rows.where("same is not null").groupBy("same")
            .agg(F.max(id_col).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    # Written first, so that Spark knows its size and can split a payload that very many pages share.
    work = f"{new_work_dir(pages.sparkSession, 'repeated-payloads')}/kept"
    kept.write.parquet(work)
    return rows.join(pages.sparkSession.read.parquet(work), "same", "left").withColumn(
        "refers_to", F.when(F.col("kept") != F.col(id_col), F.col("kept")))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_bytes: int = 0, file_bytes: int = 1 << 30) -> DataFrame:
    """Write a record per page into gzipped WARC files below ``folder``; return the files written.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest id is
    archived whole and the others as revisits of it.  A NULL payload counts as empty, a page with a
    NULL id gets a random record id, a NULL url is left out.  Rows that repeat the kept page's id are archived
    whole too, under the same record id.  Other columns are not archived.

    Returns ``file`` and ``bytes``.  Files of tasks that failed or ran twice are not in that list,
    so it, not the folder's content, says what the archive holds.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    arrow_uri(folder)  # raises here, before any work, if archives cannot be kept there

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        task = TaskContext.get()
        name = f"{task.partitionId():05d}-{task.taskAttemptId()}"
        out, written = None, []
        for batch in batches:
            for page, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    written.append([f"{folder}/{name}-{len(written):03d}.warc.gz", 0])
                    out = system.open_output_stream(f"{path}/{name}-{len(written) - 1:03d}.warc.gz", compression=None)
                member = record(page, url, payload, refers_to, date)
                out.write(member)
                written[-1][1] += len(member)
                if written[-1][1] >= file_bytes:
                    out = out.close()
        if out is not None:
            out.close()
        if written:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*written)], names=["file", "bytes"])

    narrow = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("text"))
    rows = link_revisits(narrow, "id", "text", min_bytes)
    rows = rows.select(F.col("id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
    map_rows(rows, run, "file string, bytes bigint").write.parquet(f"{folder}/_files")
    return pages.sparkSession.read.parquet(f"{folder}/_files")


def read_archives(files: DataFrame, split_bytes: int = 64 << 20) -> DataFrame:
    """Read the records of WARC files (``file``, ``bytes``), each byte range in a task of its own.

    Returns ``RECORD_SCHEMA``: a revisit has no payload but the length and digest of the one it
    repeats.  A record cut short raises an error rather than going missing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string())])
        for batch in batches:
            for split in batch.to_pylist():
                system, path = file_system(split["file"])
                rows, size = [], 0
                with system.open_input_file(path) as f:
                    for data in ByteRange(f, split["start"], split["start"] + split_bytes).records():
                        rows.append(parse_record(data))
                        size += len(data)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    starts = F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes)))
    splits = files.where("bytes > 0").select("file", starts.alias("start"))
    tasks = files.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    return map_rows(splits.repartition(int(tasks), "file", "start"), run, RECORD_SCHEMA)
