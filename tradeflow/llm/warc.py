"""Web archives with an index: pages written as WARC records, and read back by byte ranges."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import slices, stored, table
from tradeflow.session import run_folder

INDEX = "file string, offset bigint, length bigint, url string, payload_digest string, page_id bigint"
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
          "payload_bytes bigint, payload binary")
DATE = "2000-01-01T00:00:00Z"
#: Ranges closer than GAP are read together, up to MOST bytes at once.
GAP, MOST = 64 << 10, 8 << 20
#: Bytes of records that a task reads.
SHARE = 32 << 20


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, first: int) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to the first page with the same one."""
    kind = "response" if page_id == first else "revisit"
    body = payload if kind == "response" else b""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {DATE}",
            *([f"WARC-Target-URI: {target}"] if target else []),
            f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Payload-Length: {len(payload)}",
            *([f"WARC-Refers-To: <urn:page:{first}>",
               "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
              if kind == "revisit" else []),
            "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """A record's page, URL, type, reference, digest, payload size and payload; a damaged one raises ValueError."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
    size = int(fields["content-length"])
    if version != "WARC/1.1" or len(rest) != size + 4:
        raise ValueError(f"damaged record: {version!r}, {len(rest)} bytes of body for {size}")
    payload, kind = rest[:size], fields["warc-type"]
    stated = fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and digest(payload) != stated:
        raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")

    def page(key: str) -> int | None:
        return int(fields[key].removeprefix("<urn:page:").rstrip(">")) if key in fields else None

    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
            "refers_to": page("warc-refers-to"), "payload_digest": stated,
            "payload_bytes": size if kind == "response" else int(fields["warc-payload-length"]),
            "payload": payload if kind == "response" else None}


def _folder(uri: str) -> tuple[FileSystem, str]:
    """The store behind a folder's URI or absolute path; Hadoop's names for S3 mean the same store."""
    return FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def _write(folder: str, file_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _folder(folder)
        out, name, at = None, "", 0
        for part in slices(batches, 64):
            rows = []
            for page_id, url, html, first in zip(*(part[c] for c in ("page_id", "url", "html", "first"))):
                if out is None or at >= file_bytes:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc", 0
                    out = store.open_output_stream(f"{root}/{name}")
                payload = (html or "").encode()
                raw = record(page_id, url, payload, first)
                out.write(raw)
                rows.append((name, at, len(raw), url, digest(payload), page_id))
                at += len(raw)
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                  names=["file", "offset", "length", "url", "payload_digest", "page_id"])
        if out:
            out.close()

    return run


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = 1 << 30) -> DataFrame:
    """Write every page (page_id, url, html) as a record into ``folder`` and return the index of what was written.

    Among pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest page_id holds the payload and the others refer to it.
    Each attempt of a task writes files of its own, and the index holds the
    records of finished attempts only, so repeated tasks leave no double
    records.  Missing html is an empty payload; a missing url stays missing.
    Rows that repeat a page_id are written each.  No pages give an empty index.
    """
    keyed = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("key"))
    first = keyed.groupBy("key").agg(F.min("page_id").alias("least"))
    small = F.octet_length(F.coalesce("html", F.lit(""))) < least_bytes
    chosen = keyed.join(first, "key").select(
        "page_id", "url", "html", F.when(small, F.col("page_id")).otherwise(F.col("least")).alias("first"))
    store, root = _folder(folder)
    if store.get_file_info(root).type == FileType.NotFound:
        store.create_dir(root)
    return stored(chosen.mapInArrow(_write(folder, file_bytes), INDEX), "warc-index")


def _read(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _folder(folder)
        kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
                 "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        source, opened = None, None
        for batch in batches:
            spans: list[tuple[str, int, int, list]] = []  # file, from, to, records inside
            for name, at, size in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if spans and spans[-1][0] == name and at - spans[-1][2] <= GAP and at + size - spans[-1][1] <= MOST:
                    spans[-1] = (name, spans[-1][1], max(spans[-1][2], at + size), spans[-1][3] + [(at, size)])
                else:
                    spans.append((name, at, at + size, [(at, size)]))
            for name, start, stop, records in spans:
                if name != opened:
                    if source:
                        source.close()
                    source, opened = store.open_input_file(f"{root}/{name}"), name
                data = source.read_at(stop - start, start)
                rows = [parse(data[at - start:at - start + size]) for at, size in records]
                yield pa.record_batch([pa.array([r[c] for r in rows], k) for c, k in kinds.items()], names=list(kinds))
        if source:
            source.close()

    return run


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (all of one written, or a selection) names, checked against their digests.

    Ranges are sorted by file and offset, and neighbours are read together.
    The number of tasks follows the records' size, not the index's.  A revisit has no payload of its own; ``refers_to`` names the page that has it.
    """
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // SHARE
    ordered = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions(
        "file", "offset")
    return ordered.mapInArrow(_read(folder), RECORD)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to an archive and read back from it by its index."""
    folder = run_folder(spark, "llm-warc")
    index = write_archive(table(spark, base, "pages"), folder)
    return read_archive(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
