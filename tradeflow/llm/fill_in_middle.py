"""Fill-in-the-middle training texts: a document's middle part moves behind its end, marked by sentinels."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import slices, table, texts

#: Sentinels before the prefix, the suffix and the middle.  None can overlap another, so each is found again.
PREFIX, SUFFIX, MIDDLE = SENTINELS = b"<P>", b"<S>", b"<M>"


def rotate(data: bytearray, a: int, b: int, c: int) -> None:
    """Exchange data[a:b] and data[b:c] in place: reverse both blocks, then the whole."""
    for start, stop in ((a, b), (b, c), (a, c)):
        data[start:stop] = data[start:stop][::-1]


def rearrange(text: str, first: int, second: int, form: str) -> bytes:
    """``text`` cut after ``first`` and ``second`` characters, with sentinels.

    psm is prefix, suffix, middle; spm is suffix, prefix, middle.
    """
    data = bytearray(text.encode())
    ascii_only = len(data) == len(text)
    at, to = (k if ascii_only else len(text[:k].encode()) for k in (first, second))
    for place, sentinel in ((to, SUFFIX), (at, MIDDLE), (0, PREFIX)):
        data[place:place] = sentinel
    middle, suffix = at + len(PREFIX), to + len(PREFIX) + len(MIDDLE)
    rotate(data, middle if form == "psm" else 0, suffix, len(data))
    return bytes(data)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given, from its output alone."""
    if form == "plain":
        return output
    data = bytearray(output)
    if form == "psm":
        rotate(data, data.index(SUFFIX), data.index(MIDDLE), len(data))
    else:
        rotate(data, 0, data.index(PREFIX), len(data))
    for sentinel in SENTINELS:
        at = data.index(sentinel)
        del data[at:at + len(sentinel)]
    return bytes(data)


def choose(doc_id: int, n: int, seed: int, plain: int, spm: int) -> tuple[int, int, str]:
    """Both cuts and the form of a document of ``n`` characters, the same on every run."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    a, b, c, d = (int.from_bytes(digest[k:k + 4], "big") for k in (0, 4, 8, 12))
    first, second = sorted((a % (n + 1), b % (n + 1)))
    return first, second, "plain" if c % 100 >= 100 - plain else "spm" if d % 100 < spm else "psm"


def rearranged(docs: DataFrame, seed: int = 1, plain: int = 10, spm: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, text) per document, ``text`` in its new order.

    Cuts fall anywhere between characters, so a part may be empty.  ``plain``
    percent of the documents stay as they are, and so do empty texts and texts
    that hold a sentinel; of the others, ``spm`` percent begin with the suffix.
    ``n`` counts characters.  The choice depends on ``seed`` and doc_id alone,
    so repeated rows give equal results.  Missing text is empty; no documents
    give no rows; other columns are not read.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                first, second, form = choose(doc_id, len(text), seed, plain, spm)
                if form == "plain" or not text or any(s.decode() in text for s in SENTINELS):
                    rows.append((doc_id, len(text), "plain", None, None, text.encode()))
                else:
                    rows.append((doc_id, len(text), form, first, second - first, rearrange(text, first, second, form)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                  names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return texts(docs).mapInArrow(
        run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, text binary"
    ).withColumn("text", F.col("text").cast("string"))


def restored(rows: DataFrame) -> DataFrame:
    """``rows`` with the original in ``text``, rebuilt from ``text`` and ``form``; other columns pass through."""
    place = rows.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                back = [restore(t.encode(), f).decode() for t, f in
                        zip(part.column("text").to_pylist(), part.column("form").to_pylist())]
                yield part.set_column(place, "text", pa.array(back, pa.string()))

    return rows.mapInArrow(run, rows.schema)


def rearranged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Form, cuts and checksums of every rearranged document, and the checksum of what is rebuilt from it."""
    done = rearranged(table(spark, base, "documents")).withColumn("output_sha256", F.sha2("text", 256))
    return restored(done).withColumn("restored_sha256", F.sha2("text", 256)).drop("text")
