"""Repeated substrings across documents, found by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import cut_text, slices, stored, table, texts

#: One random number per byte value, from a hash so that every worker has the same.
GEAR = np.array([xxhash.xxh64_intdigest(bytes([b]), 1) for b in range(256)], np.uint64)


def gear_hashes(raw: np.ndarray) -> np.ndarray:
    """The gear rolling hash after each byte: h = 2h + GEAR[byte], which forgets a byte after 64 steps.

    Sums over 1, 2, 4, ... 64 bytes are built by doubling, for all positions at once.
    """
    h = GEAR[raw]
    for shift in (1, 2, 4, 8, 16, 32):
        h[shift:] = h[shift:] + (h[:-shift] << np.uint64(shift))
    return h


def chunk_ends(raw: np.ndarray, shortest: int = 32, spread: int = 32, longest: int = 1024) -> list[int]:
    """End of each chunk: where the hash has given bits zero, at least ``shortest`` bytes after the last end.

    One place in ``spread`` (a power of two) qualifies.  The bits in question
    depend on the last two dozen bytes only, so after an insertion the ends
    soon fall into step again.  Characters of several bytes are never split.
    """
    if not len(raw):
        return []
    mask = np.uint64((spread - 1) << 18)
    starts = (raw & 0xC0) != 0x80  # where a character starts
    ends, last = [], 0
    for at in (np.flatnonzero(((gear_hashes(raw)[:-1] & mask) == 0) & starts[1:]) + 1).tolist() + [len(raw)]:
        while at - last > longest:
            last += longest
            while last < len(raw) and not starts[last]:
                last += 1
            ends.append(last)
        if at - last >= shortest or at == len(raw) > last:
            ends.append(at)
            last = at
    return ends


def chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, a, b): every chunk of every text with its byte range."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids, digests, starts, stops = [], [], [], []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                data = text.encode()
                ends = chunk_ends(np.frombuffer(data, np.uint8))
                begins = [0, *ends[:-1]] if ends else []
                ids += [doc_id] * len(ends)
                starts += begins
                stops += ends
                digests += [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(begins, ends)]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(starts, pa.int64()), pa.array(stops, pa.int64())],
                                  names=["doc_id", "digest", "a", "b"])

    return texts(docs).mapInArrow(run, "doc_id bigint, digest binary, a bigint, b bigint")


def repeated_chunks(docs: DataFrame, least: int = 128) -> DataFrame:
    """(doc_id, cuts): byte ranges of chunks that occur before, in runs of at least ``least`` bytes.

    A chunk repeats if an equal one lies in a document with a smaller id or
    earlier in the same one; the first always stays.  Shorter runs, of up to
    about twenty words, are left alone: they are headings and common phrases.
    Chunks are grouped by digest with partial aggregation.  Those that make up
    a thousandth of all repeated ones, fewer than a thousand whatever the
    input, meet their rows where these lie; only the others are shuffled.
    Missing and empty texts have no chunks; no documents give no rows.
    """
    all_chunks = stored(chunks(docs), "chunks")
    first = stored(all_chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "a")).alias("first"),
                                                    F.count("*").alias("n")).where("n > 1"), "repeated")
    many = (first.agg(F.sum("n")).first()[0] or 0) // 1000 + 1
    frequent = F.broadcast(first.where(F.col("n") > many))
    again = (all_chunks.join(frequent, "digest")
             .unionByName(all_chunks.join(frequent, "digest", "left_anti").join(first, "digest"))
             .where("doc_id != first.doc_id OR a != first.a")
             .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("cuts")))
    kind = "array<struct<a:bigint,b:bigint>>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            kept = []
            for cuts in part["cuts"]:
                runs: list[list[int]] = []
                for c in cuts:
                    if runs and c["a"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], c["b"])
                    else:
                        runs.append([c["a"], c["b"]])
                kept.append([{"a": a, "b": b} for a, b in runs if b - a >= least])
            yield pa.record_batch([pa.array(part["doc_id"], pa.int64()), pa.array(
                kept, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))], names=["doc_id", "cuts"])

    return again.mapInArrow(run, f"doc_id bigint, cuts {kind}")


def chunk_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """Every document with repeated chunks removed: what is left, and how much went."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return cut_text(docs, repeated_chunks(docs)).select(
        "doc_id", F.col("kept").cast("string").alias("text"), "n_bytes", "n_removed", "n_spans")
