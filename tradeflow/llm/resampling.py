"""Documents drawn by importance: those whose words resemble a target collection are likelier to be taken."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import slices, stored, table, texts
from tradeflow.operators.keys import dense_ids

BUCKETS = 10_000
#: Digits, letters without case and everything beyond ASCII make words; other bytes turn into blanks.
WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def features(text: str, longest: int = 1) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to ``longest`` words, as often as it occurs, and the number of words."""
    words = text.encode().translate(WORDS).split()
    hashes = last = [zlib.crc32(w) for w in words]
    for n in range(1, longest):
        last = [zlib.crc32(b" " + w, h) for w, h in zip(words[n:], last)]
        hashes = hashes + last
    return np.array(hashes, np.int64) % BUCKETS, len(words)


def bucket_counts(docs: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all documents fall into each bucket; only these sums reach the driver."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in slices(batches):
            total += np.bincount(np.concatenate([features(t, longest)[0] for t in part["text"]]), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for r in texts(docs.select(F.lit(0).alias("doc_id"), "text")).select("text").mapInArrow(
            run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, both with 1 added."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of rows of non-negative numbers: plane i of a row has bit i of each of its numbers.

    Returned as (planes, rows, words), each plane packed into 64-bit words.
    """
    packed = [np.packbits((values >> i & 1).astype(bool), axis=1) for i in range(int(values.max(initial=1)).bit_length())]
    fill = -packed[0].shape[1] % 8
    return np.stack([np.pad(p, ((0, 0), (0, fill))).view(np.uint64) for p in packed])


class Weigher:
    """Sums gains over the features of texts with bitwise operations only.

    A text's bucket counts and the gains are both cut into bit planes.  Where
    bit i of a count meets bit j of a gain, the sum grows by 2**(i+j); an AND
    and a population count find how often.  Negative gains have planes of their own.
    """

    def __init__(self, gain: np.ndarray):
        up, down = (planes(np.maximum(g, 0)[None, :])[:, 0] for g in (gain, -gain))
        self.gains = np.concatenate([up, down])
        self.powers = np.concatenate([1 << np.arange(len(up)), -(1 << np.arange(len(down)))])

    def __call__(self, buckets: list[np.ndarray]) -> np.ndarray:
        row = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
        counts = np.bincount(row * BUCKETS + np.concatenate(buckets), minlength=len(buckets) * BUCKETS)
        out = np.zeros(len(buckets), np.int64)
        for i, plane in enumerate(planes(counts.reshape(-1, BUCKETS))):
            some = np.flatnonzero(plane.any(1))
            both = np.bitwise_count(plane[some, None, :] & self.gains[None, :, :]).sum(2, dtype=np.int64)
            out[some] += (both @ self.powers) << i
        return out


def weights(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """(doc_id, n_words, n_features, weight) per document; one without words weighs 0."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = Weigher(gain)
        for part in slices(batches, 32):
            found = [features(t, longest) for t in part["text"]]
            columns = [part["doc_id"], [n for _, n in found], [len(b) for b, _ in found], weigh([b for b, _ in found])]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                  names=["doc_id", "n_words", "n_features", "weight"])

    return texts(docs).mapInArrow(run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
              seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) per document; ``rank`` numbers those drawn and is null for the rest.

    ``percent`` of the documents with at least ``least_words`` words are drawn
    without replacement, with probabilities that follow their weights: the
    highest sums of weight and Gumbel noise, which depends on ``seed`` and
    doc_id alone.  Ties go to the smaller id.  Repeated rows count and rank
    each.  Missing and empty texts weigh 0 and are never drawn; no documents give no rows.
    """
    gain = gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
               .cast("double") + 0.5) / 4294967296.0
    scored = stored(weights(docs, gain, longest).withColumn(
        "score", F.col("weight") + F.floor(-1000.0 * F.log(-F.log(uniform)))), "weights")
    long_enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(long_enough).count() // 100
    ordered, _ = dense_ids(scored.withColumns({"late": ~long_enough, "low": -F.col("score")}),
                           ["late", "low", "doc_id"], 0, "place")
    return ordered.select("doc_id", "n_features", "weight", "score",
                          F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the documents, drawn towards the wording of the benchmark."""
    return resampled(table(spark, base, "documents"), table(spark, base, "benchmark"))
