"""Repeated runs of lines across documents, found by winnowing over line hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import cut_text, slices, stored, table, texts

RUN = {"gram": pa.int64(), "at": pa.int32(), "run": pa.int64(), "line": pa.int32(), "stop": pa.int32()}
LAYOUT = ("doc_id bigint, hashes binary, starts binary, stops binary, "
          "runs array<struct<gram:bigint,at:int,run:bigint,line:int,stop:int>>")


def winnow(hashes: list[int], words: list[int], gram_words: int, run_words: int) -> list[tuple[int, ...]]:
    """(gram, at, run, line, stop) for each window of lines and the fingerprint that it selects.

    Windows are the shortest runs from a line on, and up to a line, with at
    least ``run_words`` words; together they cover every longer run.  A gram is
    the shortest run from a line on with at least ``gram_words`` words.  Each
    window selects the smallest gram in it, which depends on the window's own
    lines only, so equal windows always share their fingerprint.  ``run`` is the
    hash of the window, ``line`` to ``stop`` its place and ``at`` the gram's.
    """
    n, total = len(hashes), np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    if total[-1] < run_words:
        return []
    raw = np.array(hashes, np.uint64).tobytes()
    gram_stop = np.searchsorted(total, total[:-1] + gram_words)
    grams = [xxhash.xxh64_intdigest(raw[8 * i:8 * e]) for i, e in enumerate(gram_stop[gram_stop <= n].tolist())]
    onward = np.searchsorted(total, total[:-1] + run_words)
    back = np.searchsorted(total, total[1:] - run_words, side="right") - 1
    spans = np.unique(np.concatenate([np.arange(n)[onward <= n] * (n + 1) + onward[onward <= n],
                                      back[back >= 0] * (n + 1) + np.arange(1, n + 1)[back >= 0]]))
    lines, stops = spans // (n + 1), spans % (n + 1)
    found = []
    for line, stop, last in zip(lines.tolist(), stops.tolist(), np.searchsorted(gram_stop, stops, side="right").tolist()):
        inside = grams[line:last]
        least = min(inside)
        found.append((least, line + inside.index(least), xxhash.xxh64_intdigest(raw[8 * line:8 * stop]), line, stop))
    return found


def fingerprinted(docs: DataFrame, gram_words: int, run_words: int) -> DataFrame:
    """Hash and byte range of every line that isn't blank, and the windows with their fingerprints, one row per document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out, runs, ends_at = [], [], [0]
            for text in part["text"]:
                at, hashes, words, starts, ends = 0, [], [], [], []
                for line in text.encode().split(b"\n"):
                    if count := len(line.split()):
                        hashes.append(xxhash.xxh64_intdigest(line.strip()))
                        words.append(count)
                        starts.append(at)
                        ends.append(at + len(line) + 1)
                    at += len(line) + 1
                runs += winnow(hashes, words, gram_words, run_words)
                ends_at.append(len(runs))
                out.append((np.array(hashes, np.uint64).tobytes(), np.array(starts, np.int64).tobytes(),
                            np.array(ends, np.int64).tobytes()))
            columns = [np.array(c, np.uint64).view(np.int64) for c in zip(*runs)] or [np.empty(0, np.int64)] * len(RUN)
            windows = pa.StructArray.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, RUN.values())], list(RUN))
            yield pa.record_batch([pa.array(part["doc_id"], pa.int64()), *(pa.array(c, pa.binary()) for c in zip(*out)),
                                   pa.ListArray.from_arrays(pa.array(ends_at, pa.int32()), windows)],
                                  names=["doc_id", "hashes", "starts", "stops", "runs"])

    return texts(docs).mapInArrow(run, LAYOUT)


def extend(own: np.ndarray, other: np.ndarray, i: int, j: int) -> tuple[int, int]:
    """The longest run of equal lines around own[i] and other[j], as a half-open range of ``own``."""
    ahead = min(len(own) - i, len(other) - j)
    differ = np.flatnonzero(own[i:i + ahead] != other[j:j + ahead])
    stop = i + (int(differ[0]) if len(differ) else ahead)
    back = min(i, j)
    differ = np.flatnonzero(own[i - back:i][::-1] != other[j - back:j][::-1])
    return i - (int(differ[0]) if len(differ) else back), stop


def _extended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of the runs around each match, as one row per matched pair of documents."""
    for part in slices(batches, 64):
        cuts = []
        for own, other, starts, stops, pairs in zip(*(part[c] for c in ("own", "other", "starts", "stops", "pairs"))):
            own, other = np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64)
            starts, stops = np.frombuffer(starts, np.int64), np.frombuffer(stops, np.int64)
            found, done = [], 0
            for i, stop, j in sorted((p["line"], p["stop"], p["first_line"]) for p in pairs):
                if stop > done:  # else an earlier match covers the window
                    a, b = extend(own, other, i, j)
                    if b > a:
                        done = max(done, b)
                        found.append({"a": int(starts[a]), "b": int(stops[b - 1])})
            cuts.append(found)
        yield pa.record_batch([pa.array(part["doc_id"], pa.int64()),
                               pa.array(cuts, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))],
                              names=["doc_id", "cuts"])


def repeated_runs(docs: DataFrame, gram_words: int = 25, run_words: int = 50) -> DataFrame:
    """(doc_id, cuts): byte ranges of line runs that repeat an earlier document or an earlier place.

    Exactly the runs of whole lines with at least ``run_words`` words that
    occur before (in a document with a smaller id, or earlier in the same one)
    are found.  Lines are compared without surrounding white space; blank lines
    don't count.  Every deleted line has an equal one before it, so the first
    copy of a line always stays.

    Only windows whose fingerprint occurs in several places are compared, and
    each is matched with its own first occurrence, so a passage in a third of
    all documents costs a few rows per document.  Missing and empty texts have
    no lines.  Rows that repeat a doc_id must repeat its text.
    """
    marked = stored(fingerprinted(docs, gram_words, run_words), "lines")
    windows = marked.select("doc_id", F.inline("runs"))
    place = F.xxhash64("doc_id", "at")
    shared = windows.groupBy("gram").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    runs = stored(windows.join(shared, "gram", "left_semi").select("doc_id", "run", "line", "stop"), "line-runs")
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
    pairs = (runs.join(first.where("n > 1"), "run")
             .where("doc_id != first.doc_id OR line != first.line")
             .groupBy("doc_id", F.col("first.doc_id").alias("first_id"))
             .agg(F.collect_set(F.struct("line", "stop", F.col("first.line").alias("first_line"))).alias("pairs")))
    lines = marked.select("doc_id", F.col("hashes").alias("own"), "starts", "stops")
    sources = marked.select(F.col("doc_id").alias("first_id"), F.col("hashes").alias("other"))
    return (pairs.join(sources, "first_id").join(lines, "doc_id")
            .mapInArrow(_extended, "doc_id bigint, cuts array<struct<a:bigint,b:bigint>>")
            .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("cuts"))).alias("cuts")))


def line_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """Every document with later repeats of line runs removed: what is left, and how much went."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return cut_text(docs, repeated_runs(docs)).select(
        "doc_id", F.col("kept").cast("string").alias("text"), "n_bytes", "n_removed", "n_spans")
