"""Packing of tokenised documents into fixed windows by non-negative least squares over their length histogram."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.common import slices, stored, table, texts
from tradeflow.llm.tokens import encoder

WINDOW = 4096
SEPARATOR = 2
#: Lengths above EXACT are planned in steps of STEP, which bounds the histogram.
EXACT, STEP = 64, 16


def planned(length):
    """The room a piece of this length is planned with: its length, or the next multiple of STEP."""
    return np.where(np.asarray(length) <= EXACT, length, -(-np.asarray(length) // STEP) * STEP)


@cache
def shallow_fillings(window: int) -> list[dict[int, int]]:
    """All combinations of one to three planned lengths above EXACT that fill the window exactly."""
    units, least = window // STEP, EXACT // STEP + 1
    found = [Counter([units])]
    found += [Counter([a, units - a]) for a in range(least, units // 2 + 1)]
    found += [Counter([a, b, units - a - b]) for a in range(least, units // 3 + 1)
              for b in range(a, (units - a) // 2 + 1)]
    return [{u * STEP: n for u, n in c.items()} for c in found]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 600) -> np.ndarray:
    """x >= 0 with the least |ax - b|, by the active-set method of Lawson and Hanson (1974).

    Works on the normal equations, so a round costs one solve over the
    combinations in use.  Stops early after ``rounds`` with a feasible x.
    """
    gram, target = a.T @ a, a.T @ b
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    ridge, limit = 1e-9, 1e-7 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(rounds):
        slope = np.where(used, -np.inf, target - gram @ x)
        best = int(slope.argmax())
        if slope[best] <= limit:
            break
        used[best] = True
        while True:
            on = np.flatnonzero(used)
            z = np.linalg.solve(gram[np.ix_(on, on)] + ridge * np.eye(len(on)), target[on])
            if z.min() > 0:
                x[:] = 0
                x[on] = z
                break
            low = z <= 0
            step = (x[on][low] / np.maximum(x[on][low] - z[low], 1e-300)).min()
            x[on] += step * (z - x[on])
            gone = on[(x[on] <= 1e-9) & low]
            used[gone if len(gone) else on[low]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def plan(histogram: dict[int, int], window: int = WINDOW) -> list[tuple[dict[int, int], int]]:
    """Fillings of a window, as {planned length: how many}, each with its number of repeats.

    Least squares fits repeat counts of shallow fillings to the histogram;
    they are rounded down to what the histogram holds.  What remains is packed
    greedily, the longest piece first and then the longest that still fits.
    """
    left, chosen = Counter({k: n for k, n in histogram.items() if n}), []
    options = [f for f in shallow_fillings(window) if all(left[k] >= n for k, n in f.items())]
    if options:
        lengths = sorted({k for f in options for k in f})
        row = {k: i for i, k in enumerate(lengths)}
        a = np.zeros((len(lengths), len(options)))
        for j, f in enumerate(options):
            for k, n in f.items():
                a[row[k], j] = n
        repeats = non_negative_least_squares(a, np.array([left[k] for k in lengths], float))
        for j in np.argsort(-repeats, kind="stable"):
            n = min(int(repeats[j] + 1e-6), *(left[k] // m for k, m in options[j].items()))
            if n > 0:
                chosen.append((options[j], n))
                left.subtract({k: m * n for k, m in options[j].items()})
    lengths = sorted((k for k, n in left.items() if n > 0), reverse=True)
    while lengths:
        filling, room = {}, window
        for k in lengths:
            if n := min(left[k], room // k):
                filling[k] = n
                room -= n * k
        n = min(left[k] // m for k, m in filling.items())
        chosen.append((filling, n))
        left.subtract({k: m * n for k, m in filling.items()})
        lengths = [k for k in lengths if left[k] > 0]
    return chosen


def pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, keep_ids: bool = False) -> DataFrame:
    """Tokenised documents cut into full windows and a rest, one row per piece.

    ``task`` and ``nth`` number the pieces of one planned length within a task,
    so that a piece's place among all can be computed without sorting.  With
    ``keep_ids`` the column ``ids`` holds the piece's ids as little-endian
    unsigned 32-bit integers.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, words = TaskContext.get().partitionId(), Counter(), encoder(tokenizer)
        for part in slices(batches, 512):
            out = []
            for doc_id, ids in zip(part["doc_id"], words.encode(part["text"])):
                ids += SEPARATOR.to_bytes(4, "little")
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start:4 * (start + window)]
                    room = int(planned(len(piece) // 4)) if len(piece) < 4 * window else window
                    out.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total, room, task, seen[room],
                                *([piece] if keep_ids else [])))
                    seen[room] += 1
            yield pa.record_batch([pa.array(c) for c in zip(*out)], names=names)
        words.trim()

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "room", "task", "nth"] + ["ids"] * keep_ids
    kinds = ["bigint"] * 8 + ["binary"] * keep_ids
    return texts(docs).mapInArrow(run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, keep_ids: bool = False) -> DataFrame:
    """Place every token of every document in a sequence of at most ``window`` tokens.

    Returns one row per piece: doc_id, start and length in the document,
    ids_crc32, doc_tokens, sequence_id and offset in the sequence.  Each
    document ends with the separator id.  A missing or empty text is the
    separator alone; no documents give no rows; repeated rows are packed each.

    The driver plans on the histogram of planned lengths alone, whose size is
    fixed by the window.  Pieces then find their sequence by their rank among
    pieces of the same planned length: task totals, added up per length.
    """
    cut = stored(pieces(docs, tokenizer, window, keep_ids), "pieces")
    totals = cut.groupBy("room", "task").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("room").orderBy("task")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = totals.select("room", "task", before.alias("first"))
    histogram = {r["room"]: r["n"] for r in totals.groupBy("room").agg(F.sum("n").alias("n")).collect()}

    slots: dict[int, list[tuple[int, int, int]]] = {}  # planned length: (first rank, first sequence, pieces in each)
    taken, sequence = Counter(), 0
    for filling, repeats in plan(histogram, window):
        for room, n in filling.items():
            slots.setdefault(room, []).append((taken[room], sequence, n))
            taken[room] += n * repeats
        sequence += repeats
    tables = {room: np.array(rows, np.int64).T for room, rows in slots.items()}

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rooms, ranks = batch.column("room").to_numpy(), batch.column("rank").to_numpy()
            at = np.zeros(len(rooms), np.int64)
            for room in np.unique(rooms):
                here = rooms == room
                starts, sequences, each = tables[int(room)]
                i = np.searchsorted(starts, ranks[here], side="right") - 1
                at[here] = sequences[i] + (ranks[here] - starts[i]) // each[i]
            keep = batch.drop_columns(["room", "rank"])
            yield keep.append_column("sequence_id", pa.array(at))

    ranked = cut.join(first, ["room", "task"]).withColumn("rank", F.col("first") + F.col("nth"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids
    kinds = ["bigint"] * 5 + ["binary"] * keep_ids
    placed = ranked.select(*columns, "room", "rank").mapInArrow(
        place, ", ".join(f"{n} {k}" for n, k in zip(columns, kinds)) + ", sequence_id bigint")
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
    return placed.withColumn("offset", F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0))
                             - F.col("length"))


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) from pieces packed with ``keep_ids``: each sequence's ids as little-endian 32-bit integers."""
    joined = "aggregate(sort_array(collect_list(struct(offset, ids))), X'', (all, p) -> concat(all, p.ids))"
    return packed.groupBy("sequence_id").agg(F.expr(joined).alias("ids"))


def default_tokenizer() -> str:
    """The vocabulary file used when a job names none, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into windows of 4096 tokens."""
    return pack(table(spark, base, "documents"), tokenizer or default_tokenizer())
