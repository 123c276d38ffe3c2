"""Shared steps of the text operators: tables, written intermediates, Arrow batches, cut byte ranges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.session import run_folder


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The landed table ``<base>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Cuts the lineage, so a lost executor repeats only what came after, and
    costly Python steps run once however often the result is read.
    """
    path = run_folder(df.sparkSession, f"llm-{name}")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], step: int = 256) -> Iterator[dict[str, list]]:
    """Columns of ``step`` rows at a time as Python lists, so long texts never pile up in a worker."""
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step).to_pydict()


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with missing text as the empty text."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def cut_text(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """``docs`` with byte ranges removed from ``text``, and the columns n_bytes, n_removed and n_spans about it.

    ``cuts`` has one row per document: doc_id and an array of half-open byte
    ranges (a, b) in any order, which may overlap or touch.  ``n_spans`` counts
    the maximal removed runs.  Missing texts count as empty.  Other columns of
    ``docs`` pass through, whatever their names.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    held = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.struct(F.lit(0).alias("_"), *others).alias("held"))
    joined = held.join(cuts.select("doc_id", "cuts"), "doc_id", "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts, counts = [], []
                for text, ranges in zip(part.column("text").to_pylist(), part.column("cuts").to_pylist()):
                    raw, kept, at, spans = text.encode(), [], 0, 0
                    for a, b in sorted((r["a"], r["b"]) for r in ranges or ()):
                        if a > at or not spans:
                            kept.append(raw[at:a])
                            spans += 1
                        at = max(at, b)
                    kept.append(raw[at:])
                    texts.append(b"".join(kept))
                    counts.append((len(raw), len(raw) - len(texts[-1]), spans))
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(texts, pa.binary()), part.column("held"),
                     *(pa.array(c, pa.int64()) for c in zip(*counts))],
                    names=["doc_id", "kept", "held", "n_bytes", "n_removed", "n_spans"])

    kinds = joined.schema["held"].dataType.simpleString()
    return joined.mapInArrow(
        run, f"doc_id bigint, kept binary, held {kinds}, n_bytes bigint, n_removed bigint, n_spans bigint")


def cut_documents(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """``docs`` in their own columns, with the byte ranges of ``cuts`` removed from ``text`` and ``n_chars`` renewed.

    Documents of which only white space is left were copies and go.
    """
    text = F.col("kept").cast("string")
    done = cut_text(docs, cuts).where((F.col("n_removed") == 0) | text.rlike(r"\S"))
    new = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("bigint")}
    return done.select(*(new.get(c, F.col("held")[c]).alias(c) for c in docs.columns))
