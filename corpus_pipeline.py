"""A training corpus from raw documents: filters, deduplication, decontamination and packing, stage by stage.

Each stage takes (spark, docs, base) and returns what it keeps, in the columns
of ``documents``; the last returns the packed pieces.  ``run`` writes each
stage's result as Parquet under the shared work folder and reads it back, so a
failed stage starts again from the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import decontamination, line_dedup, packing, simhash, toxicity
from tradeflow.llm.common import cut_documents, stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels, does not reject."""
    labels = table(spark, base, "labels").where(~toxicity.held_out())
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the line runs that repeat an earlier place; a document made of repeats only goes."""
    return cut_documents(docs, line_dedup.repeated_runs(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    kept = simhash.near_duplicates(docs, words=4, max_bits=4).where("doc_id = component_id")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that contain no benchmark item; items of less than three words say too little to drop a document."""
    items = table(spark, base, "benchmark").where(F.size(F.split(F.trim("text"), r"\s+")) >= 3)
    leaks = decontamination.contaminated(docs, items)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every token of the remaining documents, placed in windows of 4096."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before kept."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus-{name}")
    return docs
