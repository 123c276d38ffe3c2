"""Exact duplicate documents, found by a stream whose state outlives every run.

The stream keeps one entry per different text on the executors' disks and in
the checkpoint: the text's digest, how often it came, and which document stays
and where it lies.  Entries never expire, so a copy is known however late it
arrives, and later runs read new files only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import stored
from tradeflow.session import run_folder
from tradeflow.sources.paths import is_file

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Characters that don't count when texts are compared.
BLANKS = " \t\n\x0b\x0c\r"


def body(text: str = "text") -> Column:
    """A text without white space; missing text is empty."""
    out = F.coalesce(F.col(text), F.lit(""))
    for blank in BLANKS:
        out = F.replace(out, F.lit(blank), F.lit(""))
    return out


def sha256(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """(doc_id, body, digest, own) of documents read from files.

    ``own`` orders the copies of a text, the one that stays first: most
    characters, then the smallest id.  It ends with the document's file and
    its row there, which tell repeated rows apart.
    """
    own = F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("longest"), "doc_id",
                   F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select("doc_id", body().alias("body"), own.alias("own")).withColumn("digest", digest(F.col("body")))


def take_in(spark: SparkSession, documents: str, index: str, digest: Callable[[Column], Column] = sha256,
            bytes_at_once: int = 1 << 40) -> None:
    """Bring ``index`` up to date with the Parquet files at ``documents``; files taken in before are not read again.

    Copies are counted before they are shuffled, so a very frequent text
    costs each task one row.  The number of shuffle partitions at an index's
    first run holds for all later ones.  A run that breaks off goes on where it stopped.
    """
    own = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        own.conf.set(key, spark.conf.get(key))
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # else 4 MB and more for each partition
    source = (own.readStream.option("maxBytesPerTrigger", bytes_at_once)
              .schema(spark.read.parquet(documents).select("doc_id", "text").schema))
    if is_file(spark, documents):  # streams read folders
        folder, _, name = documents.rpartition("/")
        source, documents = source.option("pathGlobFilter", name), folder
    arriving = located(source.parquet(documents), digest)
    groups = arriving.groupBy("digest").agg(F.min("own").alias("first"), F.count("*").alias("n"))
    (groups.writeStream.format("noop").outputMode("update").option("checkpointLocation", index)
     .trigger(availableNow=True).start().awaitTermination())


def known_texts(spark: SparkSession, index: str) -> DataFrame:
    """(digest, first, n) of every different text that the index has seen, read from the stream's state."""
    state = spark.read.format("statestore").load(index)
    return state.select("key.digest", F.col("value.min").alias("first"), F.col("value.count").alias("n"))


def exact_duplicates(spark: SparkSession, documents: str, index: str,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) of every document in the Parquet files at ``documents``.

    Texts are equal if they are identical without white space.  The longest
    copy stays, then the one with the smallest id; of repeated rows one stays.
    Missing, empty and blank texts are equal to each other.  No documents give
    no rows.  Columns other than doc_id and text are not read.

    Every document whose digest is known from another one is compared with
    that one byte by byte.  Texts that only share a digest are grouped again
    by their bytes, so the result doesn't rest on the digest.
    """
    take_in(spark, documents, index, digest)
    rows = located(spark.read.parquet(documents), digest).join(known_texts(spark, index), "digest")
    rows = stored(rows.withColumn("body", F.when(F.col("n") > 1, F.col("body"))), "exact-rows")
    several = rows.where("n > 1")
    holders = several.where("own = first").select("digest", F.col("body").alias("held"))
    mixed = stored(several.where("own != first").join(holders, "digest").where("body != held").select("digest"),
                   "exact-mixed")
    apart = several.join(mixed, "digest", "left_semi").drop("first", "n")
    groups = apart.groupBy("digest", "body").agg(F.min("own").alias("first"), F.count("*").alias("n"))
    settled = rows.join(mixed, "digest", "left_anti").unionByName(apart.join(groups, ["digest", "body"]))
    return settled.select("doc_id", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
                          (F.col("own") == F.col("first")).alias("kept"), "digest")


def exact_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy that stays for it, in a fresh index."""
    found = exact_duplicates(spark, f"{base}/documents.parquet", run_folder(spark, "llm-exact-index"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
