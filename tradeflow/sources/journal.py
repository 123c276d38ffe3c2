"""Small numbered entries that runs add one after another, each in a single step.

A journal is a folder of text files named 0, 1, 2, ...; the last one holds.
An entry appears whole or not at all, and two runs can't add the same one: the
slower run works its change out again on what the faster one wrote.  Tables
name their current files this way, and counters the last number issued.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tradeflow.sources.paths import list_files


def last_entry(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number and text of the last entry; (-1, None) if there is none."""
    number = max((int(n) for n in list_files(spark, folder) if n.isdigit()), default=-1)
    if number < 0:
        return -1, None
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, str(number)))
    stream = path.getFileSystem(conf).open(path)
    try:
        return number, bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _place(spark: SparkSession, folder: str, number: int, text: str) -> bool:
    """Write entry ``number`` unless another run has; a half-written file never gets the entry's name."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs
    path, draft = fs.Path(os.path.join(folder, str(number))), fs.Path(os.path.join(folder, f".{uuid.uuid4().hex}"))
    store = path.getFileSystem(conf)
    out = store.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    context = fs.FileContext.getFileContext(store.getUri(), conf)
    keep = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)  # no option: never overwrite
    try:
        context.rename(store.makeQualified(draft), store.makeQualified(path), keep)
        return True
    except Py4JJavaError as error:
        store.delete(draft, False)
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        return False


def add_entry(spark: SparkSession, folder: str, change: Callable[[str | None], str]) -> str:
    """Add the entry that ``change`` makes of the last one, again if another run was faster; returns its text."""
    while True:
        number, text = last_entry(spark, folder)
        new = change(text)
        if _place(spark, folder, number + 1, new):
            return new


def reserve(spark: SparkSession, counter: str, count: int, start: int = 1) -> int:
    """The first of ``count`` numbers that no other run gets.

    A run that fails after this leaves a gap; its numbers are not issued again.
    """
    return int(add_entry(spark, counter, lambda last: str((int(last) if last else start - 1) + count))) - count + 1


def last_number(spark: SparkSession, counter: str) -> int | None:
    """The last number that a counter has issued."""
    text = last_entry(spark, counter)[1]
    return None if text is None else int(text)
