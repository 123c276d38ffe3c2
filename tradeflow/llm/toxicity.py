"""Toxic documents and sentences, learned from document labels by multiple-instance learning."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import slices, table, texts

WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"[^.!?\n]+")
THRESHOLD = 0.7


def features(word: str) -> list[str]:
    """A word and its beginnings of 4 to 6 letters, which inflected forms share."""
    return [word, *(f"{word[:n]}*" for n in (4, 5, 6) if len(word) >= n)]


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


@dataclass(frozen=True)
class NoisyOr:
    """A document is toxic if any sentence is, or by a small chance that no sentence explains (the leak)."""

    weights: dict[str, float]
    bias: float
    leak: float

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(word))


def fit_noisy_or(names: list[str], toxic: np.ndarray, plain: np.ndarray, doc: np.ndarray, sentence: np.ndarray,
                 feature: np.ndarray, steps: int = 400, rate: float = 0.1) -> NoisyOr:
    """Maximum likelihood by Adam over sentences that have features.

    ``toxic`` and ``plain`` give each document's label and its number of
    sentences without features; ``doc`` each sentence's document; ``sentence``
    and ``feature`` the features that occur, pairwise.
    """
    theta = np.concatenate([np.full(len(names), 2.0), [-9.0, -5.0]])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        w, bias, leak = theta[:-2], theta[-2], theta[-1]
        p = sigmoid(np.clip(bias + np.bincount(sentence, w[feature], len(doc)), -30, 30))
        base, lost = sigmoid(bias), sigmoid(leak)
        none = np.exp(np.bincount(doc, np.log1p(-p), len(toxic)) + plain * np.log1p(-base) + np.log1p(-lost))
        pull = np.where(toxic, none / np.maximum(1 - none, 1e-12), -1.0)  # d log-likelihood / d log(none), negated
        at = pull[doc] * p
        grad = np.concatenate([np.bincount(feature, at[sentence], len(names)) - 0.01 * w,
                               [at.sum() + (pull * plain).sum() * base, pull.sum() * lost]]) / max(len(toxic), 1)
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        theta = theta + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return NoisyOr(dict(zip(names, theta[:-2].tolist())), float(theta[-2]), float(sigmoid(theta[-1])))


def training_rows(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(text, toxic) of at most ``per_class`` labelled documents of each class, chosen by a hash of their id."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic"))
    picks = [known.where(c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in ("toxic", "NOT toxic")]
    return texts(docs).join(F.broadcast(picks[0].unionAll(picks[1])), "doc_id").select("text", "toxic")


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 4000, max_features: int = 4000,
        min_docs: int = 3) -> NoisyOr:
    """Train on a bounded sample: at most ``per_class`` labelled documents of each class.

    Spark counts in how many of them each feature occurs; the ``max_features``
    that speak most for toxic ones are kept, and only sentences with such
    features reach the trainer.  Without labels or telling features the model
    gives every document a score near zero.
    """
    sample = training_rows(docs, labels, per_class)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2048):
            seen = {True: Counter(), False: Counter()}
            for text, toxic in zip(part["text"], part["toxic"]):
                seen[toxic].update({f for w in set(WORD.findall(text.lower())) for f in features(w)})
            names = [f for f in seen[True].keys() | seen[False].keys() if len(f) < 100]
            yield pa.record_batch([pa.array(names, pa.string()), pa.array([seen[True][f] for f in names], pa.int64()),
                                   pa.array([seen[False][f] for f in names], pa.int64())], names=["f", "t", "c"])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return NoisyOr({}, -9.0, 0.01)
    lift = F.expr(f"ln((t + 0.5) / {sizes[True] + 1}) - ln((c + 0.5) / {sizes[False] + 1})")
    best = (sample.mapInArrow(count, "f string, t bigint, c bigint")
            .groupBy("f").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
            .where(F.col("t") >= min_docs).withColumn("lift", lift).where("lift > 2")
            .orderBy(F.desc(F.col("t") * F.col("lift")), "f").limit(max_features))
    names = [r["f"] for r in best.select("f").collect()]
    index = {f: i for i, f in enumerate(names)}

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            plain, found = [], []
            for text in part["text"]:
                hits = [sorted({index[f] for w in WORD.findall(s) for f in features(w) if f in index})
                        for s in SENTENCE.findall(text.lower())]
                found.append([h for h in hits if h])
                plain.append(len(hits) - len(found[-1]))
            yield pa.record_batch([pa.array(part["toxic"], pa.bool_()), pa.array(plain, pa.int64()),
                                   pa.array(found, pa.list_(pa.list_(pa.int32())))], names=["toxic", "plain", "found"])

    rows = sample.mapInArrow(find, "toxic boolean, plain bigint, found array<array<int>>").collect()
    bags = [(d, s) for d, r in enumerate(rows) for s in r["found"]]
    return fit_noisy_or(names, np.array([r["toxic"] for r in rows]), np.array([r["plain"] for r in rows], float),
                        np.array([d for d, _ in bags], np.int64),
                        np.repeat(np.arange(len(bags)), [len(s) for _, s in bags]).astype(np.int64),
                        np.array([f for _, s in bags for f in s], np.int64))


class Scorer:
    """Scores texts under a model; a word's weight is kept for the next text."""

    def __init__(self, model: NoisyOr, sentence_at: float = 0.5):
        self.model, self.sentence_at, self.weight = model, sentence_at, {}
        self.quiet = float(np.log1p(-sigmoid(model.bias)))

    def __call__(self, text: str) -> tuple[float, list[dict]]:
        """The whole text's score, and its offending sentences as (start, length, score)."""
        telling, weight, model = set(), self.weight, self.model
        if len(weight) > 300_000:
            weight.clear()
        for w in set(WORD.findall(text.lower())):
            if (x := weight.get(w)) is None:
                x = weight[w] = model.word_weight(w) if len(w) < 100 else 0.0
            if x:
                telling.add(w)
        if not telling:
            return float(-np.expm1(len(SENTENCE.findall(text)) * self.quiet)), []
        log_none, found = 0.0, []
        for m in SENTENCE.finditer(text):
            hit = {f for w in WORD.findall(m[0].lower()) if w in telling for f in features(w)}
            if not hit:
                log_none += self.quiet
                continue
            p = float(sigmoid(min(model.bias + sum(model.weights.get(f, 0.0) for f in hit), 30.0)))
            log_none += float(np.log1p(-p))
            if p >= self.sentence_at:
                found.append({"start": m.start(), "length": len(m[0]), "score": p})
        return float(-np.expm1(log_none)), found


def score(docs: DataFrame, model: NoisyOr) -> DataFrame:
    """(doc_id, score, sentences) per document; ``sentences`` are the (start, length, score) that offend.

    The score combines all sentences of the whole text by noisy-or.  Missing
    and empty texts score 0.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())]))
        for part in slices(batches):
            scores, found = zip(*map(scorer, part["text"]))
            yield pa.record_batch([pa.array(part["doc_id"], pa.int64()), pa.array(scores, pa.float64()),
                                   pa.array(found, spans)], names=["doc_id", "score", "sentences"])

    return texts(docs).mapInArrow(
        run, "doc_id bigint, score double, sentences array<struct<start:bigint,length:bigint,score:double>>")


def without_toxic(docs: DataFrame, model: NoisyOr, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, in all their columns, whose text scores below ``threshold``; nothing is shuffled."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield part.filter(pa.array([scorer(t or "")[0] < threshold for t in part.column("text").to_pylist()]))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> F.Column:
    """Documents whose labels are kept for measuring, a third of all by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score and offending sentences of every document; labels of held-out documents are not learned from."""
    docs = table(spark, base, "documents")
    model = fit(docs, table(spark, base, "labels").where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences")
