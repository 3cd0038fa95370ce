"""Toxic texts found by learning from positive and unlabelled examples.

Confirmed toxic texts are the positives; everything else is unlabelled and may
be toxic too.  The risk of a classifier on clean texts is that on unlabelled
ones less what the toxic among them contribute, known from the positives and
the class prior.  That estimate can fall below zero when a model overfits; it is
then held at zero (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.llm.languages import words_of
from triagelake.llm.picks import low_hash
from triagelake.llm.vocabulary import loaded

#: Beside whole words, their beginnings of these lengths are features, for words with many endings.
STEMS = (4, 5, 6)
#: How many standard errors a feature's share among the positives must stand out,
#: and how many of its texts must be toxic under the class prior.
LEAST_Z, LEAST_TOXIC = 4.0, 0.5
STEPS, RATE, DECAY = 1500, 0.1, 1e-5


def features(word: str) -> list[str]:
    """A word and its stems, which end in a mark that no word has."""
    return [word, *(word[:n] + "~" for n in STEMS if len(word) >= n)]


def _places(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All features, and text and feature number of each that a text has."""
    numbers: dict[str, int] = {}
    of_word: dict[str, list[int]] = {}
    found = []
    for text in texts:
        own: set[int] = set()
        for word in words_of(text):
            if word not in of_word:
                of_word[word] = [numbers.setdefault(name, len(numbers)) for name in features(word)]
            own.update(of_word[word])
        found.append(np.fromiter(own, np.int32, len(own)))
    return [*numbers], np.repeat(np.arange(len(texts)), [*map(len, found)]), np.concatenate(found)


def _chosen(toxic: np.ndarray, whole: np.ndarray, n: int, m: int, prior: float) -> np.ndarray:
    """Features that most of the texts that have them owe to being toxic, beyond chance.

    ``toxic`` and ``whole`` count them in ``n`` positives and ``m`` texts of any kind.
    """
    among, share, mean = toxic / n, whole / m, (toxic + whole) / (n + m)
    error = np.sqrt(mean * (1 - mean) * (1 / n + 1 / m))
    return np.flatnonzero((among - share > LEAST_Z * error) & (prior * among > LEAST_TOXIC * share))


def fit(texts: list[str], positive: np.ndarray, prior: float) -> tuple[dict[str, float], float]:
    """Weights of features and a bias that minimise the non-negative risk.

    ``positive`` marks the toxic texts; the others are drawn from all texts.
    The loss is logistic; full-batch Adam steps.  When the corrected risk on clean
    texts is negative, a step undoes that part instead of following the whole.
    """
    every, row, column = _places(texts)
    counts = [np.bincount(column[positive[row] == kind], minlength=len(every)) for kind in (True, False)]
    chosen = _chosen(*counts, int(positive.sum()), int((~positive).sum()), prior)
    names = [every[i] for i in chosen]
    place = np.full(len(every), -1)
    place[chosen] = np.arange(len(chosen))
    row, column = row[place[column] >= 0], place[column][place[column] >= 0]
    n, m = positive.sum(), (~positive).sum()
    weights = np.zeros(len(names) + 1)
    weights[-1] = math.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        score = np.bincount(row, weights[column], len(texts)) + weights[-1]
        share = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
        # Mean losses: positives as toxic, positives as clean, unlabelled as clean.
        as_clean = np.logaddexp(0, score)
        corrected = as_clean[~positive].sum() / m - prior * as_clean[positive].sum() / n
        slope = np.where(positive, -prior * share / n, share / m)
        slope = np.where(positive, slope - prior * (1 - share) / n, slope) if corrected >= 0 else -slope
        gradient = np.append(np.bincount(column, slope[row], len(names)), slope.sum()) + DECAY * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    # The bias follows from the prior: so much of the unlabelled texts must come out as toxic.
    score = np.bincount(row, weights[column], len(texts))[~positive]
    low, high = -50.0, 50.0
    for _ in range(60):
        bias = (low + high) / 2
        much = (1 / (1 + np.exp(-np.clip(score + bias, -50, 50)))).mean() > prior
        low, high = (low, bias) if much else (bias, high)
    return dict(zip(names, weights.tolist(), strict=False)), bias


#: A model without features whose score is next to nothing.
NOTHING_TOXIC = {"": -50.0}


def train(documents: DataFrame, labels: DataFrame, bags: int = 4, positives: int = 4000, unlabelled: int = 4000) -> dict[str, float]:
    """Fit one classifier for each of ``bags`` and return their mean weights; the bias is under ``""``.

    ``labels`` has ``doc_id, toxic``.  Only its toxic rows serve as examples; the
    unlabelled texts are drawn from all documents, whatever their label.  The
    prior is the toxic share among the labels.  A bag has up to ``positives``
    toxic texts, the same in each, and about ``unlabelled`` of its own, picked by
    a hash of ``doc_id``: bounds for what a task holds.  Where nothing can be learnt,
    for want of toxic or of other texts, the model finds no text toxic.
    """
    documents = documents.select("doc_id", "text")
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marks.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    if not prior or prior == 1:
        return NOTHING_TOXIC
    ids = documents.where("doc_id is not null").select("doc_id").distinct()
    toxic = ids.join(marks.where("toxic = 1"), "doc_id", "left_semi")
    by_hash = [F.xxhash64("doc_id", F.lit(5)), "doc_id"]
    # Each task passes on little more than its part of a pick.
    toxic = toxic.where(low_hash(by_hash[0], positives, F.lit(toxic.count())))
    ids = ids.where(low_hash(by_hash[0], unlabelled * bags, F.lit(ids.count())))
    known = toxic.orderBy(*by_hash).limit(positives).select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(bags - 1))).alias("bag"))
    drawn = ids.orderBy(*by_hash).limit(unlabelled * bags).select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(bags)).cast("int").alias("bag"))
    picked = known.withColumn("positive", F.lit(True)).unionByName(drawn.withColumn("positive", F.lit(False)))
    picked = F.broadcast(picked.withColumnRenamed("doc_id", "picked_id"))
    sample = documents.where("text is not null").join(picked, documents["doc_id"] == picked["picked_id"]).select("text", "positive", "bag")

    def run(table: pa.Table) -> pa.Table:
        toxic = np.asarray(table["positive"].to_pylist(), bool)
        if toxic.all() or not toxic.any():
            return pa.table({"name": pa.array([], pa.string()), "weight": pa.array([], pa.float64())})
        weights, bias = fit(table["text"].to_pylist(), toxic, prior)
        return pa.table({"name": ["", *weights], "weight": [bias, *weights.values()]})

    rows = sample.groupBy("bag").applyInArrow(run, "name string, weight double").collect()
    models = sum(row.name == "" for row in rows)
    if not models:
        return NOTHING_TOXIC
    weights: dict[str, float] = {}
    for row in rows:
        weights[row.name] = weights.get(row.name, 0.0) + row.weight / models
    return weights


class Scorer(dict):
    """The model's features in each word; most words have none."""

    def __init__(self, weights: dict[str, float], most: int = 300_000):
        super().__init__()
        self._weights, self._most = weights, most

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > self._most:
            self.clear()
        self[word] = found = tuple(name for name in features(word) if name in self._weights)
        return found

    def score(self, text: str | None) -> float:
        found = set(chain.from_iterable(map(self.__getitem__, words_of(text))))
        total = self._weights[""] + sum(map(self._weights.__getitem__, sorted(found)))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))


def scorer(spark: SparkSession, weights: dict[str, float]) -> Callable[[str | Column], Column]:
    """A function of a text column that gives how likely each text is toxic; null texts count as empty."""
    shared, name = spark.sparkContext.broadcast(weights), ("toxicity", uuid.uuid4().hex)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = loaded(name, lambda: Scorer(shared.value))
        for texts in batches:
            yield pa.array([scorer.score(text.as_py()) for text in texts], pa.float64())

    return score
