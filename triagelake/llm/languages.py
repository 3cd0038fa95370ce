"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of the characters in its
words.  The models are kept together as sorted arrays of n-gram hashes with a
row of log-probabilities, one for each language.  A text gets the language
whose model needs the fewest bits a character, and is rejected if that is far
more than the texts of this language need.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagelake.llm.picks import low_hash
from triagelake.llm.vocabulary import loaded

ORDER = 4
DISCOUNT = 0.75
NO_LANGUAGE = "und"
#: Characters among which the lowest order is uniform.
_ALPHABET = 4096
_START, _END = 1, 2
_MULTIPLIER = 0x9E3779B97F4A7C15
#: Punctuation and digits belong to no language.
_WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case: its runs of letters."""
    words = _WORDS.findall(text.lower()) if text else []
    if "".join(words).isalpha():
        return words
    # The pattern also takes numbers such as fractions and small digits for letters.
    return ["".join(run) for word in words for letters, run in groupby(word, str.isalpha) if letters]



def _grams(words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """By order, hashes of the n-grams that end at each character and of their contexts; each character's word.

    A word is preceded by start marks and followed by an end mark, which is
    predicted like a character.
    """
    pad = chr(_START) * ORDER
    text = "".join(f"{pad}{word}{chr(_END)}" for word in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    place = np.arange(int(lengths.sum())) + np.repeat(np.arange(1, len(words) + 1) * ORDER, lengths)
    hashes, power = np.zeros(len(codes), np.uint64), 1
    grams, contexts = [], []
    for order in range(ORDER):
        contexts.append(hashes[place - 1])
        # The oldest character weighs most, so that a gram's hash contains that of its ending.
        hashes = hashes + np.concatenate([np.zeros(order, np.uint64), codes[: len(codes) - order]]) * np.uint64(power)
        grams.append(hashes[place])
        power = power * _MULTIPLIER % (1 << 64)
    return grams, contexts, np.repeat(np.arange(len(words)), lengths)


def _counted(words: Counter[str]) -> list[tuple[np.ndarray, ...]]:
    """For each order the distinct n-grams, their contexts, their endings and their counts.

    Below the highest order an n-gram counts once for each different character
    in front of it, as Kneser and Ney have it.
    """
    grams, contexts, word = _grams([*words])
    weights = np.fromiter(words.values(), np.float64, len(words))[word]
    at, found = np.arange(len(word)), []
    for order in range(ORDER - 1, -1, -1):
        unique, first, back = np.unique(grams[order][at], return_index=True, return_inverse=True)
        counts = np.bincount(back, weights[at] if order == ORDER - 1 else None)
        at = at[first]
        endings = grams[order - 1][at] if order else np.zeros(len(at), np.uint64)
        found.insert(0, (unique, contexts[order][at], endings, counts.astype(np.float64)))
    return found


class Model(NamedTuple):
    """The languages' models side by side: sorted hashes, and a column for each language.

    ``log_probs`` has the probability of every n-gram that any language knows,
    ``backoffs`` the weight that a context leaves to the next lower order.
    """

    languages: list[str]
    grams: list[np.ndarray]
    log_probs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Bits that each language needs for each word."""
        grams, contexts, word = _grams(words)
        bits = np.zeros((len(word), len(self.languages)))
        left = np.arange(len(word))
        for order in range(ORDER - 1, -1, -1):
            at, known = _find(self.grams[order], grams[order][left])
            bits[left[known]] -= self.log_probs[order][at[known]]
            left = left[~known]
            at, known = _find(self.contexts[order], contexts[order][left])
            bits[left[known]] -= self.backoffs[order][at[known]]
        bits[left] += np.log2(_ALPHABET)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        return np.add.reduceat(bits, starts) if len(words) else np.zeros((0, len(self.languages)))


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` in a sorted table, and whether they are there."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def merged(counts: dict[str, list[tuple[np.ndarray, ...]]]) -> Model:
    """One model from the languages' counts, interpolated from the lowest order up."""
    model = Model(sorted(counts), [], [], [], [])
    columns = len(model.languages)
    lower = None
    for order in range(ORDER):
        each = [counts[language][order] for language in model.languages]
        grams, first = np.unique(np.concatenate([x[0] for x in each]), return_index=True)
        context, ending = (np.concatenate([x[i] for x in each])[first] for i in (1, 2))
        contexts = np.unique(context)
        seen, backoff = np.zeros((len(grams), columns)), np.ones((len(contexts), columns))
        for column, (own, own_context, _, n) in enumerate(each):
            at = np.searchsorted(contexts, own_context)
            total, kinds = np.bincount(at, n, len(contexts)), np.bincount(at, minlength=len(contexts))
            seen[np.searchsorted(grams, own), column] = np.maximum(n - DISCOUNT, 0) / total[at]
            backoff[total > 0, column] = DISCOUNT * kinds[total > 0] / total[total > 0]
        below = lower[1][np.searchsorted(lower[0], ending)] if order else 1 / _ALPHABET
        probs = seen + backoff[np.searchsorted(contexts, context)] * below
        lower = grams, probs
        for part, value in zip(model[1:], (grams, np.log2(probs), contexts, np.log2(backoff)), strict=True):
            part.append(value)
    return model


class Scorer(dict):
    """Places of words in a growing table of their bits in each language."""

    def __init__(self, model: Model, most: int = 300_000):
        super().__init__()
        self._model, self._most = model, most
        self._bits = np.zeros((0, len(model.languages)))

    def bits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits a character of each text in each language, and its characters; 0 for texts without a letter."""
        split = [*map(words_of, texts)]
        if len(self) > self._most:
            self.clear()
            self._bits = self._bits[:0]
        unseen = [*set().union(*split).difference(self)]
        self.update(zip(unseen, range(len(self), len(self) + len(unseen)), strict=True))
        self._bits = np.concatenate([self._bits, self._model.word_bits(unseen)])
        sums = np.array([self._bits[[*map(self.__getitem__, words)]].sum(0) for words in split]).reshape(len(split), -1)
        sizes = np.array([sum(map(len, words)) + len(words) for words in split])
        return sums / np.maximum(sizes, 1)[:, None], sizes


class Limits(NamedTuple):
    """What the texts of each language usually need, how far they stray, and how sharply to decide."""

    usual: np.ndarray
    stray: np.ndarray
    sharpness: float


#: Beyond so many characters, a text's bits a character stray no less.
_SETTLED = 1000


def _strays(bits: np.ndarray, sizes: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """How far above the usual a text lies, in proportion to what its length allows."""
    return (bits - usual) * np.sqrt(np.minimum(sizes, _SETTLED))


def calibrated(bits: np.ndarray, sizes: np.ndarray, truth: np.ndarray, margin: float) -> Limits:
    """Limits from texts of known language, which the models have not counted.

    A text is rejected if it strays ``margin`` times as far as all but one in a
    thousand of these do.  The sharpness is that under which the true languages
    are likeliest.
    """
    usual, stray = np.zeros(bits.shape[1]), np.full(bits.shape[1], np.inf)
    for language in np.unique(truth):
        own, size = bits[truth == language, language], sizes[truth == language]
        usual[language] = np.median(own)
        stray[language] = margin * max(1.0, np.quantile(_strays(own, size, usual[language]), 0.999))
    fits = {s: np.log(_shares(bits, s)[np.arange(len(truth)), truth] + 1e-12).sum() for s in 2.0 ** np.arange(-2, 9)}
    return Limits(usual, stray, max(fits, key=fits.get))


def _shares(bits: np.ndarray, sharpness: float) -> np.ndarray:
    shares = np.exp(-(bits - bits.min(1, keepdims=True)) * sharpness)
    return shares / shares.sum(1, keepdims=True)


def train(labelled: DataFrame, texts_each: int = 500, margin: float = 2.0) -> tuple[Model, Limits] | tuple[None, None]:
    """Fit models to ``labelled`` (``doc_id, text, lang``), from whole texts.

    Up to ``texts_each`` texts of each language are counted, and as many others
    calibrate the limits; they are picked by a hash of ``doc_id``.  That bounds
    what one task and the driver hold.  Rows with a null are passed over.  Without
    a text of a named language there is no model, and ``recogniser`` then knows none.
    """
    spark = labelled.sparkSession
    named = labelled.select("doc_id", "text", "lang").where("lang is not null and doc_id is not null and text is not null")
    rank = F.xxhash64("doc_id", F.lit(3))
    order = Window.partitionBy("lang").orderBy(rank, "doc_id")
    # Only ids with a low enough hash are ranked, so that no task gets a whole language.
    # The sizes are one number a language, far less than the model, which is broadcast too.
    sizes = named.groupBy("lang").agg(F.count("*").alias("n"))
    near = named.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(low_hash(rank, 2 * texts_each, F.col("n"))).drop("n")
    picked = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= 2 * texts_each)
    picked = picked.select(F.col("doc_id").alias("picked_id"), (F.col("place") % 2 == 1).alias("counts"))
    sample = named.join(F.broadcast(picked), named["doc_id"] == picked["picked_id"]).select("text", "lang", "counts").checkpoint()

    def count(table: pa.Table) -> pa.Table:
        words: Counter[str] = Counter()
        for text in table["text"]:
            words.update(words_of(text.as_py()))
        if not words:
            return pa.table({"lang": pa.array([], pa.string()), "part": pa.array([], pa.int32()), "data": pa.array([], pa.binary())})
        data = [array.tobytes() for arrays in _counted(words) for array in arrays]
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(data)), "part": pa.array([*range(len(data))], pa.int32()), "data": data})

    parts = sample.where("counts").groupBy("lang").applyInArrow(count, "lang string, part int, data binary").orderBy("part").collect()
    counts: dict[str, list] = {}
    for row in parts:
        counts.setdefault(row.lang, []).append(np.frombuffer(row.data, np.float64 if row.part % 4 == 3 else np.uint64))
    if not counts:
        return None, None
    model = merged({language: [tuple(x[i : i + 4]) for i in range(0, 4 * ORDER, 4)] for language, x in counts.items()})
    shared = spark.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            bits, sizes = scorer.bits(batch["text"].to_pylist())
            yield pa.record_batch([batch["lang"], pa.array([*bits]), pa.array(sizes)], ["lang", "bits", "size"])

    # Where a language has a single text, it calibrates itself.
    rest = sample.where("not counts")
    rest = sample if rest.select("lang").distinct().count() < len(counts) else rest
    rows = rest.select("text", "lang").mapInArrow(measure, "lang string, bits array<double>, size long").where("size > 0").collect()
    rows = [row for row in rows if row.lang in counts]
    if not rows:
        return model, Limits(np.zeros(len(counts)), np.full(len(counts), np.inf), 1.0)
    truth = np.array([model.languages.index(row.lang) for row in rows])
    return model, calibrated(np.array([row.bits for row in rows]), np.array([row.size for row in rows]), truth, margin)


def recogniser(spark: SparkSession, model: Model | None, limits: Limits | None) -> Callable[[str | Column], Column]:
    """A function of a text column that gives ``lang_pred, score, accepted`` as a struct.

    The score, from 0 to 1, is the language's share among those known.  Null
    texts and texts without a letter are ``und`` with score 0 and not accepted, as
    are all texts if there is no model.
    """
    if model is None:
        unknown = F.struct(F.lit(NO_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
        return lambda text: unknown
    shared, name = spark.sparkContext.broadcast((model, limits)), ("languages", uuid.uuid4().hex)

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def recognise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, limits = shared.value
        scorer = loaded(name, lambda: Scorer(model))
        for texts in batches:
            bits, sizes = scorer.bits(texts.to_pylist())
            best = bits.argmin(1)
            rows = np.arange(len(best))
            score = np.where(sizes > 0, _shares(bits, limits.sharpness)[rows, best], 0.0)
            fits = (sizes > 0) & (_strays(bits[rows, best], sizes, limits.usual[best]) <= limits.stray[best])
            names = [model.languages[i] if size else NO_LANGUAGE for i, size in zip(best, sizes, strict=True)]
            columns = [pa.array(names, pa.string()), pa.array(score), pa.array(fits)]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score", "accepted"])

    return recognise
