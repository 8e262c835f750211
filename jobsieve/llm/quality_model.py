"""Document quality by logistic regression over hashed word n-grams.

Three views of a text give its features: its words, pairs of neighbouring
words, and runs of one to three word forms (letter case, symbols, punctuation,
and whether the word stood just before), which carry over to words never seen
in training. Weights come from follow-the-regularised-leader updates, one
example at a time; a score is one sparse dot product, evaluated for a whole
Arrow batch by numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.words import Texts, byte_table, mix, slices, spans, sums_by_text, texts_of

BUCKETS = 1 << 18

# How many words back a repeat is looked for.
_NEAR = 6

# A feature's value is its count times _SCALE over the text's words and _CALM,
# which keeps the features of very short texts from outweighing the bias.
_SCALE = 10.0
_CALM = 10.0

_UPPER = byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ", above_ascii=False)
_LOWER = byte_table("abcdefghijklmnopqrstuvwxyz", above_ascii=False)
_DIGIT = byte_table("0123456789", above_ascii=False)
_STOPS = byte_table(".,;:?'\"()-", above_ascii=False)
_SIGNS = byte_table("!#$%&*+/<=>@[\\]^_`{|}~", above_ascii=False)


def _features(texts: Texts) -> tuple[list[np.ndarray], np.ndarray]:
    """Bucket of each feature at each word, one array per kind of feature, and
    the bounds of each text's words."""
    words = spans(texts, lower=True)
    counts = []
    for table in (_UPPER, _LOWER, _DIGIT, _STOPS, _SIGNS):
        total = np.zeros(len(texts.data) + 1, np.int32)
        np.cumsum(table[texts.data], out=total[1:])
        counts.append(total[words.end] - total[words.start])
    upper, lower, digit, stops, signs = counts
    # Neighbours and repeats never reach back into the text before.
    place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], np.diff(words.first))
    near = np.zeros(len(words.hash), np.int64)
    for back in range(1, _NEAR + 1):
        near[back:] |= (words.hash[back:] == words.hash[:-back]) & (place[back:] >= back)
    form = ((upper > 0) + 2 * (upper > 1) + 4 * (lower > 0) + 8 * (digit > 0) + 16 * (stops > 0)
            + 32 * (signs > 0) + 64 * (signs > 1) + 128 * near).astype(np.uint64)
    previous = lambda values: np.where(place > 0, np.roll(values, 1), np.uint64(0))
    kinds = [words.hash, words.hash + previous(words.hash) * np.uint64(3), form,
             form + (previous(form) << np.uint64(8)) + np.uint64(1 << 30),
             form + (previous(form) << np.uint64(8)) + (previous(previous(form)) << np.uint64(16)) + np.uint64(1 << 31)]
    return [(mix(kind + np.uint64(place)) % np.uint64(BUCKETS)).astype(np.int64)
            for place, kind in enumerate(kinds)], words.first


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


class FtrlRegression:
    """Follow-the-regularised-leader logistic regression with a bias weight."""

    def __init__(self, rate: float = 0.5, smooth: float = 1.0, l1: float = 0.02, l2: float = 1.0):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.pull = np.zeros(BUCKETS + 1)
        self.squares = np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        steps = (self.smooth + np.sqrt(self.squares[at])) / self.rate + self.l2
        return np.where(np.abs(pull) <= self.l1, 0, (np.sign(pull) * self.l1 - pull) / steps)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        slope = (_logistic(weights @ values) - label) * values
        squares = self.squares[at]
        grown = squares + slope * slope
        self.pull[at] += slope - (np.sqrt(grown) - np.sqrt(squares)) / self.rate * weights
        self.squares[at] = grown


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column, doc_id: str = "doc_id",
                  text: str = "text", label: str = "quality", most_rows: int = 8000, passes: int = 3) -> np.ndarray:
    """Weights learned from at most ``most_rows`` labelled documents.

    Of the rows of ``labels`` that are ``usable`` and have an id and a label,
    those with the smallest id hashes are taken, so the sample is the same each
    time and no larger for a larger corpus. They are learned in that order by
    one task; only the weights reach the driver. Of repeated ids one text and
    the lower label count. Without labels every score is 0.5.
    """
    order = F.xxhash64("_id")
    chosen = (labels.where(usable & F.col(doc_id).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(doc_id).alias("_id")).agg(F.min(label).cast("int").alias("_label"))
              .orderBy(order, "_id").limit(most_rows))
    sample = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
              .join(F.broadcast(chosen), "_id")
              .groupBy("_id", "_label").agg(F.min("_text").alias("_text")))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            answers = iter(batch.column(0).to_pylist())
            for part in slices(batch.column(1)):
                kinds, first = _features(texts_of(part))
                for start, end in zip(first[:-1], first[1:], strict=True):
                    at, counts = np.unique(np.concatenate([kind[start:end] for kind in kinds]), return_counts=True)
                    examples.append((np.append(at, BUCKETS).astype(np.int32),
                                     np.append(counts * (_SCALE / (end - start + _CALM)), 1).astype(np.float32),
                                     next(answers)))
        model = FtrlRegression()
        for _ in range(passes):
            for at, values, answer in examples:
                model.learn(at, values, answer)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype("<f4").tobytes()], pa.binary())], ["weights"])

    found = (sample.select("_label", "_text", order.alias("_order"), "_id").repartition(1)
             .sortWithinPartitions("_order", "_id").select("_label", "_text")
             .mapInArrow(train, "weights binary").collect())
    return np.frombuffer(found[0][0], "<f4") if found else np.zeros(BUCKETS + 1, np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability from 0 to 1 that a whole text is good; a null is empty, and
    an empty text has the score of the bias alone."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for part in slices(column):
            kinds, first = _features(texts_of(part))
            total = sum((weights[kind] for kind in kinds), np.zeros(first[-1]))
            parts.append(_logistic(weights[BUCKETS] + sums_by_text(total, first) * _SCALE
                                   / (np.diff(first) + _CALM)))
        return pa.array(np.concatenate(parts))

    return score(text.cast("string"))
