"""Quality rules against plain Python, and the classifier on unseen texts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsieve.llm.quality_model import BUCKETS, quality_score, train_quality
from jobsieve.llm.quality_rules import ablation, passes, rule_ledger


def _text(seed, words=60):
    """A made-up clean text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "ri", "mon", "lek", "so"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def _measures(text):
    words = (text or "").split()
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    twice = {place + step for place, run in enumerate(runs) if Counter(runs)[run] > 1 for step in range(5)}
    lines = [line for line in (text or "").split("\n") if line.split()]
    return (len(words), sum(map(len, words)), sum((text or "").count(sign) for sign in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(twice))


def test_ledger_equals_plain_counts(docs):
    texts = [None, "", "é 日本 #*|", "a b c d e f a b c d e f", "one\none\n \n \ntwo\none", "a " * 40, _text(1), _text(1),
             "x" * 3000 + " y", "a b c d e a b c d e a b c d e\nlast"]
    ledger = rule_ledger(docs(list(enumerate(texts))))
    for row in ledger.withColumn("kept", passes("v1")).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _measures(texts[row.doc_id])
        assert row.kept == (row.doc_id in (6, 7))
    counts = {row.rule: row for row in ablation(ledger, "base").collect()}
    assert counts["few_words"].broken == 5 and rule_ledger(docs([])).count() == 0


def test_classifier_tells_unseen_texts_apart(spark, docs):
    rows = [(i, _text(i) if i % 2 else "!! ".join(_text(i).upper().split())) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (900, None)], "doc_id long, quality int")
    frame = docs([*rows, (401, None), (402, "")])
    weights = train_quality(frame, labels, F.col("doc_id") < 200)
    scores = {row.doc_id: row.score for row in frame.withColumn("score", quality_score(F.col("text"), weights)).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(200, 400))
    assert 0 <= scores[401] == scores[402] <= 1


def test_classifier_without_labels(docs, spark):
    weights = train_quality(docs([(1, "a")]), spark.createDataFrame([], "doc_id long, quality int"), F.lit(True))
    assert docs([(1, "a")]).select(quality_score(F.col("text"), weights)).first()[0] == 0.5


def test_score_is_the_same_after_any_other_text(docs):
    weights = np.random.default_rng(4).normal(size=BUCKETS + 1).astype(np.float32)
    texts = ["one two", "two one", "Two, three one two", "", "one", "three"]
    score = quality_score(F.col("text"), weights).alias("score")
    alone = [docs([(0, text)]).select(score).first().score for text in texts]
    for order in (range(6), range(5, -1, -1)):
        together = docs([(i, texts[i]) for i in order]).coalesce(1).select("doc_id", score).collect()
        assert {row.doc_id: row.score for row in together} == pytest.approx(dict(enumerate(alone)))
