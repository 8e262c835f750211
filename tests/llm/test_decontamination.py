"""Benchmark items planted in made-up texts are found, and nothing else."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsieve.llm import decontamination
from jobsieve.llm.decontamination import leaked_items
from jobsieve.llm.words import spans, texts_of


def test_planted_items_are_found(spark, docs):
    rng = random.Random(2)
    words = ["the", "of", "and"] * 30 + [f"word{i}" for i in range(900)]
    text = lambda size: " ".join(rng.choice(words) for _ in range(size))
    items = [(i, f"{text(12 + 9 * i)}. {text(1 + i % 9)}.") for i in range(30)]
    rows = [(i, text(500)) for i in range(40)]
    rows += [(100 + i, f"{text(i * 7)} {item.upper() if i % 2 else item} {text(50)}") for i, item in items]
    rows += [(200, items[20][1].split(".")[0]), (201, None), (202, ""), (203, items[3][1]), (203, items[3][1])]
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "of the and")], "item_id long, text string")
    frame = docs(rows)
    found = frame.select("doc_id", F.inline(leaked_items(F.col("text"), benchmark))).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == sorted(
        [(100 + i, i) for i in range(30)] + [(203, 3)] * 2)
    nothing = frame.select(F.size(leaked_items(F.col("text"), benchmark.limit(0))).alias("n")).distinct().collect()
    assert [row.n for row in nothing] == [0]


def test_edited_and_cut_passages_are_found(spark, docs):
    rng = random.Random(3)
    text = lambda size: " ".join(f"word{rng.randrange(5000)}" for _ in range(size))
    items = [(i, f"{text(24)}. {text(1 + i % 8)}.") for i in range(40)]
    # Made-up passages, changed in one word or cut before their last sentence.
    edited, cut = [], []
    for i, item in items:
        words = item.split()
        words[-1 - (i % 8) // 2] = "changed."
        edited.append((i, f"{text(90)} {' '.join(words)} {text(90)}"))
        cut.append((100 + i, f"{text(90)} {item.split('.')[0]}. {text(90)}"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def found(rows, **options):
        leaks = leaked_items(F.col("text"), benchmark, **options)
        return sorted(map(tuple, docs(rows).select("doc_id", F.inline(leaks)).select("doc_id", "item_id").collect()))

    assert found(edited + cut, answered=False) == [(i, i) for i in range(40)] + [(100 + i, i) for i in range(40)]
    # An answer of three words or more is still there when one of them has changed.
    assert found(edited + cut) == [(i, i) for i in range(40) if i % 8 > 1]


def _plain_scores(texts, items, threshold):
    """BM25 of every 64-word passage for every segment, as a share of the segment's own score."""
    segments = [(item, [str(word) for word in part]) for item, text in enumerate(items)
                for part in np.array_split(text.split(), -(-len(text.split()) // 32))]
    mean = sum(len(words) for _, words in segments) / len(segments)
    held = Counter(word for _, words in segments for word in set(words))
    found = {}
    for item, words in segments:
        impact = {word: math.log1p((len(segments) - held[word] + 0.5) / (held[word] + 0.5)) * times * 2.2
                  / (times + 1.2 * (0.25 + 0.75 * len(words) / mean)) for word, times in Counter(words).items()}
        for place, text in enumerate(texts):
            own = text.split()
            for at in range(0, max(len(own), 1), 32):
                score = sum(impact.get(word, 0) for word in set(own[at:at + 64])) / sum(impact.values())
                if score >= threshold:
                    found[place, item] = max(score, found.get((place, item), 0))
    return found


@pytest.mark.parametrize("looked_up", [50, 1 << 20])
def test_search_equals_plain_scoring(monkeypatch, looked_up):
    """Words as frequent as in natural language, and parts of items with changed words."""
    monkeypatch.setattr(decontamination, "_LOOKED_UP", looked_up)
    monkeypatch.setattr(decontamination, "_SCORED", 7)
    rng = random.Random(8)
    weights = [1 / rank for rank in range(1, 3001)]
    text = lambda size: " ".join(f"w{rank}" for rank in rng.choices(range(3000), weights, k=size))
    items = [text(rng.randrange(5, 90)) for _ in range(150)]
    texts = ["", text(3)]
    for item in items[:60]:
        words = item.split()
        for _ in range(rng.randrange(len(words) // 2)):
            words[rng.randrange(len(words))] = text(1)
        texts.append(f"{text(rng.randrange(100))} {' '.join(words)} {text(rng.randrange(100))}")
    expected = _plain_scores(texts, items, 0.7)
    index = decontamination.build_index(list(enumerate(items)))
    words = spans(texts_of(pa.array(texts)), decontamination._WORD, lower=True)
    found = decontamination._retrieve(index, words.hash, words.first, 0.7)
    assert {(int(text), int(item)): score for text, item, score in found} == pytest.approx(expected)
    assert len(expected) > 40


def test_short_items_on_request(spark, docs):
    items = spark.createDataFrame([(1, "Blue whale"), (2, "of the and"), (3, "Paris"), (4, ""), (5, "one two three four five six")],
                                  "item_id long, text string")
    frame = docs([(1, "The blue WHALE, of and the"), (2, "whale blue paris"), (3, "of the and one two three four five six")])
    found = lambda **options: sorted(map(tuple, frame.select("doc_id", F.inline(leaked_items(F.col("text"), items, **options)))
                                         .select("doc_id", "item_id").collect()))
    assert found() == [(3, 5)]
    assert found(least_words=2) == [(1, 1), (3, 2), (3, 5)]
    assert found(least_words=1) == [(1, 1), (2, 3), (3, 2), (3, 5)]
