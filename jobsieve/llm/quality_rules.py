"""Quality rules whose outcomes are kept as bits beside the measurements.

Every text is measured once. Each rule sets one bit of ``failed`` if the text
breaks it, so a policy is a set of rules that can be applied, changed and
compared later by bitwise operations, without reading texts again.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.words import NOT_SPACE, byte_table, mix, owners, slices, spans, sums_by_text, texts_of, windows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower")


def _rules() -> dict[str, Column]:
    """Rules by name; a rule's place is its bit. New rules go to the end, so
    that stored ledgers keep their meaning."""
    n_words, chars = F.col("n_words"), F.col("word_chars")
    return {
        "few_words": n_words < 10,
        "repeated_words": 100 * F.col("n_repeat_words") > 20 * n_words,
        "many_symbols": 100 * F.col("n_symbols") > 10 * n_words,
        "repeated_lines": 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
        "short_words": chars < 2 * n_words,
        "long_words": chars > 20 * n_words,
        "shouting": (F.col("n_upper") > F.col("n_lower")) & (n_words >= 10),
    }


# Rule sets by version; base is the least that every version holds.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "short_words", "long_words", "shouting"),
}

_SYMBOLS = byte_table("#*$%&|<>", above_ascii=False)
_UPPER = byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ", above_ascii=False)
_LOWER = byte_table("abcdefghijklmnopqrstuvwxyz", above_ascii=False)
_LINE = byte_table(excluded="\n")
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it did
    before this place."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return counts[inverse] > 1, later


def _measure(column: pa.Array) -> list[np.ndarray]:
    texts = texts_of(column)
    data, bounds = texts
    words, lines = spans(texts), spans(texts, _LINE)
    salts = mix(np.arange(len(column), dtype=np.uint64) + np.uint64(1))

    in_word = NOT_SPACE[data]
    opened = np.zeros(len(data) + 1, np.int64)
    np.cumsum(in_word, out=opened[1:])
    spoken = opened[lines.end] > opened[lines.start]
    _, again = _repeats((lines.hash ^ salts[owners(lines.first)])[spoken])
    n_lines = sums_by_text(spoken, lines.first)
    repeated_lines = np.zeros(len(spoken), bool)
    repeated_lines[np.flatnonzero(spoken)[again]] = True

    runs, at = windows(words.hash, words.first, 5)
    twice, _ = _repeats(runs ^ salts[owners(words.first)[at]])
    covered = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(covered, at[twice], 1)
    np.add.at(covered, at[twice] + 5, -1)
    covered = np.cumsum(covered)[:-1] > 0

    return [np.diff(words.first), sums_by_text(in_word & _STARTS_CHAR[data], bounds), sums_by_text(_SYMBOLS[data], bounds),
            sums_by_text(repeated_lines, lines.first), sums_by_text(covered, words.first), n_lines,
            sums_by_text(_UPPER[data], bounds), sums_by_text(_LOWER[data], bounds)]


def _measures(column: pa.Array) -> pa.Array:
    parts = [_measure(part) for part in slices(column)] or [[np.zeros(0, np.int64)] * len(MEASURES)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(values), pa.int64()) for values in zip(*parts, strict=True)], list(MEASURES))


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of each whole text and the bits of failed rules.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with
    a word that equal an earlier line, ``n_repeat_words`` the words inside any
    run of five words that the text holds twice. A null or empty text has zeros
    and fails ``few_words``; columns of the added names are replaced.
    """
    kind = ", ".join(f"{name}: bigint" for name in MEASURES)
    measured = docs.withColumn("_measures", F.arrow_udf(_measures, f"struct<{kind}>")(F.col(text).cast("string")))
    measured = measured.withColumns({name: F.col("_measures")[name] for name in MEASURES}).drop("_measures")
    bits = [F.when(broken, F.lit(1 << place)).otherwise(0) for place, broken in enumerate(_rules().values())]
    return measured.withColumn("failed", reduce(lambda one, other: one.bitwiseOR(other), bits).cast("long"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy version holds."""
    names = list(_rules())
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col(failed).bitwiseAND(policy_mask(policy)) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: how many rows break it, and how many would be kept
    if only this rule were dropped."""
    broken = F.col("failed").bitwiseAND(policy_mask(policy))
    names = list(_rules())
    counts = ledger.agg(*[
        count for rule in POLICIES[policy] for bit in [1 << names.index(rule)]
        for count in (F.count_if(broken.bitwiseAND(bit) != 0).alias(f"{rule}_broken"),
                      F.count_if(broken == bit).alias(f"{rule}_only"))])
    rows = [F.struct(F.lit(rule).alias("rule"), F.col(f"{rule}_broken").alias("broken"),
                     F.col(f"{rule}_only").alias("only_this")) for rule in POLICIES[policy]]
    return counts.select(F.inline(F.array(*rows)))
