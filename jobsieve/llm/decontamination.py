"""Finding benchmark items inside training documents.

The test items, cut into short segments, form a BM25 inverted index whose
postings lie in blocks. Every passage of every document is a query. As in
block-max WAND, each word has a largest impact per block, and a passage is scored
against a block only if these could add up to the threshold. Impacts are shares of
a segment's own score, so each segment's commonest words have a known rest at
most; only its rarer, leading words are looked up to find hopeful blocks. An item
is reported when both its question and its answer are then found in the document,
word run by word run. Items that are plain passages have no answer to miss: they
are also reported when enough of their word runs as a whole are found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.words import Texts, byte_table, owners, slices, spans, texts_of, windows

# Passages are twice as long as segments and start at every segment's length,
# so a segment that stands in a text lies inside one passage.
_SEGMENT = 32
_PASSAGE = 2 * _SEGMENT

_BLOCK = 16
_RUN = 3

# In a part of up to so many words, one changed word breaks a large share of the runs.
_SHORT = 3 * _RUN

_K1, _B = 1.2, 0.75

# Items of fewer words than this can hardly be told from ordinary text; all their
# words must stand in a row.
SHORT_ITEM = 5

# Characters of test items in one index; more items make more indexes.
_INDEX_CHARS = 16_000_000

_WORD = byte_table("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_ANSWER = re.compile(r"(?s)^(.*[.?!:\n])\s*(\S.*)$")
_FILTER_BITS = 20

# How much of the leading words' impact a hopeful block must hold. More makes
# fewer hopeful blocks, but more words leading.
_MARGIN = 0.15

# Words looked up, and hopeful blocks scored, at once.
_LOOKED_UP = 1 << 20
_SCORED = 1 << 12


class Index(NamedTuple):
    """Postings are sorted by word, then block of segments; those of word w in block
    b have the key w * blocks + b. The largest impact of a leading word in each
    block stands at most_first[w] up to most_first[w + 1]. The words that don't
    lead in a segment add at most ``rest`` to its score."""
    words: np.ndarray
    leading: np.ndarray
    rest: float
    most_first: np.ndarray
    most_block: np.ndarray
    most: np.ndarray
    key: np.ndarray
    segment: np.ndarray
    impact: np.ndarray
    item: np.ndarray
    ids: list[int | None]
    parts: list[tuple[np.ndarray, np.ndarray]]


def _share_found(part: np.ndarray, text: np.ndarray) -> float:
    """Share of a part's word runs that stand in a text; 1 for an empty part. For
    a short part, the share of its words in the best stretch of its length counts
    if it is larger."""
    width = min(_RUN, len(part))
    if not width:
        return 1.0
    runs, there = (windows(hashes, np.array([0, len(hashes)]), width)[0] for hashes in (part, text))
    share = float(np.isin(runs, there).mean())
    if share < 1 and len(part) <= _SHORT:
        held = np.concatenate([[0], np.cumsum(np.isin(text, part)), np.full(len(part), np.isin(text, part).sum())])
        share = max(share, float((held[len(part):] - held[:-len(part)]).max()) / len(part))
    return share


def _question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer, if anything stands before it."""
    found = _ANSWER.match(text.strip())
    return (found[1], found[2]) if found else (text, "")


def build_index(items: list[tuple[int | None, str]], threshold: float = 0.7, least_words: int = SHORT_ITEM) -> Index:
    """Index test items of ``least_words`` words or more by segment. Impacts are BM25
    scores as shares of what the segment itself would score, so one threshold
    serves all lengths."""
    ids, parts, segments, owner = [], [], [], []
    for name, text in items:
        halves = spans(texts_of(pa.array(_question_and_answer(text))), _WORD, lower=True)
        if len(halves.hash) < max(least_words, 1):
            continue
        count = -(-len(halves.hash) // _SEGMENT)
        segments += np.array_split(halves.hash, count)
        owner += [len(ids)] * count
        ids.append(name)
        parts.append((halves.hash[:halves.first[1]], halves.hash[halves.first[1]:]))
    lengths = np.array([len(one) for one in segments], np.float64)
    at = np.repeat(np.arange(len(segments)), lengths.astype(np.int64))
    words, code = np.unique(np.concatenate([np.zeros(0, np.uint64), *segments]), return_inverse=True)
    pairs, times = np.unique(code * max(len(segments), 1) + at, return_counts=True)
    code, segment = np.divmod(pairs, max(len(segments), 1))
    held = np.bincount(code, minlength=len(words))
    rarity = np.log1p((len(segments) - held + 0.5) / (held + 0.5))
    impact = rarity[code] * times * (_K1 + 1) / (
        times + _K1 * (1 - _B + _B * lengths[segment] / max(lengths.mean() if len(lengths) else 1, 1)))
    impact /= np.bincount(segment, impact, len(segments))[segment]
    # A segment's words lead, from the greatest impact on, until the rest can't reach the threshold.
    order = np.lexsort((-impact, segment))
    total = np.concatenate([[0], np.cumsum(impact[order])])
    before = total[:-1] - total[np.searchsorted(segment[order], segment[order])]
    leads = np.zeros(len(code), bool)
    leads[order] = before < 1 - threshold + _MARGIN
    leading = np.zeros(1 << _FILTER_BITS, bool)
    leading[words[code[leads]] >> np.uint64(64 - _FILTER_BITS)] = True
    rest = np.bincount(segment, impact * ~leads, 1).max()
    blocks = len(segments) // _BLOCK + 1
    key = code * blocks + segment // _BLOCK
    cells, place = np.unique(key[leads], return_inverse=True)
    most = np.zeros(len(cells))
    np.maximum.at(most, place, impact[leads])
    return Index(words, leading, rest, np.searchsorted(cells // blocks, np.arange(len(words) + 1)), cells % blocks, most,
                 key, segment, impact, np.array(owner, np.int64), ids, parts)


def _codes(index: Index, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the places ``at`` hold words of the index, and those words."""
    code = np.searchsorted(index.words, hashes[at])
    held = code < len(index.words)
    held[held] = index.words[code[held]] == hashes[at[held]]
    return held, code[held]


def _expand(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the runs ``start`` to ``end``, and which run each belongs to."""
    count = end - start
    return (np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum()),
            np.repeat(np.arange(len(count)), count))


def _hopeful(index: Index, hashes: np.ndarray, stretch: np.ndarray, threshold: float) -> Iterator[np.ndarray]:
    """Pairs passage * blocks + block that may reach the threshold. Passage p is
    made of the stretches p and p + 1; ``stretch`` tells where each word is."""
    blocks = len(index.item) // _BLOCK + 1
    at = np.flatnonzero(index.leading[hashes >> np.uint64(64 - _FILTER_BITS)])
    held, code = _codes(index, hashes, at)
    own = stretch[at[held]]
    start, end = index.most_first[code], index.most_first[code + 1]
    work = np.concatenate([[0], np.cumsum(end - start)])
    low = 0
    while low < len(own):
        # The next words whose lists are short enough together, up to the end of a stretch.
        high = max(int(np.searchsorted(work, work[low] + _LOOKED_UP)) - 1, low + 1)
        high = int(np.searchsorted(own, own[min(high, len(own)) - 1], side="right"))
        # The stretch before these has words of the first passage, which is completed here.
        back = int(np.searchsorted(own, own[low] - 1))
        place, of = _expand(start[back:high], end[back:high])
        in_stretch, block, most = own[back:high][of], index.most_block[place], index.most[place]
        pairs = np.concatenate([in_stretch * blocks + block, (in_stretch - 1) * blocks + block])
        inside = pairs >= (own[low] - 1) * blocks
        if high < len(own):
            inside &= pairs < (own[high] - 1) * blocks
        pair, same = np.unique(pairs[inside], return_inverse=True)
        yield pair[np.bincount(same, np.concatenate([most, most])[inside], len(pair)) >= threshold - index.rest - 1e-9]
        low = high


def _retrieve(index: Index, hashes: np.ndarray, first: np.ndarray, threshold: float) -> np.ndarray:
    """(text, item, score) of every item with a segment that some passage of
    the text scores at ``threshold`` or more."""
    # A passage is a segment-long stretch of a text and the next one. Each text
    # has an empty stretch before its own.
    stretches = np.concatenate([[0], np.cumsum(np.diff(first) // _SEGMENT + 2)])
    text = owners(first)
    stretch = stretches[text] + 1 + (np.arange(len(hashes)) - first[text]) // _SEGMENT
    blocks = len(index.item) // _BLOCK + 1
    found = [np.zeros((0, 3))]
    for hopeful in _hopeful(index, hashes, stretch, threshold):
        for at in range(0, len(hopeful), _SCORED):
            passage, block = np.divmod(hopeful[at:at + _SCORED], blocks)
            text = np.searchsorted(stretches, passage, side="right") - 1
            start = first[text] + np.maximum(passage - stretches[text] - 1, 0) * _SEGMENT
            end = first[text] + (passage - stretches[text] + 1) * _SEGMENT
            word, of = _expand(start, np.minimum(end, first[text + 1]))
            held, code = _codes(index, hashes, word)
            of, code = np.divmod(np.unique(of[held] * len(index.words) + code), len(index.words))
            key = code * blocks + block[of]
            place, pair = _expand(np.searchsorted(index.key, key), np.searchsorted(index.key, key, side="right"))
            cell, same = np.unique(of[pair] * _BLOCK + index.segment[place] % _BLOCK, return_inverse=True)
            score = np.bincount(same, index.impact[place], len(cell))
            cell, score = cell[score >= threshold], score[score >= threshold]
            of, segment = np.divmod(cell, _BLOCK)
            found.append(np.column_stack([text[of], index.item[block[of] * _BLOCK + segment], score]))
    found = np.concatenate(found)
    found = found[np.lexsort((-found[:, 2], found[:, 1], found[:, 0]))]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[fresh]


def _leaks(texts: Texts, index: Index, threshold: float, overlap: float, answered: bool) -> list[list[dict]]:
    words = spans(texts, _WORD, lower=True)
    leaks: list[list[dict]] = [[] for _ in range(len(texts.bounds) - 1)]
    if not index.ids:
        return leaks
    for text, item, score in _retrieve(index, words.hash, words.first, threshold).tolist():
        own = words.hash[words.first[int(text)]:words.first[int(text) + 1]]
        parts = index.parts[int(item)]
        whole = np.concatenate(parts)
        if len(whole) < SHORT_ITEM:
            run, there = (windows(one, np.array([0, len(one)]), len(whole))[0] for one in (whole, own))
            question = answer = float(run[0] in there)
        else:
            question, answer = (_share_found(part, own) for part in parts)
        if min(question, answer) >= overlap or not answered and len(whole) >= SHORT_ITEM and _share_found(whole, own) >= overlap:
            leaks[int(text)].append({"item_id": index.ids[int(item)], "score": min(score, 1.0),
                                     "question_overlap": question, "answer_overlap": answer})
    return leaks


def leaked_items(text: Column, items: DataFrame, item_id: str = "item_id", item_text: str = "text",
                 threshold: float = 0.7, overlap: float = 0.6, answered: bool = True,
                 least_words: int = SHORT_ITEM) -> Column:
    """Array of the test items that each whole text holds, with their BM25
    score and the shares of question and answer found (0 to 1).

    The text's passages are searched for all items that score ``threshold`` or
    more. The last sentence of an item is its answer, which a text must hold too;
    if the items are not ``answered`` but plain passages, a text may lack any part
    as long as it holds ``overlap`` of the whole. Items of fewer than ``least_words``
    words are left out; ask for fewer than five, and such short items are found
    where all their words stand in a row, which happens in ordinary text too.
    Indexes reach the tasks in parts of about 16 million characters of items, so a
    large benchmark means more searches, not larger ones. Null and empty texts hold
    nothing; null items are never found; repeated items are each found; a null id
    stays null.
    """
    kind = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"
    rows = items.where(F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("long").alias("id"), F.col(item_text).cast("string").alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    count = chars // _INDEX_CHARS + 1
    found = []
    for part in range(count):
        own = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == part)
        index = build_index(sorted(map(tuple, own.collect()), key=lambda row: (row[0] is None, row[0], row[1])),
                            threshold, least_words)
        found.append(F.arrow_udf(_search(index, threshold, overlap, answered), kind)(text.cast("string")))
    return found[0] if count == 1 else F.concat(*found)


def _search(index: Index, threshold: float, overlap: float, answered: bool):
    def search(column: pa.Array) -> pa.Array:
        fields = [("item_id", pa.int64()), *((name, pa.float64()) for name in ("score", "question_overlap", "answer_overlap"))]
        return pa.array([leaks for part in slices(column) for leaks in _leaks(texts_of(part), index, threshold, overlap, answered)],
                        pa.list_(pa.struct(fields)))
    return search
