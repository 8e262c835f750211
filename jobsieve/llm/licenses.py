"""Licence scans with a generalised suffix automaton of licence words.

The automaton holds every run of words of every notice and phrase. A text is
streamed through it word by word; the state tells the longest run ending at the
word that some template holds. Long runs of one template that follow each other
in the text and in the template are chained into a covered span.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.license_texts import DISCLAIMERS, NOTICES, PHRASES
from jobsieve.llm.words import byte_table, mix, slices, spans, texts_of

_WORD = byte_table("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")

# Words of a match that counts towards a notice, words that may differ between
# two matches of a chain, and the share of a notice that a chain must cover.
_LONG = 4
_GAP = 6
_COVERED = 0.6

_RESULT = ("struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, "
           "base_labels: string, labels: string, score: double>")


class SuffixAutomaton:
    """All runs of words of several templates. State 0 is the empty run; each
    state knows where in which templates its runs end (``ends``), and which whole
    templates are the last words of its runs (``whole``)."""

    def __init__(self, templates: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for template, words in enumerate(templates):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].append((template, place))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] += self.ends[state]
        self.ends[0] = []
        self.whole: list[list[int]] = [[] for _ in self.next]
        for template, words in enumerate(templates):
            self.whole[self.matches(words)[-1][0] if words else 0].append(template)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.whole[state] = self.whole[self.link[state]] + self.whole[state]

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached from ``state`` by ``word`` whose longest run is one
        word longer than that of ``state``; cloned if there is none."""
        reached = self.next[state][word]
        if self.length[reached] == self.length[state] + 1:
            return reached
        clone = self._state(self.length[state] + 1, self.link[reached], dict(self.next[reached]))
        self.link[reached] = clone
        while state >= 0 and self.next[state].get(word) == reached:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[int]) -> list[tuple[int, int]]:
        """Matching statistics: after each word the state and the length of the
        longest run ending there."""
        state = length = 0
        found = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            found.append((state, length))
        return found


class Scanner:
    """Scans the texts of Arrow columns for licence phrases and notices."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]], disclaimers: list[tuple[str, str]]):
        texts = [*phrases, *(text for _, text in notices + disclaimers)]
        words = spans(texts_of(pa.array(texts, pa.string())), _WORD, lower=True)
        hashes = [words.hash[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.labels = [*phrases.values(), *(label for label, _ in notices + disclaimers)]
        self.sizes = [len(one) for one in hashes]
        self.n_phrases = len(phrases)
        self.n_certain = len(phrases) + len(notices)
        self.automaton = SuffixAutomaton(hashes)
        pairs = [_pairs(np.array(one, np.uint64)) for one in hashes]
        self.pairs = np.unique(np.concatenate(pairs))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.pairs >> np.uint64(48)] = True

    def scan(self, column: pa.Array) -> list[dict]:
        words = spans(texts_of(column), _WORD, lower=True)
        pair = _pairs(words.hash)
        joined = self.maybe[pair >> np.uint64(48)]
        joined[joined] = np.isin(pair[joined], self.pairs)
        joined[words.first[1:-1][(words.first[1:-1] > 0) & (words.first[1:-1] <= len(pair))] - 1] = False
        # Only words next to each other in some template can be in a match.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
        texts = np.searchsorted(words.first, edges[::2], side="right") - 1
        runs: dict[int, list[tuple[int, int]]] = {}
        for text, start, end in zip(texts.tolist(), edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            runs.setdefault(text, []).append((start, end + 1))
        counts = np.diff(words.first).tolist()
        nothing = {"n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "", "score": 0.0}
        return [{"n_words": count, **(self._report(words.hash, int(words.first[text]), runs[text]) if text in runs else nothing)}
                for text, count in enumerate(counts)]

    def _report(self, hashes: np.ndarray, first: int, runs: list[tuple[int, int]]) -> dict:
        places: list[int] = []
        base: set[str] = set()
        chains: dict[int, tuple[int, int, int]] = {}
        best: dict[int, float] = {}
        for start, end in runs:
            found = self.automaton.matches(hashes[start:end].tolist())
            for at, (state, length) in enumerate(found, start):
                for template in self.automaton.whole[state]:
                    if template < self.n_phrases and self.sizes[template] <= length:
                        places.append(at + 1 - self.sizes[template] - first)
                        base.add(self.labels[template])
                if length < _LONG or (at + 1 < end and found[at + 1 - start][1] > length):
                    continue
                for template, place in self.automaton.ends[state]:
                    if template >= self.n_phrases:
                        self._chain(chains, best, template, at, place, length)
        known = [template for template, share in best.items() if share >= _COVERED]
        labels = base | {self.labels[template] for template in known if template < self.n_certain}
        labels = labels or {self.labels[template] for template in known}
        return {"n_base": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None),
                "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)),
                "score": max([0.5 * bool(base), *best.values()])}

    def _chain(self, chains: dict[int, tuple[int, int, int]], best: dict[int, float],
               template: int, at: int, place: int, length: int) -> None:
        """Append a match to its template's chain, or begin a new chain."""
        last_at, last_place, covered = chains.get(template, (-1, -1, 0))
        new = min(length, at - last_at, place - last_place)
        if covered and new > 0 and at - length - last_at <= _GAP:
            covered += new
        else:
            covered = length
        chains[template] = at, place, covered
        best[template] = max(best.get(template, 0.0), min(covered / self.sizes[template], 1.0))


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash of each word with the next one."""
    return mix(hashes[:-1] + mix(hashes[1:] + np.uint64(1)))


def scan_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES,
                  disclaimers: list[tuple[str, str]] = DISCLAIMERS) -> DataFrame:
    """Add what each whole text says about its licence.

    Words are runs of digits, letters and non-ASCII characters, A-Z in any case.
    n_words counts them; n_base counts the places where a phrase stands, whose
    smallest and largest word numbers are first_word and last_word (else null).
    ``base_labels`` holds the phrases' labels; ``labels`` adds those of notices of
    which a chain of long matches covers 60 % or more, or if there are none, those
    of disclaimers covered as far. ``score`` is the largest
    covered share, at least 0.5 with a phrase. Labels are distinct, sorted and
    joined by commas. Null and empty texts have no words and no labels; columns
    of the added names are replaced.
    """
    scanner = Scanner(phrases, notices, disclaimers)

    def scan(column: pa.Array) -> pa.Array:
        kind = pa.struct([*((name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")),
                          ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])
        return pa.array([row for part in slices(column) for row in scanner.scan(part)], kind)

    scanned = docs.withColumn("_license", F.arrow_udf(scan, _RESULT)(F.col(text).cast("string")))
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    return scanned.withColumns({name: F.col("_license")[name] for name in names}).drop("_license")
