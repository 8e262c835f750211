"""Token counts of whole texts under a public tokenizer file.

Texts reach Python in Arrow batches, are regrouped into runs of about equal
bytes, and only their lengths go back to Spark. For byte-level BPE vocabularies
a text is split at single spaces between visible characters, where no token can
cross, so each distinct piece of a run is encoded once however often it occurs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.words import Texts, byte_table, slices, span_hashes, sums_by_text, texts_of

# Bytes of white space, and those that may begin or continue a wider one: the
# characters U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
_SPACE = byte_table("\t\n\v\f\r\x1c\x1d\x1e\x1f ", above_ascii=False)
_WIDE_FIRST = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_WIDE_SECOND = np.isin(np.arange(256), [0x80, 0x81, 0x85, 0x9A, 0xA0])

# Pieces that a Python worker remembers, and the ids that it keeps for them
# before it starts anew: about 70 MB in all.
_SLOT_BITS = 21
_IDS_KEPT = 1 << 23

# Pieces looked up at once.
_PIECES = 1 << 18


class Encoder:
    """Encodes columns of texts to token ids.

    The ids of known pieces lie one after another in ``_kept``; a piece's hash
    leads to a slot that tells where. Another piece may take the slot over.
    """

    def __init__(self, content: bytes, kind: str):
        self._kept = np.zeros(0, np.uint32)
        self._hashes = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._places = np.zeros((1 << _SLOT_BITS, 2), np.int32)
        self._widths: np.ndarray | None = None
        if kind == ".model":
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._ids = lambda texts: model.encode(texts, num_threads=1)
            self.size = model.vocab_size()
        elif kind == ".json":
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer, models
            model = Tokenizer.from_buffer(content)
            settings = json.loads(content)["model"]
            if settings.pop("type") == "BPE":  # pieces come once each, so the library's own cache only costs time
                settings["merges"] = [tuple(pair.split(" ") if isinstance(pair, str) else pair)
                                      for pair in settings["merges"]]
                settings = {name: value for name, value in settings.items() if value is not None}
                model.model = models.BPE(cache_capacity=0, **settings)
            model.no_truncation()
            model.no_padding()
            self._ids = lambda texts: [
                found.ids for found in model.encode_batch_fast(texts, add_special_tokens=False)]
            self._widths = _byte_widths(model)
            self.size = max(model.get_vocab().values()) + 1
        else:
            raise ValueError(f"a tokenizer file ends in .json or .model, not {kind!r}")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids one after another; a null
        is an empty text."""
        if self._widths is None:
            found = self._ids(texts.fill_null("").to_pylist())
            return np.array([len(ids) for ids in found], np.int64), np.concatenate([np.zeros(0), *found]).astype(np.uint32)
        counts, ids = zip(*((count, self._kept[_runs(place, count)]) for place, count in self._pieces(texts_of(texts))), strict=True)
        return self._by_text(texts, counts), np.concatenate(ids)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        if self._widths is None:
            return self.encode(texts)[0]
        return self._by_text(texts, [count for _, count in self._pieces(texts_of(texts))])

    def _by_text(self, texts: pa.Array, counts: Iterable[np.ndarray]) -> np.ndarray:
        return sums_by_text(np.concatenate([*counts]), self._first)

    def _pieces(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Runs of the texts' pieces: where in ``_kept`` the ids of each begin, and
        how many there are. ``_first`` tells which pieces belong to a text."""
        data, bounds = texts
        cuts = _safe_spaces(data, bounds)
        self._first = np.searchsorted(cuts, bounds) + np.arange(len(bounds))
        start = np.insert(cuts, np.searchsorted(cuts, bounds[:-1]), bounds[:-1])
        end = np.append(start[1:], len(data))
        head = np.zeros(len(start), bool)
        head[self._first[:-1]] = True
        for at in range(0, max(len(start), 1), _PIECES):
            own = slice(at, at + _PIECES)
            yield self._look_up(data, start[own], end[own], head[own])

    def _look_up(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self._kept) > _IDS_KEPT:
            self._kept = self._kept[:0]
            self._hashes[:] = 0
        hashes = span_hashes(data, start, end)
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        place, count = self._places[slots].astype(np.int64).T
        fresh = np.flatnonzero((self._hashes[slots] != hashes) & ~head)
        _, one, same = np.unique(hashes[fresh], return_index=True, return_inverse=True)
        one = fresh[one]

        # Each other piece starts with its space, so all of them make one text.
        size = end[one] - start[one]
        joined = data[_runs(start[one], size)].tobytes().decode()
        heads = np.flatnonzero(head)
        found = [np.array(ids, np.uint32) for ids in self._ids(
            [joined, *(data[a:b].tobytes().decode() for a, b in zip(start[heads], end[heads], strict=True))])]
        ends = np.searchsorted(np.cumsum(self._widths[found[0]]), np.cumsum(size)) + 1
        known = len(self._kept)
        first = known + np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
        number = known + ends - first
        self._hashes[slots[one]] = hashes[one]
        self._places[slots[one]] = np.column_stack([first, number])
        place[fresh], count[fresh] = first[same], number[same]
        count[heads] = [len(ids) for ids in found[1:]]
        place[heads] = known + len(found[0]) + np.cumsum(count[heads]) - count[heads]
        self._kept = np.concatenate([self._kept, *found])
        return place, count


def _byte_widths(model) -> np.ndarray | None:
    """Bytes of text behind each token id, if the vocabulary is byte-level BPE
    that splits before a space; else None."""
    from tokenizers import pre_tokenizers
    split, added = model.pre_tokenizer, model.get_added_tokens_decoder()
    if (not isinstance(split, pre_tokenizers.ByteLevel) or not split.use_regex or split.add_prefix_space
            or model.normalizer or any(token.lstrip or token.rstrip or token.single_word or " " in token.content for token in added.values())):
        return None
    vocabulary = model.get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    widths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token, content in added.items():
        widths[token] = len(content.content.encode())
    return widths


def _runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of runs given by their first place and their size."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _safe_spaces(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Single spaces between visible characters of one text."""
    at = np.flatnonzero(data == ord(" "))
    at = at[~np.isin(at, np.concatenate([bounds, bounds - 1]))]
    before, after = data[at - 1], data[at + 1]
    beside = _SPACE[before] | _SPACE[after] | _WIDE_FIRST[after]
    # A wide space before the space has two or three bytes.
    beside |= _WIDE_SECOND[before] & _WIDE_FIRST[data[at - 2]] | _WIDE_SECOND[data[at - 2]] & _WIDE_FIRST[data[at - 3]]
    return at[~beside]


_ENCODERS: dict[int, Encoder] = {}


class TokenizerFile:
    """A tokenizer file read once and sent with the tasks, so that executors
    need no copy of it; each Python worker builds its encoder once."""

    def __init__(self, path: str):
        self.kind = Path(path).suffix
        self.content = Path(path).read_bytes()
        self.key = hash((self.kind, self.content))

    def encoder(self) -> Encoder:
        if self.key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[self.key] = Encoder(self.content, self.kind)
        return _ENCODERS[self.key]


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file. Whole texts are
    counted without begin, end or padding tokens; strings of special tokens
    inside a text count as the library's default has it. A null text is empty:
    0 bytes, 0 tokens. Repeated rows are counted alike, an empty table gives no
    rows, and columns of the three names are replaced.
    """
    file = TokenizerFile(tokenizer)

    @F.arrow_udf("bigint")
    def lengths(column: pa.Array) -> pa.Array:
        encoder = file.encoder()
        return pa.array(np.concatenate([np.zeros(0, np.int64), *map(encoder.count, slices(column))]))

    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "n_tokens": lengths(F.col(text).cast("string")),
    }).withColumn("over_limit", F.col("n_tokens") > limit)
