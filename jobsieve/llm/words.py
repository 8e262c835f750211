"""Words and 64-bit word hashes of whole batches of texts, computed with numpy.

The functions read the UTF-8 bytes of an Arrow string column directly, so no
Python string is made per word. A word's hash is a polynomial over its bytes,
taken from prefix sums; it is the same wherever the word stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 1 << 62, 256, dtype=np.uint64)


def byte_table(included: str = "", excluded: str = "", above_ascii: bool = True) -> np.ndarray:
    """Table of the bytes that belong to a span: those ``included``, or all
    ASCII but those ``excluded``; ``above_ascii`` adds every non-ASCII byte."""
    table = np.full(256, not included)
    for char in included or excluded:
        table[ord(char)] = bool(included)
    table[128:] = above_ascii
    return table


# Words are runs of anything but space, tab and the line-ending controls.
NOT_SPACE = byte_table(excluded=" \t\n\v\f\r")


def _lower_values() -> np.ndarray:
    values = _VALUES.copy()
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_LOWER_VALUES = _lower_values()
_POWERS: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < size:
        for base in (_ODD, pow(_ODD, -1, 1 << 64)):
            factors = np.full(max(size, BLOCK) + 1, base, np.uint64)
            factors[0] = 1
            _POWERS.append(np.cumprod(factors))
        del _POWERS[:-2]
    return _POWERS[0], _POWERS[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Texts(NamedTuple):
    """The bytes of a run of texts; text i is data[bounds[i]:bounds[i + 1]]."""
    data: np.ndarray
    bounds: np.ndarray


class Spans(NamedTuple):
    """Spans in order; those of text i are first[i] up to first[i + 1]."""
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """View an Arrow string column as bytes; a null is an empty text."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return Texts(np.zeros(0, np.uint8), bounds * 0)
    return Texts(np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0])


def slices(column: pa.Array, most_bytes: int = 2 * BLOCK) -> Iterator[pa.Array]:
    """Cut a column into runs of about ``most_bytes``; a longer text is alone."""
    bounds = texts_of(column).bounds
    at = 0
    while at < len(column):
        to = int(np.searchsorted(bounds, bounds[at] + most_bytes, side="right")) - 1
        to = min(max(to, at + 1), len(column))
        yield column.slice(at, to - at)
        at = to


def spans(texts: Texts, inside: np.ndarray = NOT_SPACE, lower: bool = False) -> Spans:
    """Maximal runs of ``inside`` bytes of each text, with their hashes.

    Works through the bytes in blocks cut between spans, so memory follows the
    number of spans and the block, not the longest text. ``lower`` makes hashes
    blind to the case of A-Z.
    """
    values = _LOWER_VALUES if lower else _VALUES
    data, bounds = texts
    found: list[tuple[np.ndarray, ...]] = []
    at, size = 0, BLOCK
    while at < len(data):
        to = min(at + size, len(data))
        member = inside[data[at:to]]
        if to < len(data) and member[-1]:
            gaps = np.flatnonzero(~member)
            if not len(gaps):
                size *= 2
                continue
            to = at + int(gaps[-1]) + 1
            member = member[:to - at]
        size = BLOCK
        opens = np.ones(len(member) + 1, bool)
        opens[1:-1] = ~member[:-1]
        closes = np.ones(len(member), bool)
        closes[:-1] = ~member[1:]
        cuts = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, to, side="right")] - at
        opens[cuts] = True
        closes[cuts[cuts > 0] - 1] = True
        start = np.flatnonzero(member & opens[:-1])
        end = np.flatnonzero(member & closes) + 1
        power, inverse = _powers(len(member))
        sums = np.zeros(len(member) + 1, np.uint64)
        np.cumsum(values[data[at:to]] * power[:len(member)], out=sums[1:])
        found.append((start + at, end + at, mix((sums[end] - sums[start]) * inverse[start])))
        at = to
    if found:
        start, end, hashes = (np.concatenate(parts) for parts in zip(*found, strict=True))
    else:
        start, end, hashes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return Spans(start, end, hashes, np.searchsorted(start, bounds))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of given spans, which are in order and don't overlap."""
    hashes = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(int(np.searchsorted(end, start[at] + BLOCK, side="right")), at + 1)
        low, high = start[at], end[to - 1]
        power, inverse = _powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_VALUES[data[low:high]] * power[:high - low], out=sums[1:])
        one, other = start[at:to] - low, end[at:to] - low
        hashes[at:to] = mix((sums[other] - sums[one]) * inverse[one])
        at = to
    return hashes


def owners(first: np.ndarray) -> np.ndarray:
    """For each item, the index of the text that it belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` neighbours within one text, and the
    position of each run's first item."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(len(hashes)) + width <= last)
    total = np.zeros(len(at), np.uint64)
    for step in range(width):
        total = mix(total + hashes[at + step] + np.uint64(step + 1))
    return total, at


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i + 1]] for each text i."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
