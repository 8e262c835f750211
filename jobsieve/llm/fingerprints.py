"""SimHash near-duplicates: fingerprints that differ in few bits, linked.

Fingerprints form a binary trie. It is joined with itself from the root: a pair of
nodes carries the bits in which their paths differ and is dropped as soon as
these exceed the allowed number. Two fingerprints that differ in at most d bits
differ in at most d // 2 bits of one of their halves, so two tries are joined, one
for either half first, and few pairs of nodes survive the first 32 levels.

Spark joins the upper levels as tables of nodes until no node holds many
fingerprints, then each task walks one pair of subtrees. Fingerprints are
distinct, so a node of any group, however dense, can be split further.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.components import components
from jobsieve.llm.staging import staged
from jobsieve.llm.words import NOT_SPACE, slices, spans, texts_of

_HALF = 32
_SEED = 42

# Most fingerprints of a node that a task walks, and the levels by which Spark
# splits a larger one.
_NODE = 8192
_STEP = 4

# Pairs of nodes of so many pairs of fingerprints are compared at once; so many
# pairs are held at a time.
_LEAF = 64
_HELD = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _fingerprints(column: pa.Array, width: int) -> pa.Array:
    found = []
    for part in slices(column):
        texts = texts_of(part)
        words = spans(texts)
        # All words in lower case with one space between them.
        member = NOT_SPACE[texts.data]
        size = words.end - words.start
        end = np.cumsum(size + 1) - 1
        joined = np.full(int(end[-1]) + 1 if len(end) else 0, ord(" "), np.uint8)
        letters = np.ones(len(joined), bool)
        letters[end] = False
        joined[letters] = _LOWER[texts.data[member]]
        data = joined.tobytes()
        count = np.diff(words.first)
        bits = np.zeros((len(part), 64), bool)
        for text in np.flatnonzero(count):
            first, last = words.first[text], words.first[text + 1]
            votes, runs = np.zeros(64, np.int64), max(last - first - width + 1, 1)
            for at in range(first, first + runs, _HELD):
                to = min(at + _HELD, first + runs)
                starts = (end[at:to] - size[at:to]).tolist()
                stops = end[np.minimum(np.arange(at, to) + width, last) - 1].tolist()
                hashes = np.array([xxhash.xxh64_intdigest(data[a:b], _SEED) for a, b in zip(starts, stops, strict=True)], "<u8")
                votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            bits[text] = 2 * votes > runs
        found.append(np.packbits(bits, axis=1, bitorder="little").view("<i8").reshape(-1))
    return pa.array(np.concatenate([np.zeros(0, np.int64), *found]))


def fingerprint(text: Column, width: int = 3) -> Column:
    """64-bit SimHash of a whole text as a long: a bit is 1 if it is set in more
    than half of the XXH64 hashes (seed 42) of the text's runs of ``width`` words,
    repeats included. Case of A-Z and the kind of white space don't count; a
    shorter text is one run; without words the fingerprint is 0."""
    return F.arrow_udf(lambda column: _fingerprints(column, width), "bigint")(text.cast("string"))


def _root(parent: np.ndarray) -> np.ndarray:
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return parent


def _united(parent: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the components of linked positions; each is named by its least."""
    while len(one):
        parent = _root(parent)
        one, other = parent[one], parent[other]
        apart = one != other
        one, other = one[apart], other[apart]
        np.minimum.at(parent, np.maximum(one, other), np.minimum(one, other))
    return parent


def linked_positions(keys: np.ndarray, split: int, top: int, distance: int, budget: int) -> np.ndarray:
    """Component, named by its smallest position, of each of the sorted ``keys``,
    with links only between the ``split`` first ones and the others.

    Either side lies under one node at depth ``top``; without other keys, the
    first ones are linked with each other. A link has at most ``distance``
    differing bits, and at most ``budget`` in the upper half.
    """
    parent = np.arange(len(keys))
    apart = int(np.bitwise_count((keys[0] ^ keys[-1]) >> np.uint64(64 - top))) if top else 0
    # Pairs of nodes: the bounds of either and the bits in which their paths differ.
    start = 0 if split == len(keys) else split
    waiting = [(top, np.array([[0, split, start, len(keys), apart]]))]
    while waiting:
        depth, pairs = waiting.pop()
        if len(pairs) > _HELD // _LEAF:
            half = len(pairs) // 2
            waiting += [(depth, pairs[:half]), (depth, pairs[half:])]
            continue
        sizes = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        small = (sizes <= _LEAF) | (depth == 64)
        near, sizes = pairs[small], sizes[small]
        if len(near):
            of = np.repeat(np.arange(len(near)), sizes)
            place = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            wide = (near[:, 3] - near[:, 2])[of]
            one, other = near[of, 0] + place // wide, near[of, 2] + place % wide
            differ = keys[one] ^ keys[other]
            close = (one < other) & (np.bitwise_count(differ) <= distance) & (np.bitwise_count(differ >> np.uint64(_HALF)) <= budget)
            parent = _united(parent, one[close], other[close])
        pairs = pairs[~small]
        if not len(pairs):
            continue
        # Split every node at its next bit and pair the children, each pair one way round.
        bit = np.uint64(1 << (63 - depth))
        ones = np.concatenate([[0], np.cumsum((keys & bit) != 0)])
        cut = [pairs[:, high] - (ones[pairs[:, high]] - ones[pairs[:, low]]) for low, high in ((0, 1), (2, 3))]
        sides = [[(pairs[:, low], middle), (middle, pairs[:, low + 1])] for low, middle in zip((0, 2), cut, strict=True)]
        children = np.concatenate([np.column_stack([*sides[0][a], *sides[1][b], pairs[:, 4] + (a != b)])
                                   for a in (0, 1) for b in (0, 1)])
        allowed = budget if depth < _HALF else distance
        waiting.append((depth + 1, children[(children[:, 4] <= allowed) & (children[:, 0] <= children[:, 2])
                                            & (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3])]))
    return _root(parent)


def _masks(bits: int, most: int) -> list[tuple[int, int]]:
    """Every way to change at most ``most`` of ``bits`` bits, with their number."""
    return [(sum(1 << bit for bit in turned), count) for count in range(most + 1) for turned in combinations(range(bits), count)]


def _prefix(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a fingerprint."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def _node_pairs(keys: DataFrame, count: int, distance: int, budget: int) -> list[tuple[int, DataFrame]]:
    """Pairs of nodes (half, one, other) by depth that together hold all links,
    none with more than ``_NODE`` fingerprints on a side."""
    root = F.lit(0).cast("long")
    pairs = keys.sparkSession.range(2).select(
        F.col("id").cast("int").alias("half"), root.alias("one"), root.alias("other"), F.lit(0).alias("apart"))
    depth, step, done = 0, min(max(count.bit_length() - _NODE.bit_length() + 2, 0), _HALF - _STEP), []
    while True:
        depth += step
        allowed = budget if depth <= _HALF else distance
        nodes = keys.groupBy("half", _prefix(F.col("key"), depth).alias("child")).agg(F.count("*").alias("size"))
        turns = F.explode(F.array(*(F.struct(F.lit(mask).cast("long").alias("mask"), F.lit(bits).alias("bits"))
                                    for mask, bits in _masks(step, allowed))))
        ones = nodes.select("half", F.shiftright("child", step).alias("one"), "child", F.col("size").alias("one_size"))
        others = nodes.select("half", F.col("child").alias("other"), F.col("size").alias("other_size"))
        tail = F.col("child").bitwiseAND(F.lit((1 << step) - 1)).bitwiseXOR(F.col("turn.mask"))
        grown = (pairs.join(ones, ["half", "one"]).select("*", turns.alias("turn"))
                 .select("half", F.col("child").alias("one"), F.shiftleft("other", step).bitwiseOR(tail).alias("other"),
                         (F.col("apart") + F.col("turn.bits")).alias("apart"), "one_size")
                 .where((F.col("apart") <= allowed) & (F.col("one") <= F.col("other"))).join(others, ["half", "other"]))
        grown = staged(grown.select("half", "one", "other", "apart", F.greatest("one_size", "other_size").alias("size")),
                       "node-pairs")
        done.append((depth, grown.where(F.col("size") <= _NODE)))
        pairs = grown.where(F.col("size") > _NODE).drop("size")
        if pairs.isEmpty():
            return done
        step = _STEP


def fingerprint_components(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """(fingerprint, root) for every fingerprint that is linked to another one.

    ``fingerprints`` holds distinct longs in the column ``fingerprint``. Links
    join fingerprints that differ in at most ``distance`` bits; ``root`` is the
    smallest fingerprint that links lead to, as a signed number.
    """
    halves = F.explode(F.array(
        F.struct(F.lit(0).alias("half"), F.col("fingerprint").alias("key")),
        F.struct(F.lit(1).alias("half"), F.shiftleft("fingerprint", _HALF).bitwiseOR(
            F.shiftrightunsigned("fingerprint", _HALF)).alias("key"))))
    keys = fingerprints.select(halves.alias("own")).select("own.*")
    budget = distance // 2

    def walk(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        half, depth, one, other = (part.as_py() for part in group)
        own = np.sort(rows["key"].to_numpy().view(np.uint64))
        first = len(own) if one == other else int(((own >> np.uint64(64 - depth)) == np.uint64(one)).sum())
        root = linked_positions(own, first, depth, distance, budget)
        found = np.column_stack([own, own[root]])[root != np.arange(len(own))]
        if half:
            found = found << np.uint64(_HALF) | found >> np.uint64(_HALF)
        return pa.table({"a": found[:, 0].view(np.int64), "b": found[:, 1].view(np.int64)})

    dealt = []
    for depth, pairs in _node_pairs(keys, fingerprints.count(), distance, budget):
        members = pairs.select("half", "one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("node"))
        dealt.append(keys.withColumn("node", _prefix(F.col("key"), depth)).join(members, ["half", "node"])
                     .select("half", F.lit(depth).alias("depth"), "one", "other", "key"))
    links = reduce(DataFrame.union, dealt).groupBy("half", "depth", "one", "other").applyInArrow(walk, "a long, b long")
    return components(links).select(F.col("node").alias("fingerprint"), "root")


def near_fingerprints(docs: DataFrame, distance: int = 3, width: int = 3, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (a long), component_id.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included. Null and wordless texts have fingerprint 0 and are linked like any
    other. Rows of equal id stay apart; a null id names a component only where
    there is no other; an empty table gives no rows. Other columns are ignored.
    """
    marked = staged(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), width).alias("fingerprint")),
                    "fingerprints")
    distinct = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = staged(fingerprint_components(distinct.select("fingerprint"), distance), "linked-fingerprints")
    linked = distinct.join(roots, "fingerprint")
    least = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    named = linked.join(least, "root").select("fingerprint", "component_id")
    known = staged(distinct.join(named, "fingerprint", "left")
                   .select("fingerprint", F.coalesce("component_id", "least").alias("component_id")), "components")
    return marked.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")
