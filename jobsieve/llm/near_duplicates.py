"""Similarity join of documents on word n-grams, with banded MinHash signatures.

Copies are joined first, so that later steps see each text once. Every text then
has one short MinHash signature per tree, of one length for all: the largest at
which texts at the threshold share a signature with the target recall. Texts that
share a tree's signature meet in a node. All pairs
of a node are then compared exactly, block by block, and only counts and one
link per text leave the comparison, so a node of many similar texts does not
turn into a table of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.components import components
from jobsieve.llm.staging import staged
from jobsieve.llm.words import Texts, mix, owners, slices, spans, texts_of, windows

TREES = 16
_DEEPEST = 8
_MASKS = np.random.default_rng(8).integers(0, 1 << 32, (TREES, _DEEPEST), dtype=np.uint32)

# Most texts and words of a block; a longer text is a block of its own.
_BLOCK_TEXTS = 512
_BLOCK_WORDS = 1 << 20


def prefix_length(threshold: float, recall: float) -> int:
    """The largest signature length at which two texts at the threshold share one
    in some tree with probability ``recall``."""
    length = _DEEPEST
    while length > 1 and 1 - (1 - threshold ** length) ** TREES < recall:
        length -= 1
    return length


def _ranks(runs: np.ndarray, mask: np.uint32) -> np.ndarray:
    """The place of each run hash in the order that ``mask`` stands for. The
    masked hashes are scrambled, as the smallest of them alone would not fall on
    each run of a short text equally often."""
    ranks = (runs ^ mask) * np.uint32(0x85EBCA6B)
    ranks ^= ranks >> np.uint32(15)
    ranks *= np.uint32(0xC2B2AE35)
    return ranks ^ (ranks >> np.uint32(16))


def _shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the word runs of each text with their bounds, the words'
    bounds, and a hash of each text's whole word sequence. A text shorter than
    ``width`` words has one run of all its words."""
    words = spans(texts, lower=True)
    place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], np.diff(words.first))
    order = mix(words.hash + mix(place.astype(np.uint64)))
    total = np.zeros(len(order) + 1, np.uint64)
    np.cumsum(order, out=total[1:])
    whole = mix(total[words.first[1:]] - total[words.first[:-1]])
    runs, at = windows(words.hash, words.first, width)
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < width))
    owner = np.concatenate([owners(words.first)[at], short])
    sort = np.argsort(owner, kind="stable")
    runs = np.concatenate([runs, whole[short]])[sort]
    return runs, np.searchsorted(owner[sort], np.arange(len(whole) + 1)), words.first, whole


def _signatures(column: pa.Array, width: int, length: int) -> pa.Array:
    parts = []
    for part in slices(column):
        runs, first, words, whole = _shingles(texts_of(part), width)
        filled = np.diff(first) > 0
        nodes = np.zeros((len(part), TREES), np.uint64)
        short = (runs >> np.uint64(32)).astype(np.uint32)
        for tree in range(TREES if len(runs) else 0):
            label = np.full(filled.sum(), tree, np.uint64)
            for mask in _MASKS[tree, :length]:
                label = mix(label + np.minimum.reduceat(_ranks(short, mask), first[:-1][filled]))
            nodes[filled, tree] = label
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(filled * TREES)]), pa.int32()),
            pa.array(nodes[filled].reshape(-1).view(np.int64)))
        parts.append(pa.StructArray.from_arrays(
            [pa.array(whole.view(np.int64)), pa.array(np.diff(words)), lists], ["text_key", "n_words", "nodes"]))
    kind = pa.struct([("text_key", pa.int64()), ("n_words", pa.int64()), ("nodes", pa.list_(pa.int64()))])
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def _run_sets(column: pa.Array, width: int) -> pa.Array:
    """The sorted distinct run hashes of each text, as bytes. 32 bits of a hash
    are enough to compare two texts, as few of their runs collide."""
    sets = []
    for part in slices(column):
        runs, first, _, _ = _shingles(texts_of(part), width)
        short = (runs >> np.uint64(32)).astype(np.uint32)
        sets += [np.unique(short[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
    return pa.array(sets, pa.binary())


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common members of each set of ``left`` and each of ``right``."""
    total = np.zeros((len(left), len(right)), np.float32)
    known = np.intersect1d(np.concatenate(left), np.concatenate(right))
    tables = []
    for sets in (left, right):
        members = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
        place = np.searchsorted(known, members)
        found = place < len(known)
        found[found] = known[place[found]] == members[found]
        order = np.argsort(place[found], kind="stable")
        tables.append((place[found][order], owner[found][order]))
    for start in range(0, len(known), 4096):
        sides = []
        for (place, owner), sets in zip(tables, (left, right), strict=True):
            a, b = np.searchsorted(place, [start, start + 4096])
            side = np.zeros((len(sets), min(4096, len(known) - start)), np.float32)
            side[owner[a:b], place[a:b] - start] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total


_LINKS = "text_key long, n_links long, root long"


def _compare(threshold: float):
    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """Links between the texts of two blocks of a node (or within one). A
        pair that meets in several nodes is counted in the smallest of them."""
        node, one, other = (part.as_py() for part in key)
        keys = rows["text_key"].to_numpy()
        copies = rows["copies"].to_numpy()
        block = rows["block"].to_numpy()
        sets = [np.frombuffer(one_set.as_buffer(), np.uint32) for one_set in rows["runs"].combine_chunks()]
        nodes = np.array(rows["nodes"].to_pylist(), np.int64)
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == other)
        links = np.zeros(len(keys), np.int64)
        root = keys.copy()
        if len(left) and len(right):
            both = _shared([sets[i] for i in left], [sets[i] for i in right])
            size = np.array([len(one_set) for one_set in sets], np.float64)
            similar = both >= threshold * (size[left][:, None] + size[right] - both) - 1e-9
            if one == other:
                similar = np.triu(similar, 1)
            a, b = np.nonzero(similar)
            a, b = left[a], right[b]
            for start in range(0, len(a), 1 << 16):
                x, y = a[start:start + (1 << 16)], b[start:start + (1 << 16)]
                common = np.where(nodes[x] == nodes[y], nodes[x], np.iinfo(np.int64).max).min(axis=1)
                x, y = x[common == node], y[common == node]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
            for _ in range(len(keys)):
                least = root.copy()
                np.minimum.at(least, a, root[b])
                np.minimum.at(least, b, root[a])
                if (least == root).all():
                    break
                root = least
        told = (links > 0) | (root != keys)
        return pa.table({"text_key": keys[told], "n_links": links[told], "root": root[told]})
    return compare


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8,
                    width: int = 5, recall: float = 0.999) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, n_links.

    Two texts are linked if the Jaccard similarity of their sets of ``width``
    neighbouring words (A-Z in any case) is ``threshold`` or more. ``class_id``
    is the smallest doc_id that links lead to, the document's own if there are
    none; ``n_links`` counts the other documents it is linked to, copies
    included. A text shorter than ``width`` words is linked to its copies only;
    null and wordless texts are copies of each other. Rows of equal id stay
    apart; a null id counts as a document but never names a class that has
    another. An empty table gives no rows.
    """
    length = prefix_length(threshold, recall)
    sign = F.arrow_udf(lambda column: _signatures(column, width, length),
                       "struct<text_key: bigint, n_words: bigint, nodes: array<bigint>>")
    run_sets = F.arrow_udf(lambda column: _run_sets(column, width), "binary")
    whole = F.col(text).cast("string")
    signed = staged(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(whole).alias("mark"), sign(whole).alias("s"))
                    .select("doc_id", "mark", "s.*"), "signatures")
    texts = staged(signed.groupBy("text_key").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "mark")).alias("row"), F.count("*").alias("copies"),
        F.max("n_words").alias("n_words"), F.max("nodes").alias("nodes")), "texts")

    # Nodes where texts meet; of nodes with the same texts only one is compared.
    reached = texts.select("text_key", "n_words", F.posexplode("nodes").alias("tree", "node"))
    met = (reached.groupBy("node").agg(
        F.count("*").alias("size"), F.sum("n_words").alias("words"), F.bit_xor(F.xxhash64("text_key")).alias("mark"))
        .where("size > 1"))
    same = met.groupBy("size", "words", "mark").agg(F.min("node").alias("kept"))
    blocks = F.ceil(F.greatest(F.col("size") / _BLOCK_TEXTS, F.col("words") / _BLOCK_WORDS)).cast("int")
    met = met.join(same, ["size", "words", "mark"]).select("node", "kept", blocks.alias("blocks"))
    places = (reached.join(met, "node").groupBy("text_key")
              .agg(F.map_from_entries(F.collect_list(F.struct("tree", F.struct("kept", "blocks")))).alias("places")))

    # One row of each such text brings its word runs to the blocks of its nodes.
    chosen = staged(texts.join(places, "text_key").select("text_key", "row", "copies", "places"), "met-texts")
    found = (docs.select(F.col(doc_id).alias("_id"), whole.alias("_text"))
             .join(chosen, F.col("_id").eqNullSafe(F.col("row.doc_id")) & (F.xxhash64("_text") == F.col("row.mark")))
             .dropDuplicates(["text_key"]))
    nodes = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.coalesce(
        F.try_element_at("places", tree)["kept"], F.xxhash64("text_key", tree)))
    dealt = (found.select("text_key", "copies", run_sets("_text").alias("runs"), nodes.alias("nodes"),
                          F.explode(F.array_distinct(F.map_values("places"))).alias("at"))
             .withColumn("block", F.pmod(F.xxhash64("text_key", F.lit(1)), F.col("at.blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1)))
             .select("text_key", "copies", "runs", "nodes", "block", F.col("at.kept").alias("node"),
                     F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")))
    links = staged(dealt.groupBy("node", "one", "two").applyInArrow(_compare(threshold), _LINKS), "links")

    counts = links.groupBy("text_key").agg(F.sum("n_links").alias("n_links"))
    roots = components(links.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    named = roots.join(texts, roots["node"] == texts["text_key"]).select("text_key", "root", "least_id")
    classes = named.groupBy("root").agg(F.min("least_id").alias("class_id"))
    known = staged(texts.select("text_key", "least_id", "copies").join(counts, "text_key", "left")
                   .join(named.join(classes, "root").select("text_key", "class_id"), "text_key", "left")
                   .select("text_key", F.coalesce("class_id", "least_id").alias("class_id"),
                           (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    return signed.select("doc_id", "text_key").join(known, "text_key").select("doc_id", "class_id", "n_links")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the row of the smallest id of every class.

    Rows of equal id and text stay once; rows without an id stay, as they can't
    be told apart.
    """
    classes = near_duplicates(docs, doc_id, text)
    first = staged(classes.where("doc_id = class_id").select(F.col("doc_id").alias("_first")).distinct(), "first-of-class")
    marked = docs.withColumn("_mark", F.xxhash64(F.col(text)))
    kept = marked.join(first, F.col(doc_id) == F.col("_first"), "left_semi").dropDuplicates([doc_id, "_mark"])
    return kept.union(marked.where(F.col(doc_id).isNull())).drop("_mark")
