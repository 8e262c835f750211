"""SimHash links against all pairs."""

import random
import re

import numpy as np
import xxhash

from jobsieve.llm import fingerprints
from jobsieve.llm.fingerprints import fingerprint_components, near_fingerprints


def _fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
    runs = [" ".join(words[at:at + 3]) for at in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(one >> bit & 1 for one in hashes) > len(hashes))


def _components(keys):
    """The least position linked to each key, by comparing all pairs."""
    keys = np.array(keys, np.uint64)
    near = np.bitwise_count(keys[:, None] ^ keys) <= 3
    root = np.arange(len(keys))
    while True:
        least = np.where(near, root, len(keys)).min(axis=1)
        if (least == root).all():
            return root
        root = least


def test_components_of_documents_equal_all_pairs(docs):
    rng = random.Random(4)
    rows = [(5, None), (6, " \t\n"), (7, "One"), (8, "one"), (9, "Two words É"), (10, "a b c"), (10, "a b c")]
    for group in range(60):
        words = [rng.choice(["Red", "green", "blue", "größer", "x" * 40]) + str(rng.randrange(50)) for _ in range(rng.randint(3, 300))]
        for copy in range(rng.choice([1, 2, 8])):
            words[rng.randrange(len(words))] = f"w{copy}"
            rows.append((1000 - 10 * group + copy, rng.choice([" ", "\n", "\t "]).join(words)))
    rows.sort()
    keys = [_fingerprint(text) for _, text in rows]
    expected = sorted((name, key, rows[root][0]) for (name, _), key, root in zip(rows, keys, _components(keys), strict=True))
    found = near_fingerprints(docs(rows)).collect()
    assert sorted((row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in found) == expected
    assert near_fingerprints(docs([])).count() == 0


def test_dense_groups_are_split(spark, monkeypatch):
    """Most keys lie within a few bits of each other, so that Spark has to split nodes several times."""
    monkeypatch.setattr(fingerprints, "_NODE", 200)
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    keys = {centre ^ sum(1 << rng.randrange(64) for _ in range(rng.choice([1, 2, 4, 9]))) % (1 << 64) for _ in range(1200)}
    keys |= {rng.getrandbits(64) for _ in range(800)}
    signed = sorted(key - (key >> 63 << 64) for key in keys)
    root = _components([key % (1 << 64) for key in signed])
    expected = {key: signed[place] for key, place in zip(signed, root, strict=True) if (root == place).sum() > 1}
    found = fingerprint_components(spark.createDataFrame([(key,) for key in signed], "fingerprint long"))
    assert dict(map(tuple, found.collect())) == expected
