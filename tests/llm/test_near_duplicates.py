"""The similarity join against all pairs."""

import random

from jobsieve.llm.near_duplicates import keep_one_of_each, near_duplicates


def _runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or {tuple(words)}


def _expected(rows):
    runs = [_runs(text) for _, text in rows]
    root, links = list(range(len(rows))), [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                links[a] += 1
                links[b] += 1
                one, other = root[a], root[b]
                root = [one if name == other else name for name in root]
    least = {}
    for name, (doc, _) in zip(root, rows, strict=True):
        least[name] = min(least.get(name, doc), doc)
    return sorted((doc, least[name], count) for name, (doc, _), count in zip(root, rows, links, strict=True))


def _rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    rows = [(0, None), (1, ""), (2, "one two"), (3, "one two"), (4, "one two three")]
    for group in range(30):
        base = [rng.choice(words) for _ in range(rng.randint(20, 200))]
        for copy in range(rng.choice([1, 2, 3, 12])):
            edited = list(base)
            for _ in range(copy % 4):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            rows.append((100 * (group + 1) + copy, " ".join(edited)))
    return rows


def test_classes_and_links_equal_all_pairs(docs):
    rows = _rows()
    found = near_duplicates(docs(rows)).collect()
    assert sorted(map(tuple, found)) == _expected(rows)


def test_one_of_each_class_stays(docs):
    rows = _rows()
    kept = keep_one_of_each(docs([*rows, (100, rows[5][1]), (None, "no id")]))
    assert sorted(row.doc_id for row in kept.collect() if row.doc_id is not None) == sorted({name for _, name, _ in _expected(rows)})
    assert kept.where("doc_id is null").count() == 1
    assert near_duplicates(docs([])).count() == 0


def test_short_texts_meet_as_often_as_promised(docs):
    rng = random.Random(6)
    texts = [[f"w{rng.randrange(10 ** 6)}" for _ in range(9)] for _ in range(2000)]
    rows = [(2 * i + end, " ".join(words[:9 - end])) for i, words in enumerate(texts) for end in (0, 1)]
    linked = near_duplicates(docs(rows)).where("n_links = 1 and class_id = doc_id - doc_id % 2").count()
    assert linked >= 0.998 * len(rows)
