"""Source mixing against a plain water-filling and its own promises."""

from collections import defaultdict

from jobsieve.llm.mixing import mix_sources, repeat_copies


def _targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weight = {name: weights[place % 3] for place, name in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = [name for name in names if name not in fixed]
        share = (total - sum(fixed.values())) / max(sum(weight[name] for name in rest), 1)
        over = [name for name in rest if share * weight[name] > most * sizes[name]]
        if not over:
            return fixed | {name: share * weight[name] for name in rest}
        fixed |= {name: most * sizes[name] for name in over}


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 11 == 0 else f"s{i % 5 if i % 3 else 0}") for i in range(6000)]
    rows += [(7000 + i, "tiny", "tiny") for i in range(4)] + [(8000, None, "s1"), (8001, "", "empty")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for row in mixed.collect():
        assert row.size == len((rows[row.doc_id] if row.doc_id < 6000 else (0, "tiny" if row.doc_id < 8000 else ""))[1].split())
        assert row.taken == row.copies * row.size <= 3 * row.size
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
    for name, expected in _targets(sizes).items():
        assert abs(target[name] - expected) < 1e-6 * max(expected, 1)
        assert abs(taken[name] - expected) <= 0.01 * expected + 7
    assert repeat_copies(mixed).count() == sum(row.copies for row in mixed.collect())


def test_mix_of_nothing_and_of_clashing_columns(docs):
    assert mix_sources(docs([])).count() == 0
    assert mix_sources(docs([(1, "a b"), (1, "a b"), (None, None)])).columns.count("size") == 1
