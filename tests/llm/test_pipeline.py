"""The corpus pipeline on a small made-up folder: what goes, what stays and what is written."""

import random
from tempfile import mkdtemp

from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tokenizer):
    rng = random.Random(4)
    good = [f"word{i}" for i in range(400)]
    bad = [f"junk{i}" for i in range(40)]
    text = lambda words, size=60: " ".join(rng.choice(words) for _ in range(size))
    docs = {i: text(good) for i in range(150)} | {1000 + i: text(bad) for i in range(100)}
    item = text(good, 40)
    copied = docs[3].split()
    docs |= {500: " ".join(copied[:-1]), 501: docs[4], 502: f"{text(good, 30)} {item} {text(good, 30)}", 503: text(good)}
    labels = [(i, int(i < 1000), 0) for i in docs if i not in (503, 1099)]
    folder = mkdtemp(prefix="run-", dir="/tmp")
    rows = [(name, own, "en", f"s{name % 2}", len(own)) for name, own in docs.items()] + [(None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    written = corpus_pipeline.run(spark, folder).collect()
    ids = {row.doc_id for row in written}
    assert ids - {None} <= set(range(150)) | {503}
    # Mixing may take less of a source than there is; all else must have come through.
    assert len(ids) > 100
    library = Tokenizer.from_file(tokenizer)
    start = 0
    for row in sorted(written, key=lambda row: row.start):
        assert row.start == start
        assert row.n_tokens == len(library.encode(docs.get(row.doc_id, ""), add_special_tokens=False).ids) + 1
        start += row.n_tokens
