"""Token counts and files against the tokenizer library itself."""

import random
from pathlib import Path
from tempfile import mkdtemp

import pyarrow as pa
from tokenizers import Tokenizer

from jobsieve.llm.token_files import map_token_files, write_token_files
from jobsieve.llm.tokens import Encoder, count_tokens

# Made-up texts with white space, special strings and scripts that are hard to cut.
TEXTS = [None, "", " ", "one two", "  two  spaces ", "line\n \nline\tend\n", "don't 's <|endoftext|> x  <|endoftext|>y",
         "é ñ　 a  b", "日本 語 text", "one two", "long " * 3000, "x" * 5000 + " y " + "z" * 100 + " q"]


def _ids(tokenizer, text):
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(docs, tokenizer):
    rows = count_tokens(docs(list(enumerate(TEXTS))), tokenizer).collect()
    for row in rows:
        text = TEXTS[row.doc_id]
        count = len(_ids(tokenizer, text))
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (count, len((text or "").encode()), count > 1024)
    assert count_tokens(docs([]), tokenizer).count() == 0


def test_files_give_back_every_id_in_order(spark, docs, tokenizer):
    rows = [(len(TEXTS) - place, text) for place, text in enumerate(TEXTS)] + [(None, "no id"), (3, "same id")]
    folder = f"{mkdtemp(prefix='run-', dir='/tmp')}/tokens"
    write_token_files(docs(rows).repartition(5), folder, tokenizer)
    read = map_token_files(spark, folder, lambda ids: ids.tolist(), "array<long>").orderBy("start").collect()
    assert [row.doc_id for row in read] == sorted((name for name, _ in rows), key=lambda name: (name is not None, name))
    assert sorted((row.doc_id or 0, row.value) for row in read) == sorted(
        (name or 0, [*_ids(tokenizer, text), 2]) for name, text in rows)
    start = 0
    for row in read:
        assert (row.start, row.n_tokens) == (start, len(row.value))
        start += row.n_tokens


def test_files_of_no_documents(spark, docs, tokenizer):
    folder = f"{mkdtemp(prefix='run-', dir='/tmp')}/tokens"
    write_token_files(docs([]), folder, tokenizer)
    assert map_token_files(spark, folder, len, "int").count() == 0


def test_random_texts_with_every_kind_of_space(tokenizer):
    rng = random.Random(1)
    parts = ["a", "B", " ", " ", " ", "\n", "\t", "\u00a0", "\u3000", "\u2009", "\x85", "\x1c", "é", "日", "”", "。", "'s", "9", "!", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5000)]
    library = Tokenizer.from_file(tokenizer)
    encoder = Encoder(Path(tokenizer).read_bytes(), ".json")
    for at in range(0, len(texts), 1000):  # later texts meet pieces of earlier ones
        counts, ids = encoder.encode(pa.array(texts[at:at + 1000]))
        expected = [found.ids for found in library.encode_batch(texts[at:at + 1000], add_special_tokens=False)]
        assert counts.tolist() == list(map(len, expected))
        assert ids.tolist() == [one for own in expected for one in own]
