"""Licence phrases against a plain search, and notices with gaps."""

import re

from jobsieve.llm.license_texts import DISCLAIMERS, NOTICES, PHRASES
from jobsieve.llm.licenses import scan_licenses

# Made-up texts around licence phrases.
TEXTS = [None, "", "MIT License, mit-license", "the GNU General Public License v3", "license apache", "apache license " * 50,
         "x" * 4000 + " Apache LICENSE é", "mit", "license"]


def _phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    found = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
             if words[at:at + len(phrase.split())] == phrase.split()]
    places = [at for at, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})))


def test_phrases_equal_a_plain_search(docs):
    for row in scan_licenses(docs(list(enumerate(TEXTS)))).collect():
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == _phrases(TEXTS[row.doc_id])
    assert scan_licenses(docs([])).count() == 0


def test_changed_notices_are_recognised(docs):
    gaps = [" ".join(word for place, word in enumerate(text.split()) if place % 19 != 18) for _, text in NOTICES]
    rows = [(place, f"Some words before. {text} And after.") for place, text in enumerate(gaps)]
    for row in scan_licenses(docs(rows)).collect():
        assert NOTICES[row.doc_id][0] in row.labels.split(",") and 0.6 <= row.score <= 1


def test_common_licences_and_lone_disclaimers_have_labels(docs):
    notice = {label: text for label, text in NOTICES}
    mit, bsd = (text for _, text in DISCLAIMERS)
    # Made-up files that hold the wording of common licences.
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    cases = [(mit, "mit"), (bsd, "bsd"), (f"{notice['unlicense']} {mit}", "unlicense"), (notice["isc"], "isc"),
             (notice["zlib"], "zlib"), (notice["mpl"], "mpl"), (creative.format(""), "cc-by"),
             (creative.format("-ShareAlike"), "cc-by-sa"), (creative.format("-NonCommercial-ShareAlike"), "cc-by-nc-sa"),
             ("To the extent possible under law, A. Writer has waived all copyright and related or neighboring rights to "
              "this work.", "cc0")]
    found = {row.doc_id: row.labels for row in scan_licenses(docs([(i, text) for i, (text, _) in enumerate(cases)])).collect()}
    assert [found[i] for i in range(len(cases))] == [label for _, label in cases]
