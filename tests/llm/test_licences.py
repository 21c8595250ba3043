"""Licence phrases against a plain Python search; all notices here are made up for the tests."""

import os
import re

from conftest import data_dir
from depotflow.llm import licences
from samples import documents_of

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    found = [(label, i) for label, phrase in licences.PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def check(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = licences.find_licences(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, sorted((f.label, f.start) for f in r.found)) == expected(texts[r.doc_id]), r.doc_id
        assert (r.score == 1.0) == bool(r.found)


def test_all_documents(spark):
    check(spark.read.parquet(os.path.join(data_dir(), "sf0.01", "documents.parquet")))


def test_odd_texts(spark):
    texts = [None, "", "MIT", "Under the MIT License. Under the mit-license", "mit license under the", "CC BY-NC, cc by nc\ncc by nc",
             "apache license, version 2.0", "apache license version version 2", "État under the Kit license é",
             "cc by cc by nc", "gnu general public license version 3 and version 2", "x " * 50000 + "cc by nc"]
    check(documents_of(spark, list(enumerate(texts))))


def test_labels_are_joined(spark, tmp_path):
    text = "Licensed under the MIT License or CC BY-NC 4.0, or the Eclipse Public License"
    documents_of(spark, [(1, text), (2, "nothing")]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in licences.document_licences(spark, str(tmp_path)).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word) == (2, 1, 6)
    assert (rows[1].base_labels, rows[1].labels) == ("cc-by-nc,mit", "cc-by-nc,epl,mit")
    assert (rows[2].n_base, rows[2].first_word, rows[2].base_labels, rows[2].score) == (0, None, "", 0.0)
