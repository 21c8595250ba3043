"""Quality counts against a plain Python count."""

import os
import re

import pytest

from conftest import data_dir
from depotflow.llm import quality
from samples import documents_of


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, repeated = {}, set()
    for i, window in enumerate(windows):
        seen.setdefault(window, []).append(i)
    for starts in seen.values():
        if len(starts) > 1:
            repeated.update(i + k for i in starts for k in range(3))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), failed)


def check(docs):
    rows = quality.quality_verdicts(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == expected(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_counts_of_all_documents(spark, scale):
    path = os.path.join(data_dir(), scale, "documents.parquet")
    if not os.path.exists(path):
        pytest.skip("no such tables")
    check(spark.read.parquet(path))


def test_counts_of_odd_texts(spark):
    texts = [None, "", " \n\t", "a", "a a", "a a a", "a a a a", "a b c a b c", "a\n\na\n a\na", "   x \U0001F600",
             "# | <b> & $5 %", "the and of " * 400, "x\x0by\x1cz", "word " * 30000]
    check(documents_of(spark, list(enumerate(texts))))
