"""The similarity join against comparing every pair."""

import os
import re
from itertools import combinations

import numpy as np

from conftest import data_dir
from depotflow.llm import components, similar
from samples import documents_of


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    links, root = dict.fromkeys(sets, 0), {d: d for d in sets}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    holders = {}
    for doc_id, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(doc_id)
    pairs = {p for ids in holders.values() for p in combinations(sorted(ids), 2)}
    for a, b in pairs:
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {d: (top(d), links[d]) for d in sets}


def classes_of(docs):
    rows = similar.similar_classes(docs).collect()
    got = {r.doc_id: (r.class_id, r.n_links) for r in rows}
    assert len(got) == len(rows)
    return got


def test_all_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir(), "sf0.01", "documents.parquet"))
    assert classes_of(docs) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_large_group_of_changed_copies(spark, monkeypatch):
    """Invented copies of one text with a few words changed, compared in many small blocks."""
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", 2000)
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for doc_id in range(150):
        own = list(words)
        for place in random.integers(0, 120, random.integers(0, 4)):
            own[place] = f"x{random.integers(1000)}"
        rows.append((doc_id, " ".join(own)))
    assert classes_of(documents_of(spark, rows)) == expected(rows)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "..."), (4, "One"), (5, "one!"), (6, "a b c d"), (7, "A, b c d"), (8, "a b c d e"), (9, "é"), (10, "É"),
            (11, "long " * 60000), (12, "long " * 60001)]
    assert classes_of(documents_of(spark, rows)) == expected(rows)
    assert similar.similar_classes(documents_of(spark, [])).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}
