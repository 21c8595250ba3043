"""Packing: every token comes back in order, windows are full and within capacity."""

import os
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from conftest import data_dir
from depotflow.llm import packing
from samples import documents_of

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(FILE), reason="TOKENIZER_DIR has no word_bpe_49k.json")


def check(docs, most_padding=None):
    tokenizer = Tokenizer.from_file(FILE)
    pieces = packing.pack_documents(docs, FILE).collect()
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length > 0
        by_doc[p.doc_id].append((p.start, ids, p.doc_tokens))
        by_window[p.sequence_id].append((p.offset, p.length))
    for r in docs.collect():
        ids = []
        for start, part, total in sorted(by_doc.pop(r.doc_id)):
            assert start == len(ids)
            ids += part
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [packing.END_ID] and total == len(ids)
    assert not by_doc
    for parts in by_window.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
    if most_padding:
        assert 1 - sum(p.length for p in pieces) / (len(by_window) * packing.WINDOW) < most_padding


def test_all_documents(spark):
    check(spark.read.parquet(os.path.join(data_dir(), "sf0.01", "documents.parquet")), most_padding=0.03)


def test_odd_texts(spark):
    texts = [None, "", " \n ", "A a", "<|endoftext|> <|ENDOFTEXT|>x", "it's IT'S", "É é É ΣΑΣ ß", "a b c\x1cd\x85e", "12 345,6", "a., b.. ,c. é, ². e\u0301., 5,. .,",
             "\U0001F600" * 3000, "longword" * 3000, "w " * 100000]
    check(documents_of(spark, list(enumerate(texts))))
    assert packing.pack_documents(documents_of(spark, []), FILE).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, packing.PIECE), min_size=1, max_size=80))
def test_dealing_keeps_every_piece_once(sizes):
    groups = packing.deal(np.array(sizes))
    assert sorted(i for g in groups for i in g) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in g) <= packing.WINDOW for g in groups)


def test_differencing_evens_out():
    groups = packing.difference(np.array([8, 7, 6, 5, 4]), 2)
    sums = sorted(sum([8, 7, 6, 5, 4][i] for i in g) for g in groups)
    assert sums == [14, 16]


def test_ids_of_random_texts():
    """Invented texts of letters with odd lower-case forms, marks and punctuation."""
    random, tokenizer, encode = Random(6), Tokenizer.from_file(FILE), packing.Encoder(FILE)
    assert encode.by_words
    texts = ["".join(random.choices("aB\u0130\u0301\u1e9e\u03a3.,'5 \n-", k=random.randint(1, 12))) for _ in range(5000)] + ["\u0130.", "\u0130,x"]
    for text, ids in zip(texts, encode(pa.array(texts))):
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID], repr(text)


def test_tokenizers_that_see_case_and_blanks():
    path = os.path.join(os.path.dirname(FILE), "byte_bpe_50k.json")
    encode, text = packing.Encoder(path), "Some  Text. some text"
    assert next(encode(pa.array([text]))).tolist() == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, packing.END_ID]
