"""Packing documents into training windows by multiway differencing.

Texts become token ids and are cut into pieces.  Documents longer than a
window fill windows of their own first.  A block of pieces is dealt to k windows by the Karmarkar-Karp method: every piece starts as a partition of k
windows of which one is filled, and the two partitions with the largest
imbalance are merged again and again, the fullest window of one onto the emptiest
of the other.  That leaves k nearly equal windows.  k starts at the least number
that could hold the block and rises as long as a window exceeds its capacity.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depotflow.llm.common import text_of
from depotflow.sources.tables import read_table

WINDOW = 2048
# The rest of a document that fills no window of its own is cut into pieces of at most this many tokens.
PIECE = 512
# Windows that are evened out together, and the tokens that are left free in each for their differences.
BLOCK_WINDOWS = 16
SLACK = 32
END_ID = 1
CACHED_WORDS = 1_000_000
SLICE_ROWS = 200
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def difference(sizes: np.ndarray, k: int) -> list[list[int]]:
    """Deal the items to ``k`` groups of nearly equal sums; returns the item numbers of each group.

    A heap entry holds the groups that differ from its lightest one, heaviest
    first, so small partitions stay small until they are merged.
    """
    heap = [(-int(size), i, [(int(size), [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        if len(a) + len(b) <= k:
            merged = a + b
        else:
            a, b = (groups + [(0, [])] * (k - len(groups)) for groups in (a, b))
            merged = [(x + y, i + j) for (x, i), (y, j) in zip(a, reversed(b))]
        merged.sort(key=lambda group: -group[0])
        if len(merged) == k:
            least = merged[-1][0]
            merged = [(x - least, i) for x, i in merged]
        heapq.heappush(heap, (-merged[0][0], serial, merged))
        serial += 1
    groups = [items for _, items in heap[0][2]] if heap else []
    return groups + [[] for _ in range(k - len(groups))]


def deal(sizes: np.ndarray) -> list[list[int]]:
    """Windows for one block of pieces: as few as hold it when dealt evenly."""
    k = max(1, -(-int(sizes.sum()) // WINDOW))
    while True:
        groups = difference(sizes, k)
        if max(int(sizes[items].sum()) for items in groups) <= WINDOW:
            return [items for items in groups if items]
        k += 1


class Encoder:
    """Token ids of texts.

    Where a tokenizer drops white space, ignores case and splits off full stops and commas, a text's ids are
    those of its words in order.  Each distinct word is then encoded once and its ids are kept.  Other
    tokenizers encode every text whole.
    """

    PROBE = "Some WORDS,  it's 12.5 words.\nÉté: (A.B.), x-Y.,"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.by_words = True
        whole = self.tokenizer.encode(self.PROBE, add_special_tokens=False).ids
        self.by_words = next(self(pa.array([self.PROBE]))).tolist() == [*whole, END_ID]

    def learn(self, words: list[str]) -> None:
        """Encode the words not known yet; full stops and commas behind one are tokens of their own."""
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known.clear()
        new = {}
        for word in words:
            if word not in self.known:
                stem = word.rstrip(".,")
                # Some letters end in a combining mark once they are in lower case, and a mark joins what follows.
                new[word] = (stem, word[len(stem):]) if stem.lower()[-1:].isalnum() else (word, "")
        parts = [part for part in dict.fromkeys(part for pair in new.values() for part in pair) if part not in self.known]
        for part, encoded in zip(parts, self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)):
            self.known[part] = np.array(encoded.ids, dtype="<u4").tobytes()
        for word, (stem, tail) in new.items():
            self.known[word] = self.known[stem] + self.known[tail]

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, with ``END_ID`` after them."""
        if not self.by_words:
            for encoded in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False):
                yield np.array([*encoded.ids, END_ID], dtype="<u4")
            return
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        # The tokenizer ignores case, but for its special tokens such as <|name|>.
        lower = pc.if_else(pc.match_substring(coded.dictionary, "<|"), coded.dictionary, pc.ascii_lower(coded.dictionary)).to_pylist()
        self.learn(lower)
        each = [self.known[word] for word in lower]
        ids = np.frombuffer(b"".join(each), dtype="<u4")
        sizes = np.fromiter(map(len, each), dtype=np.int64, count=len(each)) // 4
        starts = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        places = np.repeat(starts[codes] - ends[:-1], sizes[codes]) + np.arange(ends[-1])
        flat, bounds = ids[places], ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        for a, b in zip(bounds, bounds[1:]):
            yield np.append(flat[a:b], np.uint32(END_ID)).astype("<u4", copy=False)


ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """One encoder per worker process and tokenizer file, with the words it has seen."""
    if path not in ENCODERS:
        ENCODERS[path] = Encoder(path)
    return ENCODERS[path]


class Packer:
    """Collects pieces of documents and gives them windows, block by block."""

    def __init__(self, first_sequence: int):
        self.sequence = first_sequence
        self.rows: list[tuple] = []
        self.block: list[tuple[int, int, np.ndarray, int]] = []
        self.waiting = 0

    def place(self, pieces: list[tuple[int, int, np.ndarray, int]]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        start, room = 0, BLOCK_WINDOWS * (WINDOW - SLACK)
        while len(ids) - start >= WINDOW:
            self.place([(doc_id, start, ids[start:start + WINDOW], len(ids))])
            start += WINDOW
        while start < len(ids):
            piece = ids[start:start + min(PIECE, room - self.waiting)]
            self.block.append((doc_id, start, piece, len(ids)))
            self.waiting += len(piece)
            start += len(piece)
            if self.waiting == room:
                self.flush()

    def flush(self) -> None:
        if self.block:
            for items in deal(np.array([len(ids) for _, _, ids, _ in self.block])):
                self.place([self.block[i] for i in items])
        self.block, self.waiting = [], 0

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in NAMES]
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=NAMES)


NAMES = [field.split()[0] for field in SCHEMA.split(", ")]


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of all texts, cut into pieces and packed into windows of ``WINDOW`` tokens.

    Takes doc_id and text; other columns are ignored.  ``tokenizer`` is the path of
    a tokenizer file on every executor.  Returns one row per piece: doc_id, start
    in the document, length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset in that sequence.  Each document ends with ``END_ID``,
    so NULL and empty texts have that id alone.  Rows that repeat a doc_id are
    packed one by one.  Each task packs its own documents, without a shuffle.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, packer = encoder(tokenizer), Packer(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1))):
                    packer.add(doc_id, ids)
                yield packer.take()
        packer.flush()
        yield packer.take()

    return docs.select("doc_id", text_of().alias("text")).mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` packed with the tokenizer word_bpe_49k.json in $TOKENIZER_DIR."""
    pieces = pack_documents(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
