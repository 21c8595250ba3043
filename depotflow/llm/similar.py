"""Joining documents by the Jaccard similarity of their five-word shingles.

Texts with equal words form a class, and classes are compared by one member.
MinHash bands put likely partners into common buckets.  Inside a bucket the
MinHash values of a pair are compared a few at a time: once the posterior
probability that the pair reaches the threshold falls below a tolerance, the
pair is dropped.  The rest are verified exactly on their shingles.  Large buckets
are split into blocks and every two blocks are compared in a task of their own, and
tasks return sums per document, so a large group never becomes a row per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.common import stored, text_of
from depotflow.llm.components import components
from depotflow.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A pair of similarity 0.8 shares no band with a probability of 3 in 100,000.
BANDS, BAND_ROWS = 20, 4
HASHES = BANDS * BAND_ROWS
STEP = 16
TOLERANCE = 1e-6
# Shingles that one side of a comparison holds in memory, about.
BLOCK_SHINGLES = 1 << 17
SLICE_ROWS = 200
# Bits of the filter that finds the documents whose shingles are needed.
FILTER_BITS = 1 << 26

# Byte to lower-case word character, or 0 between words: ASCII letters and digits and all bytes above ASCII.
LETTERS = np.array([ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c > 127 else 0 for c in range(256)], dtype=np.uint8)
BASE = 0x9E3779B97F4A7C15
ODD = (np.random.default_rng(7).integers(1, 1 << 62, SHINGLE_WORDS, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
SCALE = np.random.default_rng(8).integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFT = np.random.default_rng(9).integers(0, 1 << 32, HASHES, dtype=np.uint32)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Hashes the words and shingles of many texts at once."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def grow(self, size: int) -> None:
        """Powers of ``BASE`` and of its inverse, by which a word's hash does not depend on its place."""
        if len(self.up) < size:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words, and where each text's words begin (one more entry at the end)."""
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
        first, last = int(offsets[0]), int(offsets[-1])
        if first == last:
            return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
        letters = LETTERS[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first:last]]
        bounds = (offsets - first).astype(np.int64)
        inside = letters != 0
        edge = np.zeros(len(letters) + 1, dtype=bool)
        edge[bounds] = True
        begin = inside & (np.concatenate([[True], ~inside[:-1]]) | edge[:-1])
        end = inside & (np.concatenate([~inside[1:], [True]]) | edge[1:])
        begins, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        self.grow(len(letters) + 1)
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(letters * self.up[:len(letters)], dtype=np.uint64)])
        return mix((sums[ends] - sums[begins]) * self.down[begins]), np.searchsorted(begins, bounds)


def shingles_of(words: np.ndarray) -> np.ndarray:
    """A hash for each run of five words; a shorter text is one shingle."""
    if len(words) == 0:
        return words
    runs = max(1, len(words) - SHINGLE_WORDS + 1)
    return mix(sum(words[i:i + runs] * ODD[i] for i in range(min(SHINGLE_WORDS, len(words)))))


def signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(first, SLICE_ROWS)
            words, bounds = shingler.words(part.column(1))
            each = [words[a:b] for a, b in zip(bounds, bounds[1:])]
            shingles = [shingles_of(w) for w in each]
            sizes = np.array([len(s) for s in shingles])
            full = np.flatnonzero(sizes)
            signatures = np.zeros((len(each), HASHES), dtype="<u4")
            if len(full):
                flat = (np.concatenate(shingles) >> np.uint64(32)).astype(np.uint32)
                starts = (np.cumsum(sizes) - sizes)[full]
                for k in range(HASHES):
                    signatures[full, k] = np.minimum.reduceat(flat * SCALE[k] + SHIFT[k], starts)
            digests = [hashlib.blake2b(w.tobytes(), digest_size=16).digest() for w in each]
            yield pa.record_batch(
                [part.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array([s.tobytes() for s in signatures], pa.binary())],
                names=["doc_id", "words", "size", "signature"])


def set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(first, SLICE_ROWS)
            words, bounds = shingler.words(part.column(1))
            sets = [np.unique(shingles_of(words[a:b])).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch([part.column(0), pa.array(sets, pa.binary())], names=["member", "shingles"])


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """After how many MinHash values a pair needs how many matches to stay.

    With a uniform prior, the similarity after m matches in n has the posterior
    Beta(m + 1, n - m + 1), whose tail above the threshold is a binomial sum.
    """
    def tail(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return [(n, next(m for m in range(n + 1) if tail(m, n) >= tolerance)) for n in range(STEP, HASHES + 1, STEP)]


def linked(sets: list[np.ndarray], signatures: np.ndarray, sides: np.ndarray | None, band: int, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each member of a bucket, its later partners that reach the threshold.

    With ``sides``, partners are on the other side.  A pair that also shares an earlier band is left to that band's bucket.
    """
    sizes, needed = np.array([len(s) for s in sets]), least_matches(threshold)
    _, local = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(local, np.cumsum(sizes)[:-1])
    mark = np.zeros(local.max() + 1, dtype=bool)
    for i in range(len(sets) - 1):
        js = np.arange(i + 1, len(sets))
        if sides is not None:
            js = js[sides[js] != sides[i]]
        js = js[np.minimum(sizes[js], sizes[i]) >= threshold * np.maximum(sizes[js], sizes[i]) - 1e-9]
        earlier = (signatures[js, :band * BAND_ROWS] == signatures[i, :band * BAND_ROWS]).reshape(len(js), band, BAND_ROWS)
        js = js[~earlier.all(axis=2).any(axis=1)]
        matches = np.zeros(len(js), dtype=np.int64)
        for n, least in needed:
            matches += (signatures[js, n - STEP:n] == signatures[i, n - STEP:n]).sum(axis=1)
            js, matches = js[matches >= least], matches[matches >= least]
        if len(js):
            mark[own[i]] = True
            shared = np.array([np.count_nonzero(mark[own[j]]) for j in js])
            mark[own[i]] = False
            js = js[shared >= threshold * (sizes[js] + sizes[i] - shared) - 1e-9]
            if len(js):
                yield i, js


def link_rows(threshold: float):
    """Compares the members of each group: rows must come sorted by group."""
    def compare(members: list[dict]) -> Iterator[tuple[int, int, int]]:
        sets = [np.frombuffer(m["shingles"], dtype=np.uint64) for m in members]
        signatures = np.array([np.frombuffer(m["signature"], dtype="<u4") for m in members])
        copies, links, root = [m["copies"] for m in members], [0] * len(members), list(range(len(members)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        first = members[0]
        sides = np.array([m["side"] for m in members]) if first["low"] != first["high"] else None
        for i, js in linked(sets, signatures, sides, first["band"], threshold):
            for j in js.tolist():
                links[i] += copies[j]
                links[j] += copies[i]
                root[top(j)] = top(i)
        return ((m["member"], members[top(i)]["member"], links[i]) for i, m in enumerate(members) if links[i])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members = None, []

        def result() -> pa.RecordBatch:
            columns = list(zip(*compare(members))) if len(members) > 1 else []
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns or [()] * 3], names=["member", "linked_to", "links"])

        for batch in batches:
            for row in batch.to_pylist():
                key = (row["bucket"], row["low"], row["high"])
                if key != group:
                    yield result()
                    group, members = key, []
                members.append(row)
        yield result()

    return rows


def likely_members(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is among ``members``, and a few others.

    One bit per hashed member marks them.  The bits are broadcast, 64 to a row and so a
    million rows at most, and the texts stay where they are.
    """
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    bit = lambda column: F.call_function("shiftleft", F.lit(1).cast("long"), (slot(column) % 64).cast("int"))
    marks = members.groupBy(F.shiftright(slot("member"), 6).alias("word")).agg(F.bit_or(bit("member")).alias("bits"))
    return texts.join(F.broadcast(marks), F.shiftright(slot("doc_id"), 6) == F.col("word")).where(
        F.col("bits").bitwiseAND(bit("doc_id")) != 0).select(texts.columns)


def similar_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Link texts whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Takes doc_id and text; other columns are ignored.  Returns one row per
    input row: doc_id, class_id, the smallest doc_id that links lead to, and
    n_links, the number of other documents it is linked to itself.  Case and
    punctuation don't count; texts with the same words are linked.  Texts of one to
    four words are one shingle.  NULL and texts without words have no links.
    """
    texts = docs.select("doc_id", text_of().alias("text"))
    signed = stored(texts.mapInArrow(signature_rows, "doc_id long, words binary, size long, signature binary"), "signatures")
    classes = stored(
        signed.where("size > 0").groupBy("words").agg(
            F.min("doc_id").alias("member"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("signature").alias("signature")),
        "classes")
    width = 4 * BAND_ROWS
    keys = F.array(*[F.xxhash64(F.lit(band), F.substring("signature", band * width + 1, width)) for band in range(BANDS)])
    bands = classes.select("member", "size", F.posexplode(keys).alias("band", "bucket"))
    buckets = bands.groupBy("bucket").agg(
        F.min("band").alias("band"), F.count("*").alias("n"), F.sum("size").alias("load"), F.bit_xor(F.xxhash64("member")).alias("who")).where("n > 1")
    # Buckets with the same members need one comparison: the earliest band's.
    single = buckets.groupBy("n", "who").agg(F.min(F.struct("band", "bucket", "load")).alias("b")).select("b.*")
    blocks = F.ceil(F.col("load") / BLOCK_SHINGLES)
    dealt = (
        bands.drop("band").join(single, "bucket")
        .withColumn("own", F.pmod(F.xxhash64("member"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("bucket", "band", "member", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                (F.col("own") > F.col("other")).cast("int").alias("side"))
    )
    dealt = stored(dealt, "buckets")
    sets = likely_members(texts, dealt).mapInArrow(set_rows, "member long, shingles binary")
    members = stored(sets.join(classes.select("member", "copies", "signature"), "member"), "members")
    group = ["bucket", "low", "high"]
    links = stored(
        dealt.join(members, "member").repartition(*group).sortWithinPartitions(*group)
        .mapInArrow(link_rows(threshold), "member long, linked_to long, links long"), "links")
    joined = components(links.select(F.col("member").alias("a"), F.col("linked_to").alias("b")))
    counted = links.groupBy("member").agg(F.sum("links").alias("links")).join(joined, F.col("member") == F.col("node"), "left")
    found = classes.select("words", "member", "copies").join(counted.select("member", "links", "component"), "member", "left")
    return signed.select("doc_id", F.when(F.col("size") > 0, F.col("words")).alias("words")).join(found, "words", "left").select(
        "doc_id", F.coalesce("component", "member", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicates among all documents under ``root``."""
    return similar_classes(read_table(spark, root, "documents"))
