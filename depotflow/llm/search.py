"""Ranked lexical search: the best documents for each query by their shared terms.

Documents stay where they are: every task ranks its own ones for all queries,
and only the best of each task are compared.  Within a task, queries are answered term
at a time, rarest term first.  A document gets an accumulator when a term first
hits it.  Once the terms still to come cannot lift a new document to the score
that rank k has reached, no more accumulators are made, and the existing ones
are brought up to date exactly.  Scores use statistics of all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.llm.common import stored
from depotflow.sources.tables import read_table

TOP = 50
# Queries are answered in blocks of about this many bytes of text, each with one pass over the documents.
BLOCK_BYTES = 8 << 20
# Documents that one round of a task ranks together.
ROUND_DOCS = 1 << 14

# Byte to lower-case term byte, or a blank between terms: ASCII letters and digits and all bytes above ASCII.
TERM_BYTES = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c > 127 else 32 for c in range(256))

POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"
HITS = "query int, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


@dataclass(frozen=True)
class Queries:
    """A block of queries: their ids, and each one's distinct terms as places in ``vocabulary``."""

    ids: list[int]
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]


def query_blocks(queries: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Queries]:
    """Distinct queries (item_id, text) in blocks that fit into every task."""
    ids, terms, vocabulary, size = [], [], {}, 0
    wanted = queries.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    for row in wanted.toLocalIterator():
        ids.append(row.item_id)
        terms.append(np.array([vocabulary.setdefault(t, len(vocabulary)) for t in set(terms_of(bytes(row.text)))], dtype=np.int64))
        size += len(row.text)
        if size >= block_bytes:
            yield Queries(ids, terms, vocabulary)
            ids, terms, vocabulary, size = [], [], {}, 0
    if ids:
        yield Queries(ids, terms, vocabulary)


def posting_rows(vocabulary: dict[bytes, int]):
    """Per document: its number of terms, and how often it holds each term of the queries."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts, bounds = [], [], [], [0]
            for text in batch.column(1):
                words = terms_of(text.as_py())
                held = [(vocabulary[t], c) for t, c in Counter(words).items() if t in vocabulary]
                sizes.append(len(words))
                terms += [t for t, _ in held]
                counts += [c for _, c in held]
                bounds.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts)]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    return rows


def best(scores: np.ndarray, docs: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal scores by ascending document."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((docs[places], -scores[places]))][:k]


def hit_rows(queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The k best documents of a partition for each query."""
    rarest_first = [terms[np.argsort(-weights[terms], kind="stable")] for terms in queries]

    def ranked(docs: np.ndarray, sizes: np.ndarray, owners: np.ndarray, terms: np.ndarray, counts: np.ndarray, found: list) -> None:
        """Rank one round of documents and merge them into ``found``, the best (scores, docs) so far by query."""
        length = 50 + (50 * sizes * n_docs) // n_terms
        impact = (1_000_000_000 * counts) // (1000 * counts + 20 * length[owners])
        order = np.argsort(terms, kind="stable")
        owners, impact = owners[order], impact[order]
        starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        held = np.flatnonzero(starts[:-1] < starts[1:])
        bound = np.zeros(len(weights), dtype=np.int64)
        if len(held):
            bound[held] = np.maximum.reduceat(impact, starts[held])
        bound *= weights
        for q, order_of_terms in enumerate(rarest_first):
            present = order_of_terms[bound[order_of_terms] > 0]
            still = np.cumsum(bound[present][::-1])[::-1]
            scores, live = np.zeros(len(docs), dtype=np.int64), np.zeros(len(docs), dtype=bool)
            before, before_docs = found[q]
            least = int(before[-1]) if len(before) == k else 0
            growing = True
            for term, rest in zip(present, still):
                hit = slice(starts[term], starts[term + 1])
                where, gain = owners[hit], weights[term] * impact[hit]
                if growing:
                    partial = scores[live]
                    if len(partial) >= k:
                        least = max(least, int(np.partition(partial, len(partial) - k)[len(partial) - k]))
                    growing = rest >= least
                if not growing:
                    known = live[where]
                    where, gain = where[known], gain[known]
                else:
                    live[where] = True
                scores[where] += gain
            new = np.flatnonzero(live & (scores > 0))
            all_scores, all_docs = np.concatenate([before, scores[new]]), np.concatenate([before_docs, docs[new]])
            top = best(all_scores, all_docs, k)
            found[q] = all_scores[top], all_docs[top]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, dtype=np.int64)
        found = [(nothing, nothing)] * len(queries)
        for batch in batches:
            for first in range(0, batch.num_rows, ROUND_DOCS):
                part = batch.slice(first, ROUND_DOCS)
                terms, counts = part.column(2), part.column(3)
                owners = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy(zero_copy_only=False))
                ranked(part.column(0).to_numpy(), part.column(1).to_numpy(), owners,
                       terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64), found)
        sizes = [len(scores) for scores, _ in found]
        yield pa.record_batch(
            [pa.array(np.repeat(np.arange(len(queries)), sizes), pa.int32()), pa.array(np.concatenate([d for _, d in found] + [nothing])),
             pa.array(np.concatenate([s for s, _ in found] + [nothing]))], names=["query", "doc_id", "score"])

    return rows


def search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The k best documents for each query of a block: item_id, rank, doc_id, score."""
    spark = docs.sparkSession
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    postings = stored(texts.mapInArrow(posting_rows(queries.vocabulary), POSTINGS), "postings").where("n > 0")
    n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(queries.vocabulary), dtype=np.int64)
    for term, held_by in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = floor(1000 * log((2 * n_docs + 2) / (2 * held_by + 1)))
    # Few tasks with many documents each find high scores soon and return fewer rows in all.
    tasks = 4 * spark.sparkContext.defaultParallelism
    hits = postings.where("doc_id is not null").coalesce(tasks).mapInArrow(hit_rows(queries.terms, weights, n_docs, n_terms, k), HITS)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ids = F.broadcast(spark.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).join(ids, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The k documents with the highest scores above 0 for each query.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are
    ignored.  Returns item_id, rank (from 1), doc_id and score; equal scores
    rank by ascending doc_id.  A term counts once however often the query holds it.  NULL texts and
    texts without terms match nothing and don't count as documents.  Rows
    that repeat a doc_id are documents of their own.  Rows without a doc_id count in the
    statistics but are not returned.  Queries that repeat an item_id with another text are
    ranked one by one; equal ones once.  Without queries or documents the result is empty.
    """
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in query_blocks(queries):
        result = result.union(search_block(docs, block, k))
    return result


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The best matches of each benchmark item among all documents under ``root``."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


BENCHMARK_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY doc_id),
totals AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM sizes),
weights AS (SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, totals GROUP BY term, n_docs),
wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
scored AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * n_docs) // n_terms))))::BIGINT AS score
  FROM wanted JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals
  GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) <= 50
"""
