"""Exact document deduplication by recipes of content-defined chunks.

A text is cut where its content says so: at the first sentence or line end
after ``MIN_CHUNK`` characters, at the latest after ``MAX_CHUNK``.  Each
chunk gets a short identifier, its 64-bit hash.  A dictionary of all chunks
verifies the identifiers against SHA-256 digests, and chunks that share a hash
are numbered apart.  Documents are equal when their ordered identifier lists
are equal, so only identifiers are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.common import stored, text_of
from depotflow.sources.tables import read_table

MIN_CHUNK = 1024
MAX_CHUNK = 8192
CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?:(?<=[.!?\n])|\z)|.{{1,{MAX_CHUNK}}}"


def chunk_digests(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the SHA-256 of its text, and hash and digest of each chunk in order."""
    text = text_of()
    chunks = F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))
    return docs.select(
        "doc_id",
        F.sha2(text, 256).alias("text_sha256"),
        F.transform(chunks, lambda c: F.struct(F.xxhash64(c).alias("hash"), F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks"),
    )


def shared_hashes(digests: DataFrame) -> DataFrame:
    """Chunks whose 64-bit hash also belongs to another chunk, numbered from 0: hash, digest, number."""
    dictionary = digests.select(F.explode("chunks").alias("c")).select("c.hash", "c.digest").distinct()
    return (
        dictionary.groupBy("hash").agg(F.array_sort(F.collect_list("digest")).alias("digests"))
        .where(F.size("digests") > 1)
        .select("hash", F.posexplode("digests").alias("number", "digest"))
    )


def recipes(digests: DataFrame, shared: DataFrame) -> DataFrame:
    """Per document: doc_id, text_sha256 and recipe, the ordered list of verified chunk identifiers.

    An identifier is (hash, number); the number is 0 but for chunks in ``shared``.
    """
    numbers = (
        digests.select("doc_id", F.posexplode("chunks").alias("place", "c"))
        .select("doc_id", "place", "c.hash", "c.digest")
        .join(shared, ["hash", "digest"])
        .where(F.col("number") > 0)
        .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("place", "number"))).alias("numbers"))
    )
    return digests.join(numbers, "doc_id", "left").select(
        "doc_id", "text_sha256",
        F.struct(F.transform("chunks", lambda c: c["hash"]).alias("hashes"), "numbers").alias("recipe"),
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents with identical texts; the largest doc_id of a group stays.

    Takes doc_id and text; other columns are ignored.  Returns one row per
    input row: doc_id, keep_id, group_size, kept, text_sha256.  NULL counts as
    the empty text, and empty texts equal each other.  Rows that repeat a
    doc_id with the same text count separately and are kept or dropped alike.
    """
    digests = stored(chunk_digests(docs), "chunks")
    lists = recipes(digests, stored(shared_hashes(digests), "shared-hashes"))
    groups = lists.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    repeated = groups.where(F.col("group_size") > 1)
    return lists.join(repeated, "recipe", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("doc_id") == F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents under ``root``."""
    return exact_duplicates(read_table(spark, root, "documents"))


DOCUMENT_COPIES_SQL = """
WITH d AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
g AS (SELECT text, max(doc_id) AS keep_id, count(*) AS group_size FROM d GROUP BY text)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM d JOIN g USING (text)
"""
