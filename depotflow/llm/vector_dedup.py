"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors of length one are projected on random Gaussian directions, and each
projection is cut into cells of equal width.  A table combines several
projections, so that close vectors often share a bucket of it and distant ones hardly
ever do; several tables make up for the misses.  Pairs in a common bucket are
compared by their exact cosine.  Large buckets are split into blocks, every two blocks
are compared in a task of their own, and tasks return sums per vector, so a large group
never becomes a row per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from depotflow.llm.common import stored
from depotflow.llm.components import components
from depotflow.sources.tables import read_table

THRESHOLD = 0.98
# A pair of cosine 0.98 (0.2 apart) shares no bucket with a probability of 2 in 10,000, closer pairs with less.
# Unrelated vectors share a given one with a probability of 5 in 10 million.
TABLES, PROJECTIONS, WIDTH = 40, 20, 2.0
# Vectors that one side of a comparison holds in memory.
BLOCK_VECTORS = 1 << 13
SLICE_ROWS = 1 << 11
ROW_STEP = 1 << 8

SIGNED = "vec_id long, copy binary, vector binary, buckets array<long>"
GROUP = ["bucket", "low", "high"]


@cache
def hash_family(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions and offsets for vectors of ``size`` components, and odd factors that combine the cells of a table."""
    random = np.random.default_rng([17, size])
    directions = random.standard_normal((size, TABLES * PROJECTIONS))
    offsets = random.uniform(0, WIDTH, TABLES * PROJECTIONS)
    factors = random.integers(1, 1 << 62, (TABLES, PROJECTIONS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return directions, offsets, factors


def units_of(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one in double precision."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


def buckets_of(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The bucket of each vector in each table; different labels never share one."""
    directions, offsets, factors = hash_family(vectors.shape[1])
    cells = np.floor((units_of(vectors) @ directions + offsets) / WIDTH).astype(np.int64).astype(np.uint64)
    keys = (cells.reshape(len(vectors), TABLES, PROJECTIONS) * factors).sum(axis=2, dtype=np.uint64)
    keys += labels[:, None] + np.arange(1, TABLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


def signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector with its bytes, their digest and its buckets; all NULL when it cannot be compared."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(first, SLICE_ROWS)
            ids, labels, lists = part.columns
            sizes = pc.fill_null(pc.if_else(labels.is_valid(), pc.list_value_length(lists), 0), 0).to_numpy(zero_copy_only=False)
            copies, data, buckets = ([None] * part.num_rows for _ in range(3))
            for size in set(sizes[sizes > 0].tolist()):
                places = np.flatnonzero(sizes == size)
                flat = lists.take(pa.array(places)).flatten()
                vectors = pc.fill_null(flat, float("nan")).to_numpy(zero_copy_only=False).reshape(-1, size) + 0.0
                usable = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
                places, vectors = places[usable], vectors[usable]
                marks = [hashlib.blake2b(labels[p].as_py().encode(), digest_size=8).digest() for p in places.tolist()]
                if marks:
                    keys = buckets_of(vectors, np.frombuffer(b"".join(marks), dtype="<u8"))
                    for p, vector, mark, row in zip(places.tolist(), vectors, marks, keys):
                        data[p] = vector.tobytes()
                        copies[p] = hashlib.blake2b(mark + data[p], digest_size=16).digest()
                        buckets[p] = row
            yield pa.record_batch(
                [ids.cast(pa.int64()), pa.array(copies, pa.binary()), pa.array(data, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                names=["vec_id", "copy", "vector", "buckets"])


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each group, from batches that are sorted by its keys."""
    parts, current = [], None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for first, last in zip([0, *changes], [*changes, batch.num_rows]):
            key = tuple(c[first] for c in columns)
            if key != current and parts:
                yield pa.Table.from_batches(parts)
                parts = []
            current = key
            parts.append(batch.slice(first, last - first))
    if parts:
        yield pa.Table.from_batches(parts)


def compared(group: pa.Table, kind: type, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a group: how many others it links to, and the first vector of its component there.

    Of two different blocks, only pairs across them count.  A pair that also shares a bucket of
    an earlier table is left to that one.
    """
    n = group.num_rows
    units = units_of(np.frombuffer(b"".join(group["vector"].to_pylist()), dtype=kind).reshape(n, -1))
    buckets = group["buckets"].combine_chunks().flatten().to_numpy().reshape(n, TABLES)[:, :group["table"][0].as_py()]
    copies, side = group["copies"].to_numpy(), group["side"].to_numpy()
    across = group["low"][0] != group["high"][0]
    links, root = np.zeros(n, dtype=np.int64), np.arange(n)
    for first in range(0, n, ROW_STEP):
        near = units[first:first + ROW_STEP] @ units[first:].T >= threshold
        for i, row in enumerate(near, first):
            js = first + np.flatnonzero(row)
            js = js[js > i]
            if across:
                js = js[side[js] != side[i]]
            js = js[~(buckets[js] == buckets[i]).any(axis=1)]
            if len(js):
                links[i] += copies[js].sum()
                links[js] += copies[i]
                roots = np.unique(np.append(root[js], root[i]))
                if len(roots) > 1:
                    renamed = np.arange(n)
                    renamed[roots] = roots[0]
                    root = renamed[root]
    return links, root


def link_rows(kind: type, threshold: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, GROUP):
            links, root = compared(group, kind, threshold)
            found = np.flatnonzero(links)
            names = group["copy"].combine_chunks()
            yield pa.record_batch([names.take(pa.array(found)), names.take(pa.array(root[found])), pa.array(links[found])], names=["copy", "linked_to", "links"])

    return rows


def dealt_blocks(classes: DataFrame) -> DataFrame:
    """Which class meets which in what task: bucket, table, copy and the two blocks that are compared."""
    bands = classes.select("copy", F.posexplode("buckets").alias("table", "bucket"))
    shared = bands.groupBy("bucket").agg(F.min("table").alias("table"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("copy")).alias("who")).where("n > 1")
    # Buckets with the same members need one comparison: the earliest table's.
    single = stored(shared.groupBy("n", "who").agg(F.min(F.struct("table", "bucket")).alias("b")).select("b.*", "n"), "vector-buckets")
    blocks = F.ceil(F.col("n") / BLOCK_VECTORS)
    return (
        bands.drop("table").join(single, "bucket")
        .withColumn("own", F.pmod(F.xxhash64("copy"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("bucket", "table", "copy", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                (F.col("own") > F.col("other")).cast("int").alias("side"))
    )


def comparable(vectors: DataFrame) -> tuple[Column, type]:
    """The embedding column as floats or doubles, and the matching type of its bytes."""
    if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType):
        return F.col("embedding"), np.float32
    return F.col("embedding").cast("array<double>"), np.float64


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors of equal label whose cosine is ``threshold`` or more.

    Takes vec_id, label and embedding; other columns are ignored.  Returns one row
    per input row: vec_id, n_links, the number of other vectors that it is linked to
    itself, component_id, the smallest vec_id that links lead to, and kept, true for that
    vector.  Vectors of different lengths have no links.  Neither have those that are NULL, empty or zero,
    hold a NULL or non-finite component or have no label.  Repeated rows are vectors
    of their own and linked to each other.
    """
    embedding, kind = comparable(vectors)
    signed = stored(vectors.select("vec_id", F.col("label").cast("string"), embedding).mapInArrow(signature_rows, SIGNED), "vectors")
    classes = stored(
        signed.where("copy is not null").groupBy("copy").agg(
            F.min("vec_id").alias("member"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("buckets").alias("buckets")),
        "vector-classes")
    met = dealt_blocks(classes).join(classes.drop("member"), "copy").repartition(*GROUP).sortWithinPartitions(*GROUP)
    links = stored(met.mapInArrow(link_rows(kind, threshold), "copy binary, linked_to binary, links long"), "vector-links")
    joined = components(links.select(F.col("copy").alias("a"), F.col("linked_to").alias("b"))).withColumnRenamed("node", "copy")
    members = classes.select("copy", "member", "copies")
    smallest = joined.join(members, "copy").groupBy("component").agg(F.min("member").alias("component_id"))
    linked = joined.join(smallest, "component").join(links.groupBy("copy").agg(F.sum("links").alias("links")), "copy")
    found = stored(members.join(linked, "copy", "left").select(
        "copy", F.coalesce("component_id", "member").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "vector-components")
    component = F.coalesce("component_id", "vec_id")
    return signed.select("vec_id", "copy").join(found, "copy", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all embeddings under ``root``."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
