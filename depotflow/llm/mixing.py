"""Mixing sources to target weights by repeating documents.

Words are summed per source, each source gets a share of the mix by its weight,
and share over size is the source's repetition rate.  A document is taken
``floor(rate)`` times, and once more when a hash of its id and a seed falls below
the fraction that is left.  Of a few fixed seeds, each source uses the one whose
total comes nearest to its target, so small sources do not stray from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.llm.common import stored, text_of, words_of
from depotflow.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_RATE = 3.0
SEEDS = 32


def source_ranks(sources: DataFrame) -> DataFrame:
    """Number the sources from 0 in code-point order, NULL last, without sorting them in one task."""
    ordered = stored(
        sources.repartitionByRange(F.col("source").asc_nulls_last())
        .withColumn("part", F.spark_partition_id()),
        "sources",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    return ordered.withColumn("place", within).join(starts, "part").withColumn("rank", F.col("start") + F.col("place") - 1)


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_rate: float = MAX_RATE) -> DataFrame:
    """Add each source's target to (source, source_size).

    The total size is shared out by weight.  A target stops at ``max_rate``
    times its source's size, and what is over goes to the others by weight
    until no target is above its limit.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = stored(source_ranks(sources).select("source", "source_size", weight.alias("weight")), "source-weights")
    limit = F.col("source_size") * F.lit(max_rate)
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = limit <= F.col("weight") * level
        taken, open_weight = ranked.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        higher = (total - taken) / open_weight if open_weight else level
        if higher <= level:
            break
        level = higher
    return ranked.withColumn("target", F.least(limit, F.col("weight") * level)).drop("weight")


def extra_copy(seed: Column | int, fraction: Column) -> Column:
    """1 when the document's hash under ``seed`` falls below ``fraction``, else 0."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    draw = F.shiftrightunsigned(F.xxhash64(seed.cast("int"), F.col("doc_id")), 11) / F.lit(float(1 << 53))
    return (draw < fraction).cast("int")


def mix_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_rate: float = MAX_RATE) -> DataFrame:
    """Add source_size, target and copies to (doc_id, source, size), size being a document's words.

    A NULL source is a source of its own.  Sources without words have the
    target 0 and their documents are taken once, since that changes no total.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rates = source_targets(sources, weights, max_rate).withColumn("rate", rate)
    rates = stored(rates.withColumn("whole", F.floor("rate").cast("int")).withColumn("fraction", F.col("rate") - F.col("whole")), "rates")
    same = sizes["source"].eqNullSafe(rates["source"])
    dealt = sizes.join(rates, same).drop(rates["source"])
    totals = dealt.groupBy("source", "whole", "target", "source_size").agg(
        *[F.sum(F.col("size") * extra_copy(seed, F.col("fraction"))).alias(f"total{seed}") for seed in range(SEEDS)])
    misses = F.array(*[
        F.struct(F.abs(F.col("whole") * F.col("source_size") + F.col(f"total{seed}") - F.col("target")).alias("miss"), F.lit(seed).alias("seed"))
        for seed in range(SEEDS)])
    seeds = stored(totals.select("source", F.array_min(misses)["seed"].alias("seed")), "seeds")
    seeded = dealt.join(seeds, dealt["source"].eqNullSafe(seeds["source"])).drop(seeds["source"])
    copies = F.col("whole") + extra_copy(F.col("seed"), F.col("fraction"))
    return seeded.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and the number of words of each text; NULL has none."""
    return stored(docs.select("doc_id", "source", F.size(words_of(text_of())).cast("long").alias("size")), "sizes")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_rate: float = MAX_RATE) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as its source's rate says, with the columns of ``docs``.

    Empty documents stay once.  Rows that repeat a doc_id must be of one
    source; each of them is taken as often as that document.
    """
    plan = mix_plan(document_sizes(docs), weights, max_rate).select(F.col("doc_id").alias("id"), "copies").distinct()
    packed = docs.select(F.struct("*").alias("row"))
    chosen = packed.join(plan, F.col("row.doc_id").eqNullSafe(F.col("id")))
    return chosen.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix takes each document under ``root``: taken is its words times its copies."""
    plan = mix_plan(document_sizes(read_table(spark, root, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
