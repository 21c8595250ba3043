"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram that a text holds counts once, scaled by its naive Bayes log-count
ratio between toxic and clean texts, and a logistic regression weighs the scaled
features.  It is fitted on a bounded sample of labelled rows; scoring reads every
text whole, inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from depotflow.llm.common import text_of
from depotflow.sources.tables import read_table

ORDERS = (3, 4, 5)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# Most labelled rows that are used to fit the classifier.
MAX_TRAINING_ROWS = 6000


def ngram_buckets(text: str, seen: np.ndarray) -> np.ndarray:
    """The distinct hash buckets of a text's character n-grams, in lower case.

    ``seen`` is scratch space of ``BUCKETS`` integers: every n-gram writes its place
    there, and the one that finds its own place again stands for its bucket.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    rolled, found = codes, []
    for n in range(2, max(ORDERS) + 1):
        rolled = rolled[:-1] * np.uint32(0x01000193) + codes[n - 1:]
        if n in ORDERS:
            found.append(((rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    buckets = np.concatenate(found)
    places = np.arange(len(buckets), dtype=np.int32)
    seen[buckets] = places
    return buckets[seen[buckets] == places]


@F.pandas_udf(ArrayType(IntegerType()))
def bucket_lists(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    seen = np.zeros(BUCKETS, dtype=np.int32)
    for batch in texts:
        yield pd.Series([ngram_buckets(text, seen).astype(np.int32) for text in batch])


@dataclass(frozen=True)
class Classifier:
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """The probability that the column ``text`` is toxic, from 0 to 1; NULL counts as empty."""
        weights, bias = self.weights, self.bias

        def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            seen = np.zeros(BUCKETS, dtype=np.int32)
            for batch in texts:
                sums = np.array([weights[ngram_buckets(text, seen)].sum(dtype=np.float64) for text in batch], dtype=np.float64)
                yield pd.Series(1 / (1 + np.exp(-np.clip(sums + bias, -50, 50))))

        scores.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(scores, "double")(text_of())


def fit(lists: list[np.ndarray], toxic: np.ndarray, steps: int = 150, decay: float = 1e-4) -> Classifier:
    """Log-count ratios and logistic regression over lists of buckets.

    Without both labels in the rows, every text gets the share of toxic rows
    (smoothed towards clean) as its score.
    """
    y = toxic.astype(np.float64)
    if y.sum() in (0, len(y)):
        return Classifier(np.zeros(BUCKETS, dtype=np.float32), float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 1.5))))
    held_by, by_toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for buckets, label in zip(lists, y):
        held_by[buckets] += 1
        by_toxic[buckets] += label
    p, q = by_toxic + 1, held_by - by_toxic + 1
    # N-grams that toxic texts hold about as often as chance says carry no sign; they get the ratio 0.
    chance = held_by * y.mean()
    telling = np.abs(by_toxic - chance) > 3 * np.sqrt(chance) + 1
    ratio = np.where(telling, np.log((p / p.sum()) / (q / q.sum())), 0.0)
    kept = [buckets[telling[buckets]] for buckets in lists]
    flat, rows = np.concatenate(kept), np.repeat(np.arange(len(kept)), [len(x) for x in kept])
    values = ratio[flat]
    w, bias, step_w, step_b = np.zeros(BUCKETS), float(np.log(y.mean() / (1 - y.mean()))), np.zeros(BUCKETS), 0.0
    square_w, square_b = np.zeros(BUCKETS), 0.0
    for step in range(1, steps + 1):
        sums = np.bincount(rows, weights=values * w[flat], minlength=len(y)) + bias
        error = (1 / (1 + np.exp(-np.clip(sums, -50, 50))) - y) / len(y)
        slope = np.bincount(flat, weights=values * error[rows], minlength=BUCKETS) + decay * w
        step_w, step_b = 0.9 * step_w + 0.1 * slope, 0.9 * step_b + 0.1 * error.sum()
        square_w, square_b = 0.99 * square_w + 0.01 * slope**2, 0.99 * square_b + 0.01 * error.sum() ** 2
        rate, first, second = 0.01, 1 - 0.9**step, 1 - 0.99**step
        w -= rate * (step_w / first) / (np.sqrt(square_w / second) + 1e-8)
        bias -= rate * (step_b / first) / (np.sqrt(square_b / second) + 1e-8)
    return Classifier((w * ratio).astype(np.float32), float(bias))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Classifier:
    """Fit on at most ``max_rows`` labelled rows, the same ones each time.

    labels has doc_id and toxic (0 or 1; NULL rows are left out).  The sample is
    small enough to broadcast, and only its bucket lists reach the driver.
    """
    sample = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", bucket_lists(text_of()).alias("buckets"))
    table = rows.toArrow()
    lists = [row.values.to_numpy() for chunk in table["buckets"].chunks for row in chunk]
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    return fit([lists[i] for i in order], table["toxic"].to_numpy()[order])


def held_out() -> Column:
    """Whether a row is kept from training: a fifth of all rows, by doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents under ``root``, learned from labels of rows that are not held out."""
    docs = read_table(spark, root, "documents")
    classifier = train(docs, read_table(spark, root, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), classifier.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
