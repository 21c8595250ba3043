"""The corpus pipeline: each stage's decisions take effect on the next."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from depotflow.llm.common import stored

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stages(spark, scale):
    root = os.path.join(data_dir(), scale)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    documents = spark.read.parquet(f"{root}/documents.parquet").select("*", *[F.lit("own").alias(c) for c in ("size", "n_lines", "n_dropped", "version", "class_id", "score")])
    docs, counts = documents, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "test-stage")
        assert docs.columns == documents.columns
        counts.append(docs.count())
    toxic, lines, near, mixed = counts
    assert documents.count() > toxic == lines > near > 0 and mixed > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents(spark, tmp_path):
    root = os.path.join(data_dir(), "sf0.001")
    for table in ("documents", "labels"):
        spark.read.parquet(f"{root}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
