from __future__ import annotations

import os

import pytest

from corpus_pipeline import STAGES, run
from ledgerline.session import materialize

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")


def test_stages_keep_columns_and_never_grow(spark):
    data_dir = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        after = materialize(stage(spark, docs, data_dir), "stage")
        assert after.dtypes == docs.dtypes, name
        assert 0 < after.count() <= docs.count(), name
        docs = after
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {d for r in run(spark, data_dir).collect() for d in r.doc_ids} == left
