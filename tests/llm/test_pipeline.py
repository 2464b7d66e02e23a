"""Tests that each pipeline stage is applied to the output of the previous stage."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.texts import documents


def test_empty_input_produces_no_pieces(spark, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
