"""The whole corpus pipeline on a small table, stage by stage."""

import os

import pytest

import corpus_pipeline

from .helpers import ODD, documents, labels, prose

# Made up: a sound text, a near copy of it, a benchmark item within a text, an address, and odd rows.
ITEM = prose(980, 30)
ROWS = [*ODD, (10, prose(10, 120)), (11, prose(10, 120) + " end"), (12, f"{prose(12, 60)} {ITEM} {prose(13, 60)}"), (13, f"{prose(14, 70)} write to jo@mail.example {prose(15, 30)}")]


@pytest.fixture()
def folder(spark, scratch):
    documents(spark, ROWS).write.parquet(f"{scratch}/documents.parquet")
    labels(spark).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        rows = found.collect()
        kept.append(sorted((r.doc_id for r in rows), key=lambda i: (i is None, i)))
        docs = spark.createDataFrame(rows, docs.schema)
    # Too short or empty texts go first; repeated rows of one id stay together.
    assert kept[0] == [4, 4, 6, 10, 11, 12, 13, None]
    assert kept[1] == [4, 4, 6, 10, 12, 13, None]
    assert kept[2] == kept[3] == [4, 4, 6, 10, 13, None]
    text = {r.doc_id: r.text for r in docs.collect()}
    assert "[email]" in text[13] and text[10] == dict(ROWS)[10]


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, folder).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_the_pipeline_packs_what_its_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {4, 6, 10, 13, None}
