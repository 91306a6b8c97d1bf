"""All stages one after the other, over tables with nulls and repeated rows."""

from __future__ import annotations

import os

import corpus_pipeline
from bursar.llm.secret_scan import find_secrets
from bursar.llm.textio import read_table, stored


def test_each_stage_keeps_what_it_should(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read_table(spark, path, "documents")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, path))
        if name != "packing":
            assert docs.columns == columns
            assert 0.5 * rows < docs.count() <= before.count()
        if name == "exact_duplicates":
            assert docs.count() == docs.selectExpr("coalesce(text, '')").distinct().count()
        if name == "secrets":
            assert docs.count() == before.count()
            assert not any(find_secrets(r["text"] or "") for r in docs.select("text").collect())
    ids = {r["doc_id"] for r in before.select("doc_id").collect()}
    assert {r["doc_id"] for r in docs.select("doc_id").collect()} == ids
