"""Every stage of the corpus pipeline on odd rows beside ordinary ones, and on an empty table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from marketlens.sources.tables import read_table


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_takes_odd_rows(spark, name, stage):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plain = read_table(spark, base, "documents")
    long = " ".join(f"word{k}" for k in range(40_000))
    rows = spark.createDataFrame([(None, "a text without an id"), (-1, None), (-2, ""), (-3, long), (-3, long)], "doc_id long, text string")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in plain.schema if f.name not in ("doc_id", "text")]
    docs = plain.unionByName(rows.select("*", *others)).withColumn("node", F.lit("x")).withColumn("score", F.lit("y"))

    found = stage(spark, docs, base)
    last = name == STAGES[-1][0]
    assert found.columns == docs.columns + (["size", "taken"] if last else [])
    texts = {(r.doc_id, r.text) for r in found.select("doc_id", "text").collect()}
    assert texts
    if not last:  # the mix may leave any document out
        assert (None, "a text without an id") in texts and (-3, long) in texts
        assert texts & {(-1, None), (-2, "")}
    empty = stage(spark, docs.limit(0), base)
    assert empty.columns == found.columns and empty.isEmpty()
