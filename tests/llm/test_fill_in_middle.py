"""Fill-in-the-middle texts: exact round trips, and the index against plain offsets."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from marketlens.llm.fill_in_middle import BoundaryIndex, fill_in_middle, restored
from marketlens.llm.queries import MIDDLES_LAST_SQL, middles_last


def odd_texts() -> list[str | None]:
    draw = random.Random(5)
    kinds = ["abc ", "aé", "日本語", "😀", "a😀é語\n", "<PSM>"]
    mixed = ["".join(draw.choice(draw.choice(kinds)) for _ in range(draw.randrange(300))) for _ in range(120)]
    return [*mixed, None, "", "x", "😀", "<", "a<P>b", "a<S>", "<M>", "é" * 300_000 + "a" * 300_000 + "😀" * 100_000, mixed[0]]


def test_index_gives_every_boundary():
    for text in [t or "" for t in odd_texts()]:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        for block in (1 << 20, 64):
            if len(data) > 10_000 and block == 64:
                continue
            sizes = [len(c.encode()) for c in text]
            offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)
            index = BoundaryIndex(data, block)
            assert np.array_equal(index.offsets(np.arange(len(offsets))), offsets)
    assert len(BoundaryIndex(np.frombuffer(b"plain " * 10_000, dtype=np.uint8)).first) == 1


def test_texts_are_cut_and_restored(spark):
    rows = list(enumerate(odd_texts())) + [(None, "no id")]
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in rows], "doc_id long, text string, form string, n int").repartition(3)
    made = fill_in_middle(docs)
    found = made.select("*", restored(made["output"], made["form"]).alias("back")).collect()
    assert len(found) == len(rows)
    by_id = dict(rows)
    for r in found:
        text = by_id[r.doc_id] or ""
        if r.doc_id is None:
            assert r.back == text
            continue
        h = sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[8 * k : 8 * k + 8], 16) for k in range(4))
        low, high = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
            wanted = ("plain", None, None, text)
        elif h4 % 100 < 20:
            wanted = ("spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            wanted = ("psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == wanted
        assert (r.n, r.back) == (len(text), text)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digests_match_sql(spark, tmp_path):
    duckdb = pytest.importorskip("duckdb")
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string").coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{path}/*.parquet'")
    assert sorted(map(str, map(tuple, middles_last(spark, str(tmp_path)).collect()))) == sorted(map(str, con.sql(MIDDLES_LAST_SQL).fetchall()))
