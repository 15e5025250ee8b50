"""A training corpus from raw documents, in stages.

Each stage takes ``(spark, docs, tables)`` and returns the documents that go
on.  ``run`` writes the result of every stage, so a later stage never computes
an earlier one again.  All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.contamination import drop_contaminated
from marketlens.llm.mixing import taken_words
from marketlens.llm.near_duplicates import drop_near_duplicates
from marketlens.llm.queries import TOXIC_SCORE
from marketlens.llm.repeated_lines import remove_repeated_lines
from marketlens.llm.store import stored
from marketlens.llm.toxicity import fit_toxicity, score_toxicity
from marketlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = fit_toxicity(docs, read_table(spark, tables, "labels"))
    return score_toxicity(docs, model).filter(F.col("score") < TOXIC_SCORE).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without repeated runs of lines; one that loses all its lines goes."""
    cut = remove_repeated_lines(docs).filter("n_removed_lines = 0 or text <> ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return cut.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the mix takes, with ``size`` and ``taken`` in words.

    ``taken`` counts repeats.  Rows that repeat a document become one row,
    which stands for what the mix takes of all of them.
    """
    taken = taken_words(docs).groupBy(F.col("doc_id").alias("_id"), F.col("node").alias("_node")).agg(
        F.max("size").alias("_size"), F.sum("taken").alias("_taken")).filter("_taken > 0")
    found = docs.withColumn("_text", F.xxhash64("text")).join(
        taken, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_node")))
    columns = [c for c in docs.columns if c not in ("size", "taken")]
    return found.dropDuplicates(["_id", "_node"]).select(*columns, F.col("_size").alias("size"), F.col("_taken").alias("taken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_by_source),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The corpus made from the ``documents`` table in the folder ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus_{name}")
    return docs
