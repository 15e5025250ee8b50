"""The text operators over the tables in a folder, with production parameters.

Every function takes ``(spark, base)``, where ``base`` is that folder, and reads the whole ``documents``
table; the operators' modules say what each of them does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    contamination, credentials, fill_in_middle, license_scan, mixing, near_duplicates, quality, repeated_lines, repeated_passages,
    surrogates, token_counts, toxicity)
from marketlens.sources.tables import read_table

#: Scores from here on are called toxic.
TOXIC_SCORE = 0.7


def _sha256(text) -> F.Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def personal_data_surrogates(spark: SparkSession, base: str, key: str = "replace this key") -> DataFrame:
    """Documents with consistent surrogates in place of personal data; pass a secret ``key`` of your own."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Documents without runs of three or more lines that occurred before."""
    return repeated_lines.remove_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Per document the secrets found: counts and a digest of the strong ones, and where all of them stand."""
    found = credentials.credential_spans(read_table(spark, base, "documents"))
    strong = F.filter("spans", lambda s: s["strong"])

    def count(kind: str) -> F.Column:
        return F.size(F.filter(strong, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, credentials.STRONG), _sha256(credentials.span_text(strong)).alias("base_sha256"), credentials.span_text(F.col("spans")).alias("spans"))


def documents_without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Per document the number of words, of those removed as repeated, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per document its quality measures and whether it is kept."""
    return quality.judge_quality(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source")


def near_duplicates_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document its class of near duplicates and its number of similar texts."""
    return near_duplicates.near_duplicate_classes(read_table(spark, base, "documents")).drop("node")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per document how many of its words the training mix takes."""
    return mixing.taken_words(read_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per document a toxicity score; a third of the ids is held out from training, to measure the model on."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, base, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def tokens_per_document(spark: SparkSession, base: str) -> DataFrame:
    """Per document its bytes and tokens, and whether it exceeds 1,024 tokens."""
    return token_counts.token_counts(read_table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the overlap."""
    return contamination.benchmark_overlaps(
        read_table(spark, base, "documents"), read_table(spark, base, "benchmark")).drop("node")


def license_labels(spark: SparkSession, base: str) -> DataFrame:
    """Per document the general notices (``base_labels``), all license labels, and how sure the surest detection is."""
    found = license_scan.license_detections(read_table(spark, base, "documents")).withColumn("notices", F.filter("detections", lambda d: d["notice"]))

    def labels(detections: str) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(detections)["label"])), ",")

    starts = F.col("notices")["start"]
    return found.select(
        "doc_id", "n_words", F.size("notices").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("notices").alias("base_labels"), labels("detections").alias("labels"),
        F.coalesce(F.array_max(F.col("detections")["confidence"]), F.lit(0.0)).alias("score"))


def middles_last(spark: SparkSession, base: str) -> DataFrame:
    """Per document the form and the cuts of its fill-in-the-middle text, with digests of that text and of the one restored from it."""
    moved = fill_in_middle.fill_in_middle(read_table(spark, base, "documents"))
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", _sha256("output").alias("output_sha256"), _sha256(restored).alias("restored_sha256"))


#: ``middles_last`` in SQL.
MIDDLES_LAST_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n, sha256('1:' || doc_id) AS h FROM documents
), numbers AS (
    SELECT *, ('0x' || h[1:8])::BIGINT % (n + 1) AS a, ('0x' || h[9:16])::BIGINT % (n + 1) AS b,
           ('0x' || h[17:24])::BIGINT % 100 AS c, ('0x' || h[25:32])::BIGINT % 100 AS d FROM drawn
), formed AS (
    SELECT doc_id, text, n, least(a, b) AS low, greatest(a, b) AS high,
           CASE WHEN n = 0 OR c >= 90 OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>') THEN 'plain'
                WHEN d < 20 THEN 'spm' ELSE 'psm' END AS form FROM numbers
), parts AS (
    SELECT *, substring(text, 1, low) AS prefix, substring(text, low + 1, high - low) AS middle, substring(text, high + 1) AS suffix FROM formed
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN low END AS prefix_chars, CASE WHEN form <> 'plain' THEN high - low END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts"""
