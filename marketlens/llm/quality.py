"""Quality rules whose thresholds follow each language and source.

Per-document measures are summarised in mergeable quantile sketches, one for
each language and source.  The sketches of small groups are replaced by the
merged sketch of their language, or of everything.  A document fails when a
measure lies above an upper quantile of its group: in most texts the measures
are 0, so only the tail tells what is usual for a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.store import stored

WINDOW_WORDS = 8
#: A group needs so many documents for thresholds of its own.
LEAST_DOCUMENTS = 200
#: The quantile of a group that is its threshold, for each measure.
QUANTILES = {"symbol_share": 0.9, "line_share": 0.99, "repeat_share": 0.99}
#: So small a share never fails, where hardly a text of the group has any.
TOLERANCE = 0.02
#: Size of the sketches; ranks are off by about 0.1 %, little enough for the 0.99 quantile.
SKETCH_SIZE = 4096
_BLANKS = r"[\x20\x09-\x0D]+"


def quality_measures(docs: DataFrame) -> DataFrame:
    """Counts for each row of ``docs(doc_id, text, lang, source)``; a null text has no words.

    ``word_chars`` are the characters in words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_lines`` the lines with a word, ``n_dup_lines`` those of
    them that equal an earlier line, and ``n_repeat_words`` the words in eight-word windows that the text
    holds at least twice.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = docs.select("doc_id", "lang", "source", text.alias("text")).select(
        "doc_id", "lang", "source", F.array_remove(F.split("text", _BLANKS, -1), "").alias("words"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"), lines.alias("lines"))
    # Arrays that a lambda reads are used twice in each step, so that Spark computes them once per row.
    hashed = words.select(
        "doc_id", "lang", "source", "n_symbols", F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    starts = F.when(F.size("hashes") >= WINDOW_WORDS, F.sequence(F.lit(1), F.size("hashes") - (WINDOW_WORDS - 1)))
    windows = hashed.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW_WORDS)))).drop("hashes")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn(
        "ordered", F.when(repeats, F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))).drop("windows")
    # Equal windows are neighbours now: each one that equals the one before or after it counts.
    n = F.size("ordered")
    pairs = F.zip_with(F.slice("ordered", 1, n - 1), F.slice("ordered", 2, n - 1), lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
    places = ordered.withColumn("places", F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))).drop("ordered")
    m = F.size("places")
    steps = F.zip_with(F.slice("places", 1, m - 1), F.slice("places", 2, m - 1), lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)))
    covered = F.when(m > 0, F.aggregate(steps, F.lit(WINDOW_WORDS), lambda total, step: total + step)).otherwise(0)
    return places.select(
        "doc_id", "lang", "source", *(F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")),
        covered.cast("long").alias("n_repeat_words"))


def _upper_fence(sketch: Column, measure: str) -> Column:
    return F.greatest(F.kll_sketch_get_quantile_double(sketch, F.lit(QUANTILES[measure])), F.lit(TOLERANCE))


def judge_quality(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The measures of each document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated
    windows.  Those documents don't shape the thresholds.  ``kept``: no
    measure exceeds the threshold of the document's language and source.  A
    null language or source is a group like any other; all rows stay.
    """
    measured = stored(quality_measures(docs), "quality_measures")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    words = F.greatest("n_words", F.lit(1))
    rated = (
        measured.withColumn("base_failed", failed)
        .withColumn("symbol_share", F.col("n_symbols") / F.greatest("word_chars", F.lit(1)))
        .withColumn("line_share", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))
        .withColumn("repeat_share", F.col("n_repeat_words") / words))
    merged = [F.kll_merge_agg_double(c, SKETCH_SIZE).alias(c) for c in QUANTILES]
    documents = F.sum("documents").alias("documents")
    groups = stored(
        rated.filter("not base_failed").groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("documents"), *(F.kll_sketch_agg_double(c, SKETCH_SIZE).alias(c) for c in QUANTILES)),
        "quality_sketches")
    languages = groups.groupBy("lang").agg(documents, *merged)
    overall = languages.agg(documents, *merged).withColumn("any", F.lit(0))

    def level(sketches: DataFrame, name: str, *keys: str) -> DataFrame:
        fences = F.struct(*(_upper_fence(F.col(c), c).alias(c) for c in QUANTILES))
        enough = F.lit(True) if name == "overall" else F.col("documents") >= least_documents
        return sketches.select(*(F.col(k).alias(f"{name}_{k}") for k in keys), F.when(enough, fences).alias(name))

    by_language, by_all = level(languages, "language", "lang"), level(overall, "overall", "any")
    fences = (
        level(groups, "own", "lang", "source")
        .join(by_language, F.col("own_lang").eqNullSafe(F.col("language_lang")), "left")
        .join(by_all, F.lit(0) == F.col("overall_any"), "left")
        .select("own_lang", "own_source", F.coalesce("own", "language", "overall").alias("fence")))
    judged = rated.join(fences, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left")
    within = [F.col(c) <= F.col("fence")[c] for c in QUANTILES]
    kept = ~F.col("base_failed")
    for measure in within:
        kept = kept & measure
    return judged.select(*rated.columns, F.coalesce(kept, F.lit(False)).alias("kept"))
