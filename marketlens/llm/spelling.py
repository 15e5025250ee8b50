"""Spelling variants of words: pairs that differ by one character, found by q-chunks.

Two words that differ by one inserted, deleted or replaced character share at
least one half.  The shorter word gives its two halves as chunks; the other one
gives its grams at all places where such a half may stand, which is the same
place or the next one.  Common beginnings and endings ("inter", "ation") would still bring very many words together.
Of the half that differs, one of two pieces is whole by the same argument,
so each chunk is joined together with a piece.  All pairs that meet are
verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.store import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_CHARS = 6
LEAST_COUNT = 5
#: A variant's form is at least so many times as frequent.
FORM_RATIO = 5
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in ``text``, with A to Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", _CAPITALS, _CAPITALS.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _keys(size: Column, shift: int) -> Column:
    """The four pairs of chunk and piece of a word of ``size`` characters, as they stand in ``word`` after a ``shift``."""
    half = F.floor(size / 2).cast("int")
    a, b = F.floor(half / 2).cast("int"), half + F.floor((size - half) / 2).cast("int")

    def part(start: Column | int, end: Column, moved: bool) -> Column:
        return F.substring("word", F.lit(start) + (1 + shift * moved), end - start)

    first, last = part(0, half, False), part(half, size, True)
    pairs = ((first, part(half, b, False)), (first, part(b, size, True)), (last, part(0, a, False)), (last, part(a, half, True)))
    return F.array(*(F.struct(F.lit(i).alias("which"), chunk.alias("chunk"), piece.alias("piece")) for i, (chunk, piece) in enumerate(pairs)))


def near_words(words: DataFrame) -> DataFrame:
    """Each two of the distinct ``words(word, n)`` that differ by one character, in both orders.

    Returns ``word``, ``n``, ``near`` and ``near_n``.  Words of fewer than four
    characters have no chunks and are left out.
    """
    size = F.length("word")
    words = words.filter(size >= 4)
    chunks = words.select("word", "n", size.alias("size"), F.inline(_keys(size, 0)))
    longer = words.filter(size >= 5).select("word", "n", (size - 1).alias("size"), F.inline(_keys(size - 1, 1)))
    grams = chunks.unionByName(longer).withColumnsRenamed({"word": "near", "n": "near_n"})
    met = chunks.join(grams, ["size", "which", "chunk", "piece"]).filter(
        ((F.length("near") > F.col("size")) | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    pairs = met.select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """``forms(word, form)`` followed to the last one; each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        now = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling_roots")
        roots = now.select("word", "root")
        if now.filter("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT,
                      form_ratio: float = FORM_RATIO) -> DataFrame:
    """The frequent words among ``words(word)``, one row per occurrence, and what each is a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  The
    form is the most frequent word that differs by one character, if it is
    ``form_ratio`` times as frequent, else null; of equally frequent ones it is the first in
    code-point order.  The root is the last of the form's forms, or the word
    itself.  Null words don't count; other columns are ignored.  ``least_chars``
    is at least 4.
    """
    if least_chars < 4:
        raise ValueError("words of fewer than four characters have no chunks")
    counted = stored(
        words.filter(F.length("word") >= least_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count),
        "word_counts")
    # The smallest negative count comes first, then the smallest word.
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    near = near_words(counted).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best)
    form_n = -F.col("best.order")
    frequent = form_n >= form_ratio * F.col("n")
    linked = stored(near.select("word", "n_near", F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, form_n).alias("form_n")), "spelling_forms")
    return (
        counted.join(linked, "word", "left").join(_roots(linked.filter("form is not null")), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
