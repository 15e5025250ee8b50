"""Removal of passages that repeat, word for word, across or within documents.

A window is ``WINDOW_WORDS`` consecutive words of one document.  Every word
that is covered by a window whose words also start earlier (in a document with
a smaller ``doc_id``, or earlier in the same one) is removed.

Comparing every window of a corpus moves many times its size.  So each window
is filed under one of its six-word sequences, chosen by content alone (that
with the least hash), and equal windows meet there:

1. Sequences found only once are dropped with all their windows.
2. The windows filed in one place form a context of up to 34 words.  A context
   that occurred before is removed whole.
3. Only for the first copy of each context, and only where its sequence has
   several contexts, are the single windows compared.

All groups are reduced to minima before they are shuffled, so a passage that a
third of the documents share is no burden to one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.store import stored
from marketlens.llm.words import Words, slices

WINDOW_WORDS = 20
KEY_WORDS = 6
_CHOICES = WINDOW_WORDS - KEY_WORDS + 1


def _least_of(values: np.ndarray, count: int) -> np.ndarray:
    """Minimum of each run of ``count`` consecutive values."""
    width = 1
    while 2 * width <= count:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (count - width)], values[count - width :]) if count > width else values


def _contexts(words: Words) -> tuple[np.ndarray, ...]:
    """For each filing place: text, hash of the key sequence, its word, first window and number of windows."""
    starts, text = words.windows(WINDOW_WORDS)
    if not len(starts):
        return text, np.empty(0, np.uint64), starts, starts, starts
    keys = words.window_hashes(np.arange(len(words.hashes) - KEY_WORDS + 1), KEY_WORDS)
    ranked = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    place = (_least_of(ranked, _CHOICES)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(text, prepend=-1))
    return text[new], keys[place[new]], place[new], starts[new], np.diff(new, append=len(starts))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, words in slices(batches):
        text, key, _, first, count = _contexts(words)
        yield pa.record_batch({
            "key": pa.array(key.view(np.int64)),
            "whole": pa.array(words.window_hashes(first, count + WINDOW_WORDS - 1).view(np.int64)),
            "place": pa.array((first - words.first[text]).astype(np.int32)),
            "doc": part.column("doc").take(pa.array(text)),
        })


def _listed(part: pa.RecordBatch, words: Words, column: str) -> np.ndarray:
    """The word numbers that the lists of places in ``column`` name."""
    places = part.column(column)
    of_text = np.repeat(np.arange(part.num_rows), np.diff(places.offsets.to_numpy()))
    return places.flatten().to_numpy() + words.first[of_text]


def _repeated_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, words in slices(batches):
        text, key, _, first, count = _contexts(words)
        wanted = np.isin(first, _listed(part, words, "places"))
        text, key, first, count = text[wanted], key[wanted], first[wanted], count[wanted]
        singles = np.where(np.isin(first, _listed(part, words, "varied")), count, 0)
        each = np.repeat(first - (np.cumsum(singles) - singles), singles) + np.arange(singles.sum())
        rows = pa.array(text)
        yield pa.record_batch({
            "key": pa.array(key.view(np.int64)),
            "whole": pa.array(words.window_hashes(first, count + WINDOW_WORDS - 1).view(np.int64)),
            "doc": part.column("doc").take(rows), "node": part.column("node").take(rows),
            "start": pa.array((first - words.first[text]).astype(np.int32)), "count": pa.array(count.astype(np.int32)),
            "windows": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(singles)).astype(np.int32),
                pa.array(words.window_hashes(each, WINDOW_WORDS).view(np.int64))),
        })


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, total, gone = [], [], []
        for text, starts, counts in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "counts"))):
            words = text.encode().split()
            total.append(len(words))
            if starts:
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, np.add(starts, counts) + WINDOW_WORDS - 1, -1)
                words = list(compress(words, np.cumsum(change[:-1]) == 0))
            gone.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "text": pa.array(kept, pa.string()),
            "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(gone, pa.int64())})


def _later(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``keys`` also occur at an earlier ``at``, and the first place of every key."""
    firsts = stored(rows.groupBy(*keys).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows")), "passage_firsts")
    return stored(rows.join(firsts.filter("rows > 1"), keys).filter("at <> first").select("at.*", "count"), "passage_copies"), firsts


def _places(keyed: DataFrame) -> DataFrame:
    """Where each document has contexts whose key sequence is repeated, and which of these have several contexts."""
    keys = stored(keyed.select("text", "doc").mapInArrow(_keys, "key long, whole long, place int, doc long"), "passage_keys")
    # Stored, so that the join shuffles both sides and Spark can split a very frequent key.
    repeated = stored(
        keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.min("whole").alias("low"), F.max("whole").alias("high"))
        .filter("rows > 1").select("key", (F.col("low") != F.col("high")).alias("several")), "passage_repeats")
    return keys.select("key", "place", "doc").join(repeated, "key").groupBy("doc").agg(
        F.collect_set("place").alias("places"), F.collect_set(F.when(F.col("several"), F.col("place"))).alias("varied"))


def _repeated_windows(keyed: DataFrame) -> DataFrame:
    """For each document the windows that also start earlier: ``starts`` and ``counts`` of consecutive ones."""
    contexts = stored(
        keyed.join(stored(_places(keyed), "passage_places"), "doc").select("doc", "node", "text", "places", "varied")
        .mapInArrow(_repeated_contexts, "key long, whole long, doc long, node int, start int, count int, windows array<long>"),
        "passage_contexts")
    at = F.struct("doc", "node", "start").alias("at")
    copies, firsts = _later(contexts.select("key", "whole", at, "count"), ["key", "whole"])
    single = stored(
        contexts.filter("size(windows) > 0").select("key", "whole", at, "windows").join(firsts, ["key", "whole"])
        .filter("at = first").select("key", "at", F.posexplode("windows").alias("i", "window")).distinct()
        .select("key", "window", F.struct("at.doc", "at.node", (F.col("at.start") + F.col("i")).alias("start")).alias("at"), F.lit(1).alias("count")),
        "passage_windows")
    windows, _ = _later(single, ["key", "window"])
    return (
        copies.unionByName(windows)
        .groupBy("doc", "node").agg(F.collect_list(F.struct("start", "count")).alias("gone"))
        .select("doc", "node", F.col("gone.start").alias("starts"), F.col("gone.count").alias("counts")))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, the kept words joined by one space as ``text``, ``n_words`` and ``n_removed`` per row.

    A null text has no words.  A null ``doc_id`` comes after all others.  Rows
    that repeat both ``doc_id`` and text are one document, written as often as
    it was read; rows that share only the ``doc_id`` are ordered by a hash of
    the text.  Other columns are ignored.

    Each step is written before the next one starts, so the disk holds the
    shuffle files of one step at a time.
    """
    keyed = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), F.hash("text").alias("node"))
    gone = stored(_repeated_windows(keyed), "passages")
    return keyed.join(gone, ["doc", "node"], "left").select("doc_id", "text", "starts", "counts").mapInArrow(
        _without, "doc_id long, text string, n_words long, n_removed long")
