"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over consecutive words that ignores some positions, so
a passage is still found where a few of its words were replaced.  Hashes of the
masked words of test items and documents are joined; around each hit the item
is laid over the document, and the stretch where most words agree is counted.
An item also counts as found where enough of all its words agree.  Masks can
miss short items, which therefore have seeds of consecutive words as well, so
short that one of them is always left whole.  Case and punctuation don't matter.

Test items are sent to the executors in blocks of at most ``BLOCK_WORDS``
words; documents are read once for each block and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import Words, mix, slices

#: Words that count (1) and words that are ignored (0).
MASKS = ("11101011011", "110110010111", "1110010100111")
#: Consecutive words that find short passages of long items, also with replaced words; what they meet is checked at once.
RUN = "11111"
#: Words on either side of such a run that are compared.
REACH = 10
#: Words that must agree, or all words of a shorter item.
LEAST_WORDS = 12
#: Share of agreeing words in the overlap.
LEAST_AGREEMENT = 0.8
#: Items of up to so many words have seeds of consecutive words; the masks practically never miss longer ones.
SHORT_ITEM = 50
#: Shorter items don't cost a document its place in the corpus: they may be everyday phrases.
LEAST_ITEM_WORDS = 5
BLOCK_WORDS = 1_000_000
#: Seeds that meet are compared in groups of this size, which bounds the memory.
_MATCHES = 1 << 15
_FILTER_BITS = 24


def _plain(column: str):
    return F.regexp_replace(F.lower(F.coalesce(column, F.lit(""))), r"[\p{Punct}]+", " ")


def _seeds(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and text of the masked words at every place where the mask fits."""
    starts, text = words.windows(len(mask))
    hashes = np.full(len(starts), int(mask, 2), dtype=np.uint64)
    for offset in (i for i, bit in enumerate(mask) if bit == "1"):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words.hashes[starts + offset]
    return mix(hashes), starts, text


def _needed(sizes: np.ndarray, least_agreement: float) -> np.ndarray:
    """Words that must agree in whole items of these sizes."""
    return np.ceil(least_agreement * sizes - 1e-9).astype(np.int64)


def _whole_run(sizes: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Consecutive words that agree somewhere in each item, however the ``needed`` agreeing words are spread."""
    return -(-needed // (sizes - needed + 1))


class _Items:
    """A block of test items: word hashes and sorted seeds."""

    def __init__(self, ids: list, texts: list[str], least_agreement: float, least_words: int):
        batch = pa.record_batch({"text": pa.array(texts, pa.string())})
        hashes, first, sizes, seeds, places, items = [], [], [], [], [], []
        words_before = items_before = 0
        self.runs = set()
        for part, words in slices([batch]):
            hashes.append(words.hashes)
            first.append(words.first + words_before)
            size = words.last - words.first
            sizes.append(size)
            runs = np.where(size <= SHORT_ITEM, _whole_run(size, _needed(size, least_agreement)), 0)
            self.runs |= {"1" * n for n in runs.tolist() if n}
            for mask in (*MASKS, *sorted({RUN, *("1" * n for n in np.unique(runs[runs > 0]).tolist())})):
                seed, start, item = _seeds(words, mask)
                if mask not in (*MASKS, RUN):
                    own = runs[item] == len(mask)
                    seed, start, item = seed[own], start[own], item[own]
                seeds.append(seed)
                places.append(start + words_before)
                items.append(item + items_before)
            words_before += len(words.hashes)
            items_before += part.num_rows
        self.ids, self.least_agreement, self.least_words = ids, least_agreement, least_words
        self.hashes, self.first, self.sizes = map(np.concatenate, (hashes, first, sizes))
        self.needed = _needed(self.sizes, least_agreement)
        seeds = np.concatenate(seeds)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.places, self.items = seeds[order], np.concatenate(places)[order], np.concatenate(items)[order]
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, words: Words) -> np.ndarray:
        """Distinct rows of (text, item, shift) where a seed of a text meets one of an item."""
        found = [np.empty((0, 3), dtype=np.int64)]
        for mask in (*MASKS, *sorted(self.runs | {RUN})):
            seed, start, text = _seeds(words, mask)
            maybe = np.flatnonzero(self.filter[seed >> np.uint64(64 - _FILTER_BITS)])
            seed, start, text = seed[maybe], start[maybe], text[maybe]
            low, high = np.searchsorted(self.seeds, seed), np.searchsorted(self.seeds, seed, side="right")
            ends = np.cumsum(high - low)
            total = int(ends[-1]) if len(ends) else 0
            for begin in range(0, total, _MATCHES):
                k = np.arange(begin, min(begin + _MATCHES, total))
                row = np.searchsorted(ends, k, side="right")
                match = high[row] - (ends[row] - k)
                met = np.stack([text[row], self.items[match], start[row] - self.places[match]], axis=1)
                if mask not in MASKS:
                    close = mask == RUN and self._agree_around(words, *met.T, self.places[match])
                    met = met[self._agree(words, *met.T) | close]
                found.append(np.unique(met, axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def _agree(self, words: Words, text: np.ndarray, item: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Whether enough words of each short item agree where it is laid over the text."""
        same = np.zeros(len(text), dtype=np.int64)
        for offset in range(int(self.sizes[item].max(initial=0))):
            place = self.first[item] + offset
            at = place + shift
            inside = (offset < self.sizes[item]) & (at >= words.first[text]) & (at < words.last[text])
            same[inside] += self.hashes[place[inside]] == words.hashes[at[inside]]
        return same >= self.needed[item]

    def _agree_around(self, words: Words, text: np.ndarray, item: np.ndarray, shift: np.ndarray, run: np.ndarray) -> np.ndarray:
        """Whether enough words agree close to each run, which starts at the item's word ``run``."""
        same = np.zeros(len(text), dtype=np.int64)
        for offset in range(-REACH, len(RUN) + REACH):
            place = run + offset
            at = place + shift
            inside = (place >= self.first[item]) & (place < self.first[item] + self.sizes[item]) & (at >= words.first[text]) & (at < words.last[text])
            same[inside] += self.hashes[place[inside]] == words.hashes[at[inside]]
        return same >= np.minimum(self.least_words, self.sizes[item])

    def overlap(self, words: Words, text: int, item: int, shift: int) -> tuple[int, int, int] | None:
        """Agreeing words, length and first word of the best stretch of the item, laid over the text, in which enough words agree.

        Where that stretch is too short, but enough words of the whole item agree, it is the whole item; else None.
        """
        low = max(self.first[item], words.first[text] - shift)
        high = min(self.first[item] + self.sizes[item], words.last[text] - shift)
        same = self.hashes[low:high] == words.hashes[low + shift : high + shift]
        # A stretch has enough agreeing words where the excess doesn't fall; for each end, the first such start is the best.
        excess = np.append(0, np.cumsum(same - self.least_agreement))
        starts = np.searchsorted(-np.minimum.accumulate(excess), -excess - 1e-9)
        counts = np.append(0, np.cumsum(same))
        end = int(np.argmax(counts - counts[starts]))
        agree = np.flatnonzero(same[starts[end] : end]) + starts[end]
        agreeing = len(agree)
        if agreeing and agreeing >= min(self.least_words, self.sizes[item]):
            start, end = int(agree[0]), int(agree[-1]) + 1
            return agreeing, end - start, int(low + shift + start - words.first[text])
        if same.sum() >= self.needed[item]:
            return int(same.sum()), int(high - low), int(low + shift - words.first[text])
        return None


def _finder(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for part, words in slices(batches):
            rows = []
            for text, item, shift in items.hits(words).tolist():
                if found := items.overlap(words, text, item, shift):
                    rows.append((text, items.ids[item], *found))
            text, ids, same, length, start = zip(*rows) if rows else ((),) * 5
            yield pa.record_batch({
                "doc_id": part.column("doc_id").take(pa.array(text, pa.int64())), "node": part.column("node").take(pa.array(text, pa.int64())),
                "item_id": pa.array(ids, pa.int64()), "n_same": pa.array(same, pa.int64()),
                "n_overlap": pa.array(length, pa.int64()), "first_word": pa.array(start, pa.int64())})

    return find


def _item_blocks(benchmark: DataFrame, block_words: int, least_item_words: int, *rule: float) -> Iterator[_Items]:
    ids, texts, held = [], [], 0
    for item_id, text in benchmark.select("item_id", _plain("text")).toLocalIterator():
        size = len(text.split())
        if size < least_item_words:
            continue
        if held and held + size > block_words:
            yield _Items(ids, texts, *rule)
            ids, texts, held = [], [], 0
        ids.append(item_id)
        texts.append(text)
        held += size
    if held:
        yield _Items(ids, texts, *rule)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS,
                       least_agreement: float = LEAST_AGREEMENT, block_words: int = BLOCK_WORDS,
                       least_item_words: int = 1) -> DataFrame:
    """One row per document and test item that overlap, with the longest overlap of the two.

    Returns ``doc_id``, ``node`` (hash of the document's text), ``item_id``,
    ``n_same`` (agreeing words), ``n_overlap`` (words of the stretch) and
    ``first_word`` (its place in the document).  Null and empty texts overlap
    with nothing.  An item of one to four words is found wherever exactly these
    words stand; ``least_item_words`` leaves out shorter items.  Repeated rows
    are one document.  Other columns are ignored.
    """
    spark = docs.sparkSession
    plain = docs.select("doc_id", F.xxhash64("text").alias("node"), _plain("text").alias("text"))
    schema = "doc_id long, node long, item_id long, n_same long, n_overlap long, first_word long"
    found = spark.createDataFrame([], schema)
    for items in _item_blocks(benchmark, block_words, least_item_words, least_agreement, least_words):
        shared = spark.sparkContext.broadcast(items)
        found = found.unionByName(plain.mapInArrow(_finder(shared), schema))
    best = F.max(F.struct("n_same", "n_overlap", (-F.col("first_word")).alias("before"))).alias("best")
    return found.groupBy("doc_id", "node", "item_id").agg(best).select(
        "doc_id", "node", "item_id", "best.n_same", "best.n_overlap", (-F.col("best.before")).alias("first_word"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_item_words: int = LEAST_ITEM_WORDS) -> DataFrame:
    """``docs`` without the documents that overlap with a test item of ``least_item_words`` or more; columns are unchanged."""
    found = benchmark_overlaps(docs, benchmark, least_item_words=least_item_words).select(F.col("doc_id").alias("_id"), F.col("node").alias("_node")).distinct()
    return docs.join(
        found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_node"]), "left_anti")
