"""Near-duplicate documents: a Jaccard join on five-word shingles with Bayesian pruning.

Two different texts are linked when their sets of shingles have a Jaccard
similarity of at least ``threshold``.  Candidates share a band of MinHash
values.  The values of a pair are then compared a few at a time, and the pair
is dropped as soon as the posterior probability of reaching the threshold
falls below ``tolerance``.  The groups that hold all surviving pairs are
compared exactly.

Equal texts are compared once.  Large groups are cut into blocks and every
pair of blocks is a group of its own, so no pair is lost, no task holds an
unbounded group, and pairs are counted where they are found, never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.store import connected_components, stored
from marketlens.llm.words import Words, mix, range_hash, slices

SHINGLE_WORDS = 5
#: MinHash values of a text; ``band_shape`` cuts them into bands.
SIGNATURE_VALUES = 240
#: Highest probability that a pair at the threshold shares no band.
MISSED = 6e-6
#: MinHash values kept for the incremental comparison, one byte each.
COMPARED_VALUES = 128
COMPARED_AT_ONCE = 16
#: Documents of one group that one task compares with each other.
BLOCK_ROWS = 2048
#: Bytes of text of one group that one task compares with each other.
BLOCK_BYTES = 16_000_000

_draws = np.random.default_rng(11)
_FACTORS = _draws.integers(0, 1 << 31, SIGNATURE_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draws.integers(0, 1 << 32, SIGNATURE_VALUES, dtype=np.uint32)


@lru_cache(maxsize=8)
def band_shape(threshold: float) -> tuple[int, int]:
    """Values in a band and number of bands: the longest bands that still miss at most ``MISSED`` of the pairs at ``threshold``."""
    found = None
    for values in range(1, SIGNATURE_VALUES + 1):
        shared = min(threshold**values, 1 - 1e-9)
        bands = math.ceil(math.log(MISSED) / math.log1p(-shared)) if shared > 1e-9 else SIGNATURE_VALUES + 1
        if values * bands <= SIGNATURE_VALUES:
            found = values, bands
    if found is None:
        raise ValueError(f"threshold {threshold} is too low for {SIGNATURE_VALUES} MinHash values")
    return found


def shingle_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the text of each; a text of one to four words is one shingle."""
    starts, text = words.windows(SHINGLE_WORDS)
    short = np.flatnonzero((words.last > words.first) & (words.last - words.first < SHINGLE_WORDS))
    hashes = np.concatenate([words.window_hashes(starts, SHINGLE_WORDS), range_hash(words.hashes, words.first[short], words.last[short])])
    text = np.concatenate([text, short])
    order = np.argsort(text, kind="stable")
    return hashes[order], text[order]


def _signatures(threshold: float):
    band_values, n_bands = band_shape(threshold)
    banded = band_values * n_bands

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in slices(batches):
            hashes, text = shingle_hashes(words)
            if not len(text):
                continue
            base = (hashes >> np.uint64(32)).astype(np.uint32)
            found, begins = np.unique(text, return_index=True)
            least = np.empty((len(found), max(banded, COMPARED_VALUES)), dtype=np.uint32)
            for k in range(least.shape[1]):
                least[:, k] = np.minimum.reduceat(base * _FACTORS[k] + _SHIFTS[k], begins)
            bands = np.zeros((len(found), n_bands), dtype=np.uint64) + np.arange(1, n_bands + 1, dtype=np.uint64)
            for k in range(band_values):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + least[:, k:banded:band_values])
            sketch = (least[:, :COMPARED_VALUES] >> np.uint32(9)).astype(np.uint8)
            yield pa.record_batch({
                "node": part.column("node").take(pa.array(found)),
                "sketch": pa.array([row.tobytes() for row in sketch], pa.binary()),
                "bands": pa.ListArray.from_arrays(
                    np.arange(0, bands.size + 1, n_bands, dtype=np.int32), pa.array(bands.ravel().view(np.int64))),
            })

    return sketches


@lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """Fewest equal values, after each further ``COMPARED_AT_ONCE``, at which a pair stays.

    The prior of the similarity s is uniform.  One-byte values also agree by
    chance, so each is equal with probability s + (1 - s) / 256.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    equal = s + (1 - s) / 256
    least = []
    for n in range(COMPARED_AT_ONCE, COMPARED_VALUES + 1, COMPARED_AT_ONCE):
        for m in range(n + 1):
            log = m * np.log(equal) + (n - m) * np.log1p(-equal)
            weight = np.exp(log - log.max())
            if weight[s >= threshold].sum() >= tolerance * weight.sum():
                break
        least.append(m)
    return tuple(least)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``keys``; a group is never split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        differs = np.zeros(table.num_rows - 1, dtype=bool)
        for key in keys:
            values = table.column(key).to_numpy()
            differs |= values[1:] != values[:-1]
        ends = np.flatnonzero(differs) + 1
        if len(ends):
            yield table.slice(0, ends[-1])
            held = table.slice(ends[-1]).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position connected with each of ``count`` positions by the given pairs."""
    root = np.arange(count)
    while True:
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _group_numbers(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def _prune(threshold: float, tolerance: float):
    least = least_matches(threshold, tolerance)

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, ["band", "low", "high"]):
            group = _group_numbers(table, ["band", "low", "high"])
            block = table.column("block").to_numpy()
            across = table.column("low").to_numpy() != table.column("high").to_numpy()
            node = table.column("node").to_numpy()
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(-1, COMPARED_VALUES)
            left, right = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
            first, apart = np.arange(len(group)), 0
            while len(first):  # all pairs that lie `apart` rows from each other in one group
                apart += 1
                first = first[first + apart < len(group)]
                first = first[group[first] == group[first + apart]]
                i = first[~across[first] | (block[first] != block[first + apart])]
                equal = np.zeros(len(i), dtype=np.int64)
                for step, enough in enumerate(least):
                    values = slice(step * COMPARED_AT_ONCE, (step + 1) * COMPARED_AT_ONCE)
                    equal += (sketch[i, values] == sketch[i + apart, values]).sum(axis=1)
                    stay = equal >= enough
                    i, equal = i[stay], equal[stay]
                left.append(i)
                right.append(i + apart)
            root = _roots(len(group), np.concatenate(left), np.concatenate(right))
            moved = np.flatnonzero(root != np.arange(len(root)))
            pairs = np.unique(np.stack([node[moved], node[root[moved]]]), axis=1)
            yield pa.record_batch({"node": pa.array(pairs[0]), "root": pa.array(pairs[1])})

    return edges


def _verify(threshold: float):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, ["family", "low", "high"]):
            group = _group_numbers(table, ["family", "low", "high"])
            bounds = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
            for start, end in zip(bounds[:-1], bounds[1:]):
                rows = table.slice(start, end - start)
                node, keep = np.unique(rows.column("node").to_numpy(), return_index=True)
                rows = rows.take(pa.array(keep))
                block = rows.column("block").to_numpy()
                similar = _similar(rows, threshold)
                if rows.column("low")[0].as_py() != rows.column("high")[0].as_py():
                    similar &= block[:, None] != block[None, :]
                left, right = np.nonzero(np.triu(similar, 1))
                yield pa.record_batch({
                    "node": pa.array(node), "root": pa.array(node[_roots(len(node), left, right)]),
                    "links": pa.array(similar.sum(axis=1).astype(np.int64)),
                })

    return links


def _similar(rows: pa.Table, threshold: float) -> np.ndarray:
    """Which pairs of texts reach the threshold, by the exact sizes of their common and joint shingle sets."""
    sets, done = [], 0
    for part, words in slices(rows.select(["text"]).combine_chunks().to_batches()):
        hashes, text = shingle_hashes(words)
        sets += [np.unique(hashes[a:b]) for a, b in zip(*(np.searchsorted(text, np.arange(part.num_rows) + k) for k in (0, 1)))]
    sizes = np.array([len(x) for x in sets])
    shingles, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    # A shingle of one text is in no common set, so only the others get a column.
    number = np.cumsum(np.bincount(column, minlength=len(shingles)) > 1) - 1
    shared = np.bincount(column, minlength=len(shingles))[column] > 1
    row, column = row[shared], number[column[shared]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    while done < len(column):
        stop = np.searchsorted(column, column[done] + width)
        there = np.zeros((len(sets), width), dtype=np.float32)
        there[row[done:stop], column[done:stop] - column[done]] = 1
        common += there @ there.T
        done = stop
    similar = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(similar, False)
    return similar


def in_blocks(rows: DataFrame, key: str, block_rows: int, filled: Column | None = None) -> DataFrame:
    """Rows of groups of two or more, with the pair of blocks ``low``, ``high`` they are compared in.

    A group of up to ``block_rows`` is one block, unless its rows need more
    room: ``filled`` is the part of a block that a row takes by its size.  Each
    row of a larger group goes to every pair of blocks that holds its own ``block``.
    """
    room = F.lit(0.0) if filled is None else F.sum(filled)
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), room.alias("room")).filter("rows > 1")
    blocks = F.ceil(F.greatest(F.col("rows") / block_rows, F.least("room", F.col("rows").cast("double")))).cast("int")
    return (
        rows.join(sizes, key)
        .withColumn("block", F.pmod(F.xxhash64("node", F.lit(3)), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .drop("rows", "room", "other")
    )


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6,
                           block_rows: int = BLOCK_ROWS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with its class of near duplicates.

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` of the class),
    ``n_links`` (other texts that are similar to this one), ``n_copies``
    (rows with exactly this text) and ``node`` (the text's 64-bit hash).  A
    class is everything connected by links.  Texts without a word, null
    included, have no shingles: each text is a class with its own copies.
    Repeated rows stay and share a class.  Other columns are ignored.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    texts = stored(
        keyed.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n_copies"), F.first(F.octet_length("text")).alias("n_bytes")), "near_texts")
    sketches = stored(
        keyed.select("node", "text").mapInArrow(_signatures(threshold), "node long, sketch binary, bands array<long>")
        .dropDuplicates(["node"]), "near_sketches")

    buckets = in_blocks(sketches.select("node", F.explode("bands").alias("band")), "band", block_rows)
    candidates = (
        buckets.join(sketches.select("node", "sketch"), "node")
        # With rows in the order of their nodes, most bands link a text to the same root, and those links are one.
        .repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "node")
        .mapInArrow(_prune(threshold, tolerance), "node long, root long")
    )
    families = connected_components(candidates).withColumnRenamed("label", "family")

    members = families.join(texts.select("node", "n_bytes", F.coalesce("first_id", F.lit(0)).alias("_id")), "node")
    wanted = in_blocks(members, "family", block_rows, F.col("n_bytes") / block_bytes).drop("n_bytes")
    links = stored(
        keyed.select("node", F.coalesce("doc_id", F.lit(0)).alias("_id"), "text")
        .join(wanted, ["node", "_id"]).drop("_id")
        .repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
        .mapInArrow(_verify(threshold), "node long, root long, links long"), "near_links")
    classes = connected_components(links.select("node", "root"))

    counted = (
        texts.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(classes, "node", "left")
        .select("node", "first_id", "n_copies", F.coalesce("links", F.lit(0)).alias("n_links"),
                F.coalesce("label", "node").alias("label")))
    counted = stored(counted, "near_classes")
    named = counted.join(counted.groupBy("label").agg(F.min("first_id").alias("class_id")), "label")
    return keyed.select("doc_id", "node").join(named.drop("first_id", "label"), "node").select(
        "doc_id", "class_id", "n_links", "n_copies", "node")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class: that with the smallest ``doc_id``.

    Of repeated rows of that document one stays.  Where every ``doc_id`` of a
    class is null, one row of each of its texts stays.  Columns are unchanged.
    """
    kept = (
        near_duplicate_classes(docs, threshold).filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
        .select(F.col("doc_id").alias("_kept_id"), F.col("node").alias("_kept_node")).distinct())
    node = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    found = docs.withColumn("_node", node).join(
        kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_node") == F.col("_kept_node")))
    return found.dropDuplicates(["_kept_id", "_kept_node"]).select(*docs.columns)
