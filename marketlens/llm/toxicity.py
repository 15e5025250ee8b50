"""Toxicity scores from a linear model on character n-grams.

A feature says whether a text holds an n-gram.  It is scaled by its naive
Bayes log-count ratio: how much more often toxic texts hold it than others.  A
logistic regression on the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.store import stored

SIZES = (4, 5, 6)
#: N-grams are hashed to so many bits.
HASH_BITS = 22
#: The model is fitted on about so many labelled rows at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: The n-grams that tell most about the label are kept; many more would let the model learn its texts by heart.
FEATURES = 1024
LEAST_TEXTS = 3
SMOOTHING = 0.5
PENALTY = 0.0005
SLICE_BYTES = 250_000
ROWS_AT_ONCE = 50_000
EXAMPLES_AT_ONCE = 500


@dataclass
class ToxicityModel:
    """``slots`` maps a hashed n-gram to its weight's number, or to -1; ``weights`` hold the log-count ratios."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of about ``SLICE_BYTES`` with their lower-case texts; only one part's texts are Python strings at a time."""
    for batch in batches:
        texts = batch.column("text")
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + SLICE_BYTES, side="right")), start + 1)
            yield batch.slice(start, stop - start), [(x or "").lower() for x in texts.slice(start, stop - start).to_pylist()]
            start = stop


def _ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the hashes of all n-grams and the number of their text.

    Each text stands between line ends, so its first and last word have an edge.
    """
    edge = "\n" * max(SIZES)
    codes = np.frombuffer((edge + edge.join(texts) + 2 * edge).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.array([len(x) + len(edge) for x in texts])
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = np.ones(len(text), dtype=bool)  # not for n-grams that begin after their text
    for back in range(1, len(edge)):
        inside[np.cumsum(sizes) - back] = False
    text = text[inside]
    for size in SIZES:
        hashes = np.full(len(inside), size, dtype=np.uint64)
        for offset in range(size):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[len(edge) - 1 + offset :][: len(inside)] + np.uint64(1)
        hashes = hashes[inside]
        yield ((hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - HASH_BITS), text


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of a partition hold each n-gram."""
    counts = np.zeros(2 << HASH_BITS, dtype=np.int32)
    for part, texts in _text_slices(batches):
        toxic = (part.column("toxic").to_numpy() == 1).astype(np.uint64) << np.uint64(HASH_BITS)
        for hashes, text in _ngrams(texts):
            once = np.unique((text.astype(np.uint64) << np.uint64(HASH_BITS)) | hashes)
            gram = once & np.uint64((1 << HASH_BITS) - 1)
            np.add.at(counts, (toxic[(once >> np.uint64(HASH_BITS)).astype(np.int64)] | gram).astype(np.int64), 1)
    zeros, ones = counts[: 1 << HASH_BITS], counts[1 << HASH_BITS :]
    found = np.flatnonzero(zeros | ones)
    for gram in np.split(found, range(ROWS_AT_ONCE, len(found), ROWS_AT_ONCE)):
        yield pa.record_batch({"gram": pa.array(gram), "ones": pa.array(ones[gram].astype(np.int64)), "zeros": pa.array(zeros[gram].astype(np.int64))})


def _present(texts: list[str], slots: np.ndarray, features: int) -> np.ndarray:
    there = np.zeros((len(texts), features), dtype=bool)
    for hashes, text in _ngrams(texts):
        slot = slots[hashes]
        known = np.flatnonzero(slot >= 0)
        there[text[known], slot[known]] = True
    return there


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model of ``labels(doc_id, toxic)``, fitted on a bounded sample of the labelled documents.

    Rows with a null id or label are left out; of several labels of one id the
    largest counts.  Without both kinds of rows, or without an n-gram that
    ``LEAST_TEXTS`` of them hold, the model knows no n-grams and gives every
    text the share of toxic rows, or 0.5 where there are none.
    """
    # Imported here, because Python workers load this module and would hold the ML package in memory.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    n = max(known.count(), 1)
    share = int(min(1.0, training_rows / n) * (1 << 30))
    sample = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) < share)
    # The sample is bounded by `training_rows`, so it can be sent to all executors.
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"), "toxicity_rows")
    total = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    zeros, ones = total.get(0, 0), total.get(1, 0)
    slots = np.full(1 << HASH_BITS, -1, dtype=np.int16)
    rate = min(max((ones + 0.5) / (ones + zeros + 1), 0.001), 0.999)
    without_ngrams = ToxicityModel(slots, np.zeros(1), float(np.log(rate / (1 - rate))))
    if not zeros or not ones:
        return without_ngrams

    rate_1, rate_0 = (F.col("ones") + SMOOTHING) / (ones + 2 * SMOOTHING), (F.col("zeros") + SMOOTHING) / (zeros + 2 * SMOOTHING)
    ratio = F.log(rate_1 / rate_0)
    best = (
        rows.mapInArrow(_count, "gram long, ones long, zeros long").groupBy("gram")
        .agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
        .filter(F.col("ones") + F.col("zeros") >= LEAST_TEXTS).select("gram", ratio.alias("ratio"), (F.abs(ratio) * F.abs(rate_1 - rate_0)).alias("told"))
        .orderBy(F.desc("told"), "gram").limit(FEATURES).collect())
    if not best:
        return without_ngrams
    ratios = np.array([r["ratio"] for r in best])
    slots[[r["gram"] for r in best]] = np.arange(len(best))
    features = len(best)

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _text_slices(batches):
            for start in range(0, len(texts), EXAMPLES_AT_ONCE):
                values = _present(texts[start : start + EXAMPLES_AT_ONCE], slots, features) * ratios
                ends = np.arange(0, values.size + 1, features, dtype=np.int32)
                yield pa.record_batch({
                    "label": part.column("toxic").slice(start, len(values)).cast(pa.float64()),
                    "scaled": pa.ListArray.from_arrays(ends, pa.array(values.ravel()))})

    # The rarer label weighs more, so that its scores don't shrink towards its share.
    weight = F.when(F.col("label") == 1, float(np.sqrt(zeros / ones))).otherwise(1.0)
    examples = rows.mapInArrow(scaled, "label double, scaled array<double>").select(
        "label", array_to_vector("scaled").alias("features"), weight.alias("weight")).cache()
    try:
        model = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=60, weightCol="weight").fit(examples)
    finally:
        examples.unpersist()
    return ToxicityModel(slots, model.coefficients.toArray() * ratios, float(model.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for each whole text; higher means more likely toxic.

    Null and empty texts get the score of a text without known n-grams.  All
    rows and columns stay; a column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c.lower() != "score"]
    schema = docs.select(*columns).schema.add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part, texts in _text_slices(batches):
            text, slot = np.nonzero(_present(texts, known.slots, len(known.weights)))
            sums = np.bincount(text, weights=known.weights[slot], minlength=len(texts)) + known.intercept
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, "score"])

    return docs.select(*columns).mapInArrow(score, schema)
