"""A mix of sources by target weights, on a low-discrepancy schedule.

Each source is a shuffled stream of words, cut into blocks of equal length.
Slot ``i`` of the mix takes the golden-ratio point ``i * phi mod 1``; the
source whose share of the unit interval holds the point supplies its next
block.  So every stretch of the mix is close to the target weights.

Running totals over documents and slots are taken in ranges: totals of ranges
first, then rows within a range, so a source with most of the words is no
burden to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.store import stored

WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input.
SHARE = 1.5
#: How often a document may occur in the mix.
LARGEST_REPEAT = 2
BLOCK_WORDS = 1024
RANGE_ROWS = 20_000
_GOLDEN = 0.6180339887498949
_BINS = 1024


def _running(rows: DataFrame, value: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with the total of ``value`` before each row of its ``source_no``, by ``part`` and then ``order``."""
    totals = rows.groupBy("source_no", "part").agg(F.sum(value).alias("total"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("source_no", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("source_no", "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("_offset"))
    return rows.join(offsets, ["source_no", "part"]).withColumn(
        name, F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("_offset")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   largest_repeat: int = LARGEST_REPEAT) -> DataFrame:
    """``source``, ``source_no``, ``source_size`` and ``target`` for ``sizes(source, size)``.

    Sources in code-point order, null last, take the weights in turn.  A target
    stops at ``largest_repeat`` times its source's size; the excess is shared
    by weight among the others until none is above.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    number = F.row_number().over(by_name) - 1
    sources = stored(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", number)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights)))
        .withColumn("most", F.col("source_size") * largest_repeat), "mix_sources")
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        capped = F.col("most") <= F.col("weight") * level
        count, filled, weight = sources.agg(
            F.count(F.when(capped, 1)), F.sum(F.when(capped, F.col("most")).otherwise(0)), F.sum(F.when(capped, 0).otherwise(F.col("weight")))).first()
        if count == full or not weight:
            break
        level, full = (wanted - filled) / weight, count
    return sources.select("source", "source_no", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(float(level))).alias("target"))


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """``slot``, ``source_no`` and ``rank`` within the source, as many as each target needs."""
    spark = targets.sparkSession
    words = F.round("target").cast("long")
    blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.floor(words / F.greatest("source_size", F.lit(1)))
    needs = targets.select("source_no", "target", (passes * blocks + F.ceil((words - passes * F.col("source_size")) / block_words)).cast("long").alias("need"))
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    count = int(total // block_words) + 1
    up_to = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    shares = needs.withColumn("high", F.sum("target").over(up_to) / (total or 1.0)).withColumn("low", F.col("high") - F.col("target") / (total or 1.0))
    bins = shares.select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * _BINS), F.least(F.floor(F.col("high") * _BINS), F.lit(_BINS - 1)))).alias("bin"))
    points = spark.range(count).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * _GOLDEN % 1).alias("point"))
    drawn = (
        points.withColumn("bin", F.floor(F.col("point") * _BINS)).join(bins, "bin")
        .filter("point >= low and point < high").select("slot", "source_no", F.floor(F.col("slot") / RANGE_ROWS).alias("part")))
    ranked = _running(drawn, F.lit(1), ["slot"], "rank").select("slot", "source_no", "rank")
    # A source is at most a few blocks short of its target when the points end; those follow at the end.
    short = (
        needs.join(drawn.groupBy("source_no").agg(F.count(F.lit(1)).alias("drawn")), "source_no", "left")
        .withColumn("drawn", F.coalesce("drawn", F.lit(0))).filter("drawn < need")
        .select(F.lit(count).cast("long").alias("slot"), "source_no", F.explode(F.sequence(F.col("drawn"), F.col("need") - 1)).alias("rank")))
    return ranked.join(needs, "source_no").filter("rank < need").select("slot", "source_no", "rank").unionByName(short)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                largest_repeat: int = LARGEST_REPEAT, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The documents with their targets, and the mix as pieces of documents.

    The first table has one row per row of ``docs(doc_id, text, source)``:
    ``doc_id``, ``node`` (hash of the text), ``source``, ``size`` in words,
    ``source_no``, ``source_size``, ``target`` and ``begin``, its place in the
    shuffled source.  The second has ``slot``, ``source_no``, ``begin``,
    ``first_word`` and ``words``: what each slot takes of which document.

    A null text has no words and takes no part.  A null source is a source.
    Repeated rows are documents of their own.  The same rows always give the
    same mix, however they are partitioned.
    """
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", -1), ""))
    sizes = stored(docs.select("doc_id", F.xxhash64("text").alias("node"), "source", words.cast("long").alias("size")), "mix_sizes")
    targets = stored(source_targets(sizes, weights, share, largest_repeat), "mix_targets")
    parts = sizes.count() // RANGE_ROWS + 1
    draw = F.xxhash64("doc_id", "node", F.lit(17))
    placed = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"]).withColumn(
        "draw", draw).withColumn("part", F.pmod(F.col("draw"), F.lit(parts)))
    placed = stored(_running(placed, F.col("size"), ["draw", "doc_id", "node"], "begin").drop("part", "draw"), "mix_places")

    covered = placed.filter("size > 0").withColumn("end", F.col("begin") + F.col("size"))
    cut = covered.select("source_no", "source_size", "target", "begin", "end", F.explode(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))).alias("block"))
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = (
        _slots(targets, block_words).join(targets.select("source_no", "source_size"), "source_no").filter("source_size > 0")
        .select("slot", "source_no", (F.col("rank") % blocks).alias("block"), F.floor(F.col("rank") / blocks).alias("pass")))
    first = F.greatest("begin", F.col("block") * block_words)
    # The last block of a source ends where its target is reached.
    last = F.least("end", (F.col("block") + 1) * block_words, F.round("target").cast("long") - F.col("pass") * F.col("source_size"))
    pieces = (
        cut.join(slots, ["source_no", "block"])
        .select("slot", "source_no", "begin", (first - F.col("begin")).alias("first_word"), (last - first).alias("words")).filter("words > 0"))
    return placed, pieces


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """The documents of ``mix_sources`` with ``taken``: the words that the mix takes, repeats counted."""
    placed, pieces = mix_sources(docs, **options)
    taken = pieces.groupBy("source_no", "begin").agg(F.sum("words").alias("taken"))
    mixed = placed.join(taken, ["source_no", "begin"], "left")
    return mixed.withColumn("taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long"))
