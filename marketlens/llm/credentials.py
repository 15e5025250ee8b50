"""Secrets in texts, with weak candidates reported only where parts of one credential meet.

Strong patterns (assigned secrets, access keys, long hexadecimal strings) are
always reported.  Account names, mixed 40-character strings and endpoints are
common in clean text.  They are linked to each other by an interval join: a
weak part is reported when a part that completes it starts within
``SCOPE_CHARS`` characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.store import stored

SCOPE_CHARS = 300

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern and the part of a credential it is, in the order of the report.
PATTERNS = (
    ("assign", ASSIGNED, "secret"),
    ("access", r"AKIA[A-Z0-9]{12,}", "identifier"),
    ("hex", r"[0-9a-f]{32,}", "secret"),
    ("account", r"""(?i:\b(?:user(?:name)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""", "identifier"),
    ("mixed", r"(?<![A-Za-z0-9/+=])(?=[a-z0-9/+]{0,39}[A-Z])(?=[A-Z0-9/+]{0,39}[a-z])(?=[A-Za-z/+]{0,39}[0-9])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", "secret"),
    ("endpoint", r"""\b(?:https?|s3|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", "endpoint"),
)
STRONG = ("assign", "access", "hex")
#: What completes each part.
COMPLETED_BY = {"identifier": ("secret",), "secret": ("identifier", "endpoint"), "endpoint": ("secret",)}


def _hits(text: str, kind: str, pattern: str, part: str) -> Column:
    """All matches with their order and the length of the text before each, back to the match before it."""
    regex = F.lit(pattern)
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, regex, F.lit(0)).alias("hit"))
    rank = [k for k, _, _ in PATTERNS].index(kind)
    hits = F.transform(F.filter(zipped, lambda x: x["hit"].isNotNull()), lambda x, i: F.struct(
        F.lit(rank).alias("rank"), F.lit(part).alias("part"), i.alias("order"),
        F.length(x["before"]).alias("before"), x["hit"].alias("hit")))
    return F.when(F.col(text).rlike(pattern), hits)


def credential_spans(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """One row per document with its ``spans``, ordered by start and kind.

    Returns ``doc_id``, ``node`` (hash of the text) and ``spans``, an array of
    ``(start, rank, end, kind, strong)``; positions count code points and
    ``end`` is exclusive.  Matches of one kind don't overlap; those of
    different kinds may.  An assigned secret needs 8 characters.  A null or
    empty text has no spans.  Rows that repeat ``doc_id`` and text are one
    document.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    none = F.expr("array(struct(int(null) as rank, string(null) as part, int(null) as order, int(null) as before, string(null) as hit))")
    hits = F.concat(none, *(F.coalesce(_hits("text", *p), F.filter(none, lambda x: F.lit(False))) for p in PATTERNS))
    order = Window.partitionBy("doc_id", "node", "rank").orderBy("order")
    long_enough = (F.col("rank") != 0) | (F.length(F.regexp_extract("hit", ASSIGNED, 2)) >= 8)
    kinds = F.array(*(F.lit(k) for k, _, _ in PATTERNS))
    parts = stored(
        texts.select("doc_id", F.xxhash64("text").alias("node"), F.inline(hits)).distinct()
        .withColumn("end", F.sum(F.col("before") + F.length("hit")).over(order))
        .filter(F.col("rank").isNull() | long_enough)
        .select("doc_id", "node", "rank", "part", (F.col("end") - F.length("hit")).alias("start"), "end",
                F.get(kinds, F.col("rank")).alias("kind")), "credential_parts")

    strong = parts.filter(F.col("rank").isNull() | F.col("kind").isin(*STRONG))
    weak = parts.filter(~F.col("kind").isin(*STRONG))
    place = F.floor(F.col("start") / scope_chars)
    # Of each stretch only the first and last start are needed to tell whether one is near enough.
    ends = (
        parts.filter("part is not null").groupBy(F.coalesce("doc_id", F.lit(0)).alias("doc"), "node", F.col("part").alias("other"), place.alias("place"))
        .agg(F.min("start").alias("low"), F.max("start").alias("high")))
    completed_by = F.create_map(*(x for part, others in COMPLETED_BY.items() for x in (F.lit(part), F.array(*map(F.lit, others)))))
    linked = (
        weak.withColumn("doc", F.coalesce("doc_id", F.lit(0)))
        .withColumn("other", F.explode(completed_by[F.col("part")]))
        .withColumn("place", F.explode(F.array(place - 1, place, place + 1)))
        .join(ends, ["doc", "node", "other", "place"])
        .filter((F.col("low") <= F.col("start") + scope_chars) & (F.col("high") >= F.col("start") - scope_chars))
        .select(*parts.columns).distinct())
    span = F.when(F.col("rank").isNotNull(), F.struct("start", "rank", "end", "kind", F.col("kind").isin(*STRONG).alias("strong")))
    return strong.unionByName(linked).groupBy("doc_id", "node").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
