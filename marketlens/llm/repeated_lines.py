"""Removal of runs of lines that occur again, found by overlapping three-line windows.

Every three consecutive lines are hashed, without the blank lines between and
after them.  The first occurrence of a window in
the corpus stays; the lines that a later occurrence covers go.  Overlapping
windows merge, so a run of any length from three lines on is removed whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.store import stored

WINDOW_LINES = 3
#: A line with a visible character, together with the blank lines after it.
_NEXT_LINE = r"\n(?=[^\S\n]*\S)"


def _lines(text: str) -> Column:
    return F.split(text, _NEXT_LINE, -1)


def remove_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated runs of lines cut from ``text``, and ``n_removed_lines``.

    Order is by ``doc_id`` (null last), then by place in the text.  A blank
    line goes or stays with the line before it and doesn't count as a line, so
    runs that differ only in blank lines are equal.  A text with
    fewer lines than a window, empty or null, is unchanged.  Rows that repeat
    ``doc_id`` and text are one document and keep the same lines; rows that
    share only the ``doc_id`` are ordered by a hash of the text.  All other
    columns stay; a column named ``n_removed_lines`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "n_removed_lines"]
    rows = docs.select(
        F.struct(*columns).alias("row"), F.col("text"),
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64("text").alias("node"))
    split = rows.select("doc", "node", _lines("text").alias("lines")).filter(F.size("lines") >= window_lines)
    count = F.size("lines") - (window_lines - 1)
    shifted = F.arrays_zip(*(F.slice("lines", k + 1, count).alias(f"line{k}") for k in range(window_lines)))
    # What follows the first line break of a line are its blank lines.
    parts = [F.substring_index(f"window.line{k}", "\n", 1) for k in range(window_lines)]
    windows = stored(
        split.select("doc", "node", F.posexplode(shifted).alias("line", "window"))
        .filter(F.col("window.line0").rlike(r"\S"))  # only blank lines at the start of a text have no line before them
        .select(F.xxhash64(*parts).alias("key"), F.xxhash64(F.lit(1), *reversed(parts)).alias("check"), "doc", "node", "line"),
        "line_windows")
    at = F.struct("doc", "node", "line")
    # Stored, so that the join shuffles both sides and Spark can split a very frequent window.
    firsts = stored(
        windows.groupBy("key", "check").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("times")).filter("times > 1"),
        "first_line_windows")
    later = (
        windows.join(firsts, ["key", "check"]).filter(at != F.col("first"))
        .groupBy("doc", "node").agg(F.collect_set("line").alias("starts")))

    found = rows.join(later, ["doc", "node"], "left").select("row", "starts", F.when(F.col("starts").isNotNull(), _lines("text")).alias("lines"))
    covered = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + (window_lines - 1))))
    kept = found.select("row", "lines", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), covered).alias("kept"), F.size("lines").alias("n"))
    # `lines` is used twice, so Spark splits the text once and not for every line.
    text = F.when(F.size("lines") > 0, F.array_join(F.transform("kept", lambda i: F.get(F.col("lines"), i)), "\n"))
    return kept.select(
        *(F.coalesce(text, F.col("row.text")).alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in columns),
        F.when(F.col("kept").isNotNull(), F.col("n") - F.size("kept")).otherwise(0).cast("long").alias("n_removed_lines"))
