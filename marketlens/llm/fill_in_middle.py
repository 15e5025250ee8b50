"""Fill-in-the-middle training texts, cut by a learned index of character boundaries.

Texts are UTF-8, so a cut after so many characters needs the byte where that
character ends.  For a slice of texts, the offsets of all character boundaries
are fitted by line segments whose error stays within one signed byte.  A cut is
predicted by its segment and put right by the stored error, which is exact.
Where all characters are as long as each other, one segment is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of texts that stay as they are, and of the others that start with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: Boundaries are fitted in blocks of so many bytes, which bounds the memory.
BLOCK_BYTES = 1 << 20
_MOST = 127


class BoundaryIndex:
    """Byte offsets of the character boundaries in UTF-8 ``data``."""

    def __init__(self, data: np.ndarray, block_bytes: int = BLOCK_BYTES):
        segments, errors, before = [], [], 0
        for begin in range(0, len(data) + 1, block_bytes):
            offsets = np.flatnonzero((data[begin : begin + block_bytes] & 0xC0) != 0x80) + begin
            if begin + block_bytes > len(data):
                offsets = np.append(offsets, len(data))
            if len(offsets):
                cuts, error = self._fit(offsets)
                ends = np.append(cuts[1:], len(offsets)) - 1
                segments.append(np.stack([cuts + before, offsets[cuts], offsets[ends] - offsets[cuts], np.maximum(ends - cuts, 1)]))
                errors.append(error)
                before += len(offsets)
        self.first, self.low, self.rise, self.run = np.concatenate(segments, axis=1)
        self.errors = np.concatenate(errors)

    @staticmethod
    def _fit(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First boundary of each segment, and every boundary's distance from its line."""
        errors, done, open_ = np.zeros(len(offsets), dtype=np.int8), [], [(0, len(offsets))]
        while open_:
            start, end = open_.pop()
            steps = np.arange(end - start)
            line = offsets[start] + steps * (offsets[end - 1] - offsets[start]) // max(end - start - 1, 1)
            error = offsets[start:end] - line
            if np.abs(error).max() <= _MOST:
                errors[start:end] = error
                done.append(start)
            else:
                half = (start + end) // 2
                open_ += [(start, half), (half, end)]
        return np.sort(np.array(done)), errors

    def offsets(self, boundaries: np.ndarray) -> np.ndarray:
        """Byte offset of each of these boundaries, counted from 0."""
        segment = np.searchsorted(self.first, boundaries, side="right") - 1
        predicted = self.low[segment] + (boundaries - self.first[segment]) * self.rise[segment] // self.run[segment]
        return predicted + self.errors[boundaries]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the parts of each text in the order of its ``form``."""
    for part, data, offsets in text_slices(batches):
        sizes, first, second = (part.column(c).to_numpy() for c in ("n", "first", "second"))
        before = np.cumsum(sizes) - sizes
        index = BoundaryIndex(data)
        low, high = index.offsets(before + first), index.offsets(before + second)
        out, raw = [], data.tobytes()
        for form, start, a, b, end in zip(part.column("form").to_pylist(), offsets[:-1].tolist(), low.tolist(), high.tolist(), offsets[1:].tolist()):
            prefix, middle, suffix = raw[start:a], raw[a:b], raw[b:end]
            if form == "psm":
                out.append(b"".join((PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle)))
            elif form == "spm":
                out.append(b"".join((SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle)))
            else:
                out.append(raw[start:end])
        columns = {c: part.column(c) for c in ("doc_id", "n", "form", "first", "second")}
        yield pa.record_batch(columns | {"output": pa.array(out, pa.binary()).cast(pa.string())})


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Each text with its middle moved to the end.

    Returns ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  The form is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain``; empty and null texts, and those
    that hold a marker themselves, are plain, and so have no parts.  Cuts and form
    follow from ``seed`` and ``doc_id`` alone, so repeated rows give equal rows;
    a null ``doc_id`` counts as one id.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    rows = docs.select("doc_id", text.alias("text"), F.length(text).cast("long").alias("n"), digest.alias("digest"))
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    plain = (F.col("n") == 0) | (draws[2] % 100 >= 100 - plain_percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | F.contains("text", F.lit(marker))
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = [d % (F.col("n") + 1) for d in draws[:2]]
    ready = rows.select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    done = ready.mapInArrow(_cut, f"doc_id {kind}, n long, form string, first long, second long, output string")
    moved = F.col("form") != "plain"
    return done.select("doc_id", "n", "form", F.when(moved, F.col("first")).alias("prefix_chars"),
                       F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"), "output")


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made in this ``form``."""
    ahead, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    after_marker = F.substr(ahead, F.lit(len(PREFIX) + 1))
    in_order = F.concat(F.substring_index(after_marker, SUFFIX, 1), middle, F.substring_index(ahead, SUFFIX, -1))
    suffix_first = F.concat(F.substring_index(ahead, PREFIX, -1), middle, F.substring_index(after_marker, PREFIX, 1))
    return F.when(form == "psm", in_order).when(form == "spm", suffix_first).otherwise(output)
