"""Token counts of whole texts with a public tokenizer file.

The tokenizer splits a text before it merges, and a space that follows a
character other than white space always starts a new piece, whatever surrounds
it.  Two tokenizations may therefore be joined at such a place.

* Texts up to ``chunk_chars`` are cut there, and the counts of pieces seen
  before are reused.
* Longer texts are encoded in overlapping chunks with offsets.  Neighbours are
  spliced at such a place in the overlap at which both start a token; if there
  is none, the overlap is widened.  So no call holds more than a few chunks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
#: Pieces whose counts a worker keeps; it starts anew beyond that.
KEPT_PIECES = 1_000_000

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_STABLE = re.compile(r"(?<=\S) ")


class TokenCounter:
    """Counts tokens as ``tokenizers`` does for one file, without special tokens of its own."""

    def __init__(self, path: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars
        self.seen: dict[str, int] = {}

    def __call__(self, text: str) -> int:
        if len(text) > self.chunk_chars:
            return self._long(text)
        first, *rest = (_STABLE if _SPACE_AFTER_SPACE.search(text) else re.compile(" ")).split(text) if " " in text else [text]
        if text.startswith(" "):
            return self._plain(text)
        new = [piece for piece in set(rest) if piece not in self.seen]
        if len(self.seen) + len(new) > KEPT_PIECES:
            self.seen.clear()
            new = list(set(rest))
        encoded = self.tokenizer.encode_batch_fast([" " + piece for piece in new], add_special_tokens=False)
        self.seen.update(zip(new, map(len, encoded)))
        return self._plain(first) + sum(map(self.seen.__getitem__, rest))

    def _plain(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False)) if text else 0

    def _starts(self, text: str, start: int, end: int) -> list[int]:
        """Where the tokens of ``text[start:end]`` begin."""
        return [start + a for a, _ in self.tokenizer.encode(text[start:end], add_special_tokens=False).offsets]

    def _long(self, text: str) -> int:
        total, spliced, end = 0, 0, self.chunk_chars
        left = self._starts(text, 0, end)
        while end < len(text):
            overlap = self.overlap_chars
            while True:
                begin = max(end - overlap, spliced)
                further = min(end + max(self.chunk_chars, overlap), len(text))
                right = self._starts(text, begin, further)
                common = set(left).intersection(right)
                common = [p for p in common if p > begin and text[p] == " " and not text[p - 1].isspace()]
                if common or begin == spliced:
                    break
                overlap *= 2
            if common:
                splice = max(common)
                total += sum(spliced <= p < splice for p in left)
                spliced, left = splice, [p for p in right if p >= splice]
            else:  # the right chunk holds the left one whole
                left = right
            end = further
        return total + len(left)


_counters: dict[tuple, TokenCounter] = {}


def token_counts(docs: DataFrame, tokenizer_file: str | None = None, limit: int = 1024,
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for each row of ``docs(doc_id, text)``.

    ``tokenizer_file`` is a ``.json`` file of the ``tokenizers`` library that
    every executor can open; the default is ``byte_bpe_50k.json`` in the folder
    that TOKENIZER_DIR names.  The splitting rule above holds for byte-level
    tokenizers.  A null text is empty and has no tokens; null ids and repeated
    rows stay as they are; other columns are ignored.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = (path, chunk_chars, overlap_chars)
        counter = _counters.get(key) or _counters.setdefault(key, TokenCounter(*key))
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens = [counter(text) for text in texts]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array([len(x.encode()) for x in texts], pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()), "over_limit": pa.array([n > limit for n in tokens], pa.bool_())})

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
