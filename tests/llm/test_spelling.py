"""Spelling variants against a comparison of all pairs, on invented words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marketlens.llm.spelling import near_words, spelling_variants, text_words


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int = 5) -> dict[str, tuple]:
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None)
    return rows


def invented(seed: int, n: int) -> list[str]:
    """Words of few letters, with many neighbours, and some edited ones."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcé") for _ in range(draw.randrange(5, 13))) for _ in range(n)]
    for w in words[: n // 2]:
        i = draw.randrange(len(w) + 1)
        words += [w[:i] + draw.choice("abß") + w[i:], w[:i] + w[i + 1 :], w[:i] + "x" + w[i + 1 :]]
    return words


@pytest.mark.parametrize("seed", range(3))
def test_variants_match_all_pairs(spark, seed):
    draw = random.Random(seed)
    rows = [w for w in set(invented(seed, 250)) for _ in range(draw.choice([1, 5, 6, 30, 160, 800]))]
    rows += [None, "", "short", "aaaaaa" * 5000] + ["chainaa"] * 5 + ["chainab"] * 25 + ["chainbb"] * 125 + ["chainbc"] * 625
    counts = {w: n for w, n in Counter(rows).items() if w and len(w) >= 6 and n >= 5}
    words = spark.createDataFrame([(w, 1) for w in rows], "word string, n int").repartition(4)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(words).collect()}
    assert found == expected(counts)
    assert found["chainaa"][1] == "chainbc"


def test_short_and_long_words_have_all_neighbours(spark):
    """Every edit at every place, down to four characters."""
    words = {w for base in ("abcd", "abcde", "abcdefghijk") for i in range(len(base) + 1)
             for w in (base, base[:i] + "z" + base[i:], base[:i] + base[i + 1 :], base[:i] + "z" + base[i + 1 :]) if len(w) >= 4}
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    assert sorted((r.word, r.near) for r in found) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_words_of_texts(spark):
    rows = [(1, "Ab, ÀB×c d'e-F\n9x"), (2, None), (3, ""), (None, "İx ÿ")]
    found = text_words(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, word string")).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert sorted(map(str, found)) == sorted(str(type(found[0])(doc_id=i, word=w.translate(lower))) for i, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string"), least_chars=3)
