"""The text operators against plain row-by-row versions, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marketlens.llm.contamination import benchmark_overlaps, drop_contaminated
from marketlens.llm.credentials import credential_spans, span_text
from marketlens.llm.mixing import taken_words
from marketlens.llm.near_duplicates import band_shape, drop_near_duplicates, near_duplicate_classes
from marketlens.llm.quality import judge_quality, quality_measures
from marketlens.llm.repeated_lines import remove_repeated_lines
from marketlens.llm.repeated_passages import WINDOW_WORDS, remove_repeated_passages
from marketlens.llm.surrogates import NAMES, replace_personal_data
from marketlens.llm.token_counts import TokenCounter, token_counts
from marketlens.llm.toxicity import fit_toxicity, score_toxicity



@pytest.fixture()
def table(spark):
    """Makes documents from (doc_id, text) pairs, with a column whose name the operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x", None) for i, t in rows], "doc_id long, text string, node string, source string").repartition(3)

    return make


WORD = r"[^\x20\x09-\x0D]+"


def texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Invented texts with copies, edited copies, shared passages, an overlong text and odd rows."""
    draw = random.Random(seed)

    def words(n):
        return [f"w{draw.randrange(4000)}" for _ in range(n)]

    shared, base, rows = words(30), words(120), []
    for i in range(40):
        own = words(draw.randrange(5, 90))
        if i % 4 == 0:
            own[3:3] = shared
        if i % 5 == 0:
            own = [*base]
            for _ in range(i // 10):
                own[draw.randrange(120)] = "edited"
        rows.append((i, " ".join(own)))
    long = " ".join(words(30_000) + shared)
    return [*rows, (50, rows[1][1]), (50, rows[1][1]), (51, None), (52, ""), (53, " \n "), (54, long), (None, rows[2][1]), (55, "a " * 60)]


def test_bands_follow_the_threshold():
    for threshold in (0.1, 0.3, 0.5, 0.7, 0.8, 0.9, 0.99, 1.0):
        values, bands = band_shape(threshold)
        assert values * bands <= 240 and (1 - threshold**values) ** bands < 1e-5
    assert band_shape(0.8) == (6, 40)
    with pytest.raises(ValueError):
        band_shape(0.01)


# Small blocks, by rows or by bytes, don't change the result.
@pytest.mark.parametrize("threshold, limits", [(0.8, {}), (0.8, {"block_rows": 3}), (0.5, {"block_bytes": 2000})])
def test_near_duplicates_match_all_pairs(table, threshold, limits):
    rows = texts()
    # Texts that share from 30 to 58 of their 60 words with each other.
    rows += [(100 + k, " ".join([f"c{j}" for j in range(30 + 2 * k)] + [f"o{k}x{j}" for j in range(30 - 2 * k)])) for k in range(15)]
    sets = {}
    for _, text in rows:
        w = re.findall(WORD, text or "")
        sets[text or ""] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}
    links = {t: set() for t in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            links[a].add(b)
            links[b].add(a)

    def component(text):
        seen, todo = {text}, [text]
        while todo:
            for other in links[todo.pop()] - seen:
                seen.add(other)
                todo.append(other)
        return seen

    found = near_duplicate_classes(table(rows), threshold, **limits).collect()
    assert len(found) == len(rows)
    text_of = {i: t or "" for i, t in rows if i is not None}
    for r in found:
        text = rows[2][1] if r.doc_id is None else text_of[r.doc_id]
        same = [i for i, t in rows if i is not None and (t or "") in component(text)]
        assert (r.class_id, r.n_links) == (min(same), len(links[text]))
    kept = drop_near_duplicates(table(rows), threshold)
    assert kept.columns == ["doc_id", "text", "node", "source"]
    assert {r.doc_id for r in kept.collect()} == {r.class_id for r in found}


def test_repeated_passages_match_a_scan(table):
    rows = texts()
    seen, wanted = {}, []
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        w = re.findall(WORD, text or "")
        gone = set()
        for s in range(len(w) - WINDOW_WORDS + 1):
            if seen.setdefault(tuple(w[s : s + WINDOW_WORDS]), (i, s)) != (i, s):
                gone.update(range(s, s + WINDOW_WORDS))
        wanted += [(i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))] * rows.count((i, text))
    assert sorted(map(str, (tuple(r) for r in remove_repeated_passages(table(rows)).collect()))) == sorted(map(str, wanted))


def test_repeated_lines(table):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\n\nb\nc\nd\ny"), (3, "a\n\nb\nc\nd"), (4, "a\nb"), (5, None), (6, ""), (7, "q\nq\nq\nq\nr"), (2, "x\na\n\nb\nc\nd\ny"), (None, "b\nc\nd\nz")]
    found = remove_repeated_lines(table(rows))
    assert found.columns == ["doc_id", "text", "node", "source", "n_removed_lines"]
    assert {(r.doc_id, r.text, r.n_removed_lines) for r in found.collect()} == {
        (1, "a\nb\nc\nd", 0), (2, "x\ny", 4), (3, "", 4), (4, "a\nb", 0), (5, None, 0), (6, "", 0),
        (7, "q\nr", 3), (None, "z", 3)}


def test_blank_lines_do_not_hide_repeated_lines(table):
    rows = [(1, "x\na\nb\nc\n"), (2, "a\nb\nc\ny"), (3, "z\na\n \nb\n\n\nc\n\nend"), (4, "\nq\nr\n\ns"), (5, "\nq\nr\nt")]
    found = {r.doc_id: (r.text, r.n_removed_lines) for r in remove_repeated_lines(table(rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("y", 3), 3: ("z\nend", 3), 4: (rows[3][1], 0), 5: (rows[4][1], 0)}


def test_credentials_are_linked_only_when_near(table):
    # Made-up credentials.
    near = "user=bob42 at postgres://db.example.com/x with AbCdEfGhIjKlMnOpQrStUvWxYz0123456789/+ab"
    rows = [(1, near + " pad" * 300 + " user=alone"), (2, "é token: 'abcdefgh12' secret=short AKIA" + "Q" * 16), (3, None), (4, "deadbeef" * 5), (4, "deadbeef" * 5)]
    found = {r.doc_id: r.s for r in credential_spans(table(rows)).select("doc_id", span_text(F.col("spans")).alias("s")).collect()}
    assert found == {1: "account:0:10,endpoint:14:41,mixed:47:87", 2: "assign:2:20,access:35:55", 3: "", 4: "hex:0:40"}


def test_quality_measures_and_verdicts(spark):
    clean = [(i, " ".join(f"v{i}x{k}" for k in range(60)), "en", "s") for i in range(40)]
    odd = [(90, "### " * 60, "en", "s"), (91, " ".join(f"k{k}#%#%" for k in range(60)), "en", "s"), (92, None, None, None), (93, "b c\nb c\n\n", "en", None)]
    docs = spark.createDataFrame(clean + odd, "doc_id long, text string, lang string, source string")
    rows = {r.doc_id: r for r in judge_quality(docs, least_documents=10).collect()}
    assert len(rows) == 44 and all(rows[i].kept for i in range(40))
    assert not any(rows[i].kept for i in (90, 91, 92, 93))
    assert (rows[90].base_failed, rows[91].base_failed) == (True, False)
    one = quality_measures(docs.filter("doc_id = 93")).first()
    assert (one.n_words, one.word_chars, one.n_dup_lines, one.n_repeat_words) == (4, 4, 1, 0)
    assert judge_quality(docs.limit(0)).count() == 0


def test_quality_thresholds_follow_the_tail_of_a_source(spark):
    def text(i, symbols=0, repeated=0):
        lines = [" ".join(f"v{i}x{k}x{j}" for j in range(6)) for k in range(20)]
        return "\n".join([*lines, *lines[:repeated]]) + "".join(f" #{i}y{k}" for k in range(symbols))

    # One text in five of "tables" has many symbols, and one in twenty of "lists" repeated lines.
    rows = [(i, text(i, symbols=90 * (i % 5 == 0)), "en", "tables") for i in range(1000, 1200)]
    rows += [(i, text(i, repeated=3 * (i % 20 == 0)), "en", "lists") for i in range(1200, 1400)]
    rows += [(i, text(i), "en", "prose") for i in range(1400, 1600)]
    odd = [(1900 + 2 * k + j, text(1900 + 2 * k + j, **more), "en", source) for k, source in enumerate(("tables", "lists", "prose")) for j, more in enumerate(({"symbols": 60}, {"repeated": 2}))]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in judge_quality(docs).filter("kept").collect()}
    assert kept == {*range(1000, 1600), 1900, 1903}


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 37), f"s{i % 4}" if i % 9 else None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = taken_words(docs, block_words=16).toPandas()
    assert len(mixed) == 400 and (mixed["taken"] <= 2 * mixed["size"]).all()
    for _, group in mixed.groupby("source_no"):
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= 1
    assert mixed.drop_duplicates("source_no")["target"].sum() == pytest.approx(1.5 * mixed["size"].sum())
    again = taken_words(docs.repartition(5), block_words=16).toPandas()
    assert mixed.set_index("doc_id")["taken"].sort_index().equals(again.set_index("doc_id")["taken"].sort_index())
    assert taken_words(docs.limit(0)).count() == 0


def test_surrogates_are_consistent_and_distinct(table):
    # Made-up people and numbers.
    mails = [(i, f"write to u{i}@corp.example.com.") for i in range(300)]
    rows = mails + [(900, "U7@CORP.EXAMPLE.COM or +1 (499) 555-6503"), (901, "+1 499 555 6503"), (902, "Mrs. Petrova, Mrs Anna Petrova"), (903, None), (904, "plain 12.5 text")]
    found = {r.doc_id: r.text for r in replace_personal_data(table(rows), "k").collect()}
    new = [found[i].split()[-1].rstrip(".") for i in range(300)]
    assert len(set(new)) == 300 and not set(new) & {f"u{i}@corp.example.com" for i in range(300)}
    assert found[900].split()[0] == new[7].upper()
    assert re.sub(r"\D", "", found[900].split(" or ")[1]) == re.sub(r"\D", "", found[901]) != "14995556503"
    first, second = found[902].split(", ")
    assert first.split()[-1] == second.split()[-1] != "Petrova" and first.endswith("a")
    assert (found[903], found[904]) == (None, "plain 12.5 text")


def test_only_texts_that_may_hold_personal_data_are_shuffled(table):
    # Made-up data: the shortest mention of each kind and longer ones, then texts without any, a null, an empty one and copies.
    mentions = ["a@b.c", "1.2.3.4", "10.20.30.40", "+12233", "+1 (2) 33 44", "+123-(4567)-89 10", "(123) 45 67", "123-45 67", "4539 1488 0343 6467", "Mr Xu"]
    rows = [(i, f"see {m} there") for i, m in enumerate(mentions)] + [(None, "see a@b.c there")] * 2
    plain = [(50, "in 2019, 12.50 for each"), (51, None), (52, ""), (None, "no id"), (None, "no id"), (None, None), (53, "at 5 @ noon")]
    docs = table(rows + plain)
    found = replace_personal_data(docs, "k")
    out = found.collect()
    assert found.columns == [*docs.columns, "n_replaced"] and len(out) == len(rows + plain)
    assert sum(r.n_replaced for r in out) == len(rows) and all(r.node == "x" for r in out)
    assert not {r.text for r in out} & {t for _, t in rows}
    kept = [(r.doc_id, r.text) for r in out if not r.n_replaced]
    assert sorted(kept, key=str) == sorted(plain, key=str)
    branches = found._jdf.queryExecution().optimizedPlan().children()
    assert [("Join" in branches.apply(i).toString()) for i in range(branches.size())] == [True, False]


def test_surrogates_in_long_runs_of_repeated_parts(table):
    """Patterns must not recurse for each repetition. Made-up addresses and names."""
    rows = [(1, "a@b" + ".c" * 20_000), (2, "Mr " * 20_000 + "Smith"), (3, "Dr " + "A. " * 20_000 + "Smith"), (4, "van " * 20_000), (5, "1-" * 20_000), (6, "x" * 3_000_000)]
    found = {r.doc_id: r for r in replace_personal_data(table(rows), "k").collect()}
    assert len(found) == 6 and "Smith" not in found[2].text + found[3].text and ".c.c" not in found[1].text
    assert all(found[i].text == rows[i - 1][1] and not found[i].n_replaced for i in (4, 5, 6))


def test_plain_numbers_stay_and_cards_keep_a_check_digit(table):
    def valid(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    # Made-up numbers: two cards (the second twice), then a time in milliseconds, an order number and decimals.
    rows = [(1, "4539 1488 0343 6467, 4485275742308327 or 4485-2757-4230-8327"), (2, "1700000000000"), (3, "order 1234567890123456"), (4, "123.4567 and 100.25 or 0.123-4")]
    found = {r.doc_id: r for r in replace_personal_data(table(rows), "k").collect()}
    first, second, third = re.split(", | or ", found[1].text)
    assert re.fullmatch(r"4\d{3}( \d{4}){3}", first) and valid(first.replace(" ", "")) and first != "4539 1488 0343 6467"
    assert second == third.replace("-", "") != "4485275742308327" and valid(second) and found[1].n_replaced == 3
    assert all(found[i].text == rows[i - 1][1] and not found[i].n_replaced for i in (2, 3, 4))


def test_names_are_replaced_in_the_whole_document(table):
    # Made-up people.
    rows = [
        (1, "Mr John Michael Smith met Frau Dr. Anna Weiß. Smith's friend John said: SMITH!"), (2, "Smith without a title"),
        (3, "Dr Παπάς, Г-н Чехов, Г-жа Щукина, Mr Łukasz Żółć"), (4, "Prof J. R. van Dyke, Mrs O'Brien-Jones and O'Brien")]
    rows += [(100 + i, f"Г-н Жих{a}{b}щ") for i, (a, b) in enumerate((a, b) for a in "чхжшщ" for b in "чхжшщ")]
    new = {r.doc_id: r.text for r in replace_personal_data(table(rows), "k").collect()}
    one = re.fullmatch(r"Mr (\w+) (\w+) (\w+) met Frau Dr\. (\w+) (\w+)\. (\w+)'s friend (\w+) said: (\w+)!", new[1])
    assert one[3] == one[6] == one[8].capitalize() and one[8].isupper() and one[1] == one[7]
    assert one[1].lower() in NAMES["latin m given"] and one[4].lower() in NAMES["latin f given"]
    assert not set(one.groups()) & {"John", "Michael", "Smith", "SMITH", "Anna", "Weiß"} and new[2] == rows[1][1]
    assert re.fullmatch(r"Dr [Ά-ώ]+, Г-н [А-я]+ов, Г-жа [А-я]+ова, Mr \w+ \w+", new[3])
    assert not re.search("Παπ|Чех|Щук|Łuk|Żół", new[3])
    four = re.fullmatch(r"Prof [A-Z]\. [A-Z]\. van (\w+), Mrs (\w+)-(\w+) and (\w+)", new[4])
    assert four[2] == four[4] and "J. R." not in new[4]
    many = [new[i] for i in range(100, 125)]
    assert len(set(many)) == 25 and not any("Жих" in t or re.search("[a-z]", t) for t in many)


def test_benchmark_passages_with_replaced_words(spark, table):
    item = [f"q{k}" for k in range(30)]
    changed = [w if k % 9 != 4 else "other" for k, w in enumerate(item)]
    pad = [f"p{k}" for k in range(50)]
    rows = [(1, " ".join(pad + item)), (2, " ".join(pad + changed + pad).upper()), (3, " ".join(pad + item[:8])), (4, None), (5, ""), (1, " ".join(pad + item))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    for block_words in (1_000_000, 1):
        found = benchmark_overlaps(table(rows), benchmark, block_words=block_words).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in drop_contaminated(table(rows), benchmark).collect()} == {3, 4, 5}


def test_everyday_phrases_cost_no_document_its_place(spark, table):
    rows = [(1, "so thank you very much again"), (2, "we know that five words are quite enough here"), (3, "neither of them")]
    benchmark = spark.createDataFrame([(7, "Thank you!"), (8, "five words are quite enough")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(table(rows), benchmark).collect()} == {(1, 7), (2, 8)}
    assert {r.doc_id for r in drop_contaminated(table(rows), benchmark).collect()} == {1, 3}
    assert {r.doc_id for r in drop_contaminated(table(rows), benchmark, least_item_words=1).collect()} == {3}


@pytest.mark.parametrize("length, replaced", [(30, 6), (25, 5), (15, 1), (15, 3), (12, 0)])
def test_passages_of_long_items_are_found(spark, table, length, replaced):
    """Of random passages that the rule accepts, at least nine in ten are found, and nothing else."""
    draw = random.Random(length * 10 + replaced)
    items = [[f"i{k}w{j}" for j in range(60)] for k in range(100)]
    rows = []
    for k, item in enumerate(items):
        at = draw.randrange(61 - length)
        part = item[at : at + length]
        for j in draw.sample(range(length), replaced):
            part[j] = "changed"
        rows.append((k, " ".join([f"a{j}" for j in range(40)] + part + [f"b{j}" for j in range(40)])))
    rows.append((500, " ".join(w for item in items for w in [*item[:9], "pause"])))  # too little of each
    found = benchmark_overlaps(table(rows), spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")).collect()
    assert len(found) >= 90 and all(r.doc_id == r.item_id and r.n_same >= 12 for r in found)
    assert all(r.n_same >= 0.8 * r.n_overlap for r in found)


def test_short_benchmark_items_with_replaced_words(spark, table):
    draw = random.Random(5)
    items = {n: [f"i{n}x{k}" for k in range(n)] for n in (1, 3, 5, 8, 10, 11, 15, 20, 25, 30)}
    rows, wanted = [], set()
    for n, item in items.items():
        for more in (0, 0, 0, 0, 1):
            for replaced in {n // 5, n // 10}:
                gone = draw.sample(range(n), replaced + more)
                doc = len(rows)
                rows.append((doc, " ".join(["pad", *("other" if k in gone else w for k, w in enumerate(item)), "pad"])))
                if len(gone) <= n // 5:
                    wanted.add((doc, n))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(table(rows), benchmark).collect()}
    assert wanted <= found and all(n > 15 for _, n in found - wanted)


def test_token_counts_equal_the_library(table):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter = TokenCounter(path, chunk_chars=200, overlap_chars=20)
    odd = ["", " ", " a", "a  b   c\n\n d", "x<|endoftext|> y " * 40, "a" * 1500, ("ab " * 30 + "z" * 700 + "  \n q") * 3, "it's  we'll\t\tgo é ü 12 x " * 50, " \n" * 400]
    whole = [len(counter.tokenizer.encode(t, add_special_tokens=False)) for t in odd]
    assert [counter(t) for t in odd] == whole
    found = {r.doc_id: r.n_tokens for r in token_counts(table([*enumerate(odd), (99, None)])).collect()}
    assert found == dict(enumerate(whole)) | {99: 0}


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(3)
    rows = [(i, " ".join([f"m{draw.randrange(500)}" for _ in range(30)] + ["vilewort" + "abcde"[i % 5]] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels.filter("doc_id < 400"))).collect()}
    assert len(scores) == 602 and scores[900] == scores[901]
    assert sum((scores[i] >= 0.7) == bool(t) for i, _, t in rows if i >= 400) >= 195
    none = fit_toxicity(docs, labels.limit(0))
    assert {r.score for r in score_toxicity(docs.limit(3), none).collect()} == {0.5}

    few = fit_toxicity(docs, labels.filter("doc_id < 2").withColumn("toxic", F.col("doc_id").cast("int")))
    assert {r.score for r in score_toxicity(docs.limit(3), few).collect()} == {0.5}
