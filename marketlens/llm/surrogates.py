"""Consistent surrogates for personal data.

Emails, phone numbers, card numbers (with a valid check digit), IP addresses and
names are found in whole texts.  Each entity gets one replacement, drawn from a keyed hash: the same
everywhere (coreference) and unlike that of any other entity (distinctness).
It keeps the type, script, case and punctuation of each mention.

Names are found after a title.  Their words are then replaced in the whole
document, with or without a title.  New names come from lists for each script
and gender, which the title tells, or else the last letter; where a list runs
out, letters are replaced.

Surrogates are checked: one that is also an original of its kind, or that
another entity drew first, is drawn again.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.store import stored

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_FEMALE, _MALE = "Mrs|Ms|Miss|Frau|Mme|Sra|Г-жа", "Mr|Herr|Sr|Г-н"
#: Repeated groups are possessive: Java's regex engine would otherwise recurse for each repetition, until the stack ends.
_TITLES = rf"(?:(?:{_FEMALE}|{_MALE}|Dr|Prof)\.? )++"
_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]+"
#: Initials and particles between the words of a name.
_SMALL = r"(?:\p{Lu}\. ?|(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|bin|al|el|ter|zu) )*+"
#: Kinds of mentions in the order in which they are tried.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\w)",
    "card": r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\w)",
    "phone": r"(?:(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|(?<!\w)\(\d{3}\) ?|(?<![\w.-])\d{3}(?:-|\.(?=\d+[.-])))\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w|\.\d)",
    "name": rf"(?<!\p{{L}}){_TITLES}{_SMALL}{_NAME_WORD}(?:[ -]{_SMALL}{_NAME_WORD}){{0,4}}(?!\p{{L}})",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Every address, card and phone number has five digits with at most two characters between them, or is like 1.2.3.4.
_DIGITS = r"\d(?:[ .()-]{0,2}\d){4}|(?:\d\.){3}\d"
#: Letters of the first set are replaced by those of the second, so words stay pronounceable and in their script.
LETTERS = (
    ("aeiou", "aeiou"), ("b-df-hj-np-tv-z", "bcdfghklmnprstvz"),
    ("аеёиоуыэюяіїєў", "аеиоу"), (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("αεηιουωάέήίόύώϊϋΐΰ", "αειου"), (r"\p{IsGreek}", "βγδκλμνπρστ"),
    ("à-æè-ïò-öø-üýÿāăąēĕėęěĩīĭįıōŏőœũūŭůűų", "aeiou"), (r"\p{IsLatin}", "bcdfghklmnprstvz"),
    (r"\p{IsArmenian}", "բգդկլմնպրստ"), (r"\p{L}", "bcdfghklmnprstvz"))
_STEMS = "иван петр сидор козл новик морозк волк павл семен егор макар захар титк фрол карп лук".split()
_SLAVIC = "novak sokol moroz orl volk pavl semyon egor makar zakhar frol karp titar gromak belik danil".split()
#: New names by script, gender (f, m) and whether they are given or family names.
NAMES = {
    "latin f given": "alice bella clara diana elena flora greta hanna irene julia karla laura maria nora olivia paula rosa sara tessa vera".split(),
    "latin m given": "adam bruno carl david emil felix georg hugo ivan jonas kevin leon martin noah oscar paul robert simon thomas victor".split(),
    "latin family": "archer baker carter dalton ellis fischer garner harper jensen keller larsen mercer norton olsen palmer reuter sander turner vogel walker becker conrad dorsey everett fuller gibson hauser irving kramer lambert".split(),
    "latin f family": [s + "ova" for s in _SLAVIC],
    "cyrillic f given": "анна вера галина дарья елена жанна зоя ирина клара лидия мария нина ольга раиса софия тамара".split(),
    "cyrillic m given": "антон борис виктор глеб денис егор захар иван кирилл леонид максим никита олег павел роман степан".split(),
    "cyrillic f family": [s + "ова" for s in _STEMS],
    "cyrillic m family": [s + "ов" for s in _STEMS],
    "greek f given": "άννα ελένη ειρήνη μαρία σοφία κατερίνα δήμητρα βασιλική γεωργία χριστίνα".split(),
    "greek m given": "γιώργος νίκος δημήτρης κώστας παύλος πέτρος σπύρος στέφανος θωμάς αντώνης".split(),
    "greek f family": "νικολάου γεωργίου δημητρίου ιωάννου βασιλείου αντωνίου πέτρου παύλου στεφάνου οικονόμου".split(),
    "greek m family": "αγγελής βλάχος γαλανός δούκας ζέρβας καραγιάννης λάμπρου μακρής ράπτης σαμαράς".split(),
}
#: Draws from a list before letters are replaced instead.
_LIST_DRAWS = 3


def _draw(digest: Column, i: Column, size: int) -> Column:
    """A number below ``size`` from two digits of the hexadecimal ``digest``, for place ``i``."""
    return F.conv(F.substring(digest, (i % 60) * 2 + 1, F.lit(2)), 16, 10).cast("int") % size


def _resembling(text: Column, digest: Column) -> Column:
    """``text`` with every letter and digit replaced by another of its set."""
    def one(char: Column, i: Column) -> Column:
        out = F.when(char.rlike(r"^\d$"), F.when(i == 0, _draw(digest, i, 9) + 1).otherwise(_draw(digest, i, 10)).cast("string"))
        for found, letters in LETTERS:
            out = out.when(F.lower(char).rlike(f"^[{found}]$"), F.substring(F.lit(letters), _draw(digest, i, len(letters)) + 1, F.lit(1)))
        return out.otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _card(digits: Column, digest: Column) -> Column:
    """Another card number of the same issuer range and length, with a valid check digit."""
    body = F.concat(F.substring(digits, 1, 1), F.substring(_resembling(digits, digest), F.lit(2), F.length(digits) - 2))
    return F.concat(body, F.get(F.filter(F.array(*map(F.lit, "0123456789")), lambda d: F.call_function("luhn_check", F.concat(body, d))), F.lit(0)))


def _surrogate(key: str) -> Column:
    """The draw of an ``entity`` of some ``kind`` in its ``attempt``."""
    entity, kind = F.col("entity"), F.col("kind")
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, entity, F.col("attempt").cast("string")), 512)
    octets = F.concat_ws(".", *((_draw(digest, F.lit(i), 222) + 1).cast("string") for i in range(4)))
    longer = F.expr("repeat('n', greatest(0, attempt - 3))")  # where short names run out
    size = F.length(entity)
    more = F.when(entity.rlike(r"\p{IsCyrillic}"), "н").when(entity.rlike(r"\p{IsGreek}"), "ν").otherwise("n")
    name = F.concat(_resembling(F.substring(entity, F.lit(1), size - 1), digest), F.repeat(more, F.greatest(F.lit(0), F.col("attempt") - 3 - _LIST_DRAWS)), F.substring(entity, size, F.lit(1)))
    listed = F.lit(None).cast("string")
    for pool, names in NAMES.items():
        listed = F.when(F.col("pool") == pool, F.get(F.array(*map(F.lit, names)), _draw(digest, F.lit(0), len(names)))).otherwise(listed)
    name = F.when(F.col("attempt") < _LIST_DRAWS, F.coalesce(listed, name)).otherwise(name)
    email = F.concat(_resembling(F.substring_index(entity, "@", 1), digest), longer, F.lit("@mail"), _draw(digest, F.lit(59), 100).cast("string"), F.lit(".example.net"))
    return F.when(kind == "ip", octets).when(kind == "name", name).when(kind == "email", email).when(kind == "card", _card(entity, digest)).otherwise(_resembling(entity, digest))


def _distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``entity`` and ``surrogate``; no surrogate is an entity of its kind or occurs twice."""
    drawn = stored(entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", _surrogate(key)), "surrogates")
    originals = entities.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("original"))
    while True:
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "entity")).alias("first"))
        judged = drawn.join(first, ["kind", "surrogate"]).join(originals, ["kind", "surrogate"], "left")
        again = F.col("original").isNotNull() | (F.struct("attempt", "entity") != F.col("first"))
        judged = stored(judged.select("kind", "entity", "pool", "surrogate", "attempt", again.alias("again")), "surrogates")
        if judged.filter("again").isEmpty():
            return judged.select("kind", "entity", "surrogate")
        redrawn = judged.filter("again").withColumn("attempt", F.col("attempt") + 1).withColumn("surrogate", _surrogate(key))
        drawn = stored(judged.filter("not again").unionByName(redrawn).drop("again"), "surrogates")


def _with_digits(mention: Column, digits: Column) -> Column:
    """``mention`` with its digits replaced in order."""
    def one(char: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(mention, F.lit(1), i + 1), F.lit(r"\D"), F.lit("")))
        return F.when(char.rlike(r"^\d$"), F.substring(digits, before, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(mention, ""), one), "")


def _other_initials(text: Column, key: str) -> Column:
    """``text`` with each capital letter replaced by another of its script."""
    old = new = ""
    for first, last in ("AZ", "АЯ", "ΑΡ", "ΣΩ"):
        letters = sorted(map(chr, range(ord(first), ord(last) + 1)), key=lambda c: sha256(f"{key}|{c}".encode()).digest())
        old, new = old + "".join(letters), new + "".join(letters[1:] + letters[:1])
    return F.translate(text, old, new)


def _untitled(mention: Column) -> Column:
    return F.regexp_replace(mention, f"^{_TITLES}", "")


def _pools(parts: DataFrame) -> DataFrame:
    """``kind``, ``entity`` and, for names, the list of :data:`NAMES` that suits all mentions."""
    titled = F.col("mention").rlike(f"^{_TITLES}")
    titles = F.regexp_extract("mention", f"^{_TITLES}", 0)
    told = [F.max(titles.rlike(rf"(?:^| )(?:{gender})\.? ")) for gender in (_FEMALE, _MALE)]
    found = parts.groupBy("kind", "entity").agg(
        told[0].alias("f"), told[1].alias("m"), F.min(F.when(titled, F.col("part") < F.col("n_parts") - 1)).alias("given"))
    entity = F.col("entity")
    script = F.when(entity.rlike(r"^\p{IsCyrillic}"), "cyrillic").when(entity.rlike(r"^\p{IsGreek}"), "greek").when(entity.rlike(r"^\p{IsLatin}"), "latin")
    gender = F.when(F.col("f") != F.col("m"), F.when(F.col("f"), "f").otherwise("m")).when(entity.rlike("[aаяαάηή]$"), "f").otherwise("m")
    neutral = (script == "latin") & ~((gender == "f") & entity.rlike("(?:[eo]v|in|sk|skay)a$"))
    pool = F.when(F.col("given"), F.concat_ws(" ", script, gender, F.lit("given"))).when(neutral, "latin family").otherwise(F.concat_ws(" ", script, gender, F.lit("family")))
    return found.select("kind", "entity", F.when(F.col("kind") == "name", pool).alias("pool"))


def _replacements(mentions: DataFrame, key: str) -> DataFrame:
    """``mention`` and ``replacement`` for distinct ``mention`` texts; long numbers without a card's check digit stay."""
    kind = F.lit("name")
    for name in ("phone", "card", "ip", "email"):
        kind = F.when(F.col("mention").rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    digits = F.regexp_replace("mention", r"\D", "")
    # Names are mapped word by word, so a surname alone still points to the same person.
    words = F.regexp_extract_all(_untitled(F.col("mention")), F.lit(_NAME_WORD), F.lit(0))
    keys = F.when(F.col("kind") == "name", F.transform(words, F.lower)).when(
        F.col("kind").isin("phone", "card"), F.array(digits)).otherwise(F.array(F.lower("mention")))
    numbers = (F.col("kind") == "card") & ~F.call_function("luhn_check", digits)
    mentions = mentions.withColumn("kind", kind)
    parts = mentions.filter(~numbers).withColumn("keys", keys).select("mention", "kind", F.size("keys").alias("n_parts"), F.posexplode("keys").alias("part", "entity"))
    found = parts.join(_distinct_surrogates(_pools(parts), key), ["kind", "entity"])
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("part", "surrogate"))), lambda x: x["surrogate"])
    mapped = found.groupBy("mention", "kind").agg(ordered.alias("new")).withColumn("one", F.get("new", F.lit(0)))
    name = _untitled(F.col("mention"))
    title = F.regexp_extract("mention", f"^{_TITLES}", 0)
    between = F.transform(F.split(name, _NAME_WORD, -1), lambda gap: _other_initials(gap, key))
    cased = F.zip_with(F.regexp_extract_all(name, F.lit(_NAME_WORD), F.lit(0)), "new", lambda old, new: F.when(old == F.upper(old), F.upper(new)).otherwise(F.initcap(new)))
    renamed = F.array_join(F.flatten(F.zip_with(between, cased, lambda gap, word: F.array(gap, F.coalesce(word, F.lit(""))))), "")
    upper = (F.col("mention") == F.upper("mention")) & (F.col("kind") == "email")
    replacement = F.when(F.col("kind") == "name", F.concat(title, renamed)).when(
        F.col("kind").isin("phone", "card"), _with_digits(F.col("mention"), F.col("one"))).when(upper, F.upper("one")).otherwise(F.col("one"))
    return mapped.select("mention", replacement.alias("replacement")).unionByName(
        mentions.filter(numbers).select("mention", F.col("mention").alias("replacement")))


def _with_people(people: Column) -> Column:
    """The pattern of all mentions in a text that names ``people``."""
    return F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), people, F.lit(r")(?!\p{L})"))


def _may_mention(text: Column) -> Column:
    """True for each text with a match of :data:`ANY` and for few others, at a fraction of its cost; never null."""
    return F.coalesce(text.contains("@") | text.rlike(_DIGITS) | text.rlike(PATTERNS["name"]), F.lit(False))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every mention in ``text`` replaced, and ``n_replaced``.

    ``key`` is the secret that makes surrogates unpredictable; one key gives
    the same surrogates for the same set of entities.  A null or empty text is
    unchanged, as is one without a mention.  All rows and other columns stay;
    a column named ``n_replaced`` is replaced.

    Only texts that may hold a mention are joined with their replacements; the
    others pass through without a shuffle.
    """
    columns = [c for c in docs.columns if c.lower() != "n_replaced"]
    likely = _may_mention(F.col("text"))
    rows = docs.filter(likely).select(F.struct(*columns).alias("row"), F.col("text"), F.coalesce("doc_id", F.lit(0)).alias("doc"), F.xxhash64("text").alias("node"))
    found = rows.filter(F.col("text").rlike(ANY)).select("doc", "node", "text", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("mentions"))
    titled = F.filter("mentions", lambda m: m.rlike(f"^{_TITLES}"))
    words = F.array_distinct(F.flatten(F.transform(titled, lambda m: F.regexp_extract_all(_untitled(m), F.lit(_NAME_WORD), F.lit(0)))))
    named = found.withColumn("words", words).withColumn(
        "people", F.when(F.size("words") > 0, F.array_join(F.array_union("words", F.transform("words", F.upper)), "|")))
    mentions = F.when(F.col("people").isNull(), F.col("mentions")).otherwise(F.regexp_extract_all("text", _with_people(F.col("people")), F.lit(0)))
    hits = stored(named.select("doc", "node", "people", F.posexplode(mentions).alias("at", "mention")).distinct(), "personal_mentions")
    new = hits.join(_replacements(hits.select("mention").distinct(), key), "mention").groupBy("doc", "node").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "replacement"))), lambda x: x["replacement"]).alias("new"),
        F.first("people").alias("people"), F.count_if(F.col("mention") != F.col("replacement")).alias("n_new"))
    between = F.split("text", F.coalesce(_with_people(F.col("people")), F.lit(ANY)), -1)
    text = F.array_join(F.flatten(F.zip_with(between, "new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.when(F.col("new").isNotNull(), text).otherwise(F.col("text"))
    joined = rows.drop("text").join(new, ["doc", "node"], "left").withColumn("text", F.col("row")["text"])
    replaced = joined.select(
        *(changed.alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in columns),
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_replaced"))
    return replaced.union(docs.filter(~likely).select(*columns, F.lit(0).cast("long").alias("n_replaced")))
