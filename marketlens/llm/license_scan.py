"""License notices in texts, found by ordered signature rules.

A text is reduced to its lower-case words, joined by single spaces.  Every
license has a keyword, its names, and rules made of them: an identifier tag, a
grant ("licensed under the ...") and a plain mention.  Sentences that only one
license contains are rules of their own.  One pass over a text finds the
keywords; only rules whose keyword occurs are tried.

Detections overlap: "gnu lesser general public license" also holds the name of
another license.  A detection is dropped where it lies inside another one of the
same or a higher priority.  General notices (``NOTICES``) are always reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that are reported wherever they stand.
NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: In names, ``{v}`` stands for the words between a name and its version, ``{l}`` for "license".
_PARTS = {"{v}": r"(?: software| public| free documentation)?(?: licen[sc]e)?(?: version)? v?", "{l}": "licen[sc]e"}

#: Identifier, keywords of which a text holds at least one, and names.
LICENSES = (
    ("0bsd", "0bsd|zero clause", r"zero clause bsd(?: {l})?|bsd zero clause(?: {l})?"),
    ("aal", "attribution assurance", r"attribution assurance {l}"),
    ("afl-3.0", "academic free|afl", r"academic free{v}3(?: 0)?"),
    ("agpl-3.0", "affero|agpl", r"(?:gnu )?affero general public {l}(?: version)? v?3(?: 0)?|agpl ?v?3(?: 0)?"),
    ("agpl", "affero|agpl", r"(?:gnu )?affero general public {l}|agpl"),
    ("apache-1.1", "apache", r"apache{v}1 1"),
    ("apache-2.0", "apache", r"apache{v}2(?: 0)?"),
    ("apache", "apache", r"apache(?: software)? {l}"),
    ("apsl-2.0", "apple public|apsl", r"apple public source {l}(?: version)? 2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic{v}1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic{v}2(?: 0)?"),
    ("artistic", "artistic", r"artistic {l}"),
    ("blueoak-1.0.0", "blue oak|blueoak", r"blue oak model {l}(?: 1 0 0)?"),
    ("bsd-1-clause", "bsd", r"(?:bsd )?(?:1|one) clause bsd(?: {l})?|bsd (?:1|one) clause(?: {l})?"),
    ("bsd-2-clause", "bsd|freebsd", r"(?:2|two) clause bsd(?: {l})?|bsd (?:2|two) clause(?: {l})?|simplified bsd(?: {l})?|freebsd {l}"),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd(?: {l})?|bsd (?:3|three) clause(?: {l})?|(?:new|revised|modified) bsd {l}"),
    ("bsd-4-clause", "bsd", r"(?:4|four) clause bsd(?: {l})?|bsd (?:4|four) clause(?: {l})?|(?:original|old) bsd {l}"),
    ("bsd", "bsd|berkeley", r"(?:bsd|berkeley software distribution)(?: style)? {l}"),
    ("bsl-1.0", "boost|bsl", r"boost software {l}(?: version)?(?: 1(?: 0)?)?"),
    ("busl-1.1", "business source|busl", r"business source {l}(?: version)?(?: 1 1)?"),
    ("cc0-1.0", "cc0|cc 0|cc zero|creative commons zero", r"cc ?0(?: 1 0)?(?: universal)?|cc zero|creative commons zero(?: v?1 0)?(?: universal)?"),
    ("cc-by-1.0", "cc by|creative commons", r"(?:cc by|creative commons attribution)(?: {l}| generic)? v?1 0"),
    ("cc-by-2.0", "cc by|creative commons", r"(?:cc by|creative commons attribution)(?: {l}| generic)? v?2 0"),
    ("cc-by-2.5", "cc by|creative commons", r"(?:cc by|creative commons attribution)(?: {l}| generic)? v?2 5"),
    ("cc-by-3.0", "cc by|creative commons", r"(?:cc by|creative commons attribution)(?: {l}| unported)? v?3 0(?: unported)?"),
    ("cc-by-4.0", "cc by|creative commons", r"(?:cc by|creative commons attribution)(?: {l}| international)? v?4 0(?: international)?"),
    ("cc-by-sa-2.5", "cc by|creative commons", r"(?:cc by sa|creative commons attribution share ?alike)(?: {l}| generic)? v?2 5"),
    ("cc-by-sa-3.0", "cc by|creative commons", r"(?:cc by sa|creative commons attribution share ?alike)(?: {l}| unported)? v?3 0"),
    ("cc-by-sa-4.0", "cc by|creative commons", r"(?:cc by sa|creative commons attribution share ?alike)(?: {l}| international)? v?4 0"),
    ("cc-by-sa", "cc by|creative commons", r"cc by sa|creative commons attribution share ?alike"),
    ("cc-by-nd-3.0", "cc by|creative commons", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s?(?: works)?)(?: {l}| unported)? v?3 0"),
    ("cc-by-nd-4.0", "cc by|creative commons", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s?(?: works)?)(?: {l}| international)? v?4 0"),
    ("cc-by-nd", "cc by|creative commons", r"cc by nd|creative commons attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-3.0", "cc by|creative commons", r"(?:cc by nc|creative commons attribution non ?commercial)(?: {l}| unported)? v?3 0"),
    ("cc-by-nc-4.0", "cc by|creative commons", r"(?:cc by nc|creative commons attribution non ?commercial)(?: {l}| international)? v?4 0"),
    ("cc-by-nc", "cc by|creative commons", r"cc by nc|creative commons attribution non ?commercial"),
    ("cc-by-nc-sa-3.0", "cc by|creative commons", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: {l}| unported)? v?3 0"),
    ("cc-by-nc-sa-4.0", "cc by|creative commons", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: {l}| international)? v?4 0"),
    ("cc-by-nc-sa", "cc by|creative commons", r"cc by nc sa|creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd-3.0", "cc by|creative commons", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?)(?: {l}| unported)? v?3 0"),
    ("cc-by-nc-nd-4.0", "cc by|creative commons", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?)(?: {l}| international)? v?4 0"),
    ("cc-by-nc-nd", "cc by|creative commons", r"cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("cddl-1.0", "cddl|common development", r"(?:common development and distribution {l}|cddl)(?: version)? v?1(?: 0)?"),
    ("cddl-1.1", "cddl|common development", r"(?:common development and distribution {l}|cddl)(?: version)? v?1 1"),
    ("cddl", "cddl|common development", r"common development and distribution {l}|cddl"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)?(?: {l})?(?: agreement)?(?: version)? v?2 1"),
    ("cecill", "cecill", r"cecill(?: [bc])?(?: free software)? {l}"),
    ("cpal-1.0", "common public|cpal", r"common public attribution {l}(?: version)?(?: 1 0)?"),
    ("cpl-1.0", "common public", r"common public {l}(?: version)?(?: 1 0)?"),
    ("ecl-2.0", "educational community", r"educational community {l}(?: version)?(?: 2 0)?"),
    ("efl-2.0", "eiffel", r"eiffel forum {l}(?: version)?(?: 2)?"),
    ("elastic-2.0", "elastic", r"elastic {l}(?: version)?(?: v?2(?: 0)?)?"),
    ("epl-1.0", "eclipse|epl", r"(?:eclipse|epl){v}1(?: 0)?"),
    ("epl-2.0", "eclipse|epl", r"(?:eclipse|epl){v}2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public {l}"),
    ("eupl-1.1", "european union|eupl", r"(?:european union public {l}|eupl)(?: version)? v?1 1"),
    ("eupl-1.2", "european union|eupl", r"(?:european union public {l}|eupl)(?: version)? v?1 2"),
    ("eupl", "european union|eupl", r"european union public {l}|eupl"),
    ("gfdl-1.2", "free documentation|gfdl", r"(?:gnu free documentation {l}|gfdl)(?: version)? v?1 2"),
    ("gfdl-1.3", "free documentation|gfdl", r"(?:gnu free documentation {l}|gfdl)(?: version)? v?1 3"),
    ("gfdl", "free documentation|gfdl", r"gnu free documentation {l}|gfdl"),
    ("gpl-1.0", "general public|gpl", r"(?:gnu )?(?:general public {l}|gpl)(?: version)? ?v?1(?: 0)?"),
    ("gpl-2.0", "general public|gpl", r"(?:gnu )?(?:general public {l}|gpl)(?: version)? ?v?2(?: 0)?"),
    ("gpl-3.0", "general public|gpl", r"(?:gnu )?(?:general public {l}|gpl)(?: version)? ?v?3(?: 0)?"),
    ("gpl", "general public|gpl", r"gnu general public {l}|(?:gnu )?gpl"),
    ("hpnd", "historical permission|hpnd", r"historical permission notice and disclaimer"),
    ("ijg", "jpeg group", r"independent jpeg group {l}"),
    ("ipa", "ipa font", r"ipa font {l}"),
    ("ipl-1.0", "ibm public", r"ibm public {l}(?: version)?(?: 1 0)?"),
    ("isc", "isc |internet systems consortium", r"isc {l}|internet systems consortium {l}"),
    ("lgpl-2.0", "general public|lgpl", r"(?:gnu )?(?:library general public {l}|lgpl)(?: version)? ?v?2(?: 0)?"),
    ("lgpl-2.1", "general public|lgpl", r"(?:gnu )?(?:lesser general public {l}|lgpl)(?: version)? ?v?2 1"),
    ("lgpl-3.0", "general public|lgpl", r"(?:gnu )?(?:lesser general public {l}|lgpl)(?: version)? ?v?3(?: 0)?"),
    ("lgpl", "general public|lgpl", r"(?:gnu )?(?:lesser|library) general public {l}|(?:gnu )?lgpl"),
    ("lppl-1.3c", "latex project|lppl", r"(?:latex project public {l}|lppl)(?: version)? v?1 3c?"),
    ("lppl", "latex project|lppl", r"latex project public {l}|lppl"),
    ("mit-0", "mit ", r"mit no attribution(?: {l})?|mit 0"),
    ("mit", "mit |expat|x11", r"(?:mit|expat|x11)(?: style)? {l}"),
    ("mpl-1.1", "mozilla|mpl", r"(?:mozilla|mpl){v}1 1"),
    ("mpl-2.0", "mozilla|mpl", r"(?:mozilla|mpl){v}2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public {l}"),
    ("ms-pl", "microsoft public|ms pl", r"microsoft public {l}"),
    ("ms-rl", "microsoft reciprocal|ms rl", r"microsoft reciprocal {l}"),
    ("mulanpsl-2.0", "mulan", r"mulan permissive software {l}(?: version)?(?: v?2)?"),
    ("ncsa", "ncsa|university of illinois", r"(?:university of illinois )?ncsa(?: open source)? {l}"),
    ("odbl-1.0", "open database|odbl|open data commons", r"(?:open data commons )?open database {l}(?: v?1 0)?|odbl"),
    ("odc-by-1.0", "open data commons|odc by", r"open data commons attribution {l}"),
    ("ofl-1.1", "open font|ofl", r"(?:sil )?open font {l}(?: version)?(?: 1 1)?|sil ofl"),
    ("openssl", "openssl", r"openssl {l}"),
    ("osl-3.0", "open software|osl", r"open software {l}(?: version)?(?: v?3 0)?"),
    ("pddl-1.0", "public domain dedication|pddl", r"(?:open data commons )?public domain dedication and {l}"),
    ("php-3.01", "php", r"php {l}(?: version)?(?: 3 01)?"),
    ("postgresql", "postgresql", r"postgresql {l}"),
    ("psf-2.0", "python software|psf", r"python software foundation {l}(?: agreement)?|psf {l}"),
    ("qpl-1.0", "q public|qpl", r"q public {l}(?: version)?(?: 1 0)?"),
    ("ruby", "ruby", r"ruby {l}"),
    ("sleepycat", "sleepycat", r"sleepycat {l}"),
    ("sspl-1.0", "server side public|sspl", r"server side public {l}(?: version)?(?: v?1)?|sspl"),
    ("unlicense", "unlicen", r"(?:the )?unlicen[sc]e"),
    ("upl-1.0", "universal permissive|upl", r"universal permissive {l}(?: version)?(?: v?1 0)?"),
    ("vim", "vim", r"vim {l}"),
    ("w3c", "w3c", r"w3c software(?: notice)?(?: and)? {l}"),
    ("wtfpl", "wtfpl|what the fuck", r"wtfpl|do what the fuck you want to public {l}"),
    ("zlib", "zlib", r"zlib(?: libpng)? {l}"),
    ("zpl-2.1", "zope", r"zope public {l}(?: version)?(?: 2 1)?"),
)

#: Sentences of license texts and the files they come with: identifier, keyword, words.
SENTENCES = (
    ("mit", "free of charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "with or without fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "source and binary forms", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote", r"neither the name of (?:[^ ]+ ){1,12}may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "apache org", r"(?:http|https) www apache org licenses license 2 0"),
    ("gpl", "redistribute it", r"redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute it", r"redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "redistribute it", r"redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2.0", "subject to the terms", r"subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "public domain", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", r"(?:is|are|been|dedicated|released|placed)(?: hereby)?(?: released| placed| dedicated)?(?: in| into| to)? the public domain"),
    ("zlib", "as is", r"provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("bsl-1.0", "machine executable", r"solely in the form of machine executable object code generated by a source language processor"),
    ("cc-by-4.0", "creativecommons", r"creativecommons org licenses by 4 0"),
    ("cc-by-3.0", "creativecommons", r"creativecommons org licenses by 3 0"),
    ("cc-by-sa-4.0", "creativecommons", r"creativecommons org licenses by sa 4 0"),
    ("cc-by-sa-3.0", "creativecommons", r"creativecommons org licenses by sa 3 0"),
    ("cc-by-nc-4.0", "creativecommons", r"creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-sa-4.0", "creativecommons", r"creativecommons org licenses by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "creativecommons", r"creativecommons org licenses by nc nd 4 0"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("gpl", "gnu org", r"gnu org licenses gpl"),
    ("proprietary", "written permission", r"(?:no part of this (?:[^ ]+ ){1,4}may be|may not be) reproduced (?:[^ ]+ ){0,20}without (?:[^ ]+ ){0,5}written permission"),
    ("proprietary", "confidential", r"proprietary and confidential|confidential and proprietary"),
)


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int  # 0 is the highest
    confidence: float


def _rules() -> list[Rule]:
    rules = [Rule(label, (keyword,), words, 1, 0.95) for label, keyword, words in SENTENCES]
    for label, keywords, names in LICENSES:
        for part, words in _PARTS.items():
            names = names.replace(part, words)
        keys, tag = tuple(keywords.split("|")), re.sub("[.-]", " ", label)
        granted = r"(?:licen[sc]ed|released|distributed|available|published|provided|covered|governed) (?:under|by) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?"
        rules += [
            Rule(label, ("spdx",), rf"spdx licen[sc]e identifier {tag}(?: only| or later)?", 0, 1.0),
            Rule(label, keys, f"{granted}(?:{names})", 1, 0.9),
            Rule(label, keys, names, 1, 0.6)]
    return rules + [Rule(label, (phrase,), phrase, 2, 0.5) for phrase, label in NOTICES.items()]


RULES = _rules()

#: Everything but digits, ASCII letters and bytes of other characters separates words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


@cache
def _regex(rule: int) -> re.Pattern:
    return re.compile(rb"(?<= )(?:" + RULES[rule].pattern.encode() + rb")(?= )")


@cache
def _keywords() -> ahocorasick.Automaton:
    """Finds keywords; each one has the numbers of its rules."""
    gated: dict[str, list[int]] = {}
    for number, rule in enumerate(RULES):
        for keyword in rule.keywords:
            gated.setdefault(f" {keyword}", []).append(number)
    automaton = ahocorasick.Automaton()
    for keyword, rules in gated.items():
        automaton.add_word(keyword, (keyword, rules))
    automaton.make_automaton()
    return automaton


def plain_words(text: bytes) -> bytes:
    """The lower-case words of a UTF-8 text, each between single spaces."""
    spaced = np.frombuffer(b" " + text.lower().translate(_WORD_BYTES) + b" ", dtype=np.uint8)
    keep = np.ones(len(spaced), dtype=bool)
    np.logical_or(spaced[1:] != 32, spaced[:-1] != 32, out=keep[1:])
    return spaced[keep].tobytes()


def detections(words: bytes) -> list[tuple[int, int, int]]:
    """``(start, end, rule)`` of each detection that stands, in order; positions are bytes of ``words``."""
    gated = {keyword: rules for _, (keyword, rules) in _keywords().iter(words.decode("latin-1"))}
    found = [(*m.span(), number) for number in {n for rules in gated.values() for n in rules} for m in _regex(number).finditer(words)]
    found.sort(key=lambda d: (d[0], -d[1], RULES[d[2]].priority, d[2]))
    # Whatever starts earlier and ends no earlier contains a detection; the furthest end of each priority tells.
    furthest, standing = [-1] * (1 + max(r.priority for r in RULES)), []
    for start, end, number in found:
        priority = RULES[number].priority
        if RULES[number].pattern in NOTICES or end > max(furthest[: priority + 1]):
            standing.append((start, end, number))
        furthest[priority] = max(furthest[priority], end)
    return standing


_DETECTION = "struct<start:bigint,end:bigint,label:string,notice:boolean,confidence:double>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, found = [], []
        for text in batch.column("text"):
            words = plain_words(text.as_py() or b"")
            counts.append(words.count(b" ") - 1)
            rows, at, before = [], 0, 0
            for start, end, number in detections(words):
                before += words.count(b" ", at, start)
                at, rule = start, RULES[number]
                rows.append({"start": before - 1, "end": before + words.count(b" ", start, end), "label": rule.label,
                             "notice": rule.pattern in NOTICES, "confidence": rule.confidence})
            found.append(rows)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("notice", pa.bool_()), ("confidence", pa.float64())]))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()), "detections": pa.array(found, kind)})


def license_detections(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``detections`` in each text.

    A detection has its first word and the word after its last (``start``,
    ``end``, from 0), a ``label``, a ``confidence`` from 0 to 1, and ``notice``
    for the general notices.  Detections are ordered by ``start``.  Words are runs
    of digits, ASCII letters and any non-ASCII characters.  A null or empty
    text has no words and no detections.  Every row gives one row, repeated
    ones too; other columns are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scan, f"doc_id {kind}, n_words long, detections array<{_DETECTION}>")
