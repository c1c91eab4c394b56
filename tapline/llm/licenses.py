"""Licence notices in documents, by ordered signature rules.

Texts are reduced to lower-case words with single blanks between them, so that
``CC BY-NC 4.0`` reads ``cc by nc 4 0`` and line breaks don't matter.  Each
rule has a keyword; its pattern is tried only where the keyword stands.  Where
detections overlap, one that lies inside another of the same or a higher
priority is dropped: ``GPL version 3 or later`` isn't also a bare ``GPL``.

Only built-in functions run, a row at a time: no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.spans import match_spans, with_neighbour
from tapline.llm.text import ascii_lower

#: What separates words: all of ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Names that are counted as they stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class Rule(NamedTuple):
    """``priority``: 3 for a name with its version or a licence's own words,
    2 for a full name, 1 for a short code."""

    label: str
    keyword: str
    pattern: str
    priority: int


#: label, keyword, full name, short code, versions.
VERSIONED = (
    ("gpl", "gpl", r"gnu gpl", r"gpl", ("1", "2", "3")),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e", r"", ("1", "2", "3")),
    ("lgpl", "lgpl", r"gnu lgpl", r"lgpl", ("2", "2 1", "3")),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[sc]e", r"", ("2", "2 1", "3")),
    ("agpl", "agpl", r"gnu agpl", r"agpl", ("1", "3")),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", r"", ("1", "3")),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e", r"", ("1 1", "1 2", "1 3")),
    ("apache", "apache", r"apache (?:software )?licen[sc]e", r"apache", ("1 0", "1 1", "2 0")),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", r"", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", r"eclipse public licen[sc]e", r"", ("1 0", "2 0")),
    ("eupl", "european", r"european union public licen[sc]e", r"", ("1 0", "1 1", "1 2")),
    ("cddl", "common development", r"common development and distribution licen[sc]e", r"", ("1 0", "1 1")),
    ("cpl", "common public", r"common public licen[sc]e", r"", ("1 0",)),
    ("osl", "open software", r"open software licen[sc]e", r"", ("1 0", "1 1", "2 0", "2 1", "3 0")),
    ("afl", "academic free", r"academic free licen[sc]e", r"", ("1 1", "1 2", "2 0", "2 1", "3 0")),
    ("artistic", "artistic", r"artistic licen[sc]e", r"", ("1 0", "2 0")),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e", r"", ("1 0", "1 1")),
    ("lppl", "latex", r"latex project public licen[sc]e", r"", ("1 0", "1 1", "1 2", "1 3")),
    ("zpl", "zope", r"zope public licen[sc]e", r"", ("1 1", "2 0", "2 1")),
    ("php", "php", r"php licen[sc]e", r"", ("3 0", "3 01")),
    ("psf", "python", r"python software foundation licen[sc]e", r"", ("2",)),
    ("cecill", "cecill", r"cecill(?: free software)?(?: licen[sc]e)?", r"", ("1 0", "1 1", "2 0", "2 1")),
    ("bsl", "business source", r"business source licen[sc]e", r"", ("1 0", "1 1")),
    ("sspl", "server side", r"server side public licen[sc]e", r"", ("1",)),
    ("elastic", "elastic", r"elastic licen[sc]e", r"", ("1 0", "2 0")),
    ("odbl", "open database", r"open database licen[sc]e", r"", ("1 0",)),
    ("odc-by", "open data commons", r"open data commons attribution licen[sc]e", r"", ("1 0",)),
    ("boost", "boost", r"boost software licen[sc]e", r"", ("1 0",)),
    ("rail", "rail", r"(?:big|bigcode|creativeml )?open ?rail(?: m)?(?: licen[sc]e)?", r"", ("1",)),
    ("ogl", "open government", r"open government licen[sc]e", r"", ("1 0", "2 0", "3 0")),
)

#: Parts of Creative Commons licences, by code.
CREATIVE_COMMONS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}
CREATIVE_COMMONS_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")

#: Names without versions and sentences that only one family of texts has.
PLAIN = (
    Rule("mit", "mit", r"(?:the )?mit licen[sc]e", 2),
    Rule("mit", "mit", r"licen[sc]ed? under (?:the )?mit", 2),
    Rule("mit-0", "mit", r"mit no attribution", 3),
    Rule("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy", 3),
    Rule("bsd", "bsd", r"bsd licen[sc]e", 2),
    Rule("bsd", "redistribution", r"redistributions? and use in source and binary forms", 3),
    Rule("0bsd", "0bsd", r"0bsd", 3),
    Rule("bsd-1-clause", "bsd", r"bsd (?:1|one) clause|(?:1|one) clause bsd", 3),
    Rule("bsd-2-clause", "bsd", r"bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd licen[sc]e", 3),
    Rule("bsd-3-clause", "bsd", r"bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd", 3),
    Rule("bsd-4-clause", "bsd", r"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd", 3),
    Rule("isc", "isc", r"isc licen[sc]e", 2),
    Rule("isc", "permission to use copy", r"permission to use copy modify and or distribute this software for any purpose", 3),
    Rule("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e", 2),
    Rule("unlicense", "unlicense", r"(?:the )?unlicense", 2),
    Rule("unlicense", "public domain", r"free and unencumbered software released into the public domain", 3),
    Rule("wtfpl", "what the", r"do what the [a-z]+ you want to public licen[sc]e", 3),
    Rule("wtfpl", "wtfpl", r"wtfpl", 1),
    Rule("x11", "x11", r"x11 licen[sc]e", 2),
    Rule("ncsa", "ncsa", r"ncsa open source licen[sc]e", 2),
    Rule("postgresql", "postgresql", r"postgresql licen[sc]e", 2),
    Rule("openssl", "openssl", r"openssl licen[sc]e", 2),
    Rule("json", "good not evil", r"software shall be used for good not evil", 3),
    Rule("vim", "vim", r"vim licen[sc]e", 2),
    Rule("w3c", "w3c", r"w3c software (?:notice and )?licen[sc]e", 2),
    Rule("ms-pl", "microsoft", r"microsoft public licen[sc]e", 2),
    Rule("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e", 2),
    Rule("cc0", "cc0", r"cc0(?: 1 0)?", 3),
    Rule("cc0", "creative commons", r"creative commons (?:cc0|zero)(?: 1 0)?(?: universal)?", 3),
    Rule("cc", "creative commons", r"creative commons(?: licen[sc]e)?", 1),
    Rule("pddl", "public domain dedication", r"public domain dedication and licen[sc]e", 2),
    Rule("public-domain", "public domain", r"(?:in|to|into) the public domain", 2),
    Rule("llama", "llama", r"llama (?:[0-9]+ )*community licen[sc]e", 2),
    Rule("gemma", "gemma", r"gemma terms of use", 2),
    Rule("proprietary", "all rights reserved", r"all rights reserved", 1),
    Rule("proprietary", "proprietary", r"proprietary and confidential", 2),
    Rule("any", "licen", r"licen[sc]ed under", 1),
)


#: Texts with none of these are not searched; every rule's matches hold one.
HINTS = ("licen", "gpl", "bsd", "apache", "cecill", "rail", "creative", "cc", "attribution", "evil", "wtfpl", "permission", "redistribution", "domain", "gemma", "reserved", "proprietary")


def signature_rules() -> Iterator[Rule]:
    """All rules: the plain ones, and those of every version of a licence."""
    yield from PLAIN
    for label, keyword, name, code, versions in VERSIONED:
        names = f"(?:{name}|{code})" if code else f"(?:{name})"
        yield Rule(label, keyword, name, 2)
        if code:
            yield Rule(label, keyword, code, 1)
        for version in versions:
            tag = f"{label}-{version.replace(' ', '.')}"
            number = version if " " in version else f"{version}(?: 0)?"
            with_version = f"{names} (?:version |v |v)?{number}"
            yield Rule(tag, keyword, with_version, 3)
            if label in ("gpl", "lgpl", "agpl", "gfdl"):
                later = rf"(?: of the licen[sc]e)? or (?:\(?at your option\)? )?(?:any )?later(?: version)?"
                yield Rule(f"{tag}-or-later", keyword, with_version + later, 4)
                yield Rule(f"{tag}-only", keyword, f"{with_version} only", 4)
    for code, name in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            tag = f"cc-{code} {version.replace(' ', '.')}".replace(" ", "-")
            yield Rule(tag, "cc by", f"cc {code} {version}", 3)
            yield Rule(tag, "creative commons", f"creative commons {name} {version}(?: international| unported| generic)?", 3)


def _rule_array() -> Column:
    return F.array(
        *[
            F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"), F.lit(f"(?<= )(?:{r.pattern})(?= )").alias("pattern"), F.lit(r.priority).alias("priority"))
            for r in signature_rules()
        ]
    )


def detections(words: Column) -> Column:
    """``array<struct<label, start, end, priority>>`` in a text of lower-case
    words with single blanks between and around them."""
    tried = F.filter(_rule_array(), lambda r: F.contains(words, r["keyword"]))
    return F.flatten(
        F.transform(
            tried,
            lambda r: F.transform(
                match_spans(words, r["pattern"]),
                lambda s: F.struct(r["label"].alias("label"), s["start"].alias("start"), s["end"].alias("end"), r["priority"].alias("priority")),
            ),
        )
    )


def unsuppressed(found: Column) -> Column:
    """Detections that lie in no other one of a higher priority, nor in a
    longer one of the same."""

    def inside(d: Column, o: Column) -> Column:
        held = (o["start"] <= d["start"]) & (d["end"] <= o["end"])
        longer = (o["end"] - o["start"]) > (d["end"] - d["start"])
        return held & ((o["priority"] > d["priority"]) | ((o["priority"] == d["priority"]) & longer))

    return with_neighbour(found, found, inside, negate=True)


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score`` for every document.

    ``n_base`` counts the places of the three common names in
    :data:`PHRASES`, ``first_word`` and ``last_word`` are the smallest and
    largest word number they start at.  ``labels`` adds what the rules detect.
    ``score`` tells how explicit the clearest notice is: 1 for a licence with
    its version or its own words, 0 for none.  Null texts count as empty;
    repeated rows are repeated; extra columns are ignored.
    """
    lowered = docs.select("doc_id", "text", F.lower("text").alias("lowered"))
    some = reduce(lambda a, b: a | b, [F.contains("lowered", F.lit(h)) for h in HINTS])
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(ascii_lower(F.col("text")), BETWEEN, " ")), F.lit(" "))
    rows = lowered.select(
        "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.when(some, words).alias("words"),
    )
    phrase = f"(?<= )(?:{'|'.join(PHRASES)})(?= )"
    rows = rows.withColumns(
        {
            "places": F.when(F.col("words").isNotNull(), match_spans(F.col("words"), phrase)),
            "found": F.when(F.col("words").isNotNull(), detections(F.col("words"))),
        }
    )
    rows = rows.withColumn("found", unsuppressed(F.col("found")))
    label = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    base = F.coalesce(F.transform("places", lambda p: label[p["hit"]]), F.array().cast("array<string>"))
    more = F.coalesce(F.transform("found", lambda d: d["label"]), F.array().cast("array<string>"))

    def start(place: Column) -> Column:
        return _blanks(F.substring("words", F.lit(1), place["start"])).cast("long") - 1

    some_places = F.size("places") > 0
    clearest = F.array_max(F.transform("found", lambda d: d["priority"]))
    return rows.select(
        "doc_id",
        "n_words",
        F.coalesce(F.when(some_places, F.size("places")), F.lit(0)).cast("long").alias("n_base"),
        F.when(some_places, start(F.element_at("places", 1))).alias("first_word"),
        F.when(some_places, start(F.element_at("places", -1))).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, more))), ",").alias("labels"),
        F.least(F.lit(1.0), F.coalesce(clearest, F.when(some_places, 2), F.lit(0)) / 3.0).alias("score"),
    )
