"""License detection by ordered signature rules, within Spark's own functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specrail.llm.shared import whole_text

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases whose places are counted, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Licences by label: the names they go by, as words, and their versions.
FAMILIES = {
    "gpl": (["gnu general public license", "gnu gpl", "gpl"], ["1", "2", "3"]),
    "lgpl": (["gnu lesser general public license", "gnu library general public license", "lgpl"], ["2", "2 1", "3"]),
    "agpl": (["gnu affero general public license", "affero general public license", "agpl"], ["1", "3"]),
    "gfdl": (["gnu free documentation license", "gfdl"], ["1 1", "1 2", "1 3"]),
    "apache": (["apache license", "apache software license", "asl"], ["1 0", "1 1", "2 0"]),
    "mit": (["mit license", "expat license"], []),
    "bsd": (["bsd license", "berkeley software distribution license"], ["2 clause", "3 clause", "4 clause"]),
    "mpl": (["mozilla public license", "mpl"], ["1 0", "1 1", "2 0"]),
    "epl": (["eclipse public license", "epl"], ["1 0", "2 0"]),
    "cddl": (["common development and distribution license", "cddl"], ["1 0", "1 1"]),
    "eupl": (["european union public licence", "eupl"], ["1 0", "1 1", "1 2"]),
    "artistic": (["artistic license"], ["1 0", "2 0"]),
    "isc": (["isc license"], []),
    "zlib": (["zlib license"], []),
    "boost": (["boost software license"], ["1 0"]),
    "unlicense": (["the unlicense"], []),
    "wtfpl": (["wtfpl"], ["2"]),
    "python": (["python software foundation license", "psf license"], ["2"]),
    "ofl": (["sil open font license", "open font license"], ["1 0", "1 1"]),
    "odbl": (["open database license", "odbl"], ["1 0"]),
    "cc0": (["cc0", "creative commons zero", "creativecommons org publicdomain zero"], ["1 0"]),
    "cc-pdm": (["creativecommons org publicdomain mark"], ["1 0"]),
    **{
        "cc-by" + "".join(f"-{p}" for p in parts.split()): (
            [" ".join(["cc by", parts]).strip(), " ".join(["creative commons attribution", long]).strip(), " ".join(["creativecommons org licenses by", parts]).strip()],
            ["1 0", "2 0", "2 5", "3 0", "4 0"],
        )
        for parts, long in {
            "": "",
            "sa": "sharealike",
            "nd": "noderivatives",
            "nc": "noncommercial",
            "nc sa": "noncommercial sharealike",
            "nc nd": "noncommercial noderivatives",
        }.items()
    },
}
#: Names that mean other things, too: without a version they count only beside the word licence.
UNSURE = {"asl", "mpl", "epl"}
#: What a statement of the licence says before its name.
GRANTS = "(?:(?:(?:licensed|released|distributed|available|redistributed|published) under|subject to)(?: the)?(?: terms of the)?|spdx license identifier)"

_FSF = "(?: as)? published by the free software foundation(?: either)? version"
_BSD = "redistribution and use in source and binary forms with or without modification are permitted"
_ISC = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
_LATER = "(?: [^ ]++){1,250}? %s"
#: What licences say themselves, without their names: a label, a part that must occur, and the wording.
WORDING = [
    *((f"{label}-{v.replace(' ', '.')}", "published by the free software foundation", f"gnu {name} public license{_FSF} {v}")
      for label, name, versions in (
          ("gpl", "general", ["1", "2", "3"]), ("lgpl", "(?:lesser|library) general", ["2 1", "2", "3"]), ("agpl", "affero general", ["3"]))
      for v in versions),
    ("bsd-4-clause", "redistribution and use", _BSD + _LATER % "all advertising materials mentioning features or use of this software"),
    ("bsd-3-clause", "redistribution and use", _BSD + _LATER % "(?:endorse or promote products derived from this software|neither the names? of)"),
    ("bsd-2-clause", "redistribution and use", _BSD + _LATER % "(?:the following disclaimer in the documentation|documentation and or other materials)"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms"),
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("boost-1.0", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "permission to use copy modify", f"{_ISC} provided that the above copyright notice"),
    ("0bsd", "permission to use copy modify", _ISC),
    ("postgresql", "permission to use copy modify", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("hpnd", "permission to use copy modify", "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose"),
    ("zlib", "in no event will the authors", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "free and unencumbered software", "free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what the fuck", "you just do what the fuck you want to"),
    ("apache-2.0", "subject to the terms and conditions of this license", "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual"),
    ("apache-2.0", "apache org licenses", "apache org licenses license 2 0"),
    ("mpl-2.0", "covered software", "covered software is provided under this license on an as is basis"),
    ("artistic-2.0", "standard version", "distribute verbatim copies of the source form of the standard version"),
    ("ofl-1.1", "font software", "free of charge to any person obtaining a copy of the font software"),
    ("cc0-1.0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
]
#: Identifiers that name a licence by themselves, and those that are common words and count only in an SPDX tag.
IDENTIFIERS = {
    **{f"apache-{v.replace(' ', '.')}": ("apache", rf"apache(?: version| ?v)? ?{v}(?! \d)") for v in ("1 0", "1 1", "2 0")},
    **{f"bsd-{v}-clause": ("bsd", f"bsd {v} clause") for v in "234"},
    "0bsd": ("0bsd", "0bsd"),
    "boost-1.0": ("bsl 1 0", "bsl 1 0"),
}
TAGGED = {"mit": "mit", "isc": "isc", "zlib": "zlib", "unlicense": "unlicense", "postgresql": "postgresql", "hpnd": "hpnd", "artistic-2.0": "artistic 2 0", "artistic-1.0": "artistic 1 0", "python-2.0": "python 2 0", "psf-2.0": "psf 2 0"}


@dataclass(frozen=True)
class Rule:
    """A signature: a text with ``keyword`` in it that consists of ``said``, where ``only`` holds in its surroundings."""

    keyword: str
    said: str
    label: str
    score: float
    only: str = ""


def signature_rules() -> list[Rule]:
    """All rules by priority: wording before names, grants before mentions, versions before bare names, long before short."""
    wording = [Rule(part, said, label, 1.0) for label, part, said in WORDING]
    tag = "spdx license identifier"
    wording += [Rule(said, said, label, 1.0, f"(?<= {tag}(?: .{{1,80}} (?:or|and))? {said})") for label, said in TAGGED.items()]
    wording += [Rule(part, before + said, label, score) for before, score in ((f"{GRANTS} ", 1.0), ("", 0.8)) for label, (part, said) in IDENTIFIERS.items()]
    rules = []
    for label, (names, versions) in FAMILIES.items():
        for name in names:
            for version in [*versions, ""]:
                number = rf"(?: international| unported)?(?: version| ?v)? ?{version}" if version else ""
                own = f"{label}-{version.replace(' ', '-' if 'clause' in version else '.')}" if version else label
                forms = [f"{version} {name}" if "clause" in version else f"{name}{number}"]
                if name in UNSURE and not version:
                    forms = [f"{name} licen[cs]e[ds]?", f"licensed under(?: the)? {name}", f"under(?: the)? {name}"]
                for before, score in ((f"{GRANTS} ", 1.0), ("", 0.8 if version else 0.5)):
                    rules += [(len(before) > 0, len(version) > 0, len(name), Rule(name, before + said, own, score)) for said in forms]
    return wording + [r[3] for r in sorted(rules, key=lambda r: (-r[0], -r[1], -r[2], -len(r[3].said), r[3].said))]


def _shortest(parts: set[str]) -> str:
    """An alternation of the parts without those that begin with another one."""
    return "|".join(sorted(p for p in parts if not any(p != q and p.startswith(q) for q in parts)))


def sought() -> str:
    """A pattern that every text has in which a rule can hold."""
    return f" (?:licen[cs]e|{_shortest({r.keyword for r in signature_rules() if not r.only and not re.search(r'licen[cs]e', r.keyword)})})"


def places() -> str:
    """A pattern that holds just before each signature, with the signature of highest priority there as its group."""
    rules = signature_rules()
    # The one or two plain words that a signature begins with tell quickly where none can be.
    first = {m[0] for r in rules if (m := re.match(r"[a-z0-9]+(?: [a-z0-9]+(?![^ ]))?", r.said))}
    first |= {"licensed under", "released under", "distributed under", "available under", "redistributed under", "published under", "subject to", "spdx"}
    return f"(?= (?:{_shortest(first)}))(?=((?:{'|'.join(f' {r.said}{r.only}' for r in rules)})(?= )))"


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _signatures(line: Column) -> Column:
    """The different signatures of a text, without those that lie within another one.

    The text is cut where signatures start, and a copy of the signature is put before each cut part. ``reach`` is how
    far the signatures so far cover the text from there on: one that ends within it is contained, one that only
    overlaps in part is not.
    """
    parts = F.split(F.regexp_replace(line, F.lit(places()), F.lit("\n$1|")), "\n")
    said = lambda part: F.substring_index(part, "|", 1)
    found = F.transform(
        F.filter(parts, lambda part: F.contains(part, F.lit("|"))),
        lambda part: F.struct(said(part).alias("said"), (F.length(part) - F.length(said(part)) - 1).alias("next")),
    )
    start = F.struct(F.lit(0).alias("reach"), F.array().cast("array<string>").alias("kept"))

    def step(state: Column, one: Column) -> Column:
        size = F.length(one["said"])
        kept = F.when(size > state["reach"], F.array_union(state["kept"], F.array(one["said"]))).otherwise(state["kept"])
        return F.struct((F.greatest(size, state["reach"]) - one["next"]).alias("reach"), kept.alias("kept"))

    return F.aggregate(found, start, step, lambda s: s["kept"])


def _rule_of(said: Column) -> Column:
    """Label and score of the first rule that a signature meets."""
    rules = F.array(*[
        F.struct(F.lit(r.keyword).alias("keyword"), F.lit(f"^ {r.said}$").alias("whole"), F.struct(F.lit(r.label).alias("label"), F.lit(r.score).alias("score")).alias("rule"))
        for r in signature_rules()
    ])
    possible = F.filter(rules, lambda r: F.contains(said, r["keyword"]))
    none = F.lit(None).cast("struct<label:string,score:double>")
    return F.aggregate(possible, none, lambda found, r: F.coalesce(found, F.when(F.regexp(said, r["whole"]), r["rule"])))


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence phrases and signatures in whole texts.

    Returns one row per input row: ``<id_col>``, ``n_words``, ``n_base`` (places where one of
    ``PHRASES`` stands), ``first_word`` and ``last_word`` (the first and last such place, null if
    there is none), ``base_labels`` and ``labels`` (sorted, comma-joined; ``labels`` also has what
    the signature rules find) and ``score`` (0 to 1: how explicit the best finding is). A signature that
    lies wholly within another one is not reported; of two that share some words, both are. Words are
    runs of letters a-z, digits and characters beyond ASCII, after lower-casing. A null or empty
    text has no words and no labels; other columns of ``docs`` are not read.
    """
    # Lower-casing letters beyond ASCII changes no word's bounds and makes none of the phrases.
    words = F.trim(F.regexp_replace(F.lower(whole_text(text_col)), NOT_WORD, " "))
    line = docs.select(F.col(id_col).alias("id"), words.alias("words")).select(
        "id", F.when(F.col("words") == "", F.lit(" ")).otherwise(F.concat(F.lit(" "), "words", F.lit(" "))).alias("line")
    )
    named = F.regexp("line", F.lit(sought()))
    base = F.regexp("line", F.lit(f" (?:{'|'.join(PHRASES)}) "))
    places = F.split("line", f" (?=(?:{'|'.join(PHRASES)}) )")
    found = line.select(
        "id",
        (_spaces(F.col("line")) - 1).alias("n_words"),
        F.when(base, F.struct(
            (F.size(places) - 1).cast("long").alias("n"), _spaces(places[0]).alias("first"), _spaces(F.element_at(places, -1)).alias("rest")
        )).alias("places"),
        F.when(base, F.array_compact(F.array(*[F.when(F.contains("line", F.lit(f" {p} ")), F.lit(v)) for p, v in PHRASES.items()])))
        .otherwise(F.array().cast("array<string>")).alias("base"),
        F.when(named, _signatures(F.col("line"))).alias("signatures"),
    ).withColumn("rules", F.transform("signatures", _rule_of))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("places.n", F.lit(0).cast("long")).alias("n_base"),
        F.col("places.first").alias("first_word"),
        (F.col("n_words") - F.col("places.rest")).alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.coalesce("rules.label", F.array().cast("array<string>")))).alias("labels"),
        F.greatest(F.coalesce(F.array_max("rules.score"), F.lit(0.0)), F.when(F.size("base") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
