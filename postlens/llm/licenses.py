"""License statements in whole texts, found by ordered signature rules.

A rule is a regular expression with a keyword, a tier and a label.  A text is
held against a rule only if it has the rule's keyword, and texts without any
keyword stem aren't searched at all.  Where detections overlap, one that lies
inside another of an equal or better tier is suppressed, so that "CC BY-NC 4.0"
isn't also reported as a bare "Creative Commons".  A space in a rule stands for
any run of white space, as notices are often wrapped and indented.

Everything happens within a row in Spark's own functions; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.tables import documents

#: A word is a run of ASCII letters and digits and of all characters beyond ASCII.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c != " ")

#: Phrases that are always reported, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


#: Where rules match a text.
SPANS = "array<struct<start:int,end:int,tier:int,label:string>>"


class Rule(NamedTuple):
    """Tier 0 is an identifier or link, 1 a name with version, 2 a name or grant, 3 a mere mention."""

    tier: int
    label: str
    keyword: str
    pattern: str


CONFIDENCE = {0: 1.0, 1: 0.9, 2: 0.75, 3: 0.5}
PHRASE_CONFIDENCE = 0.6

#: Licenses with versions: label, keyword and pattern of the name, keyword and pattern of the short name, versions.
VERSIONED = [
    ("apache", "apache", r"apache (?:software )?licen[sc]e", "apache", "apache", "1.0 1.1 2.0"),
    ("gpl", "general public", r"general(?<!(?:lesser|library|affero) {1,99}general) public licen[sc]e", "gpl", r"(?<![al])gpl", "1.0 2.0 3.0"),
    ("lgpl", "general public", r"(?:lesser|library) general public licen[sc]e", "lgpl", "lgpl", "2.0 2.1 3.0"),
    ("agpl", "affero", r"affero general public licen[sc]e", "agpl", "agpl", "1.0 3.0"),
    ("mpl", "mozilla public", r"mozilla public licen[sc]e", "mpl", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse public", r"eclipse public licen[sc]e", "epl-", "epl", "1.0 2.0"),
    ("eupl", "european union public", r"european union public licen[sc]e", "eupl-", "eupl", "1.0 1.1 1.2"),
    ("cddl", "common development", r"common development and distribution licen[sc]e", "cddl-", "cddl", "1.0 1.1"),
    ("cpl", "common public", r"common public licen[sc]e", "cpl-", "cpl", "1.0"),
    ("osl", "open software", r"open software licen[sc]e", "osl-", "osl", "1.0 1.1 2.0 2.1 3.0"),
    ("afl", "academic free", r"academic free licen[sc]e", "afl-", "afl", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic", "artistic licen", r"artistic licen[sc]e", "artistic-", "artistic", "1.0 2.0"),
    ("bsl", "boost software", r"boost software licen[sc]e", "bsl-", "bsl", "1.0"),
    ("ofl", "open font", r"open font licen[sc]e", "ofl-", "ofl", "1.0 1.1"),
    ("gfdl", "free documentation", r"free documentation licen[sc]e", "gfdl-", "gfdl", "1.1 1.2 1.3"),
    ("odbl", "open database", r"open database licen[sc]e", "odbl-", "odbl", "1.0"),
    ("odc-by", "open data commons attribution", r"open data commons attribution licen[sc]e", "odc-by-", "odc-by", "1.0"),
    ("cecill", "cecill", r"cecill free software licen[sc]e", "cecill-", "cecill", "1.0 1.1 2.0 2.1"),
    ("php", "php licen", r"php licen[sc]e", "php-", "php", "3.0 3.01"),
    ("apsl", "apple public source", r"apple public source licen[sc]e", "apsl-", "apsl", "1.0 1.1 1.2 2.0"),
    ("ms-pl", "microsoft public", r"microsoft public licen[sc]e", "ms-pl-", "ms-pl", ""),
    ("busl", "business source", r"business source licen[sc]e", "busl-", "busl", "1.1"),
]

#: Creative Commons: label, words of the long name.
CREATIVE_COMMONS = [
    ("by", "attribution"), ("by-sa", "attribution share alike"), ("by-nc", "attribution non commercial"),
    ("by-nd", "attribution no derivatives"), ("by-nc-sa", "attribution non commercial share alike"),
    ("by-nc-nd", "attribution non commercial no derivatives")]
CREATIVE_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

#: Other signatures: tier, label, keyword, pattern.
SIGNATURES = [
    Rule(2, "mit", "permission is hereby granted", r"permission is hereby granted, free of charge"),
    Rule(2, "mit", "mit licen", r"\bmit licen[sc]e"),
    Rule(2, "isc", "isc licen", r"\bisc licen[sc]e"),
    Rule(2, "isc", "with or without fee", r"permission to use, copy, modify, and(?:/or)? distribute (?:\S\s*){0,60}with or without fee"),
    Rule(2, "bsd", "source and binary forms", r"redistribution and use in source and binary forms"),
    Rule(1, "bsd-2-clause", "bsd", r"\b(?:simplified bsd|bsd[- ]2[- ]clause)\b"),
    Rule(1, "bsd-3-clause", "bsd", r"\b(?:(?:new|revised|modified) bsd|bsd[- ]3[- ]clause)\b"),
    Rule(2, "bsd", "bsd licen", r"\bbsd licen[sc]e"),
    Rule(2, "zlib", "zlib", r"\bzlib licen[sc]e"),
    Rule(2, "unlicense", "unlicense", r"\bthe unlicense\b"),
    Rule(2, "wtfpl", "wtfpl", r"\bwtfpl\b"),
    Rule(1, "cc0-1.0", "cc0", r"\bcc0(?:[- ]1\.0)?\b"),
    Rule(2, "public-domain", "public domain", r"\b(?:in|into|to) the public domain\b"),
    Rule(2, "creative-commons", "creative commons", r"\bcreative commons\b"),
    Rule(3, "proprietary", "proprietary", r"\bproprietary licen[sc]e"),
    Rule(3, "copyright", "copyright", r"\bcopyright\b(?: \(c\)| ©)?(?: \d{4})?"),
    Rule(3, "licensed", "licensed under", r"\blicensed under\b(?: the)?(?: terms of)?"),
]

#: Sentences by which common licenses grant their rights: label, keyword, pattern.
GRANTS = [
    ("apache-2.0", "unless required by applicable law", r"unless required by applicable law or agreed to in writing, software distributed under the licen[sc]e"),
    ("mit", "above copyright notice and this permission", r"the above copyright notice and this permission notice shall be included in all copies"),
    ("bsd-3-clause", "endorse or promote products", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("zlib", "origin of this software", r"the origin of this software must not be misrepresented"),
    ("bsl-1.0", "person or organization obtaining", r"to any person or organization obtaining a copy of the software and accompanying documentation covered by this licen[sc]e"),
    ("unlicense", "free and unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("mpl-2.0", "source code form is subject", r"this source code form is subject to the terms of the mozilla public licen[sc]e, v[.] 2[.]0"),
    ("epl", "accompanying materials are made available", r"accompanying materials are made available under the terms of the eclipse public licen[sc]e"),
    ("cc0-1.0", "related or neighboring rights", r"waive[sd]? all (?:of )?(?:his|her|their|its)? ?(?:copyright|rights) and (?:all )?related or neighboring rights"),
]
#: The GNU grant names the license and the version apart.
GNU_GRANT = r"gnu {name} as published by the free software foundation[,;:] (?:either )?version {version}(?![.]?\d)"
GNU_LICENSES = [("gpl", "general public licen[sc]e", "2 3"), ("lgpl", "(?:lesser|library) general public licen[sc]e", "2 2.1 3"),
                ("agpl", "affero general public licen[sc]e", "3")]

#: What a space in a rule becomes.
RUNS = {"[- ]?": "(?:- *| +)?", "[- ]": "(?:- *| +)", " ?": " *", " {": " {", " ": " +"}


def with_runs(pattern: str) -> str:
    """The pattern with runs of spaces where it has a space."""
    return re.sub(r"\[- \]\??| [?{]?", lambda found: RUNS[found[0]], pattern)


def rules() -> list[Rule]:
    """All rules, best tier first."""
    found = [*SIGNATURES, *(Rule(1, *grant) for grant in GRANTS)]
    for label, name, versions in GNU_LICENSES:
        for version in versions.split():
            pattern = GNU_GRANT.format(name=name, version=version.replace(".", "[.]"))
            found.append(Rule(1, f"{label}-{version if '.' in version else version + '.0'}", "published by the free software", pattern))
    for label, keyword, name, short_keyword, short, versions in VERSIONED:
        found.append(Rule(2, label, keyword, rf"\b{name}"))
        found.append(Rule(0, label, "spdx-licen", rf"spdx-license-identifier: ?{short}\b(?!-\d)"))
        for version in versions.split():
            digits = rf"(?:{version.removesuffix('.0')}(?!\.?\d)|{version.replace('.', '[.]')})"
            tagged = f"{label}-{version}"
            found += [
                Rule(0, tagged, "spdx-licen", rf"spdx-license-identifier: ?{short}-{digits}(?:-only|-or-later)?"),
                Rule(1, tagged, keyword, rf"\b{name}(?:,)?(?: \(\w+\))?(?:,)?(?: version| v\.?)? ?{digits}"),
                Rule(1, tagged, short_keyword, rf"\b{short}[- ]?(?:version |v\.?)?{digits}")]
    for code, words in CREATIVE_COMMONS:
        spaced = code.replace("-", "[- ]")
        long_name = words.replace(" ", "[- ]?")
        found.append(Rule(2, f"cc-{code}", "cc", rf"\bcc[- ]{spaced}\b(?![- ](?:sa|nc|nd)\b)"))
        found.append(Rule(2, f"cc-{code}", "creative commons", rf"\bcreative commons {long_name}\b(?![- ]?(?:share|non|no))"))
        for version in CREATIVE_COMMONS_VERSIONS.split():
            digits = version.replace(".", "[.]")
            found += [
                Rule(0, f"cc-{code}-{version}", "creativecommons.org", rf"creativecommons\.org/licenses/{code}/{digits}"),
                Rule(1, f"cc-{code}-{version}", "cc", rf"\bcc[- ]{spaced}[- ]{digits}"),
                Rule(1, f"cc-{code}-{version}", "creative commons", rf"\bcreative commons {long_name}(?: licen[sc]e)? {digits}")]
    return sorted(rule._replace(pattern=with_runs(rule.pattern)) for rule in found)


def by_keyword(found: list[Rule]) -> dict[str, list[Rule]]:
    """The rules of each keyword, so that a text is searched for the keyword once."""
    groups: dict[str, list[Rule]] = {}
    for rule in found:
        groups.setdefault(rule.keyword, []).append(rule)
    return groups


def stems(found: list[Rule]) -> list[str]:
    """The fewest strings of which a text must hold one to match any rule or phrase."""
    named = lambda rule: "licen[sc]e" in rule.pattern.replace("licen[sc]e)?", "")
    keywords = {"licen" if named(rule) else rule.keyword for rule in found} | {"licen", "cc", "rights"}
    return sorted(k for k in keywords if not any(other != k and other in k for other in keywords))


def _has_stem(text: Column, stem: str) -> Column:
    """Whether ``text`` holds the stem, with any white space between its words."""
    longest = F.contains(text, F.lit(max(stem.split(), key=len)))
    return longest & text.rlike(stem.replace(" ", f"[ {WHITE}]+")) if " " in stem else longest


def _phrase_places(words: Column, phrase: str) -> Column:
    """From 0, each word at which ``phrase`` begins."""
    parts = phrase.split()
    here = lambda i: reduce(and_, [F.get(words, i + k) == part for k, part in enumerate(parts)])
    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, as the element of an array, and not wherever it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, rule: Column) -> Column:
    """Where ``rule`` matches ``text``: each match begins where the one before and the text between them end.

    The places are gathered as text, since each step of an aggregate copies all
    that it has gathered, and text is copied fastest.
    """
    return _once(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), lambda matches: F.when(
        F.size(matches) > 0, _places(text, rule, matches)).otherwise(F.array().cast(SPANS)))


def _places(text: Column, rule: Column, matches: Column) -> Column:
    steps = F.zip_with(F.split(text, rule["pattern"], -1), matches, lambda between, match: F.struct(
        F.length(between).alias("between"), F.length(match).alias("match")))

    def step(state: Column, found: Column) -> Column:
        start = state["at"] + found["between"]
        return F.struct((start + found["match"]).alias("at"), F.concat(state["starts"], start.cast("string"), F.lit(" ")).alias("starts"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("starts"))
    starts = F.aggregate(F.slice(steps, F.lit(1), F.size(matches)), start, step, lambda state: F.split(state["starts"], " "))
    return F.zip_with(F.slice(starts, F.lit(1), F.size(matches)), matches, lambda start, match: F.struct(
        start.cast("int").alias("start"), (start.cast("int") + F.length(match)).alias("end"),
        rule["tier"].alias("tier"), rule["label"].alias("label")))


def _outermost(spans: Column) -> Column:
    """The spans that aren't inside another one of an equal or better tier, in one pass.

    Longer spans come before those inside them, so a span goes if one of an
    equal or better tier before it reaches as far.  Spans that agree in place
    and tier stay or go together.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"), s["tier"].alias("tier"), s["label"].alias("label"))))

    def step(state: Column, span: Column) -> Column:
        place = F.struct(span["start"], span["back"], span["tier"])
        stays = F.when(place == state["last"], F.endswith(state["stay"], F.lit("1"))).otherwise(
            F.get(state["reach"], span["tier"]) < -span["back"])
        return F.struct(
            F.transform(state["reach"], lambda far, tier: F.when(tier >= span["tier"], F.greatest(far, -span["back"])).otherwise(far)).alias("reach"),
            place.alias("last"), F.concat(state["stay"], F.when(stays, "1").otherwise("0")).alias("stay"))

    start = F.struct(F.array(*[F.lit(-1)] * len(CONFIDENCE)).alias("reach"), F.struct(F.lit(-1), F.lit(0), F.lit(0)).alias("last"),
                     F.lit("").alias("stay"))
    stay = F.aggregate(ordered, start, step, lambda state: F.split(state["stay"], ""))
    kept = F.filter(F.arrays_zip(ordered.alias("span"), stay.alias("stay")), lambda both: both["stay"] == "1")
    return F.transform(kept, lambda both: F.struct(both["span"]["start"].alias("start"), (-both["span"]["back"]).alias("end"),
                                                   both["span"]["tier"].alias("tier"), both["span"]["label"].alias("label")))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its license statements.

    ``detections`` holds (start, end, tier, label) in characters of the whole
    text, those inside another one of an equal or better tier suppressed;
    ``phrases`` holds (label, places), places as numbers of words from 0;
    ``n_words`` counts all words and ``score`` is the confidence of the surest
    finding, 0 if there is none.  Null and empty texts have no words and no
    findings.  Repeated rows stay; other columns are ignored.
    """
    known = rules()
    table = F.array(*[F.struct(F.lit(keyword).alias("keyword"), F.array(*[
        F.struct(F.lit(r.tier).alias("tier"), F.lit(r.label).alias("label"), F.lit(r.pattern).alias("pattern"))
        for r in group]).alias("rules")) for keyword, group in by_keyword(known).items()])
    gate = reduce(or_, [_has_stem(F.col("lower"), stem) for stem in stems(known)])
    blank = lambda word: F.when(word == "", 1).otherwise(0)
    n_words = F.size("words") - blank(F.get("words", F.lit(0))) - blank(F.element_at("words", -1))
    marked = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
              .withColumn("lower", F.lower("text")).withColumn("words", F.split("text", BREAK, -1))
              .select("id", F.greatest(n_words, F.lit(0)).cast("long").alias("n_words"),
                      F.when(gate, F.translate("text", UPPER, LOWER)).alias("text"))
              .withColumn("spaced", F.translate("text", WHITE, " " * len(WHITE))))
    words = F.split(F.regexp_replace(F.col("text"), "^" + BREAK, ""), BREAK)
    places = F.array(*[F.struct(F.lit(label).alias("label"), _phrase_places(F.col("words"), phrase).alias("places"))
                       for phrase, label in PHRASES.items()])
    held = _once(F.regexp_replace("spaced", "  +", " "), lambda text: F.filter(table, lambda group: F.contains(text, group["keyword"])))
    active = F.flatten(F.transform(held, lambda group: group["rules"]))
    found = (marked.withColumn("words", words)
             .withColumn("phrases", F.when(F.col("text").isNotNull(), places))
             .withColumn("found", F.when(F.col("text").isNotNull(),
                                         F.flatten(F.transform(active, lambda rule: _spans(F.col("spaced"), rule))))))
    surest = F.greatest(
        F.coalesce(F.array_max(F.transform("detections", lambda d: F.element_at(
            F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair]), d["tier"]))), F.lit(0.0)),
        F.when(F.exists("phrases", lambda p: F.size(p["places"]) > 0), PHRASE_CONFIDENCE).otherwise(0.0))
    return (found.withColumn("detections", _outermost(F.col("found"))).withColumn("score", surest)
            .select(F.col("id").alias(id_col), "n_words", "phrases", "detections", "score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license labels of every document, and where the fixed phrases stand in it."""
    places = F.coalesce(F.flatten(F.transform("phrases", lambda p: p["places"])), F.array().cast("array<int>"))
    base = F.coalesce(F.transform(F.filter("phrases", lambda p: F.size(p["places"]) > 0), lambda p: p["label"]),
                      F.array().cast("array<string>"))
    more = F.coalesce(F.transform("detections", lambda d: d["label"]), F.array().cast("array<string>"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scan(documents(spark, folder)).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, more)).alias("labels"), "score")
