"""License statements against plain regular expressions over the same rules, and the grants of common licenses.

All texts here are made up for the tests, but for the quoted sentences of licenses.
"""

from __future__ import annotations

import random
import re

import pytest
import regex

from postlens.llm import licenses

GRANTS = {
    "gpl-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
               "published by\n    the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-2.1": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    "agpl-3.0": "the GNU Affero General Public License as published by the Free Software Foundation, version 3.",
    "apache-2.0": "Unless required by applicable law or agreed to in writing, software\n# distributed under the License is distributed",
    "mit": "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.",
    "bsd-3-clause": "may be used to endorse or promote products derived from this software without specific prior written permission.",
    "zlib": "1. The origin of this software must not be misrepresented;",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted",
}


def labels_of(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in licenses.scan(df).collect()}


def test_grants_of_common_licenses(spark):
    found = labels_of(spark, [text.replace("\n# ", "\n") for text in GRANTS.values()])
    for i, label in enumerate(GRANTS):
        assert label in {d.label for d in found[i].detections}, label


def outermost(text):
    """All matches of all rules but those inside another one of an equal or better tier."""
    lower = re.sub(r"\s", " ", text.lower())
    spans = [(m.start(), m.end(), rule.tier, rule.label) for rule in licenses.rules() if rule.keyword in re.sub("  +", " ", lower)
             for m in regex.finditer(rule.pattern, lower)]
    inside = lambda a, b: b[0] <= a[0] and b[1] >= a[1] and b[2] <= a[2] and a[:3] != b[:3]
    return sorted(a for a in spans if not any(inside(a, b) for b in spans))


@pytest.mark.parametrize("seed", range(3))
def test_detections_equal_plain_regular_expressions(spark, seed):
    rng = random.Random(seed)
    names = ["MIT License", "the Apache  License,\nVersion 2.0", "GPL v2", "GPL-3.0", "Licensed under the BSD 3-clause", "CC BY-NC 4.0", "copyright (c) 2020",
             "SPDX-License-Identifier: MPL-2.0", "Creative Commons Attribution 4.0", "LGPL 2.1", "words", "more words", "©", "é", *GRANTS.values()]
    texts = [" ".join(rng.choice(names) for _ in range(rng.randint(0, 60))) for _ in range(40)]
    found = labels_of(spark, texts)
    for i, text in enumerate(texts):
        assert sorted(tuple(d) for d in found[i].detections or []) == outermost(text)


def test_a_long_text_with_many_matches(spark):
    found = labels_of(spark, ["see the MIT License here " * 8000, None, ""])
    assert len(found[0].detections) == 8000 and not found[1].detections and found[2].n_words == 0


def test_a_text_is_searched_once_for_each_keyword(spark):
    known = licenses.rules()
    groups = licenses.by_keyword(known)
    assert sorted(rule for group in groups.values() for rule in group) == known and len(groups) < len(known) / 4
    plan = licenses.scan(spark.createDataFrame([(0, "")], "doc_id long, text string"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[general public,") == 1


def test_texts_with_keywords_but_no_statement(spark):
    texts = ["an example with access to an apache helicopter", "a licence", "nothing", "", None, "an example under MPL 2.0", "an example under MPL 2.0"]
    found = labels_of(spark, texts)
    assert [found[i].detections for i in range(5)] == [[], [], None, None, None]
    assert [[d.label for d in found[i].detections] for i in (5, 6)] == [["mpl-2.0"]] * 2
    assert [found[i].score for i in range(6)] == [0.0] * 5 + [0.9]
