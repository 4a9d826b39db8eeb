"""License notices against a search of all windows, word by word. Texts are made up for the test."""

from __future__ import annotations

import random
import re

from reviewlens.llm.licenses import NOTICES, scan_licenses


def runs(text):
    w = [x for x in re.split(r"[\W_]+", (text or "").lower()) if x]
    return [tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []


def test_notices_are_found_whole_or_slightly_changed(spark):
    rng = random.Random(6)
    words = "the under license version to of is this general public work licensed by".split()
    rows, want = [(-1, None), (-2, ""), (-3, "MIT"), (-4, "licensed under the")], set()
    for i in range(300):
        text = [rng.choice(words) for _ in range(rng.choice([0, 20, 400]))]
        if i % 2:
            text.insert(rng.randrange(len(text) + 1), NOTICES[i // 2 % len(NOTICES)][1].upper() + ".\n")
        rows.append((i, " ".join(text)))
    rows.append((900, "x " * 100_000 + NOTICES[2][1].replace("free of charge", "free of any charge") + " y" * 1000))
    sets = [(name, set(runs(notice))) for name, notice in NOTICES]
    for i, text in rows:
        own = runs(text)
        for name, wanted in sets:
            if 5 * len(wanted & set(own)) < 4 * len(wanted):
                continue
            apart = [wanted - other for near, other in sets if near != name and 2 * len(wanted & other) >= len(wanted)]
            span = 4 if len(wanted) == 2 else 2 ** (len(wanted) - 1).bit_length()
            windows = [set(own[s:s + 2 * span]) for s in range(0, len(own), span)]
            if any(5 * len(wanted & w) >= 4 * len(wanted) and all(2 * len(w & x) >= len(x) for x in apart) for w in windows):
                want.add((i, name))
    docs = spark.createDataFrame([(*r, "c") for r in rows], "doc_id long, text string, license_id string").repartition(4)
    templates = spark.createDataFrame(NOTICES, "license_id string, text string")
    got = {(r.doc_id, r.license_id) for r in scan_licenses(docs, templates).collect()}
    assert got == want and (900, "MIT") in got and len(got) >= 150
    assert scan_licenses(docs.limit(0), templates).collect() == []
    assert scan_licenses(docs, templates.limit(0)).collect() == []


def licenses(spark, texts):
    """Licenses found in each text."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = scan_licenses(docs, spark.createDataFrame(NOTICES, "license_id string, text string")).collect()
    return [{r.license_id for r in found if r.doc_id == i} for i in range(len(texts))]


def test_a_notice_of_one_version_gives_that_version_alone(spark):
    gpl = "This work is licensed under the GNU General Public License, version "
    both = gpl + "2, and licensed under the GNU Lesser General Public License, version 3."
    assert licenses(spark, [gpl + "3.", gpl + "2.", gpl + "1.", both]) == [{"GPL-3.0"}, {"GPL-2.0"}, set(), {"GPL-2.0", "LGPL-3.0"}]


def test_headers_names_and_identifiers_of_common_licenses_are_found(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
              "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
              "option) any later version.")
    cases = {
        header.format("", 3): "GPL-3.0", header.format("", 2): "GPL-2.0", header.format("Lesser ", 2.1): "LGPL-2.1",
        header.format("Affero ", 3): "AGPL-3.0",
        "Text under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": "CC-BY-NC-SA-4.0",
        "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "# SPDX-License-Identifier: BSD-3-Clause": "BSD",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
        "work.": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Licensed under the MIT license": "MIT", "Released under the GPLv3": "GPL-3.0",
    }
    assert dict(zip(cases, licenses(spark, list(cases)))) == {text: {name} for text, name in cases.items()}
