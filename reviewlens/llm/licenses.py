"""License notices in texts, by MinHash over overlapping windows of words.

Templates and windows are sets of three-word shingles. A window shares a
template's smallest hash under one of many seeds with high probability when it
holds the notice; the pairs found so are then checked by exact containment,
with the words that tell a notice from those of similar licenses.
All steps are Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.sizing import broadcast_if_small

SHINGLE = 3
SEEDS = 48

# Notices by which common licenses are applied to a work, with their SPDX identifiers.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("MIT", "under the MIT License"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software"),
    ("BSD", "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer"),
    ("BSD", "under the BSD License"),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License "
                   "at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "under the ISC License"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Unlicense", "under the Unlicense"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
]

# Names, versions and the dates in the titles of the full texts.
for _id, _name, _version, _date in [
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]:
    NOTICES += [(_id, text) for text in (
        f"{_name} as published by the Free Software Foundation, either version {_version} of the License",
        f"{_name} version {_version} as published by the Free Software Foundation",
        f"version {_version} of the {_name}",
        f"{_name}, version {_version}",
        f"{_name} v{_version}",
        f"{_name} Version {_version}, {_date}",
    )]
    _short = _id.split("-")[0]
    NOTICES += [(_id, f"under the {_short}v{_version}"), (_id, f"under the {_short} v{_version}"),
                (_id, f"under the {_short} version {_version}"), (_id, f"under the {_short}-{_version}")]

for _id, _name in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version in ("3.0", "4.0"):
        NOTICES += [(f"CC-{_id}-{_version}", text) for text in (
            f"Creative Commons {_name} {_version}", f"CC {_id} {_version}",
            f"creativecommons.org/licenses/{_id.lower()}/{_version}")]

NOTICES += [(_id.split("-")[0] if _id.startswith("BSD") else _id, f"SPDX-License-Identifier: {_id}") for _id in [
    "BSD-2-Clause", "BSD-3-Clause", *sorted({name for name, _ in NOTICES} - {"BSD"})]]
NOTICES += [("Apache-2.0", "SPDX-License-Identifier: MIT OR Apache-2.0"), ("MIT", "SPDX-License-Identifier: Apache-2.0 OR MIT")]


def _shingles(text: Column) -> Column:
    """Hashes of all three-word runs, in order; a text of fewer words has one for all of them.

    Words are runs of letters and digits in lower case.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    bound = F.transform(F.array(words), lambda w: F.when(F.size(w) > SHINGLE, F.transform(
        F.slice(w, 1, F.size(w) - (SHINGLE - 1)), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))
        .when(F.size(w) > 0, F.array(F.xxhash64(F.get(w, F.lit(0)), F.get(w, F.lit(1)), F.get(w, F.lit(2)))))
        .otherwise(F.array().cast("array<bigint>")))
    return bound[0]


def _smallest(shingles: Column) -> Column:
    """The smallest hash of a set under each seed, with the seed mixed in."""
    return F.transform(F.sequence(F.lit(1), F.lit(SEEDS)), lambda seed: F.xxhash64(
        seed, F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, seed)))))


def _best_share(percent: int) -> Column:
    """The best share of ``notice`` at one place of ``window``; null where it is not the notice.

    A shingle belongs to a place if it stands as far from it as in the notice,
    give or take a quarter of the notice. Of the shingles in each set of
    ``apart``, half must stand there too.
    """
    at = F.transform("window", lambda x, i: F.struct(x.alias("x"), F.array_position("runs", x).alias("q"), i.alias("p")))
    found = F.transform(F.filter(at, lambda m: m["q"] > 0), lambda m: F.struct(m["x"].alias("x"), (m["p"] - m["q"]).alias("d")))
    slack = F.floor(F.size("runs") / 4) + 1

    def share(near: Column) -> Column:
        part = F.size(F.array_intersect(near, F.col("notice")))
        told = F.forall("apart", lambda own: 2 * F.size(F.array_intersect(near, own)) >= F.size(own))
        return F.when((100 * part >= percent * F.size("notice")) & told, part / F.size("notice"))

    return F.transform(F.array(found), lambda found: F.array_max(F.transform(
        F.array_distinct(F.transform(found, lambda m: m["d"])), lambda d: F.transform(F.array(F.transform(
            F.filter(found, lambda m: F.abs(m["d"] - d) <= slack), lambda m: m["x"])), share)[0])))[0]


def scan_licenses(docs: DataFrame, templates: DataFrame, percent: int = 80) -> DataFrame:
    """The licenses whose notice a document holds: ``doc_id, license_id, matched, place``.

    ``templates`` has ``license_id`` and ``text``; a license may have several
    notices. ``matched`` is the best share of a notice's shingles found within
    one place, at least ``percent`` per cent; ``place`` is the first word of
    the first window with it. Null, empty and clean texts give no rows. Where
    notices of two licenses have half of their shingles in common, the others
    decide: a notice of version 3 is none of version 2.

    Windows are twice as long as the templates of their size class and start
    every class length, so a whole notice lies in one of them and makes up at
    least a fifth of it: one of 48 seeds then finds it with a probability above
    0.9999. Windows without any shingle of a template are left out before.
    """
    size, shared = F.size("notice"), lambda x: F.size(F.array_intersect(F.col("notice"), x))
    notices = (templates.select("license_id", _shingles(F.col("text")).alias("runs"))
               .select("*", F.array_distinct("runs").alias("notice")).where(size > 0)
               .withColumn("length", F.when(size == 2, 4).otherwise(F.pow(2, F.ceil(F.log2(size)))).cast("int")))
    known = notices.agg(F.array_distinct(F.flatten(F.collect_set("notice"))).alias("known"),
                        F.collect_set("length").alias("lengths"))
    similar = F.filter("all", lambda o: (o["license_id"] != F.col("license_id")) & (2 * shared(o["notice"]) >= size))
    notices = notices.join(F.broadcast(notices.agg(F.collect_list(F.struct("license_id", "notice")).alias("all")))).withColumn(
        "apart", F.filter(F.transform(similar, lambda o: F.array_except("notice", o["notice"])), lambda own: F.size(own) > 0)).drop("all")
    texts = docs.select("doc_id", _shingles(F.col("text")).alias("own")).join(F.broadcast(known)).where(
        F.arrays_overlap("own", "known"))
    starts = texts.select("doc_id", "own", "known", F.explode("lengths").alias("length"))
    starts = starts.select("doc_id", "known", "length", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("own") - 1, F.col("length")),
        lambda s: F.struct(s.alias("place"), F.slice("own", s + 1, 2 * F.col("length")).alias("window")))).alias("w"))
    windows = starts.where(F.arrays_overlap("w.window", "known")).select("doc_id", "length", "w.place", "w.window")
    keyed = windows.select("*", F.explode(F.array_distinct(_smallest(F.col("window")))).alias("key"))
    bands = notices.select("license_id", "runs", "notice", "apart", "length", F.explode(_smallest(F.col("notice"))).alias("key"))
    return (keyed.join(broadcast_if_small(bands), ["length", "key"])
            .where(100 * shared(F.col("window")) >= percent * size)
            .select("doc_id", "license_id", "place", _best_share(percent).alias("matched")).where("matched is not null")
            .groupBy("doc_id", "license_id").agg(F.max("matched").alias("matched"), F.min("place").alias("place")))
