"""License notices in texts, found by MinHash and confirmed by shared shingles.

Texts and templates are compared by their shingles of five words. A paragraph is looked up by the
MinHash bands of overlapping text windows; a short notice, which would be lost in a wide window,
by windows of one shingle. Templates found that way are confirmed exactly: most of their shingles
must stand in the text, and so must those that set them apart from similar notices of other licenses,
such as the version.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessrisk.llm.common import let, small_table

WORDS = 5
#: Shingles in a window of text, and from one window to the next.
WINDOW, STEP = 16, 8
#: Each band is one MinHash. Windows that share 60% of their shingles meet in one of these 8 bands
#: with a probability of over 99% (99.6% in a trial); equal windows always do.
BANDS = [((2 * i + 1) << 59) - (1 << 63) + 0x5DEECE66D * (i + 1) for i in range(8)]

_GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.")

#: License notices as they stand in source files and under texts.
NOTICES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", _GNU.format("program", "General Public License", "2")),
    ("GPL-3.0", _GNU.format("program", "General Public License", "3")),
    ("LGPL-2.1", _GNU.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("program", "Affero General Public License", "3")),
    ("BSD-2-Clause", f"{_BSD} THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
)


def shingles(text: Column) -> Column:
    """The hashes of all shingles of five words, in order; none for shorter or null texts.

    Words are runs of letters and digits, in lower case.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return let(words, lambda w: F.when(F.size(w) >= WORDS, F.transform(
        F.sequence(F.lit(0), F.size(w) - WORDS), lambda i: F.xxhash64(*(w[i + k] for k in range(WORDS)))))
        .otherwise(F.array().cast("array<long>")))


def window_bands(codes: Column, step: int = STEP) -> Column:
    """The band values of every window over a text's shingles."""
    def bands(start: Column) -> Column:
        return let(F.slice(codes, start, WINDOW), lambda window: F.array(
            *(F.array_min(F.transform(window, lambda x, b=b: x.bitwiseXOR(F.lit(b)))) for b in BANDS)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(codes), F.lit(1)), F.lit(step))
    return F.when(F.size(codes) > 0, F.flatten(F.transform(starts, bands))).otherwise(F.array().cast("array<long>"))


def _index(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The templates, each with its keys and shingles, and all keys together, as constants."""
    table = small_table(spark, [{"license": name, "notice": text} for name, text in notices], "license string, notice string")
    coded = table.select("license", F.array_distinct(shingles(F.col("notice"))).alias("codes"))
    # only templates that surely hold a whole window of the text are looked up by windows
    wide = F.size("codes") >= WINDOW + STEP
    rows = [r.asDict() for r in coded.select("license", "codes", F.when(wide, F.array_distinct(
        window_bands(F.col("codes"), 1))).otherwise(F.col("codes")).alias("keys")).collect()]
    keys = sorted({k for r in rows for k in r["keys"]})
    for r in rows:
        own = set(r["codes"])
        others = [set(o["codes"]) for o in rows if o["license"] != r["license"]]
        # what a similar notice of another license lacks, for each of them
        r["marks"] = [sorted(own - other) for other in others if 2 * len(own & other) >= len(own) and own - other]
    return (F.from_json(F.lit(json.dumps(rows)), "array<struct<license string, codes array<long>, keys array<long>, marks array<array<long>>>>"),
            F.from_json(F.lit(json.dumps(keys)), "array<long>"))


def find_licenses(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, least: float = 0.8,
                  text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The licenses named in each document: its id, ``license``, ``containment`` and ``first_word``.

    ``containment`` is the share of the notice's shingles that the text holds, at least ``least``;
    of several notices of one license the best counts. ``first_word`` is the number of words
    before the notice's first shingle in the text. Texts without a notice, empty and null texts
    give no row; repeated rows give repeated results. ``notices`` are pairs of a name and a text of
    five words or more, and few enough to be held by every task.
    """
    templates, known = _index(documents.sparkSession, notices)

    def matches(codes: Column) -> Column:
        def confirmed(found: Column) -> Column:
            fetched = F.filter(templates, lambda t: F.arrays_overlap(t["keys"], found) & F.forall(
                t["marks"], lambda marks: 2 * F.size(F.array_intersect(codes, marks)) >= F.size(marks)))
            shared = F.transform(fetched, lambda t: let(F.array_intersect(codes, t["codes"]), lambda both: F.struct(
                (-F.size(both) / F.size(t["codes"])).alias("order"),
                (F.array_position(codes, F.get(both, F.lit(0))) - 1).alias("first_word"), t["license"].alias("license"))))
            return let(F.sort_array(F.filter(shared, lambda m: m["order"] <= -least)), best)

        def best(ranked: Column) -> Column:
            return F.filter(ranked, lambda m, i: F.array_position(ranked["license"], m["license"]) == i + 1)

        keys = F.array_intersect(F.concat(codes, window_bands(codes)), known)
        return let(keys, lambda found: F.when(F.size(found) > 0, confirmed(found)))

    found = documents.select(F.col(id_col), F.explode(let(shingles(F.col(text_col)), matches)).alias("match"))
    return found.select(id_col, "match.license", (-F.col("match.order")).alias("containment"), "match.first_word")
