"""Find license notices in texts with MinHash windows and exact shingle containment.

Everything runs on built-in functions. Texts are cut into shingles of five words and
overlapping windows of shingles. Each window keeps the smallest shingle under
several orders (its MinHash bands of one row each), and shares one with a similar
window of a license template with high probability. Templates found this way are
verified by counting which of their shingles stand around the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE = 5
#: Shingles of a window, and from one window to the next. A window of a document that lies in a
#: verbatim notice equals a template window; a notice of five shingles, the shortest searched this
#: way, still has 5/8 of a window, or 4/9 with one shingle changed. With 12 bands it is then
#: missed with a probability of (5/9)**12, under 0.1 %.
WINDOW, STEP, BANDS = 8, 4, 12
#: Rows of a template table that may be sent to every executor.
MOST_TEMPLATE_ROWS = 200_000
#: Different shingles of all templates that may be listed in the query itself.
MOST_LISTED = 20_000

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met"
)
_BSD_CONDITIONS = (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_EPL = "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
#: Usual notices of common licenses.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    # The opening alone does not tell which conditions follow.
    "BSD": [_BSD],
    "BSD-2-Clause": [_BSD + _BSD_CONDITIONS],
    "BSD-3-Clause": [
        _BSD + _BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-1.0": [_EPL + "v1.0", _EPL + "v. 1.0"],
    "EPL-2.0": [_EPL + "2.0", _EPL + "v2.0", _EPL + "v. 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to this work"],
}
for _license, _name, _version in (("GPL-2.0", "", "2"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")):
    NOTICES[_license] = [
        f"This work is licensed under the GNU {_name}General Public License, version {_version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name}"
        f"General Public License as published by the Free Software Foundation, either version {_version} of the License",
    ]
for _code, _name in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _scope in (("3.0", "Unported"), ("4.0", "International")):
        NOTICES[f"CC-{_code}-{_version}"] = [
            f"Licensed under CC {_code} {_version}.",
            f"This work is licensed under a Creative Commons {_name} {_version} {_scope} License.",
        ]


def notices(spark: SparkSession) -> DataFrame:
    """``NOTICES`` as templates: license and text."""
    rows = [(license_, text) for license_, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "license string, text string")


def _with_shingles(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` with the hashes of the text's word shingles, in order."""
    words = F.array_remove(F.split(F.lower(text), "[^a-z0-9\\u0080-\\uFFFF]+"), "")
    parts = ", ".join(f"words[i + {k}]" for k in range(SHINGLE))
    return (
        rows.withColumn("words", words)
        .where(F.size("words") >= SHINGLE)
        .withColumn("shingles", F.expr(f"transform(sequence(0, size(words) - {SHINGLE}), i -> xxhash64({parts}))"))
        .drop("words")
    )


def _window_keys(rows: DataFrame, step: int, single: list[int], wanted: list[int] | None = None) -> DataFrame:
    """Rows (..., at, key): for each window every shingle that is its smallest in some band.

    Shingles in ``single`` are windows of their own wherever they stand. Texts without any
    of the shingles in ``wanted`` have no windows.
    """
    # Half of the masks flip the sign, too, so that each band has an order of its own.
    masks = [(0x9E3779B97F4A7C15 * (band + 1)) % (1 << 64) - (1 << 63) for band in range(BANDS)]
    # Under exclusive-or with a fixed mask, random hashes stand in another random order.
    smallest = ", ".join(
        f"array_min(transform(slice(shingles, s, {WINDOW}), h -> h ^ ({mask}L))) ^ ({mask}L)" for mask in masks
    )
    starts = f"sequence(1, greatest(1, size(shingles) - {WINDOW - step}), {step})"
    windows = f"transform({starts}, s -> struct(s AS at, array_distinct(array({smallest})) AS keys))"
    alone = f"array({', '.join(f'{key}L' for key in single) or 'CAST(NULL AS BIGINT)'})"
    places = f"filter(sequence(1, size(shingles)), i -> array_contains({alone}, shingles[i - 1]))"
    places = f"transform({places}, i -> struct(i AS at, array(shingles[i - 1]) AS keys))"
    every = f"IF(arrays_overlap(shingles, {alone}), concat({windows}, {places}), {windows})"
    if wanted:
        # Not a filter: Spark would move that below the shingles and compute them once for every word.
        every = f"IF(arrays_overlap(shingles, array({', '.join(f'{key}L' for key in wanted)})), {every}, NULL)"
    return (
        rows.select("*", F.explode(F.expr(every)).alias("found"))
        .select("*", F.explode("found.keys").alias("key"), F.col("found.at").alias("at"))
        .drop("found")
    )


def _small(rows: DataFrame) -> DataFrame:
    """``rows``, marked to be broadcast when there are few enough."""
    return F.broadcast(rows) if rows.count() <= MOST_TEMPLATE_ROWS else rows


def find_licenses(
    documents: DataFrame,
    templates: DataFrame,
    containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, license, containment, first_word) for every license found in every document.

    ``templates`` has the columns license and text; a license may have several. A
    template is found where at least ``containment`` of its different shingles stand
    close together. Where licenses match the same words, only the one with the most
    shingles there is returned. The best place counts, then the earliest; ``first_word`` is the
    index of a word at or shortly before it.

    A template of fewer than five shingles only reaches 0.8 with all of them, so its
    smallest shingle alone leads to it. Null texts and texts under five words have
    no shingle and are in no result; neither are templates like that. Rows with the
    same id count as one document. Other columns are not read.
    """
    known = _with_shingles(templates.select("license", "text").dropna(), F.col("text")).select(
        "license", F.array_distinct("shingles").alias("template"), "shingles",
        F.xxhash64("license", "text").alias("template_id"),
    ).dropDuplicates(["template_id"])
    is_short = F.size("template") < SHINGLE
    short_keys = known.where(is_short).select("template_id", F.array_min("template").alias("key"))
    single = [row.key for row in short_keys.select("key").distinct().collect()]
    long_keys = _window_keys(known.where(~is_short).select("template_id", "shingles"), 1, []).select(
        "template_id", "key"
    )

    texts = _with_shingles(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), F.col("text"))
    texts = texts.select("id", F.xxhash64("shingles").alias("row"), "shingles")
    # Most texts share no shingle with any template, and so cannot match one.
    listed = [row[0] for row in known.select(F.explode("template")).distinct().limit(MOST_LISTED + 1).collect()]
    wanted = listed if len(listed) <= MOST_LISTED else None
    found = _window_keys(texts, STEP, single, wanted).join(_small(short_keys.union(long_keys).distinct()), "key")
    around = F.expr("slice(shingles, greatest(1, at - size(template)), 2 * size(template) + " + f"{WINDOW})")
    matches = (
        found.join(_small(known.select("template_id", "license", "template")), "template_id")
        .select("id", "row", "license", "at", F.array_intersect(around, "template").alias("shared"), F.size("template").alias("size"))
        .withColumn("containment", F.size("shared") / F.col("size"))
        .where(F.col("containment") >= containment)
    )
    close = Window.partitionBy("id", "row").orderBy("at").rangeBetween(-2 * WINDOW, 2 * WINDOW)
    better = F.expr(
        "exists(others, o -> o.license <> license AND arrays_overlap(o.shared, shared) AND (size(o.shared) > size(shared)"
        " OR size(o.shared) = size(shared) AND o.containment > containment))"
    )
    return (
        matches.withColumn("others", F.collect_list(F.struct("license", "shared", "containment")).over(close))
        .where(~better)
        .groupBy("id", "license")
        .agg(F.max(F.struct("containment", -F.col("at"))).alias("best"))
        .select(
            F.col("id").alias(id_col),
            "license",
            F.col("best.containment").alias("containment"),
            (-F.col("best.col2")).cast("bigint").alias("first_word"),
        )
    )
