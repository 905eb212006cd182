"""Licence notices in documents, by MinHash bands over overlapping windows of text.

Windows of a notice's length overlap at every word at which one may begin. A window and
a notice meet if two successive minimum hashes agree in any of ``BANDS`` bands; where four fifths
of a notice are in the window this fails about once in a million windows. A notice then counts as
found if enough of its own shingles are in the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.passages import distinct_windows, named, passage_shingles, windows
from meridian.llm.storage import written

BANDS = 24
CONTAINMENT = 0.8

# SPDX identifiers and the notices by which texts declare these licences; what SPDX doesn't list has a LicenseRef.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]


def notices(spark: SparkSession) -> DataFrame:
    """The built-in notices: notice, license and text."""
    rows = [F.struct(F.lit(k).alias("notice"), F.lit(name).alias("license"), F.lit(text).alias("text")) for k, (name, text) in enumerate(NOTICES)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def bands(hashes: str) -> Column:
    """Each band's number and the hash of its two minima."""
    return F.expr(f"""posexplode(transform(sequence(1, {BANDS}), b -> xxhash64(
        array_min(transform({hashes}, h -> xxhash64(h, 2 * b))), array_min(transform({hashes}, h -> xxhash64(h, 2 * b + 1))))))""")


def licensed(docs: DataFrame, known: DataFrame | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """Licences that documents declare.

    ``known`` has columns notice, license and text and defaults to the built-in notices. Returns
    doc_id, license, containment (the share of the notice's shingles found) and start (in words) of
    the fullest notice of each licence in a document. Null and wordless texts declare nothing, a null doc_id
    is reported as null, repeated rows are reported once and an empty table gives no rows.
    Other columns are ignored.
    """
    known = notices(docs.sparkSession) if known is None else known
    templates = passage_shingles(known, "notice").join(known.select("notice", "license"), "notice")
    found = written(named(windows(docs, templates.select("own", "size", "words"), containment)), "windows")
    left = distinct_windows(found).select("window", "size", "known", bands("known").alias("band", "value"))
    right = templates.select("notice", "license", "size", "own", bands("own").alias("band", "value"))
    pairs = left.join(right, ["size", "band", "value"]).dropDuplicates(["window", "notice"])
    share = F.size(F.array_intersect("known", "own")) / F.size(F.array_distinct("own"))
    pairs = pairs.select("window", "license", share.alias("containment")).where(F.col("containment") >= containment)
    best = F.max(F.struct("containment", (-F.col("start")).alias("less"))).alias("best")
    hits = found.select("doc_id", "start", "window").join(pairs, "window").groupBy("doc_id", "license").agg(best)
    return hits.select("doc_id", "license", "best.containment", (-F.col("best.less")).alias("start"))
