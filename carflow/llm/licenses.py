"""The licence of every file, from its own notices or from the licence file nearest above it.

Notices and licence files are compared with templates as sparse vectors of
words, weighted by how often a word stands there and how few templates have it.
A line that names its licence by an SPDX expression is taken at its word.
A file without a notice of its own takes the licence of the nearest directory,
its own or one above, that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carflow.llm.tables import materialize

# Usual notices: one line, and the words that files carry at their head or that licence files begin with.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction'),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                "2.0 which is available at https://www.eclipse.org/legal/epl-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]
GNU = [("GPL-2.0", "", "2", "June 1991"), ("GPL-3.0", "", "3", "29 June 2007"), ("LGPL-2.1", "Lesser ", "2.1", "February 1999"),
       ("LGPL-3.0", "Lesser ", "3", "29 June 2007"), ("AGPL-3.0", "Affero ", "3", "19 November 2007")]
for _name, _kind, _version, _date in GNU:
    TEMPLATES += [
        (_name, f"Licensed under the GNU {_kind}General Public License, version {_version}."),
        (_name, f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {_kind}General "
                f"Public License as published by the Free Software Foundation; either version {_version} of the License, or (at "
                "your option) any later version."),
        (_name, f"GNU {_kind}General Public License Version {_version}, {_date} Copyright (C) Free Software Foundation, Inc. Everyone is "
                "permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.")]
TEMPLATES = list(dict.fromkeys(TEMPLATES))
# What a notice must say, in small letters and with single spaces for all else, to be of a licence whose words others share.
TELLING = {
    "GPL-2.0": r"(?<!lesser |library |affero )general public license.*?\b(version |v)2\b(?! 1\b)",
    "GPL-3.0": r"(?<!lesser |library |affero )general public license.*?\b(version |v)3\b",
    "LGPL-2.1": r"lesser general public license.*?\b(version |v)2 1\b",
    "LGPL-3.0": r"lesser general public license.*?\b(version |v)3\b",
    "AGPL-3.0": r"affero general public license.*?\b(version |v)3\b",
    "BSD-2-Clause": r"bsd 2 clause|^(?!.*(neither the name|endorse or promote|bsd 3 clause)).*redistribution and use",
    "BSD-3-Clause": r"bsd 3 clause|redistribution and use.*(neither the name|endorse or promote)",
}
NOTICE = r"(?i)licen[cs]e|public domain|permission is hereby|redistribut"  # lines that a notice begins with
LINES = 6  # of a notice
CLAUSES = 30  # lines in which a version follows; other telling clauses may stand anywhere up to the next notice of the kind
SHARED_START = r"(?i)(?=redistribution\s+(?:\S{1,3}\s+)?and\s+(?:\S{1,3}\s+)?use\s)"  # of notices that only a later clause tells apart
_TERM = r"(?:\( *)*[\w.+:-]+(?: *\))*"
DECLARED = rf"(?i)SPDX-License-Identifier:[ \t]*({_TERM}(?: +(?:OR|AND|WITH) +{_TERM})*)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
LEAST = 0.7  # cosine
UNKNOWN = 1.0  # weight of a word that no template has


def template_table(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in TEMPLATES]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda x: x != "")


def _ruled_out(text: Column) -> Column:
    """The licences whose telling words ``text`` lacks."""
    plain = F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")
    return F.array_compact(F.array(*(F.when(~plain.rlike(words), F.lit(name)) for name, words in TELLING.items())))


def _weights(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, word, tf) of each text, tf growing with the logarithm of how often the word comes."""
    words = texts.select(*keys, F.explode(_words(F.col("text"))).alias("word"))
    return words.groupBy(*keys, "word").agg((1 + F.log(F.count(F.lit(1)))).alias("tf"))


def _length(weights: DataFrame, keys: list[str]) -> DataFrame:
    return weights.groupBy(*keys).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))


def notice_licenses(texts: DataFrame, templates: DataFrame, least: float = LEAST) -> DataFrame:
    """(path, license, score) of the best template for each (path, unit, text, others), by the path's best unit.

    ``others`` are licences that the unit can't have.
    """
    known = _weights(templates.withColumn("template", F.xxhash64("license", "text")), ["license", "template"])
    n_templates = templates.count()
    idf = known.groupBy("word").agg(F.log(1 + n_templates / F.count(F.lit(1))).alias("idf"))
    known = known.join(idf, "word").withColumn("w", F.col("tf") * F.col("idf"))
    known = (known.join(_length(known, ["template"]), "template")
             .select("license", "template", "word", (F.col("w") / F.col("length")).alias("known")))
    # Words that no template has only make a text longer.
    unit = ["path", "unit"]
    own = _weights(texts, unit).join(F.broadcast(idf), "word", "left").withColumn(
        "w", F.col("tf") * F.coalesce("idf", F.lit(UNKNOWN)))
    scores = (own.join(F.broadcast(known), "word").groupBy(*unit, "license", "template")
              .agg(F.sum(F.col("w") * F.col("known")).alias("dot")).join(_length(own, unit), unit)
              .withColumn("score", F.col("dot") / F.col("length")).filter(F.col("score") >= least)
              .join(texts.select(*unit, "others"), unit).filter(~F.array_contains("others", F.col("license"))))
    best = F.max(F.struct("score", "license"))
    return scores.groupBy("path").agg(best.alias("best")).select("path", "best.license", "best.score")


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, least: float = LEAST) -> DataFrame:
    """Per different path of (path, text): license, score and found_in, the path of the notice that it comes from.

    Whole texts are searched for notices.  The first SPDX line counts before any
    other notice: its expression is the license, as it stands there, and the score 1.  Of several notices the most similar
    one counts, then the last by name.  Without any, the three columns are
    null.  A null or empty text has no notice; rows without a path are left
    out.  ``templates`` (license, text) is a short list.
    """
    templates = template_table(files.sparkSession) if templates is None else templates
    declared = F.regexp_replace(F.regexp_extract("text", DECLARED, 1), r"^\(([^()]*)\)$", "$1")
    files = files.select("path", "text").dropna(subset=["path"])
    is_licence = F.col("path").rlike(LICENCE_FILE)
    # A notice is a line, or that and the next ones; a licence file is one as a whole too.
    def following(lines: Column, k: Column, n: int) -> Column:
        return F.array_join(F.slice(lines, k + 1, n), " ")

    def unit(text: Column, clauses: Column) -> Column:
        return F.struct(text.alias("text"), _ruled_out(clauses).alias("others"))

    def notices(lines: Column) -> Column:
        def at(x: Column, k: Column) -> Column:
            clauses = F.when(k == 0, F.array_join(lines, " ")).otherwise(following(lines, k, CLAUSES))
            return F.when(x.rlike(NOTICE), F.array(unit(x, clauses), unit(following(lines, k, LINES), clauses)))

        return F.flatten(F.filter(F.transform(lines, at), lambda x: x.isNotNull()))

    sections = F.transform(F.split("text", SHARED_START), lambda x: F.split(x, r"\r\n|[\r\n]"))
    some = files.filter((declared == "") & (F.col("text").rlike(NOTICE) | is_licence))
    whole = F.filter(F.array(unit(F.col("text"), F.col("text"))), lambda x: is_licence & x["text"].isNotNull())
    units = (some.select("path", F.inline(F.array_distinct(F.concat(F.flatten(F.transform(sections, notices)), whole)))).dropna(subset=["text"])
             .withColumn("unit", F.xxhash64("text", "others")))
    found = notice_licenses(materialize(units.distinct(), "notices"), templates, least).select("path", F.struct(F.lit(False), "score", "license").alias("x"))
    named = files.filter(declared != "").select("path", F.struct(F.lit(True), F.lit(1.0).alias("score"), declared.alias("license")).alias("x"))
    found = materialize(found.union(named).groupBy("path").agg(F.max("x").alias("x")).select("path", "x.license", "x.score"), "found")

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    paths = files.select("path").distinct().withColumn("folder", folder)
    own = paths.join(found, "path", "left")
    # The licence of a directory that has a file for it, then of each directory in use by the nearest above.
    given = (found.filter(is_licence).withColumn("above", folder).groupBy("above")
             .agg(F.max(F.struct("score", "license", "path")).alias("given")))
    names = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    nearest = (paths.select("folder").distinct().withColumn("above", F.explode(F.array_distinct(above)))
               .join(given, "above").groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given")))
    return (own.join(nearest, "folder", "left")
            .select("path", F.coalesce("license", "given.license").alias("license"),
                    F.coalesce("score", "given.score").alias("score"),
                    F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("found_in")))
