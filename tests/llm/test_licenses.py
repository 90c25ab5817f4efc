"""Licences of files that are made up here, with scores against plain Python."""

import math
import re
from collections import Counter

from carflow.llm.licenses import TEMPLATES, UNKNOWN, scan_licenses

CODE = "first line\nx = 1\nthe licensee pays\n"
APACHE = TEMPLATES[1][1]
FILES = [
    ("a/LICENSE", TEMPLATES[3][1] + "\nand so on"), ("a/b/c.py", CODE), ("a/b/own.py", "# Licensed under CC BY-NC 4.0.\n" + CODE),
    ("a/d/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."), ("a/d/e/f/g.py", CODE), ("a/d.py", CODE),
    ("ab/x.py", CODE), ("top.py", CODE), ("p/head.c", "/*\n * " + APACHE.replace(" you", "\n * you") + "\n */\n" + CODE),
    ("p/LICENSE", "nothing of the kind"), ("p/q.c", ""), ("p/r.c", None), (None, CODE), ("a/b/c.py", CODE), ("z/late.txt", "word " * 50_000 + "\nReleased under the MIT License."),
]


def score(text):
    def words(x):
        return {w: 1 + math.log(n) for w, n in Counter(re.findall("[a-z0-9]+", x.lower())).items()}

    known = [(name, words(x)) for name, x in TEMPLATES]
    df = Counter(w for _, x in known for w in x)
    idf = {w: math.log(1 + len(known) / n) for w, n in df.items()}
    own = {w: n * idf.get(w, UNKNOWN) for w, n in words(text).items()}
    size = math.sqrt(sum(x * x for x in own.values()))
    return max((sum(own.get(w, 0) * n * idf[w] for w, n in x.items()) / size
                / math.sqrt(sum((n * idf[w]) ** 2 for w, n in x.items())), name) for name, x in known)


def test_own_notices_and_nearest_directory(spark):
    files = spark.createDataFrame([(p, t, 1, "") for p, t in FILES], "path string, text string, license int, unit string")
    found = {r.path: r for r in scan_licenses(files).collect()}
    assert {k: (r.license, r.found_in) for k, r in found.items()} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c.py": ("MIT", "a/LICENSE"), "a/b/own.py": ("CC-BY-NC-4.0", "a/b/own.py"),
        "a/d/COPYING.txt": ("GPL-3.0", "a/d/COPYING.txt"), "a/d/e/f/g.py": ("GPL-3.0", "a/d/COPYING.txt"), "a/d.py": ("MIT", "a/LICENSE"),
        "ab/x.py": (None, None), "top.py": (None, None), "p/head.c": ("Apache-2.0", "p/head.c"), "p/LICENSE": (None, None),
        "p/q.c": (None, None), "p/r.c": (None, None), "z/late.txt": ("MIT", "z/late.txt")}
    for path, text in [("a/b/own.py", "Licensed under CC BY-NC 4.0."), ("z/late.txt", "Released under the MIT License.")]:
        assert abs(found[path].score - score(text)[0]) < 1e-9 and found[path].license == score(text)[1]


def test_licence_file_at_the_top_and_no_files(spark):
    files = spark.createDataFrame([("LICENSE", "Released under the MIT License."), ("x/y.py", CODE)], "path string, text string")
    assert {r.license for r in scan_licenses(files).collect()} == {"MIT"}
    assert scan_licenses(files.limit(0)).count() == 0


def test_licences_that_share_their_words(spark):
    gnu = ("This {0} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {1}General Public\n"
           "License as published by the Free Software Foundation; either\nversion {2} of the License, or (at your option) any later version.\n")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions "
           "and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of "
           "conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n\n")
    third = "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products.\n"
    texts = {"GPL-2.0": gnu.format("program", "", 2), "GPL-3.0": gnu.format("program", "", 3), "LGPL-2.1": gnu.format("library", "Lesser ", 2.1),
             "LGPL-3.0": gnu.format("library", "Lesser ", 3), "AGPL-3.0": gnu.format("program", "Affero ", 3), "BSD-2-Clause": bsd, "BSD-3-Clause": bsd + third}
    files = spark.createDataFrame([(f"{k}/{name}", x) for k, x in texts.items() for name in ("a.c", "LICENSE")], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(files).collect()} == {f"{k}/{name}": k for k in texts for name in ("a.c", "LICENSE")}


def test_declared_licences_and_far_clauses(spark):
    start = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
    far = start + "\n".join(f" * condition {k}\n" for k in range(60)) + "\nNeither the name of the holder may be used to endorse or promote products.\n"
    files = {"a.c": ("// SPDX-License-Identifier: GPL-3.0-or-later\n" + CODE, "GPL-3.0-or-later"),
             "b.c": ("/* SPDX-License-Identifier: LGPL-2.1-or-later */\nReleased under the MIT License.", "LGPL-2.1-or-later"),
             "c.py": ("# spdx-license-identifier: (MIT OR Apache-2.0)\n", "MIT OR Apache-2.0"),
             "d.py": ("# SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0\n",
                      "(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0"),
             "far.c": (far, "BSD-3-Clause"), "near.c": (start + CODE, "BSD-2-Clause"), "LICENSE": ("Released under the MIT License.", "MIT")}
    found = scan_licenses(spark.createDataFrame([(k, x) for k, (x, _) in files.items()], "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {k: name for k, (_, name) in files.items()}
