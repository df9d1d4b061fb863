"""License notices planted at every position of made-up texts."""

from __future__ import annotations

import random

from feedmart.llm.licenses import NOTICES, license_notices


def test_every_notice_is_found_wherever_it_stands(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    rows = [(0, None, None), (1, "", None), (2, "licensed under the the license version", None)]
    for name, texts in NOTICES.items():
        for text in texts:
            for _ in range(15):
                before, after = ([word() for _ in range(rng.randrange(80))] for _ in range(2))
                rows.append((len(rows), " ".join([*before, text.upper() if len(rows) % 5 == 0 else text, *after]), name))
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string").repartition(3)
    got = {(r.doc_id, r.license) for r in license_notices(docs).collect()}
    assert got == {(i, name) for i, _, name in rows if name}
    assert license_notices(docs.limit(0)).collect() == []


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS WARRANTIES ARE DISCLAIMED."""


def test_standard_headers_are_told_from_their_neighbours(spark):
    gnu = """
     * {0} is free software{1} you can redistribute it and/or modify
     * it under the terms of the GNU {2} as published by
     * the Free Software Foundation{3} either version {4} of the License, or
     * (at your option) any later version.
     *
     * {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
     * implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU {2} for more details."""
    versions = {
        "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
        "AGPL-3.0": ("Affero General Public License", "3"), "LGPL-2.0": ("Library General Public License", "2"),
        "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3"),
    }
    rows = [
        (name, gnu.format(work, *marks[:1], license, *marks[1:], version))
        for name, (license, version) in versions.items() for work in ("This program", "This library", "Foo") for marks in (";;", ":,")
    ]
    rows += [
        ("MPL-2.0", "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed"),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the "
         "above\ncopyright notice and this permission notice appear in all copies."),
        ("EPL-2.0", "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at"),
        ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish"),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("CC-BY-NC-SA", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
        ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
        ("CC-BY", "Text is available under CC BY 3.0, see below."),
        ("MIT", "Licensed under the MIT license."), ("MIT", "This project is licensed under the MIT License"), ("MIT", "# SPDX-License-Identifier: MIT"),
        ("Apache-2.0", "Licensed under the Apache License 2.0"), ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"),
        ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C)"), ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
        ("LGPL-2.1", "released under the GNU Lesser General Public License v2.1 or later"), ("BSD-3-Clause", "BSD 3-Clause License"),
        ("BSD-3-Clause", BSD.format("3. Neither the name of Foo Ltd. nor the names of its contributors may be used to endorse or promote products "
                                    "derived from this software without specific prior written permission.\n")),
        ("BSD-2-Clause", BSD.format("")),
    ]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in license_notices(docs).collect()) == [(i, name) for i, (name, _) in enumerate(rows)]


def test_place_and_partial_notices(spark):
    notice = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, "x y " + notice), (2, notice.replace("one", "zero")), (3, notice.replace("six", "6")), (4, notice[: len(notice) // 2])]
    rows = license_notices(spark.createDataFrame(docs, "doc_id long, text string"), {"own": [notice]}).collect()
    assert [(r.doc_id, r.containment, r.first_word, r.end_word) for r in sorted(rows)] == [(1, 1.0, 2, 14), (2, 0.9, 1, 12)]
