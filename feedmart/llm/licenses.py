"""License notices in documents, found by MinHash over overlapping windows and confirmed exactly.

A text is cut into windows twice as long as a template that overlap by half, so that a notice always
lies whole in one of them. Such a window has a Jaccard similarity of at least 0.36 to the template,
if 80 % of the template's shingles are there, and every minimum agrees with that probability. With 16
bands of one minimum each, a notice is missed less than once in a thousand. Where a band agrees, the
template's shingles are searched in the text around the window, and the share found there decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.llm import words

SHINGLE = 3
CONTAINED = 0.8
BANDS = 16


def _gnu(name: str, version: str) -> list[str]:
    """The standard file headers of a GNU license, with and without later versions, and a short form."""
    start = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
    by = "as published by the Free Software Foundation"
    return [
        *(f"This {work} {start} {name} {by}; either version {version} of the License, or (at your option) any later version." for work in ("program", "library")),
        *(f"This {work} {start} {name} {by}; version {version} of the License." for work in ("program", "library")),
        f"This program {start} {name} version {version} {by}.",
        f"This work is licensed under the GNU {name}, version {version}.",
        f"GNU {name} Version {version}",
        f"GNU {name} v{version}",
    ]


def _creative_commons(short: str, name: str) -> list[str]:
    versions = ("1.0", "2.0", "2.5", "3.0", "4.0")
    return [
        *(f"CC {short} {version}" for version in versions), *(f"Creative Commons {name} {version}" for version in versions),
        *(f"SPDX-License-Identifier: CC-{short}-{version}" for version in versions),
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"You accept and agree to be bound by the terms and conditions of this Creative Commons {name} 4.0 International Public License",
    ]


_BSD_START = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
    software without specific prior written permission."""
_BSD_ADVERTS = """
    3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes
    software developed by"""
_BSD_END = " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"

# Notices by which common licenses are applied to a work, their short forms, and sentences that tell
# their full texts apart. Full texts of the GNU, Apache and Mozilla licenses hold the notice itself. Licenses with like
# wording all have to be here, so that the best match is the right one.
NOTICES = {
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License 2.0",
        "Apache License Version 2.0, January 2004",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "Artistic-1.0": [
        "The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright Holder maintains some "
        "semblance of artistic control over the development of the package",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "under the BSD license",
    ],
    "BSD-2-Clause": [_BSD_START + _BSD_END, "BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": [_BSD_START + " 3." + _BSD_NAMES + _BSD_END, _BSD_START + _BSD_NAMES + _BSD_END, "BSD 3-Clause License", "3-Clause BSD License"],
    "BSD-4-Clause": [_BSD_START + _BSD_ADVERTS, "BSD 4-Clause License", "4-Clause BSD License"],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
        "covered by this license",
    ],
    "CC-BY": _creative_commons("BY", "Attribution"),
    "CC-BY-NC": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "the person associating CC0 with a Work, to the extent that he or she is an owner of Copyright and Related Rights in the Work, voluntarily elects to apply CC0",
    ],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution",
        "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution",
        "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    ],
    **{
        f"GFDL-{version}": [
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, "
            f"Version {version} or any later version published by the Free Software Foundation"
        ]
        for version in ("1.1", "1.2", "1.3")
    },
    "GPL-1.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 1, or (at your option) any later version.",
    ],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "ISC": [
        f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies."
        for both in ("and/or", "and")
    ],
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": [
        *_gnu("Lesser General Public License", "3"),
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License",
    ],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-1.1": [
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software.",
    ],
    "all-rights-reserved": ["All rights reserved."],
}
for _name, _texts in NOTICES.items():
    if any(mark.isdigit() for mark in _name) or _name in ("ISC", "MIT", "Unlicense", "Zlib"):
        _texts.append(f"SPDX-License-Identifier: {_name}")

Match = tuple[float, int, int]


def _shingles(column: pa.Array) -> tuple[words.Words, np.ndarray, np.ndarray]:
    cut = words.cut(column, lower=True, between=words.MARKS)
    return (cut, *words.shingles(cut, SHINGLE))


def _salted(element: np.ndarray, band: int) -> np.ndarray:
    return words.mix(element + words.mix(np.array([band + 1], np.uint64)))


class Templates:
    """Distinct shingles and minima of every notice; a license may have several."""

    def __init__(self, notices: dict[str, list[str]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        _, element, row = _shingles(pa.array([t for texts in notices.values() for t in texts], pa.string()))
        self.shingles = [np.unique(element[row == k]) for k in range(len(self.names))]
        self.minima = np.array([[_salted(x, band).min() if len(x) else 0 for band in range(BANDS)] for x in self.shingles], np.uint64)

    def candidates(self, element: np.ndarray, edge: np.ndarray):
        """Row, template and first and last shingle of the windows that agree with it in a band."""
        count = np.diff(edge)
        lengths = np.array([len(x) for x in self.shingles])
        steps = {}
        for n in np.unique(lengths[lengths > 0]).tolist():
            parts = -(-count // n)
            row = np.repeat(np.arange(len(count)), parts)
            first = edge[row] + (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * n
            these = np.flatnonzero(lengths == n)
            steps[n] = (row, first, these, np.zeros((len(these), len(row)), bool))
        if not len(element):
            return
        for band in range(BANDS):
            salted = _salted(element, band)
            for row, first, these, hit in steps.values():
                least = np.minimum.reduceat(salted, first)
                joined = least.copy()
                joined[:-1] = np.where(row[1:] == row[:-1], np.minimum(least[1:], least[:-1]), least[:-1])
                hit |= joined == self.minima[these, band][:, None]
        for n, (row, first, these, hit) in steps.items():
            for k, w in zip(*np.nonzero(hit), strict=True):
                r = row[w]
                yield int(r), int(these[k]), max(int(edge[r]), int(first[w]) - n), min(int(edge[r + 1]), int(first[w]) + 3 * n)


def _contained(around: np.ndarray, wanted: np.ndarray) -> Match | None:
    """The largest share of the wanted shingles in a stretch of their number and half, and its place."""
    at = np.flatnonzero(np.isin(around, wanted))
    best = None
    for k, first in enumerate(at.tolist()):
        inside = at[k : np.searchsorted(at, first + 1.5 * len(wanted))]
        if len(inside) < CONTAINED * len(wanted):
            continue
        share = len(np.unique(around[inside])) / len(wanted)
        if share >= CONTAINED and (best is None or share > best[0]):
            best = (share, first, int(inside[-1]) + SHINGLE)
    return best


def _notices(column: pa.Array, templates: Templates) -> dict[tuple[int, str], Match]:
    """The best match of each license in each row; of matches that overlap, the one with most shingles counts."""
    cut, element, row = _shingles(column)
    edge = np.searchsorted(row, np.arange(cut.rows + 1))
    found = set()
    for r, k, a, b in templates.candidates(element, edge):
        if match := _contained(element[a:b], templates.shingles[k]):
            share, first, end = match
            found.add((r, -round(share * len(templates.shingles[k])), -share, templates.names[k], first + a - int(edge[r]), end + a - int(edge[r])))
    taken: dict[int, list[tuple[int, int]]] = {}
    best: dict[tuple[int, str], Match] = {}
    for r, _, less, name, first, end in sorted(found):
        if all(end <= a or b <= first for a, b in taken.setdefault(r, [])):
            taken[r].append((first, end))
            best.setdefault((r, name), (-less, first, end))
    return best


def license_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """License notices in whole texts.

    A notice is found where a stretch of text holds at least 80 % of the distinct three-word shingles
    of one of the license's ``notices``. Words are runs of letters and digits, A-Z in lower case.
    Returns a row for each document and license: the document's id, ``license``, ``containment`` (the
    largest share found), and ``first_word`` and ``end_word``, the place of that stretch in the text's
    words (end exclusive). Documents without a notice, and null or empty texts, give no row; repeated
    rows give their results each.
    """
    templates = Templates(NOTICES if notices is None else notices)
    docs = docs.select(docs[id].alias("id"), docs[text].cast("string").alias("text"))

    def scan(piece: pa.RecordBatch) -> pa.RecordBatch:
        best = sorted(_notices(piece.column("text"), templates).items())
        rows, names = [r for (r, _), _ in best], [n for (_, n), _ in best]
        share, first, end = ([m[k] for _, m in best] for k in range(3))
        return pa.RecordBatch.from_arrays(
            [
                piece.column("id").take(pa.array(rows, pa.int64())), pa.array(names, pa.string()),
                pa.array(share, pa.float64()), pa.array(first, pa.int64()), pa.array(end, pa.int64()),
            ],
            ["id", "license", "containment", "first_word", "end_word"],
        )

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, license string, containment double, first_word bigint, end_word bigint"
    return words.map_texts(docs, "text", schema, scan).withColumnRenamed("id", id)
