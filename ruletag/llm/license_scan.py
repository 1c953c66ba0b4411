"""Licence scan: every passage of a text compared with licence statements.

Text is normalised (lower case, no punctuation) and compared by the Dice coefficient of the sets of
its word bigrams with those of each template. Windows as long as the template, and up to the longest that can
reach the coefficient, slide over the words of the whole text, so line ends don't matter. A coefficient of at
least ``t`` needs ``t / (2 - t)`` of the template's bigrams; only windows with so many are compared.

Version numbers and words such as NonCommercial or Lesser must be the same in both. Of overlapping passages the
best stays. Null and empty texts hold no licence. Templates of fewer than two words are not allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.llm.characters import text_runs
from ruletag.llm.shingles import runs_of, word_hashes
from ruletag.llm.tables import read_table

WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
VERSION = re.compile(r"\b(?:version|v)[\s.]*(\d+(?:\.\d+)?)|\b(\d\.\d)\b")
#: Words that tell a licence from its neighbours.
DECISIVE = {"noncommercial", "nc", "sharealike", "sa", "noderivatives", "noderivs", "nd", "lesser", "library", "affero", "endorse"}

#: Licence statements as authors commonly write them, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_BSD_NAMES = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_WARRANTY = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.'
TEMPLATES += [
    ("BSD-2-Clause", f"{_BSD} {_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{_BSD} {_BSD_NAMES} {_BSD_WARRANTY}"),
    ("ISC", 'Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.'),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "This work is licensed under CC0 1.0 Universal."),
]
for _name, _words in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"), ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")):
    TEMPLATES += [
        (f"CC-{_name}-4.0", f"This work is licensed under a Creative Commons Attribution{_words} 4.0 International License."),
        (f"CC-{_name}-4.0", f"Licensed under CC {_name} 4.0."),
    ]
for _name, _kind, _version in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")):
    TEMPLATES += [
        (_name, f"This work is licensed under the GNU {_kind}General Public License, version {_version}."),
        (_name, f"you can redistribute it and/or modify it under the terms of the GNU {_kind}General Public License as published by the Free Software Foundation; either version {_version} of the License, or (at your option) any later version."),
        (_name, f"GNU {_kind}General Public License Version {_version}, Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."),
    ]
TEMPLATES = list(dict.fromkeys(TEMPLATES))


def decisive(text: str) -> set[str]:
    """Version numbers and telling words of a text."""
    text = text.lower()
    return DECISIVE.intersection(WORD.findall(text)) | {(a or b).removesuffix(".0") for a, b in VERSION.findall(text)}


def _passages(pairs: np.ndarray, bounds: np.ndarray, template: np.ndarray, hits: np.ndarray, least: float) -> Iterator[tuple[float, int, int, int]]:
    """Dice coefficient, text, first and last bigram of passages like a template; ``hits``: where its bigrams stand."""
    owners = np.searchsorted(bounds, hits, side="right") - 1
    for length in np.unique((len(template) * np.array([1, (1 + (2 - least) / least) / 2, (2 - least) / least])).astype(int)):
        stop = np.minimum(np.searchsorted(hits, hits + length), np.searchsorted(hits, bounds[owners + 1] - 1))
        for i in np.flatnonzero(stop - np.arange(len(hits)) >= len(template) * least / (2 - least) - 1e-9).tolist():
            first, last = int(hits[i]), int(hits[stop[i] - 1])
            own = np.unique(pairs[first : last + 1])
            dice = 2 * np.isin(own, template).sum() / (len(own) + len(template))
            if dice >= least:
                yield float(dice), int(owners[i]), first, last


def _scanner(templates: list[tuple[str, str]], sets: list[np.ndarray], least: float):
    known = np.unique(np.concatenate(sets))
    needed = [decisive(text) for _, text in templates]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_runs(batch, "text"):
                words, bounds = word_hashes(texts, fold=True)
                pairs = runs_of(words, 2)
                at = np.flatnonzero(known[np.minimum(np.searchsorted(known, pairs), len(known) - 1)] == pairs)
                # A bigram across two texts belongs to neither.
                at = at[~np.isin(at + 1, bounds)]
                found, places = [], {}
                for k, template in enumerate(sets):
                    for dice, i, first, last in _passages(pairs, bounds, template, at[np.isin(pairs[at], template)], least):
                        if i not in places:
                            places[i] = [m.span() for m in WORD.finditer(texts[i])]
                        passage = texts[i][places[i][first - bounds[i]][0] : places[i][last + 1 - bounds[i]][1]]
                        if decisive(passage) == needed[k]:
                            found.append((-dice, first - last, i, first, last, templates[k][0], passage))
                taken: dict[int, list[tuple[int, int]]] = {}
                rows = set()
                for dice, _, i, first, last, name, passage in sorted(found):
                    if all(last < a or first > b for a, b in taken.setdefault(i, [])):
                        taken[i].append((first, last))
                        rows.add((i, passage, name, -dice))
                rows = sorted(rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("_id").take(pa.array([r[0] for r in rows], pa.int64())),
                        *(pa.array([r[i] for r in rows], kind) for i, kind in ((2, pa.string()), (3, pa.float64()), (1, pa.string()))),
                    ],
                    names=["_id", "license", "dice", "passage"],
                )

    return scan


def scan_licenses(
    documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, id_col: str = "doc_id", least: float = 0.8
) -> DataFrame:
    """(``id_col``, ``license``, ``dice``, ``passage``) for each distinct passage like a template."""
    sets = []
    for _, text in templates:
        words, _ = word_hashes([text], fold=True)
        if len(words) < 2:
            raise ValueError(f"template too short: {text!r}")
        sets.append(np.unique(runs_of(words, 2)))
    rows = documents.select(F.col(id_col).alias("_id"), "text")
    kind = rows.schema["_id"].dataType.simpleString()
    scan = _scanner(templates, sets, least)
    return rows.mapInArrow(scan, f"_id {kind}, license string, dice double, passage string").withColumnRenamed("_id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements found in the documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
