"""Finding licence texts and licence statements in documents.

Texts are normalised (lower case, runs of anything but letters and digits
become one space) and compared with licence templates by the Dice coefficient
over word bigrams: twice the bigrams in common, divided by the bigrams of both,
repeats counted.  A passage can only reach the threshold when its length lies
within known bounds of the template's, so documents too short for a template
are not compared with it.  Longer documents are searched for the passage that
holds most of the template's bigrams, so a licence is found inside a page of
prose as well as in a file of its own.

The work is a single narrow pass over the texts; nothing is shuffled.

Cases: a null or empty text has no findings; a licence that a document holds
several times is reported at its best passage, the first one on a tie; equal
rows have equal findings; of two templates matching overlapping passages only
the better match is reported; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.llm.words import chunks, coded_words
from civicrank.sources.tables import read_table

MIN_DICE = 0.8
# Passages weighed at once; bounds the memory, not the result.
MOST_CELLS = 1_000_000

# The BSD licences differ only in the conditions between these parts.
BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
    LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
    CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def gnu_notice(work: str, kind: str, terms: str) -> str:
    """The notice that GNU licences ask for on top of a file."""
    name = f"GNU {kind} Public License"
    terms = terms.format(name=name, fsf="the Free Software Foundation", later="(at your option) any later version")
    return f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the {terms}. This
        {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
        warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""


# Licence name and text: short statements, notices put on top of files, and
# the short licences in full, without their copyright lines.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations under
        the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
        ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
        GNU General Public License for more details."""),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means."""),
    # Results carry a template's number, so further ones go to the end.
    ("BSD-2-Clause", f"{BSD_START} {BSD_END}"),
    ("BSD-3-Clause", f"{BSD_START} 3. {BSD_NAMES} {BSD_END}"),
    ("BSD-4-Clause", f"""{BSD_START} 3. All advertising materials mentioning features or use of this software
        must display the following acknowledgement: This product includes software developed by the organization.
        4. {BSD_NAMES} {BSD_END}"""),
    ("GPL-2.0-or-later", gnu_notice("program", "General", "{name} as published by {fsf}; either version 2 of the License, or {later}")),
    ("GPL-2.0", gnu_notice("program", "General", "{name} version 2 as published by {fsf}")),
    ("GPL-2.0", gnu_notice("program", "General", "{name} as published by {fsf}; version 2 of the License")),
    ("GPL-3.0", gnu_notice("program", "General", "{name} version 3 as published by {fsf}")),
    ("GPL-3.0", gnu_notice("program", "General", "{name} as published by {fsf}, version 3 of the License")),
    ("LGPL-2.0-or-later", gnu_notice("library", "Library General", "{name} as published by {fsf}; either version 2 of the License, or {later}")),
    ("LGPL-2.1-or-later", gnu_notice("library", "Lesser General", "{name} as published by {fsf}; either version 2.1 of the License, or {later}")),
    ("LGPL-3.0-or-later", gnu_notice("program", "Lesser General", "{name} as published by {fsf}, either version 3 of the License, or {later}")),
    ("LGPL-3.0-or-later", gnu_notice("library", "Lesser General", "{name} as published by {fsf}, either version 3 of the License, or {later}")),
    ("AGPL-3.0-or-later", gnu_notice("program", "Affero General", "{name} as published by {fsf}, either version 3 of the License, or {later}")),
    ("AGPL-3.0", gnu_notice("program", "Affero General", "{name} as published by {fsf}, version 3 of the License")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", """This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International
        License."""),
    ("CC-BY-NC-ND-4.0", """This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International
        License."""),
)


def normalised(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN]+", " ")


class Templates:
    """Templates as bigrams of word numbers, with a table that tells for any
    two words which templates hold them as a bigram."""

    def __init__(self, templates: tuple[tuple[str, str], ...], min_dice: float):
        self.names = [name for name, _ in templates]
        texts = [t.split(" ") for t in (t.strip() for t in normalised(pa.array([t for _, t in templates])).to_pylist())]
        self.words = pa.array(sorted({w for t in texts for w in t}))
        number = {w: i for i, w in enumerate(self.words.to_pylist())}
        self.bigrams = [Counter((number[a], number[b]) for a, b in zip(t, t[1:], strict=False)) for t in texts]
        self.member = np.zeros((len(templates), len(number) ** 2), bool)
        for k, bigrams in enumerate(self.bigrams):
            self.member[k, [a * len(number) + b for a, b in bigrams]] = True
        self.any_member = self.member.any(axis=0)
        coded = [sorted((a * len(number) + b, n) for (a, b), n in bigrams.items()) for bigrams in self.bigrams]
        self.counts = [(np.array([code for code, _ in c]), np.array([n for _, n in c])) for c in coded]
        # With n bigrams in the template, a passage reaches the threshold d
        # only with n * d / (2 - d) to n * (2 - d) / d bigrams of its own.
        sizes = np.array([b.total() for b in self.bigrams])
        self.least = np.ceil(sizes * min_dice / (2 - min_dice) - 1e-9).astype(int)
        self.most = np.floor(sizes * (2 - min_dice) / min_dice + 1e-9).astype(int)
        self.min_dice = min_dice

    def best_passage(self, k: int, own: np.ndarray, bigrams: np.ndarray) -> tuple[float, int, int]:
        """Dice coefficient, first and last word of the passage most like
        template ``k``, of equals the first and then the longest.  ``own`` are the
        places of the template's ``bigrams`` in the text."""
        # A bigram that the template holds c times counts in a passage unless
        # the c-th one before it is in there too.
        order = np.argsort(bigrams, kind="stable")
        codes, counts = self.counts[k]
        before = np.arange(len(own)) - counts[np.searchsorted(codes, bigrams[order])]
        full = np.full(len(own), -1)
        full[order] = np.where((before >= 0) & (bigrams[order[before]] == bigrams[order]), order[before], -1)
        # From each bigram on: how many lie within the longest passage that could match.
        inside = np.searchsorted(own, own + self.most[k]) - np.arange(len(own))
        starts, total = np.flatnonzero(inside >= self.least[k]), self.bigrams[k].total()
        best, width = (0.0, 0, 0), int(inside.max())
        rows = max(1, MOST_CELLS // width)
        for i in (starts[at : at + rows, None] for at in range(0, len(starts), rows)):
            end = np.minimum(i + np.arange(width), len(own) - 1)
            common = np.cumsum(full[end] < i, axis=1)
            score = 2 * common / (own[end] - own[i] + 1 + total)
            score[(np.arange(width) >= inside[i]) | (np.arange(width) < self.least[k] - 1)] = 0
            longest = width - 1 - score[:, ::-1].argmax(axis=1)
            highest = score[np.arange(len(i)), longest]
            first = int(highest.argmax())
            if highest[first] > best[0]:
                best = (float(highest[first]), int(own[i[first, 0]]), int(own[end[first, longest[first]]]) + 1)
        return best

    def find(self, words: np.ndarray) -> list[tuple[int, float, int, int]]:
        """Template, Dice coefficient, first and last word of each finding in
        a text given as word numbers (-1: in no template)."""
        pairs = np.where((words[:-1] >= 0) & (words[1:] >= 0), words[:-1] * len(self.words) + words[1:], -1)
        at = np.flatnonzero(pairs >= 0)
        at = at[self.any_member[pairs[at]]]
        found = []
        for k in np.flatnonzero(self.least <= len(at)):
            own = at[self.member[k, pairs[at]]]
            if len(own) < self.least[k]:
                continue
            best = self.best_passage(k, own, pairs[own])
            if best[0] >= self.min_dice:
                found.append((int(k), *best))
        found.sort(key=lambda f: (-f[1], -(f[3] - f[2]), f[0]))
        kept: list[tuple[int, float, int, int]] = []
        for f in found:
            if all(f[3] < g[2] or f[2] > g[3] for g in kept):
                kept.append(f)
        return kept


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """The licences found in ``docs`` (doc_id, text): one row per finding with
    doc_id, ``license``, ``template`` (its number), ``dice``, the passage's
    ``first_word`` and ``n_words`` in the normalised text, and the ``passage``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates, min_dice)
        schema = pa.schema({"doc_id": pa.int64(), "license": pa.string(), "template": pa.int32(), "dice": pa.float64(), "first_word": pa.int64(), "n_words": pa.int64(), "passage": pa.string()})
        for batch in (c for b in batches for c in chunks(b, "text")):
            codes, bounds, distinct = coded_words(normalised(batch.column("text")))
            number = pc.fill_null(pc.index_in(distinct, known.words.cast(distinct.type)), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            words = number[codes] if len(codes) else np.empty(0, np.int64)
            # Texts with fewer known words than any template needs are passed over.
            total = np.concatenate([[0], np.cumsum(words >= 0)])
            hopeful = np.flatnonzero(total[bounds[1:]] - total[bounds[:-1]] > known.least.min())
            ids = batch.column("doc_id")
            rows = []
            for i in hopeful.tolist():
                for k, score, first, last in known.find(words[bounds[i] : bounds[i + 1]]):
                    text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, last - first + 1], pa.int32()), distinct.take(pa.array(codes[bounds[i] + first : bounds[i] + last + 1]))), " ")[0].as_py()
                    rows.append((ids[i].as_py(), known.names[k], k, score, first, last - first + 1, text))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    schema = "doc_id long, license string, template int, dice double, first_word long, n_words long, passage string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences found in the stored documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
