"""Finds licence notices and licence texts in documents by comparing word bigrams.

A passage and a template are compared by the Dice coefficient of their sets of word bigrams: twice the shared
bigrams over the sum of both sizes. Every run of words is a passage, wherever it starts and ends, also across lines and
paragraphs. For a coefficient of d, it must share d / (2 - d) of the template's bigrams, so most templates are ruled out
for a text at once.

Licences resemble each other. Where passages of several ones overlap, the licence that explains most of the words is taken.
"""

from __future__ import annotations

import re
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents
from strata.llm.words import LETTERS, shingle_hashes, word_hashes

MIN_DICE = 0.8

# Notices and texts to look for, each with the SPDX identifier of its licence. A licence may have several.
# Words in braces, such as a name with its version, must all be in a passage, however much of the rest it shares.
TEMPLATES = [
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "This project is licensed under the terms of the {MIT license}."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the Software. THE
        SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
        OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
        OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
        OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
        THIS SOFTWARE.""",
    ),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    (
        "Apache-2.0",
        """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required
        by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    ),
    ("GPL-3.0", "This work is licensed under the {GNU General Public License, version 3}."),
    (
        "GPL-3.0",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either {version 3} of the License, or (at your option) any later
        version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details. You should have received a copy of the GNU General Public License along with this program. If not, see
        https://www.gnu.org/licenses/.""",
    ),
    ("CC-BY-4.0", "Licensed under {CC BY 4.0}."),
    ("CC-BY-4.0", "This work is licensed under a {Creative Commons Attribution 4.0} International License."),
    ("CC-BY-SA-4.0", "Licensed under {CC BY-SA 4.0}."),
    ("CC-BY-SA-4.0", "This work is licensed under a {Creative Commons Attribution-ShareAlike 4.0} International License."),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("CC-BY-NC-4.0", "This work is licensed under a {Creative Commons Attribution-NonCommercial 4.0} International License."),
    (
        "GPL-2.0",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation; either {version 2} of the License, or (at your option) any later version.
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
        warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You should
        have received a copy of the GNU General Public License along with this program; if not, write to the Free
        Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.""",
    ),
    (
        "LGPL-2.1",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as
        published by the Free Software Foundation; either {version 2.1} of the License, or (at your option) any later version.
        This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
        warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details. You should
        have received a copy of the GNU Lesser General Public License along with this library; if not, write to the Free
        Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.""",
    ),
    (
        "LGPL-3.0",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as
        published by the Free Software Foundation; either {version 3} of the License, or (at your option) any later version.
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
        warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details. You should
        have received a copy of the GNU Lesser General Public License along with this program; if not, see https://www.gnu.org/licenses/.""",
    ),
    (
        "AGPL-3.0",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as
        published by the Free Software Foundation; either {version 3} of the License, or (at your option) any later version.
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
        warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for more details. You should
        have received a copy of the GNU Affero General Public License along with this program; if not, see https://www.gnu.org/licenses/.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a {BSD-style license} that can be found in the LICENSE file."),
    ("CC0-1.0", "To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to this work."),
    ("CC0-1.0", "Licensed under {CC0 1.0}."),
    ("Unlicense", "Released under {the Unlicense}."),
]

# How notices of one sentence call a licence.
NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
} | {
    f"{short}-{version}": [f"GNU {name}General Public License{by}{version.removesuffix('.0')}" for by in (" v", ", version ", " ")]
    + [f"{short} v{version.removesuffix('.0')}", f"{short} {version.removesuffix('.0')}"]
    for short, name, version in [
        ("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0"),
    ]
}
TEMPLATES += [(licence, f"Licensed under the {{{name}}} license.") for licence, names in NAMES.items() for name in names]
TEMPLATES += [(licence, f"{{SPDX-License-Identifier: {licence}}}") for licence in sorted({licence for licence, _ in TEMPLATES})]
# Full texts, in files named after their licences.
TEMPLATES += [
    (file.name.removesuffix(".txt"), file.read_text("utf-8"))
    for file in sorted(resources.files(__package__).joinpath("licence_texts").iterdir(), key=lambda file: file.name)
]


def _pairs(text: str) -> np.ndarray:
    """Hashes of a text's word bigrams, in order. Case, punctuation and line breaks don't matter."""
    return shingle_hashes(word_hashes(text.encode("utf-8", "surrogatepass").lower(), LETTERS, only=1), 2)


class Template:
    """A template's bigrams, and the search for passages that resemble them."""

    def __init__(self, name: str, text: str, min_dice: float):
        self.name, self.min_dice = name, min_dice
        self.pairs = np.unique(_pairs(text))
        self.needed = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(_pairs, re.findall(r"{(.+?)}", text, re.DOTALL))]))
        self.least = min_dice / (2 - min_dice) * len(self.pairs) - 1e-9  # bigrams that a passage must share
        self.widest = int(len(self.pairs) * (2 / min_dice - 1) + 1e-9)  # different bigrams that it may have
        self.strange = self.widest - len(self.pairs)  # those of them that the template may lack

    def passages(self, pairs: np.ndarray) -> list[tuple[float, int, int]]:
        """(coefficient, start, end) of the best passages that don't overlap, among all runs of ``pairs``."""
        shared = np.isin(pairs, self.pairs)
        at = np.flatnonzero(shared)
        gaps = np.flatnonzero(np.diff(at) - 1 > self.strange)
        cuts = [i + 1 for i in gaps if len(np.unique(pairs[at[i] + 1 : at[i + 1]])) > self.strange]
        found = []
        for part in np.split(at, cuts):
            if len(part) >= self.least and len(np.unique(pairs[part])) >= self.least:
                start, end = int(part[0]), int(part[-1]) + 1
                found += [(dice, start + first, start + last) for dice, first, last in self._ends(pairs[start:end], shared[start:end])]
        best: list[tuple[float, int, int]] = []
        dice, first, last = (np.array(column) for column in zip(*found)) if found else (np.zeros(0),) * 3
        while len(dice):
            top = np.argmax(dice)
            best.append((float(dice[top]), int(first[top]), int(last[top])))
            apart = (last <= first[top]) | (first >= last[top])
            dice, first, last = dice[apart], first[apart], last[apart]
        return best

    def _ends(self, pairs: np.ndarray, shared: np.ndarray) -> list[tuple[float, int, int]]:
        """The best passage for each end that reaches ``min_dice``.

        A bigram counts once in a passage. So for a given end only the latest place of each bigram matters as a start, and
        only as many of them as a passage may have different ones. They are kept in order, the latest last.
        """
        width, found, seen = self.widest, [], {}
        places, hits = np.full(width, -1), np.zeros(width, np.int64)
        sizes = np.arange(width, 0, -1) + len(self.pairs)
        needed, total = dict.fromkeys(self.needed.tolist(), -1), 0
        for end, (pair, hit) in enumerate(zip(pairs.tolist(), shared.tolist())):
            before = seen.get(pair, -1)
            gone = int(np.searchsorted(places, before)) if before >= places[0] and before >= 0 else 0
            total += hit - int(hits[gone])
            places[gone:-1], hits[gone:-1] = places[gone + 1 :], hits[gone + 1 :]
            places[-1], hits[-1], seen[pair] = end, hit, end
            if pair in needed:
                needed[pair] = end
            if not hit or total < self.least:
                continue
            dice = 2 * np.cumsum(hits[::-1])[::-1] / sizes
            latest = min(needed.values(), default=end)
            dice = dice[: np.searchsorted(places, latest, "right")] if latest >= 0 else dice[:0]
            if len(dice) and dice.max() >= self.min_dice:
                # Of equal ones the shortest, which starts with a shared bigram.
                top = len(dice) - 1 - int(np.argmax(dice[::-1]))
                found.append((dice[top], int(places[top]), end + 1))
        return found


class Templates:
    """All templates, and which of them have a bigram."""

    def __init__(self, templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE):
        self.items = [item for item in (Template(name, text, min_dice) for name, text in templates) if len(item.pairs)]
        self.known = np.unique(np.concatenate([item.pairs for item in self.items]))
        self.members = np.column_stack([np.isin(self.known, item.pairs) for item in self.items])
        self.needed = np.column_stack([np.isin(self.known, item.needed) for item in self.items])
        self.least = np.array([item.least for item in self.items])

    def search(self, text: str | None) -> dict[str, float]:
        """Licences found in any passage of a text, each with its best coefficient."""
        pairs = _pairs(text or "")
        places = np.minimum(np.searchsorted(self.known, pairs), len(self.known) - 1)
        own = np.unique(places[self.known[places] == pairs])
        possible = self.members[own].sum(axis=0) >= self.least
        possible &= self.needed[own].sum(axis=0) == self.needed.sum(axis=0)
        passages = []
        for number in np.flatnonzero(possible):
            item = self.items[number]
            for dice, start, end in item.passages(pairs):
                # How many bigrams more than necessary are shared tells which of two licences explains more.
                surplus = (dice - item.min_dice) * (len(np.unique(pairs[start:end])) + len(item.pairs))
                passages.append((-surplus, item.name, dice, start, end))
        found: dict[str, float] = {}
        names = sorted({item.name for item in self.items})
        taken = np.full(len(pairs), -1)
        for _, name, dice, start, end in sorted(passages):
            number, inside = names.index(name), taken[start:end]
            if 2 * np.count_nonzero((inside >= 0) & (inside != number)) <= end - start:
                found[name] = max(dice, found.get(name, 0.0))
                inside[inside < 0] = number
        return found


def licences(text: Column, templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE) -> Column:
    """Map from each licence found in a text to its best Dice coefficient; empty for null and empty texts."""
    known = Templates(templates, min_dice)

    @F.arrow_udf("map<string,double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([list(known.search(text.as_py()).items()) for text in texts], pa.map_(pa.string(), pa.float64()))

    return of(text)


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """(doc_id, licence, dice): a row for each licence that a document carries, from the smallest name on.

    Documents without one, null and empty texts give no row; repeated rows give repeated results. Other columns are ignored.
    """
    found = docs.select("doc_id", licences(F.col("text"), templates, min_dice).alias("found"))
    return found.select("doc_id", F.explode("found").alias("licence", "dice"))


def licence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents carry."""
    return scan_licences(documents(spark, tables_dir, "doc_id", "text"))
