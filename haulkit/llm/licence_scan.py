"""Licence notices in documents, recognised by conditional compression.

A text that says what a template says becomes much smaller when the compressor
already knows the template. A document is cut into overlapping blocks, somewhat longer
than the template. Blocks that may hold its words are compressed with the template as a raw dictionary,
and only those that shrink enough are looked at further. Of several templates that fit a passage, the one that saves
most bytes wins. Its wording then confirms it: most of its words must stand there in order. Words
that differ are reported, so that a changed version number or clause is seen.

Blocks run over line ends, so wrapped notices and whole licence texts are
found as well as short notices within long lines.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from difflib import SequenceMatcher
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation, "
_LATER = "either version {0} of the License, or (at your option) any later version."
_CC = "This work is licensed under a Creative Commons {0} 4.0 International License."
#: Customary notices and headers by SPDX identifier.
NOTICES = {
    "AGPL-3.0": (_GNU.format("program", "Affero General Public License") + _LATER.format(3),
                 "This work is licensed under the GNU Affero General Public License, version 3."),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
                   "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
                   'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
                   "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                   "governing permissions and limitations under the License."),
    "BSD-2-Clause": ("Released under the 2-Clause BSD License.",),
    "BSD-3-Clause": ("Released under the 3-Clause BSD License.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", _CC.format("Attribution")),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", _CC.format("Attribution-NonCommercial")),
    "CC-BY-NC-ND-4.0": ("Licensed under CC BY-NC-ND 4.0.", _CC.format("Attribution-NonCommercial-NoDerivatives")),
    "CC-BY-NC-SA-4.0": ("Licensed under CC BY-NC-SA 4.0.", _CC.format("Attribution-NonCommercial-ShareAlike")),
    "CC-BY-ND-4.0": ("Licensed under CC BY-ND 4.0.", _CC.format("Attribution-NoDerivatives")),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", _CC.format("Attribution-ShareAlike")),
    "CC0-1.0": ("Released into the public domain under CC0 1.0.",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",
                _GNU.format("program", "General Public License") + _LATER.format(2)),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                _GNU.format("program", "General Public License") + _LATER.format(3)),
    "ISC": ("Released under the ISC License.",),
    "LGPL-2.1": ("This work is licensed under the GNU Lesser General Public License, version 2.1.",
                 _GNU.format("library", "Lesser General Public License") + _LATER.format(2.1)),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",
                 _GNU.format("library", "Lesser General Public License") + _LATER.format(3)),
    "MIT": ("Released under the MIT License.",),
    "MPL-2.0": ("This work is subject to the terms of the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
}
#: Whole licence texts, one file for each identifier.
TEXTS = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files("haulkit.llm").joinpath("licences").iterdir()}
TEMPLATES = {name: (*NOTICES.get(name, ()), *([TEXTS[name]] if name in TEXTS else [])) for name in sorted({*NOTICES, *TEXTS})}
#: A tag that names its licence itself, alone or in an expression.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.IGNORECASE)
#: Lines with any of these words are listed even if they follow no template.
MARKERS = r"(?i)licen[cs]|copyright|copyleft|public domain|all rights reserved|creative commons"
WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
#: Bytes that aren't ASCII letters or digits become spaces.
SPACED = bytes(b if b < 128 and chr(b).isalnum() else 32 for b in range(256))
#: A block is looked at when a template saves more than this part of what it saves on itself.
LEAST_SAVED = 0.4
#: In an alignment, a shared word outweighs this many foreign words in between.
GAP = 8
_ONE = 1 << 32


def align(own: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """How many words of ``own`` stand in order in the best part of ``text``, and where that begins and ends."""
    whole = text.tobytes().find(own.tobytes())
    if whole >= 0 and whole % own.itemsize == 0:
        return len(own), whole // own.itemsize, whole // own.itemsize + len(own)
    # Each cell holds the score of the best part that ends there, times 2**32, plus its start.
    fresh = np.arange(len(text) + 1)
    gaps = fresh * _ONE
    best = fresh.copy()
    for word in own:
        best[1:] = np.maximum(best[1:], np.where(text == word, best[:-1] + GAP * _ONE, 0))
        best = np.maximum(np.maximum.accumulate(best + gaps) - gaps, fresh)
    end = int(best.argmax())
    score, start = divmod(int(best[end]), _ONE)
    return (score + end - start) // (GAP + 1), start, end


@lru_cache(4096)
def _compressor(template: str | None) -> zstandard.ZstdCompressor:
    known = template and zstandard.ZstdCompressionDict(template.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=known or None)


@lru_cache(1 << 14)
def compressed(passage: str, template: str | None = None) -> int:
    """Bytes of ``passage`` once compressed, by a compressor that knows ``template``."""
    return len(_compressor(template).compress(passage.lower().encode()))


def saved_bytes(template: str, passage: str) -> int:
    """How many of the compressed bytes of ``passage`` knowing ``template`` saves."""
    return compressed(passage) - compressed(passage, template)


def saved_by(template: str, passage: str) -> float:
    """The same as a part of all its compressed bytes."""
    return saved_bytes(template, passage) / compressed(passage)


class Scanner:
    """Finds the passages of a text that follow a template."""

    def __init__(self, templates: dict[str, str | tuple[str, ...]], least_shared: float = 0.75):
        self.known = [(name, text) for name, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
        self.words = [WORD.findall(text.lower()) for _, text in self.known]
        self.ids = {w: i for i, w in enumerate(dict.fromkeys(w for words in self.words for w in words), 1)}
        self.own = [np.array([self.ids[w] for w in words]) for words in self.words]
        self.counts = np.array([np.bincount(own, minlength=len(self.ids) + 1) for own in self.own])
        self.need = np.array([max(1, int(np.ceil(least_shared * len(own)))) for own in self.own])
        self.worth = [saved_bytes(text, text) for _, text in self.known]
        # A passage must hold one of the words that fewest licences share, such as the licence's name.
        licences = Counter(w for _, w in {(name, w) for (name, _), words in zip(self.known, self.words) for w in words})
        # Words that splitting at all but ASCII letters and digits finds; others are taken to be everywhere.
        self.plain = {w.encode(): i for w, i in self.ids.items() if w.isascii() and w.isalnum()}
        self.other = [i for w, i in self.ids.items() if w.encode() not in self.plain]
        self.telling = []
        for words in self.words:
            named = [w for w in words if w.isalpha()] or words
            least = min(licences[w] for w in named)
            self.telling.append([self.ids[w] for w in named if licences[w] == least])

    def _passages(self, t: int, text: np.ndarray, between):
        """``(shared words, start, end)`` of all passages of ``text`` that follow template ``t``.
        ``between`` gives the characters from one word up to another."""
        own, need, counts = self.own[t], self.need[t], self.counts[t]
        # Passages up to ``step`` words long lie in one of the blocks as a whole.
        step = len(own) + max(16, len(own) // 4)
        held = np.bincount(np.flatnonzero(counts[text]) // step, minlength=-(-len(text) // step) + 1)
        for at in (np.flatnonzero(held[:-1] + held[1:] >= need) * step).tolist():
            if saved_bytes(self.known[t][1], between(at, min(at + 2 * step, len(text)))) <= LEAST_SAVED * self.worth[t]:
                continue
            block = text[at:at + 2 * step].copy()
            while np.minimum(np.bincount(block, minlength=len(counts)), counts).sum() >= need:
                shared, start, end = align(own, block)
                if shared < need:
                    break
                if np.isin(self.telling[t], block[start:end]).any():
                    yield shared, at + start, at + end
                block[start:end] = 0

    def scan(self, text: str, marked: bool = True) -> list[tuple[int, str, str | None, float, bool, str]]:
        """Line, passage, template or None, part of the bytes saved by it, whether all its words are there in order, and what differs.

        ``marked`` says whether any line of the text has a marker word.
        """
        count = Counter(filter(self.plain.__contains__, text.lower().encode().translate(SPACED).split()))
        there = [self.plain[w] for w in count] + self.other
        most = np.array([*count.values(), *[len(text)] * len(self.other)], np.int64)
        likely = np.flatnonzero(np.minimum(self.counts[:, there], most).sum(1) >= self.need)
        tags = list(TAG.finditer(text)) if marked else []
        found, taken, out = [], [], []
        if len(likely) or tags:
            # Lower case can change a text's length, so places are taken from the text itself.
            places = [m.span() for m in WORD.finditer(text)]
            words = [text[a:b].lower() for a, b in places]
            ids = np.array([self.ids.get(w, 0) for w in words], np.int64)
            between = lambda a, b: text[places[a][0]:places[b - 1][1]]
            for t in likely.tolist():
                for shared, a, b in self._passages(t, ids, between):
                    differ = len(self.own[t]) + b - a - 2 * shared
                    found.append((-saved_bytes(self.known[t][1], between(a, b)), differ, t, a, b, shared))
        for tag in tags:
            a, b = (bisect_left(places, (at, at)) for at in tag.span())
            taken.append((a, b))
            out.append((a, self._row(text, *tag.span(), tag[1], tag[0], True, "")))
        for _, _, t, a, b, shared in sorted(found):
            if any(a < d and c < b for c, d in taken):
                continue
            taken.append((a, b))
            own = self.words[t]
            exact = shared == b - a == len(own)
            told = ""
            if not exact:
                # Words of the same line that stand in place of the template's first or last ones belong to the passage.
                same = [s for s in SequenceMatcher(None, own, words[a:b], autojunk=False).get_matching_blocks() if s.size]
                for _ in range(same[0].a):
                    a -= a > 0 and "\n" not in text[places[a - 1][1]:places[a][0]]
                for _ in range(len(own) - same[-1].a - same[-1].size):
                    b += b < len(words) and "\n" not in text[places[b - 1][1]:places[b][0]]
                steps = SequenceMatcher(None, own, words[a:b], autojunk=False).get_opcodes()
                told = "; ".join(f"{' '.join(own[i:j])} > {' '.join(words[a + k:a + m])}" for kind, i, j, k, m in steps if kind != "equal")
            out.append((a, self._row(text, places[a][0], places[b - 1][1], *self.known[t], exact, told)))
        out = [row for _, row in sorted(out, key=lambda x: x[0])]
        return sorted(out + (self._mentions(text, out) if marked else []), key=lambda r: r[0])

    @staticmethod
    def _row(text, start, end, name, template, exact, told):
        # Punctuation next to the passage belongs to it.
        start -= len(re.search(r"\S{0,9}\Z", text[max(0, start - 9):start])[0])
        end += len(re.match(r"\S{0,9}", text[end:end + 9])[0])
        notice = text[start:end]
        return text.count("\n", 0, start), notice, name, saved_by(template, notice), exact, told

    def _mentions(self, text, found):
        """Lines with a marker word that no passage found touches."""
        covered = {line + i for line, notice, *_ in found for i in range(notice.count("\n") + 1)}
        out = []
        for i, line in enumerate(text.split("\n")):
            mark = i not in covered and re.search(MARKERS, line, re.ASCII)
            if mark:
                near = line[max(0, mark.start() - 200):mark.end() + 200]
                out.append((i, line, None, max(saved_by(template, near) for _, template in self.known), False, ""))
        return out


def scan_licences(docs: DataFrame, templates: dict[str, str | tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """One row for each licence notice in ``docs``: ``doc_id``, ``line`` where it begins (from 0), ``notice``,
    ``licence`` (name of the template, or what an SPDX tag says), ``saved`` (part of the bytes it saves), ``exact`` and ``differences``.

    ``exact`` says that the template's words stand in the notice without a gap. Other lines that
    mention a licence have a row with the whole line as ``notice`` and null as ``licence``.
    Null and empty texts have no rows.
    """
    def run(batches):
        scanner = Scanner(templates)
        for batch in batches:
            texts, marked = batch.column("text").to_pylist(), batch.column("marked").to_pylist()
            found = [(i, *row) for i, (text, mark) in enumerate(zip(texts, marked)) for row in scanner.scan(text, mark)]
            rows, *columns = zip(*found) if found else [()] * 7
            kinds = (pa.int32(), pa.string(), pa.string(), pa.float64(), pa.bool_(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(x, t) for x, t in zip(columns, kinds))],
                names=["doc_id", "line", "notice", "licence", "saved", "exact", "differences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.filter("text <> ''").select("doc_id", "text", F.col("text").rlike(MARKERS).alias("marked")).mapInArrow(
        run, f"doc_id {kind}, line int, notice string, licence string, saved double, exact boolean, differences string")
