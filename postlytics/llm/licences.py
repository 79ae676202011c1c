"""Licence texts in documents, found with a suffix automaton over the words of known licences."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.sources.tables import read_table

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Passages of the licences and the notices they ask to be copied, each with its label. A passage is found by itself.
TEMPLATES = [
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    ),
    (
        "mit",
        """The Software is provided "as is", without warranty of any kind, express or implied, including but not limited
        to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall
        the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other
        dealings in the Software.""",
    ),
    (
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    ),
    (
        "apache",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    ),
    (
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ),
    (
        "gpl",
        """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License
        for more details.""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    ),
    (
        "bsd",
        """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution.""",
    ),
    (
        "bsd",
        """This software is provided by the copyright holders and contributors "as is" and any express or implied
        warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
        particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any
        direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to,
        procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however
        caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or
        otherwise) arising in any way out of the use of this software, even if advised of the possibility of such
        damage.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "isc",
        """The software is provided "as is" and the author disclaims all warranties with regard to this software
        including all implied warranties of merchantability and fitness. In no event shall the author be liable for any
        special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data
        or profits, whether in an action of contract, negligence or other tortious action, arising out of or in
        connection with the use or performance of this software.""",
    ),
    (
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
]

#: Shortest match that counts towards a template, most words between two of its matches, and share to be covered.
MATCH_WORDS, GAP_WORDS, COVERED = 4, 20, 0.6

#: ``bytes.translate`` table: A-Z to lower case, and every other ASCII byte but letters and digits to a space.
WORD_BYTES = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


class Scan(NamedTuple):
    """What one text holds: phrase starts, and spans ``(label, first word, end, share of the template)``."""

    n_words: int
    phrases: list[tuple[str, int]]
    spans: list[tuple[str, int, int, float]]


class LicenceAutomaton:
    """Generalised suffix automaton over the words of phrases and templates.

    Read word by word, it gives at each place the longest run of words ending
    there that occurs in some template (the matching statistics).
    """

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [[]]
        self.templates = [(label, self._numbers(text)) for label, text in templates]
        self.phrases = [(label, self._numbers(text)) for text, label in phrases.items()]
        for t, (_, numbers) in enumerate(self.templates):
            last = 0
            for at, word in enumerate(numbers):
                last = self._extend(last, word)
                self.ends[last].append((t, at + 1))
        named: dict[int, list[tuple[int, str]]] = {}
        self.single = [(label, numbers[0]) for label, numbers in self.phrases if len(numbers) == 1]
        for label, numbers in self.phrases:
            last = 0
            for word in numbers:
                last = self._extend(last, word)
            if len(numbers) > 1:
                named.setdefault(last, []).append((len(numbers), label))
        # A state also ends whatever its shorter suffixes end.
        self.named: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            self.named[state] = named.get(state, []) + (self.named[self.link[state]] if state else [])
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= MATCH_WORDS:
                self.ends[self.link[state]] += self.ends[state]
        runs = [numbers for _, numbers in self.templates + self.phrases]
        size = len(self.words)
        self.pairs = np.zeros(size * size, bool)
        self.pairs[[a * size + b for run in runs for a, b in zip(run, run[1:])]] = True

    def _numbers(self, text: str) -> list[int]:
        return [self.words.setdefault(w, len(self.words)) for w in text.encode().translate(WORD_BYTES).split()]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for exactly the words of ``state`` and ``word``, parted from ``target`` if that holds longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        own = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = own
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = own
            state = self.link[state]
        return own

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def scan(self, text: bytes) -> Scan:
        """Phrases and licence spans of a whole text in UTF-8."""
        words = text.translate(WORD_BYTES).split()
        get = self.words.get
        numbers = np.fromiter([get(w, -1) for w in words], np.int64, len(words))
        # Two neighbours outside all templates end every match, so only runs of known pairs are read.
        known = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0)) if len(words) > 1 else np.empty(0, np.int64)
        known = known[self.pairs[numbers[known] * len(self.words) + numbers[known + 1]]]
        phrases = [(label, at) for label, word in self.single for at in np.flatnonzero(numbers == word).tolist()]
        matches: list[tuple[int, int, int]] = []
        if len(known):
            breaks = np.flatnonzero(np.diff(known) > 1) + 1
            firsts, lasts = known[np.r_[0, breaks]], known[np.r_[breaks - 1, len(known) - 1]] + 1
            for first, last in zip(firsts.tolist(), lasts.tolist()):
                self._read(numbers[first : last + 1].tolist(), first, phrases, matches)
        return Scan(len(words), phrases, self._chain(matches))

    def _read(self, run: list[int], at: int, phrases: list, matches: list) -> None:
        """Walk the automaton along a run of words; keep phrases, and long matches that do not grow further."""
        state = length = 0
        for word in run:
            following = self.next[state].get(word)
            if following is None:
                if length >= MATCH_WORDS:
                    matches.append((at, length, state))
                while state and following is None:
                    state = self.link[state]
                    following = self.next[state].get(word)
                length = self.length[state]
            if following is None:
                length = 0
            else:
                state, length = following, length + 1
            at += 1
            for size, label in self.named[state]:
                if size <= length:
                    phrases.append((label, at - size))
        if length >= MATCH_WORDS:
            matches.append((at, length, state))

    def _chain(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Join matches that follow each other in text and template; keep chains that cover enough of it."""
        spans, open_ = [], {}

        def close(t: int) -> None:
            first, end, _, covered = open_.pop(t)
            label, numbers = self.templates[t]
            if covered >= COVERED * len(numbers):
                spans.append((label, first, end, covered / len(numbers)))

        for end, length, state in matches:
            start = end - length
            for t, t_end in self.ends[state]:
                new = length
                if t in open_:
                    first, old_end, old_t_end, covered = open_[t]
                    if start <= old_end + GAP_WORDS and t_end > old_t_end:
                        # Words matched before, in the text or the template, do not count again.
                        new -= max(0, old_end - start, old_t_end - (t_end - length))
                        open_[t] = (first, end, t_end, covered + max(0, new))
                        continue
                    if end == old_end:
                        continue
                    close(t)
                open_[t] = (start, end, t_end, length)
        for t in list(open_):
            close(t)
        return spans


def scan_licences(docs: DataFrame, phrases: dict[str, str] | None = None, templates: list | None = None) -> DataFrame:
    """``doc_id, n_words, phrases, spans`` of every row: where its text names or quotes a licence.

    ``phrases`` holds a label and the number of the first word for each place of a
    phrase; ``spans`` a label, first word, end and covered share for each template
    found. A null text counts as empty and has none. Repeated rows all stay, and
    other columns are ignored.
    """
    schema = (
        "doc_id long, n_words long, phrases array<struct<label string, word long>>, "
        "spans array<struct<label string, word long, end long, share double>>"
    )
    phrase = pa.struct([("label", pa.string()), ("word", pa.int64())])
    span = pa.struct([("label", pa.string()), ("word", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenceAutomaton(phrases or PHRASES, templates or TEMPLATES)
        for batch in batches:
            found = [automaton.scan(t.as_py() or b"") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([f.n_words for f in found], pa.int64()),
                    pa.array([[dict(zip(("label", "word"), p)) for p in f.phrases] for f in found], pa.list_(phrase)),
                    pa.array(
                        [[dict(zip(("label", "word", "end", "share"), s)) for s in f.spans] for f in found], pa.list_(span)
                    ),
                ],
                ["doc_id", "n_words", "phrases", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, schema)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named or quoted in every document.

    Returns ``doc_id, n_words``, the number and the first and last place of the
    phrases (``n_base, first_word, last_word``), their labels (``base_labels``), those
    with the quoted templates' (``labels``), and as ``score`` the largest share of a
    phrase or template that was found.
    """
    found = scan_licences(read_table(spark, sf_dir, "documents"))
    names = F.col("phrases.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(names)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(names, F.col("spans.label"))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.share"), F.lit(0.0))).alias("score"),
    )
