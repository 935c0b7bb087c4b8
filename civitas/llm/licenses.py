"""Licence texts and notices in documents, matched against marked-up templates.

A template is a text in which ``[[...]]`` encloses wording that may be left out and ``{n}``
stands for up to ``n`` words of any kind, such as a holder's name. Everything else is
mandatory and must match word for word; case, punctuation and line breaks don't count.
Templates are compiled to automata over words, which are run from every place where one of
their first words stands.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Phrases that name a licence family.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

# Notices and texts of public licences, by identifier.
TEMPLATES = {
    "gpl-3.0": "GNU General Public License [[as published by the Free Software Foundation]] [[either]] version 3",
    "gpl-2.0": "GNU General Public License [[as published by the Free Software Foundation]] [[either]] version 2",
    "apache-2.0": "Apache License Version 2.0",
    "cc-by-4.0": "CC BY 4.0",
    "cc-by-nc-4.0": "CC BY NC 4.0",
    "cc-by-sa-4.0": "CC BY SA 4.0",
    "mit-text": """[[Copyright {12}]] Permission is hereby granted, free of charge, to any person obtaining a copy of
        this software and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice [[(including the next paragraph)]] shall be
        included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
        OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {12} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
        WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
        USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "isc-text": """[[Copyright {12}]] Permission to use, copy, modify, and/[[or]] distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {12} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {12} BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
        OR PERFORMANCE OF THIS SOFTWARE.""",
    "bsd-text": """[[Copyright {12} All rights reserved.]] Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met: [[1.]] Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in
        binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. [[[[3.]] Neither the name of {12} nor the names of
        {6} contributors may be used to endorse or promote products derived from this software without specific prior written
        permission.]] THIS SOFTWARE IS PROVIDED BY {12} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
        LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
        SHALL {12} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
        BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
        INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
        NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
        DAMAGE.""",
}


@dataclass
class Automaton:
    """States are numbers; the last one accepts. ``None`` as a word stands for any word."""

    steps: list[dict[str | None, list[int]]] = field(default_factory=lambda: [{}])
    skips: list[list[int]] = field(default_factory=lambda: [[]])

    def _state(self) -> int:
        self.steps.append({})
        self.skips.append([])
        return len(self.steps) - 1

    def _closed(self, states: set[int]) -> set[int]:
        """The states together with all that are reached without a word."""
        waiting = list(states)
        while waiting:
            for state in self.skips[waiting.pop()]:
                if state not in states:
                    states.add(state)
                    waiting.append(state)
        return states

    @classmethod
    def compile(cls, template: str) -> Automaton:
        made, at, opened = cls(), 0, []
        for part in re.findall(r"\[\[|\]\]|\{\d+\}|[^\[\]{}]+", template):
            if part == "[[":
                opened.append(at)
            elif part == "]]":
                made.skips[opened.pop()].append(at)
            else:
                count = int(part[1:-1]) if part[0] == "{" else None
                for word in [None] * count if count else WORD.findall(part.translate(LOWER)):
                    after = made._state()
                    made.steps[at].setdefault(word, []).append(after)
                    if count:
                        made.skips[at].append(after)
                    at = after
        return made

    def first_words(self) -> set[str]:
        return {word for state in self._closed({0}) for word in self.steps[state] if word is not None}

    def match(self, words: list[str], start: int) -> int | None:
        """Where the shortest match from ``start`` ends (exclusive), or ``None``."""
        states, last = self._closed({0}), len(self.steps) - 1
        for at in range(start, len(words)):
            states = self._closed({s for state in states for key in (words[at], None) for s in self.steps[state].get(key, ())})
            if last in states:
                return at + 1
            if not states:
                return None
        return None


def scan(text: str | None, phrases: dict[str, Automaton], templates: dict[str, Automaton]) -> dict:
    """All places of phrases, and the labels of phrases and templates that match."""
    lowered = (text or "").translate(LOWER) if text and not text.isascii() else (text or "").lower()
    words = WORD.findall(lowered)
    places, base, more, covered = [], set(), set(), 0
    for found, automata in ((base, phrases), (more, templates)):
        for label, automaton in automata.items():
            for first in automaton.first_words():
                at = words.index(first) if first in lowered and first in words else None
                while at is not None:
                    end = automaton.match(words, at)
                    if end is not None:
                        found.add(label)
                        covered = max(covered, end - at)
                        if found is base:
                            places.append(at)
                    try:
                        at = words.index(first, at + 1)
                    except ValueError:
                        at = None
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | more)),
        "score": 1.0 if more else 0.5 if base else 0.0,
    }


def license_matches(documents: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """Licences named or quoted in each document (``doc_id``, ``text``), whole texts.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (their first and last start, words from 0), ``base_labels``, ``labels``
    (with those of templates) and ``score``: 1 if a template matches, 0.5 for a phrase alone,
    else 0. Null and empty texts match nothing.
    """
    phrases = {label: Automaton.compile(text) for label, text in PHRASES.items()}
    compiled = {label: Automaton.compile(text) for label, text in (TEMPLATES if templates is None else templates).items()}

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def matches(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(text, phrases, compiled) for text in texts])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.select("doc_id", matches(F.col("text")).alias("found")).select("doc_id", "found.*")


def run_license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """``license_matches`` over all documents."""
    return license_matches(spark.read.parquet(f"{folder}/documents.parquet"))
