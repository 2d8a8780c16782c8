"""License scanning: templates with optional and replaceable regions, compiled into automata over words.

A template is the wording of a license or notice with two kinds of markup:
``<<optional>> ... <</optional>>`` may be left out, and ``<<any N>>`` stands
for up to N words of any kind, such as a copyright holder. All other words are
mandatory and must match exactly, apart from case, punctuation and spacing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.llm.common import read_documents, slices

# Phrases that name a license or a reservation of rights, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

AS_IS = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<any 1>> Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. <<any 1>> Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY <<any 12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
<<any 12>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

GPL = """GNU General Public License <<optional>>as published by the Free Software Foundation<</optional>>
<<optional>>either<</optional>> """
CREATIVE_COMMONS = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Wording of common licenses and of the notices that refer to them.
TEMPLATES = (
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice <<optional>>(including the next paragraph)<</optional>>
     shall be included in all copies or substantial portions of the Software.""" + AS_IS),
    ("bsd-2-clause", BSD_START + BSD_END),
    ("bsd-3-clause", BSD_START + """<<any 1>> Neither the name of <<any 12>> nor the names of its contributors may be
     used to endorse or promote products derived from this software without specific prior written permission.""" + BSD_END),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
     THE SOFTWARE IS PROVIDED "AS IS" AND <<any 12>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
     IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<any 12>> BE LIABLE FOR ANY SPECIAL, DIRECT,
     INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
     AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
     PERFORMANCE OF THIS SOFTWARE."""),
    ("apache-2.0", "licensed under the Apache License, Version 2.0"),
    ("mit", "under the <<optional>>terms of the<</optional>> MIT License"),
    *((f"gpl-{n}.0", GPL + f"version {n}") for n in (2, 3)),
    *((f"gpl-{n}.0", f"GNU General Public License v{n}") for n in (2, 3)),
    *((f"cc-{code.lower()}-4.0", f"under <<optional>>a<</optional>> <<optional>>the<</optional>> {name} 4.0")
      for code, full in CREATIVE_COMMONS.items() for name in (f"CC {code}", f"Creative Commons {full}")),
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # letters and digits of ASCII, and all other characters
LOWER = {x: x + 32 for x in range(65, 91)}
MARKUP = re.compile(r"<<(/?optional|any (\d+))>>")
PLACES = "array<struct<label:string,start:int,end:int>>"


def words_of(text: str | None) -> list[str]:
    """Words of a text with ASCII capitals lowered."""
    return WORD.findall((text or "").translate(LOWER))


class TokenAutomaton:
    """A template as an automaton whose states are bits of one integer; bit i stands before word i."""

    def __init__(self, label: str, template: str):
        self.label, self.at_word, self.any_word = label, {}, 0
        self.skips: list[tuple[int, int]] = []  # (state, state that needs no further word), inner ones first
        length, opened, after, fixed = 0, [], 0, []
        for mark in [*MARKUP.finditer(template), None]:
            for word in words_of(template[after:mark.start() if mark else None]):
                self.at_word[word] = self.at_word.get(word, 0) | 1 << length
                if not opened:
                    fixed.append((length, word))
                length += 1
            if mark is None:
                break
            after = mark.end()
            if mark[1] == "optional":
                opened.append(length)
            elif mark[1] == "/optional":
                self.skips.append((opened.pop(), length))
            else:
                for _ in range(int(mark[2])):
                    self.any_word |= 1 << length
                    self.skips.append((length, length + 1))
                    length += 1
        self.skips.sort()
        self.end = 1 << length
        if opened or not fixed or fixed[0][0]:
            raise ValueError("a template must start with mandatory wording and close its optional regions")
        self.first = " ".join(w for i, (at, w) in enumerate(fixed) if at == i)  # mandatory words up to the first markup

    def _closed(self, states: int) -> int:
        for state, target in self.skips:
            if states >> state & 1:
                states |= 1 << target
        return states

    def match(self, words: list[str], start: int) -> int | None:
        """End of the shortest run of words from ``start`` that the template accepts."""
        states = self._closed(1)
        for at in range(start, len(words)):
            states = self._closed((states & (self.at_word.get(words[at], 0) | self.any_word)) << 1)
            if states & self.end:
                return at + 1
            if not states:
                return None
        return None


class LicenseScanner:
    """Finds phrases and templates in the words of a text."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES):
        self.automata = [TokenAutomaton(*x) for x in templates]

    @staticmethod
    def _starts(line: str, phrase: str) -> Iterator[int]:
        """Word positions where ``phrase`` stands in ``line``, which has a space around every word."""
        at, seen, count = line.find(f" {phrase} "), 0, 0
        while at >= 0:
            count += line.count(" ", seen, at)
            seen = at
            yield count
            at = line.find(f" {phrase} ", at + 1)

    def scan(self, text: str | None) -> tuple[int, list[tuple[str, int, int]], list[tuple[str, int, int]]]:
        """Number of words, then the places (label, first word, end) of phrases and of templates."""
        words = words_of(text)
        line = f" {' '.join(words)} "
        phrases = [(label, at, at + phrase.count(" ") + 1) for phrase, label in PHRASES.items() for at in self._starts(line, phrase)]
        found = []
        for automaton in self.automata:
            done = 0
            for at in self._starts(line, automaton.first):
                if at >= done and (end := automaton.match(words, at)) is not None:
                    found.append((automaton.label, at, end))
                    done = end
        return len(words), sorted(phrases, key=lambda x: x[1:]), sorted(found, key=lambda x: x[1:])


@cache
def _scanner(templates: tuple[tuple[str, str], ...]) -> LicenseScanner:
    return LicenseScanner(templates)


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """The id column, ``n_words``, and the places of ``phrases`` and ``licenses`` as (label, start, end) in words.

    Null and empty texts have no words; repeated rows give repeated rows;
    other columns of ``docs`` are not read.
    """
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def places(found: list[list[tuple[str, int, int]]]) -> pa.Array:
        return pa.array([[{"label": a, "start": b, "end": c} for a, b, c in x] for x in found], kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [_scanner(templates).scan(x) for x in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array([x for x, _, _ in found], pa.int64()), places([x for _, x, _ in found]),
                 places([x for _, _, x in found])], names=["id", "n_words", "phrases", "licenses"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, phrases {PLACES}, licenses {PLACES}"
    return rows.mapInArrow(run, kinds).withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and wordings of every stored document.

    ``score`` is the share of the document's words inside matched places: near
    one for a license text, near zero for prose with a notice at its foot.
    """
    found = find_licenses(read_documents(spark, tables_dir))
    places = F.array_sort(F.concat("phrases", "licenses"), lambda a, b: a["start"] - b["start"])
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda a, x: F.struct((a["total"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["end"], x["start"]))).alias("total"),
                              F.greatest(a["end"], x["end"]).alias("end")),
        lambda a: a["total"])

    def labels(of):
        return F.array_join(F.array_sort(F.array_distinct(of)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "licenses.label")).alias("labels"),
        (covered / F.greatest("n_words", F.lit(1))).cast("double").alias("score"))
