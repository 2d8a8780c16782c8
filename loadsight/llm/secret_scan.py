"""Secret scanning with a trigram index: find credentials in whole texts, or replace them.

Every rule is a regular expression. From its syntax tree follows which
trigrams a text must hold to match at all, as a tree of ANDs and ORs. Each
slice of documents gets an inverted index of these trigrams, the postings are
combined, and only the remaining documents meet the expression itself. Rules
without such trigrams scan every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, reduce
from re import _constants as kinds
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.llm.common import read_documents, slices


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0  # the group whose length counts
    least: int = 1  # shorter matches are dropped


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
# A private key runs to its END line. Where that is missing, it takes the armour headers and base64 lines that follow,
# also with line breaks that are escaped, quoted or lost.
KEY_LINE = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
KEY_BREAK = r"""(?:\s|\\[nr]|[>#*|"',])"""
KEY_HEADER = (r"(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):"
              r"(?:[\x20\t]+(?!\S*-----|[A-Za-z0-9+/=]{40})[^\s\\]+)*+")
KEY_TAIL = r"""[A-Za-z0-9+/]+(?:={1,2}(?![^\s\\"',])|(?=[\x20\t]*(?:[\r\n\\"']|\Z)))"""
PRIVATE_KEY = (rf"-----BEGIN {KEY_LINE}(?:(?:[^-]++|-(?!----(?:BEGIN|END)\x20))*+-----END {KEY_LINE}"
               rf"|(?:{KEY_BREAK}++{KEY_HEADER})*+(?:{KEY_BREAK}*+[A-Za-z0-9+/=]{{16,}}+)++(?:{KEY_BREAK}++{KEY_TAIL})?|)")
TOKEN_RULES = (
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_password", r"://[^\s/:@]*:[^\s/:@]{3,}@"),
)
RULES = BASE_RULES + TOKEN_RULES
SPANS = "array<struct<kind:string,start:int,end:int>>"
MOST_STRINGS = 64  # alternatives that are multiplied out before they are turned into a query

FOLD = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
ALWAYS = ("and", ())  # a query that every text meets


def _fold(text: str) -> bytes:
    return text.encode().translate(FOLD)


def _trigrams(strings: set[bytes]) -> tuple:
    """A text with one of the strings holds all trigrams of that string."""
    if any(len(x) < 3 for x in strings):
        return ALWAYS
    return ("or", tuple(("and", tuple(x[i:i + 3] for i in range(len(x) - 2))) for x in sorted(strings)))


def _needs(tree) -> tuple[set[bytes] | None, tuple]:
    """For part of a syntax tree: all strings it can match (None if too many) and the trigrams it needs."""
    parts, open_strings, exact = [], {b""}, True
    for kind, value in tree:
        strings, query = None, ALWAYS
        if kind is kinds.LITERAL:
            strings = {_fold(chr(value))}
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value) and len(value) <= 8:
            strings = {_fold(chr(v)) for _, v in value}
        elif kind in (kinds.AT, kinds.ASSERT, kinds.ASSERT_NOT):
            strings = {b""}
        elif kind is kinds.SUBPATTERN:
            strings, query = _needs(value[-1])
        elif kind is kinds.BRANCH:
            found = [_needs(x) for x in value[1]]
            if all(s is not None for s, _ in found):
                strings = set().union(*(s for s, _ in found))
            query = ("or", tuple(q for _, q in found))
        elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT):
            low, high, body = value
            once, query = _needs(body)
            if once is not None and (low, high) == (0, 1):
                strings = once | {b""}
            elif once is not None and low == high and len(once) == 1:
                strings = {next(iter(once)) * int(low)}
            query = query if low else ALWAYS
        if strings is not None and len(strings) * len(open_strings) <= MOST_STRINGS:
            open_strings = {a + b for a in open_strings for b in strings}
        else:
            parts += [_trigrams(open_strings), query]
            open_strings, exact = {b""}, False
    if exact:
        return open_strings, _trigrams(open_strings)
    return None, ("and", (*parts, _trigrams(open_strings)))


def trigram_query(pattern: str) -> tuple:
    """Trigrams that a text must hold to match ``pattern``: nested ("and" | "or", parts), case folded."""
    return _needs(parser.parse(pattern))[1]


def _leaves(query) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set().union(*map(_leaves, query[1]))


class Scanner:
    """Finds the spans of all rules in a list of texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        self.trigrams = sorted(set().union(*(_leaves(q) for _, _, q in self.rules)))
        self.number = np.zeros(1 << 24, np.uint16)
        for i, (a, b, c) in enumerate(self.trigrams, 1):
            self.number[a | b << 8 | c << 16] = i

    def postings(self, texts: list[str]) -> dict[bytes, np.ndarray]:
        """For each trigram of the rules, which of the texts hold it."""
        folded = [_fold(x) for x in texts]
        data = np.frombuffer(b"\0\0".join([*folded, b""]), np.uint8).astype(np.uint32)
        held = np.zeros((len(self.trigrams) + 1, len(texts)), bool)
        if len(data) > 2:
            number = self.number[data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)]
            places = np.flatnonzero(number)
            ends = np.cumsum([len(x) + 2 for x in folded])
            held[number[places], np.searchsorted(ends, places, side="right")] = True
        return dict(zip(self.trigrams, held[1:]))

    def spans(self, texts: list[str | None]) -> list[list[tuple[str, int, int]]]:
        """Per text the found (kind, start, end) in code points, by start and then in the rules' order."""
        texts = [x or "" for x in texts]
        postings, found = self.postings(texts), [[] for _ in texts]

        def meet(query) -> np.ndarray:
            if isinstance(query, bytes):
                return postings[query]
            combine, empty = (np.logical_and, np.ones) if query[0] == "and" else (np.logical_or, np.zeros)
            return reduce(combine, map(meet, query[1]), empty(len(texts), bool))

        for rank, (rule, expression, query) in enumerate(self.rules):
            for i in np.flatnonzero(meet(query)):
                found[i] += [(m.start(), rank, m.end()) for m in expression.finditer(texts[i])
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [[(self.rules[rank][0].kind, start, end) for start, rank, end in sorted(x)] for x in found]


@cache
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The id column and ``spans``: kind, start and end (code points, end exclusive) of every secret.

    Null and empty texts have no spans, repeated rows give repeated rows, and
    other columns of ``docs`` are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for part in slices(batches, "text"):
            found = _scanner(rules).spans(part["text"].to_pylist())
            rows = [[{"kind": k, "start": s, "end": e} for k, s, e in x] for x in found]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(rows, kind)], names=["id", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return (rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS}")
            .withColumnRenamed("id", id_column))


def redact_secrets(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text_column`` replaced by its kind, as in ``[access]``.

    Overlapping secrets become one mark, named for the first. All other
    columns, and texts without secrets, stay as they are; nulls stay null.
    """
    def clean(text: str, spans: list[tuple[str, int, int]]) -> str:
        out, end = [], 0
        for kind, start, stop in spans:
            if start >= end:
                out += [text[end:start], f"[{kind}]"]
            end = max(end, stop)
        return "".join([*out, text[end:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            texts = part[text_column].to_pylist()
            found = _scanner(rules).spans(texts)
            if any(found):
                texts = [clean(t, s) if s else t for t, s in zip(texts, found)]
                at = part.schema.get_field_index(text_column)
                part = part.set_column(at, part.schema.field(at), pc.cast(pa.array(texts), part.schema.field(at).type))
            yield part

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every stored document: counts and a digest of the base rules' spans, and all spans as text."""
    found = find_secrets(read_documents(spark, tables_dir))
    base = [rule.kind for rule in BASE_RULES]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts,
                        F.sha2(joined(F.filter("spans", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
