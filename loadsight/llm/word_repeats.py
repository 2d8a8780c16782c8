"""Removal of passages that repeat word for word, found with suffix automata of reference passages."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.llm.common import read_documents
from loadsight.llm.repeats import Units, remove_repeats

WINDOW_WORDS = 35
ANCHOR_WORDS = 16


class SuffixAutomaton:
    """Automaton of all runs of words in the reference passages, with the first place where each state ends."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length, self.first_end = [-1], [0], [-1]
        self.last, self.size = 0, 0

    def add(self, words: list) -> None:
        """Append a passage; a separator that equals nothing else follows it."""
        following, link, length, first_end = self.next, self.link, self.length, self.first_end
        for word in [*words, (self.size,)]:
            state, at = len(following), self.last
            following.append({})
            length.append(length[at] + 1)
            first_end.append(self.size)
            link.append(0)
            while at >= 0 and word not in following[at]:
                following[at][word] = state
                at = link[at]
            if at >= 0:
                target = following[at][word]
                if length[target] == length[at] + 1:
                    link[state] = target
                else:
                    copy = len(following)
                    following.append(following[target].copy())
                    length.append(length[at] + 1)
                    first_end.append(first_end[target])
                    link.append(link[target])
                    while at >= 0 and following[at].get(word) == target:
                        following[at][word] = copy
                        at = link[at]
                    link[target] = link[state] = copy
            self.last, self.size = state, self.size + 1

    def matches(self, words: list, least: int) -> list[tuple[int, int]]:
        """Ends of all runs of ``least`` words that a reference passage holds, each with the first end there.

        The words are streamed once. At each word the state tells the longest
        run ending there that occurs in the references.
        """
        state, matched, found = 0, 0, []
        following, link, length = self.next, self.link, self.length
        for end, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state, matched = following[state][word], matched + 1
            if matched >= least:
                while length[link[state]] >= least:  # the state that holds the run of exactly this length
                    state = link[state]
                    matched = length[state]
                found.append((end, self.first_end[state]))
        return found


def common_windows(contexts: list[bytes], length: int) -> list[np.ndarray]:
    """First words of the windows that each context shares with another.

    Each context is streamed through the automaton of those before it. It
    joins them only if it has a window that they lack.
    """
    automaton, places = SuffixAutomaton(), []  # places: context and word of each position in the automaton
    found: list[set[int]] = [set() for _ in contexts]
    for number, context in enumerate(contexts):
        words = context.split(b" ")
        matches = automaton.matches(words, length)
        for end, reference_end in matches:
            found[number].add(end - length + 1)
            other, other_end = places[reference_end]
            found[other].add(other_end - length + 1)
        if len(matches) < len(words) - length + 1:
            automaton.add(words)
            places += [(number, i) for i in range(len(words) + 1)]
    return [np.array(sorted(x), np.int64) for x in found]


def _split(text: str):
    words = text.encode().split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return codes, lambda a, b: b" ".join(words[a:b])


def _join(text: str, stays: np.ndarray) -> bytes:
    words = text.encode().split()
    return b" ".join(words if stays.all() else [words[i] for i in np.flatnonzero(stays)])


WORDS = Units(WINDOW_WORDS, ANCHOR_WORDS, _split, common_windows, _join)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document without the passages of 35 words or more that also stand elsewhere."""
    kept = remove_repeats(read_documents(spark, tables_dir), WORDS)
    return kept.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
