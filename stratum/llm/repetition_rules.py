"""Reject documents that repeat themselves, found with suffix arrays.

The suffixes of a text, sorted by their words, bring repeated passages side by side: what two
neighbours have in common is their longest common prefix, and the longer of the two prefixes at a
place is the longest passage that begins there and occurs again. The union of these passages is
the repeated part of the text.

Suffixes are sorted by doubling, for many texts at once: after round k they are in order by their
first 2**k words. The ranks of each round are kept, since two suffixes agree on 2**k words if and
only if their ranks after round k are equal; the common prefixes follow from that.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import annotate, texts_of

WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = "#*$%&|<>"
BATCH_WORDS = 1 << 18


def suffix_ranks(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4... words, until no two are equal.

    ``words`` numbers the words of texts that stand back to back, with numbers that no two texts
    share; ``ends`` has for each word the place where its text ends. A rank is the place of the
    first suffix of its group in sorted order.
    """
    n = len(words)

    def regroup(order: np.ndarray, key: np.ndarray, slots: np.ndarray, rank: np.ndarray) -> None:
        """Give suffixes with equal sorted keys the slot of the first of them."""
        heads = np.concatenate(([True], key[1:] != key[:-1]))
        rank[order] = slots[np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))]

    rank = np.empty(n, np.int64)
    order = np.argsort(words, kind="stable")
    regroup(order, words[order], np.arange(n), rank)
    levels, step = [rank.copy()], 1
    while True:
        tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(tied):
            return levels
        later = tied + step
        inside = later < ends[tied]
        key = rank[tied] * (n + 1) + np.where(inside, rank[np.where(inside, later, 0)] + 1, 0)
        order = np.argsort(key, kind="stable")
        key, order = key[order], tied[order]
        # A group's suffixes keep its slots, so the sorted places of tied suffixes are known.
        group = rank[order]
        first = np.maximum.accumulate(np.where(np.concatenate(([True], group[1:] != group[:-1])), np.arange(len(order)), 0))
        regroup(order, key, group + np.arange(len(order)) - first, rank)
        levels.append(rank.copy())
        step *= 2


def longest_repeats(levels: list[np.ndarray], ends: np.ndarray) -> np.ndarray:
    """For each word, the length in words of the longest passage from there on that occurs again in its text."""
    n = len(ends)
    order = np.empty(n, np.int64)
    order[levels[-1]] = np.arange(n)
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1 if n else 0, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        inside = (i < ends[a]) & (j < ends[b])
        rank = levels[k]
        same = inside & (rank[np.where(inside, i, 0)] == rank[np.where(inside, j, 0)])
        common += same.astype(np.int64) << k
    longest = np.zeros(n, np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which words lie in a passage, given the length of the passage that begins at each word (or 0)."""
    places = np.arange(len(lengths))
    return np.maximum.accumulate(places + lengths) > places


def _measure(texts: list[list[str]], window: int, least: int) -> dict[str, np.ndarray]:
    """Repetition in texts given as lists of words."""
    counts = np.array([len(t) for t in texts], np.int64)
    stops = np.cumsum(counts)
    starts = stops - counts
    numbers: dict[str, int] = {}
    flat = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64, int(counts.sum()))
    sizes = np.fromiter((len(w) for t in texts for w in t), np.int64, len(flat))
    owner = np.repeat(np.arange(len(texts)), counts)
    ends = stops[owner]
    totals = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[np.concatenate(([0], stops))])
    if not len(flat):
        return {k: np.zeros(len(texts), np.int64) for k in ("word_chars", "n_repeat_words", "repeated_chars", "longest_repeat")}
    longest = longest_repeats(suffix_ranks(owner * len(numbers) + flat, ends), ends)
    passages = np.where(longest >= least, longest, 0)
    most = np.zeros(len(texts), np.int64)
    some = counts > 0
    most[some] = np.maximum.reduceat(passages, starts[some])
    return {
        "word_chars": totals(sizes),
        "n_repeat_words": totals(covered(np.where(longest >= window, window, 0)).astype(np.int64)),
        "repeated_chars": totals(np.where(covered(passages), sizes, 0)),
        "longest_repeat": most,
    }


MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, repeated_chars bigint, longest_repeat bigint"


def measure_repetition(docs: DataFrame, *, text: str = "text", window: int = 8, least: int = 4) -> DataFrame:
    """Add measures of each text's words and repetition.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (signs such as ``#`` and ``|``),
    ``n_dup_lines`` (lines equal to an earlier one, blank ones aside), ``n_repeat_words`` (words in
    passages of ``window`` words that occur twice), ``repeated_chars`` (characters of words in
    repeated passages of at least ``least`` words) and ``longest_repeat`` (words in the longest of
    these, which may overlap its copy). Columns with these names are replaced. NULL and empty
    texts have zeros; equal rows have equal measures.
    """

    def start():
        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            n_words, n_symbols, n_dup_lines = [], [], []
            parts: list[dict[str, np.ndarray]] = []
            waiting: list[list[str]] = []
            size = 0
            for whole in texts_of(batch, text):
                words = WORD.findall(whole)
                n_words.append(len(words))
                n_symbols.append(sum(map(whole.count, SYMBOLS)))
                lines = [line for line in whole.split("\n") if WORD.search(line)]
                n_dup_lines.append(len(lines) - len(set(lines)))
                waiting.append(words)
                size += len(words)
                if size >= BATCH_WORDS:
                    parts.append(_measure(waiting, window, least))
                    waiting, size = [], 0
            parts.append(_measure(waiting, window, least))
            made = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
            made |= {"n_words": n_words, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines}
            return {k: pa.array(v, pa.int64()) for k, v in made.items()}

        return compute

    return annotate(docs, MEASURES, start)


def judge_repetition(measured: DataFrame, *, fewest_words: int = 20, most_repeated: float = 0.3, most_chars: float = 0.3, longest: float = 0.25) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A document fails the base rules with fewer than ``fewest_words`` words or more than the share
    ``most_repeated`` of its words in repeated windows. It is kept if it passes these, at most the
    share ``most_chars`` of its characters lies in repeated passages, and no repeated passage has
    more than the share ``longest`` of its words.
    """
    base = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > round(100 * most_repeated) * F.col("n_words"))
    method = (F.col("repeated_chars") > most_chars * F.col("word_chars")) | (F.col("longest_repeat") > longest * F.col("n_words"))
    return measured.withColumns({"base_failed": base, "kept": ~base & ~method})


def repetition_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each document."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "repeated_chars", "longest_repeat"]
    return judge_repetition(measure_repetition(docs.select("doc_id", "text"))).select("doc_id", *columns)
