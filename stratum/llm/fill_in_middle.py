"""Rearrange documents so that a model learns to fill in the middle.

A text is cut into units, each a word with the white space before it, and a part from its middle is moved
to the end. Both places follow from the seed and the document's id alone.

Counting units is the work. Corpora repeat passages, so texts are divided where a rolling hash of the last
32 bytes says so, which puts the same divisions into the same passage wherever it stands. The counts of
each chunk are remembered with its bytes and looked up by them, so each passage is counted once in a
task. Summed over chunks they tell in which chunk a cut falls, and only that one is searched.
"""

from __future__ import annotations

import hashlib
import re
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import annotate

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
_UNIT = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
_SPACE = b" \t\n\r\v\f"
#: One value for each byte; sums of shifted values make the rolling hash.
_GEAR = np.random.default_rng(0).integers(0, 1 << 32, 256, dtype=np.uint32)
#: A chunk ends where so many of the hash's highest bits are zero: about every 1024 bytes.
CHUNK_BITS = 10
HASHED_AT_ONCE = 1 << 20
WINDOW = 32
REMEMBERED_BYTES = 32 << 20


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a text end, its own end included; an empty text has none."""
    whole, found = np.frombuffer(data, np.uint8), []
    for start in range(0, len(data), HASHED_AT_ONCE):
        before = min(start, WINDOW - 1)
        hashes = _GEAR[whole[start - before : start + HASHED_AT_ONCE]]
        for span in (1, 2, 4, 8, 16):
            hashes[span:] += hashes[:-span] << np.uint32(span)
        found.append(np.flatnonzero(hashes[before:] >> np.uint32(32 - CHUNK_BITS) == 0) + start + 1)
    ends = np.concatenate(found).tolist() if found else []
    return ends if not data or (ends and ends[-1] == len(data)) else [*ends, len(data)]


class UnitCounter:
    """Counts and finds the units of texts, and remembers chunks that it has counted."""

    def __init__(self, remembered_bytes: int = REMEMBERED_BYTES):
        self.limit, self.size, self.words = remembered_bytes, 0, {}

    def _count(self, chunk: bytes) -> int:
        words = self.words.get(chunk)
        if words is None:
            words = len(chunk.split())
            if self.size + len(chunk) > self.limit:
                self.words.clear()
                self.size = 0
            if len(chunk) <= self.limit:
                self.words[chunk] = words
                self.size += len(chunk)
        return words

    def units(self, data: bytes) -> tuple[int, list[tuple[int, int]]]:
        """The number of units, and for each chunk its start and the words that began before it."""
        chunks, words, start, inside = [], 0, 0, False
        for end in chunk_ends(data):
            chunk = data[start:end]
            # A word that runs on from the chunk before is counted there.
            goes_on = inside and chunk[0] not in _SPACE
            chunks.append((start, words - goes_on))
            words += self._count(chunk) - goes_on
            start, inside = end, chunk[-1] not in _SPACE
        return words + (len(data) > 0 and not inside), chunks

    @staticmethod
    def end_of(data: bytes, chunks: list[tuple[int, int]], unit: int) -> int:
        """Where a text's first ``unit`` units end."""
        if unit == 0:
            return 0
        low, high = 0, len(chunks)
        while high - low > 1:
            half = (low + high) // 2
            low, high = (half, high) if chunks[half][1] < unit else (low, half)
        start, before = chunks[low]
        return next(islice(_UNIT.finditer(data, start), unit - before - 1, None)).end()


def draws(seed: int, key: object) -> list[int]:
    """Four numbers below 2**32 that follow from the seed and a document's id."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(
    docs: DataFrame, *, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Rearrange ``percent`` of the texts; adds ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` tells the order: ``psm`` is prefix, suffix, middle, ``spm`` is suffix, prefix, middle, and
    ``plain`` is the text as it was. Of the rearranged texts, ``suffix_first_percent`` are ``spm``.
    Empty texts, NULL (as the empty text) and texts that hold one of the marks stay plain, and their
    lengths are NULL. ``n`` is the number of units. Rows with equal ids are cut by the same draws;
    columns of these names are replaced.
    """

    def start():
        counter = UnitCounter()

        def arranged(doc: object, data: bytes) -> tuple:
            n, chunks = counter.units(data)
            first, second, rearrange, order = draws(seed, doc)
            if not data or rearrange % 100 >= percent or any(mark in data for mark in _MARKS):
                return n, "plain", None, None, data
            low, high = sorted((first % (n + 1), second % (n + 1)))
            low, high = counter.end_of(data, chunks, low), counter.end_of(data, chunks, high)
            prefix, middle, suffix = data[:low], data[low:high], data[high:]
            lengths = len(prefix.decode()), len(middle.decode())
            if order % 100 < suffix_first_percent:
                return n, "spm", *lengths, b"".join((_MARKS[1], suffix, _MARKS[0], prefix, _MARKS[2], middle))
            return n, "psm", *lengths, b"".join((_MARKS[0], prefix, _MARKS[1], suffix, _MARKS[2], middle))

        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            texts = batch.column(text).cast(pa.binary()).to_pylist()
            rows = [arranged(doc, data or b"") for doc, data in zip(batch.column(key).to_pylist(), texts)]
            n, form, prefix, middle, output = zip(*rows)
            return {
                "n": pa.array(n, pa.int64()),
                "form": pa.array(form, pa.string()),
                "prefix_chars": pa.array(prefix, pa.int64()),
                "middle_chars": pa.array(middle, pa.int64()),
                "output": pa.array(output, pa.binary()).cast(pa.string()),
            }

        return compute

    return annotate(docs, "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string", start)


def restored(output: Column, form: Column) -> Column:
    """The text that an output of the given form was made from."""
    psm = F.regexp_replace(output, f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)$", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)$", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def middle_report(docs: DataFrame) -> DataFrame:
    """How each document is rearranged, with digests of the result and of the text rebuilt from it."""
    made = fill_in_middle(docs.select("doc_id", "text"))
    back = restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))
