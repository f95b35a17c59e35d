"""Drop lines that other documents have too, all but in the first document that holds them.

Most lines of a corpus occur once. Two Bloom filters keep those out of the shuffle: one holds the
lines seen, the other those seen again. Every task fills a pair, pairs are merged, and only lines
that the second filter holds are shuffled, to be confirmed exactly and to find their first
document. A filter may take a new line for a known one, which costs a few more rows in that
shuffle and never changes a result. It grows with the number of lines up to ``max_bits``; beyond
that more lines are shuffled than need be.
"""

from __future__ import annotations

import zlib
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import annotate, map_batches, texts_of, written
from .key_filter import parted

SPACE = b" \t\n\x0b\x0c\r"
BITS_PER_LINE = 16
SEGMENT_WORDS = 1 << 15


def line_key(line: bytes, shortest: int) -> bytes | None:
    """What equal lines have in common: a digest of the line without outer spaces, in small ASCII letters."""
    plain = line.strip(SPACE).lower()
    if len(plain) < shortest or (len(plain) < 4 * shortest and len(plain.decode()) < shortest):
        return None
    return blake2b(plain, digest_size=16).digest()


class SeenTwice:
    """Two blocked Bloom filters. Each hash sets three bits of one 64-bit word."""

    def __init__(self, words: int):
        self.shift = np.uint64(64 - (words.bit_length() - 1))
        self.once, self.twice = np.zeros(words, np.uint64), np.zeros(words, np.uint64)

    @staticmethod
    def places(hashes: np.ndarray, shift: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        one, six, low = np.uint64(1), np.uint64(6), np.uint64(63)
        bits = (one << (hashes & low)) | (one << ((hashes >> six) & low)) | (one << ((hashes >> np.uint64(12)) & low))
        return (hashes >> shift).astype(np.int64), bits

    def add(self, hashes: np.ndarray) -> None:
        hashes, count = np.unique(hashes, return_counts=True)
        at, bits = self.places(hashes, self.shift)
        again = (count > 1) | ((self.once[at] & bits) == bits)
        np.bitwise_or.at(self.twice, at[again], bits[again])
        np.bitwise_or.at(self.once, at, bits)


def _repeated_lines_filter(docs: DataFrame, doc_id: str, text: str, shortest: int, max_bits: int) -> np.ndarray:
    """The merged filter of lines seen in more than one place; at most ``max_bits`` bits."""
    lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    n = docs.agg(F.sum(lines)).first()[0] or 1
    words = min(max_bits, max(64 * 64, 1 << (BITS_PER_LINE * n - 1).bit_length())) // 64
    part = min(words, SEGMENT_WORDS)

    def fill(batches):
        seen = SeenTwice(words)
        for batch in batches:
            found = bytearray()
            for whole in texts_of(batch, text):
                keys = {line_key(line, shortest) for line in whole.encode().split(b"\n")}
                found += b"".join(k[:8] for k in keys if k)
            seen.add(np.frombuffer(found, np.uint64))
        rows = [(i // part, seen.once[i : i + part], seen.twice[i : i + part]) for i in range(0, words, part)]
        rows = [(i, *(zlib.compress(x.tobytes(), 1) for x in pair)) for i, *pair in rows if pair[0].any()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], []), (pa.int32(), pa.binary(), pa.binary()))], names=["segment", "once", "twice"])

    def merge(batches):
        merged: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(zlib.decompress(row[c]), np.uint64) for c in ("once", "twice"))
                if row["segment"] not in merged:
                    merged[row["segment"]] = [once.copy(), twice.copy()]
                else:
                    before = merged[row["segment"]]
                    before[1] |= twice | (before[0] & once)
                    before[0] |= once
        rows = [(i, zlib.compress(twice.tobytes(), 1)) for i, (_, twice) in merged.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], names=["segment", "twice"])

    parts = map_batches(docs.where(F.col(doc_id).isNotNull()).select(text), fill, "segment int, once binary, twice binary")
    twice = np.zeros(words, np.uint64)
    for row in map_batches(parts.repartition(max(1, words // part), "segment"), merge, "segment int, twice binary").collect():
        twice[row["segment"] * part :][:part] = np.frombuffer(zlib.decompress(row["twice"]), np.uint64)
    return twice


def _suspects(docs: DataFrame, doc_id: str, text: str, shortest: int, twice: np.ndarray) -> DataFrame:
    """Each document's lines that the filter takes for repeated ones: ``owner``, ``line``."""
    kept = docs.sparkSession.sparkContext.broadcast(twice)
    shift = np.uint64(64 - (len(twice).bit_length() - 1))

    def start():
        filled = kept.value

        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            per_text = []
            for whole in texts_of(batch, text):
                keys = [k for k in {line_key(line, shortest) for line in whole.encode().split(b"\n")} if k]
                at, bits = SeenTwice.places(np.frombuffer(b"".join(k[:8] for k in keys), np.uint64), shift)
                per_text.append([keys[i] for i in np.flatnonzero((filled[at] & bits) == bits)])
            return {"lines": pa.array(per_text, pa.list_(pa.binary()))}

        return compute

    found = annotate(docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("owner"), text), "lines array<binary>", start)
    return found.select("owner", F.explode("lines").alias("line"))


def dedup_lines(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shortest: int = 10, max_bits: int = 1 << 29
) -> DataFrame:
    """Drop each line from all documents but the one with the smallest id that holds it.

    Lines are what stands between ``\\n``. They are equal if they are without outer white space and
    whatever the case of ASCII letters; lines of fewer than ``shortest`` characters then always
    stay, as do lines repeated within one document only. Returns all rows and columns of ``docs``
    with the rest of the text, ``n_lines`` (before dropping) and ``n_dropped``; columns with these
    names are replaced. NULL text counts as empty, with one line. Rows that share an id are one
    document. Rows without an id stay whole, and their lines count for no other document.
    """
    twice = _repeated_lines_filter(docs, doc_id, text, shortest, max_bits)
    suspects = written(_suspects(docs, doc_id, text, shortest, twice), "repeated-lines")
    # Written, so that a line found in very many documents need not meet all of them in the task that counted it.
    first = suspects.groupBy("line").agg(F.min("owner").alias("first"), F.max("owner").alias("last")).where("first < last")
    repeats = suspects.join(written(first.select("line", "first"), "first-documents"), "line").where("owner > first")
    dropped = written(repeats.groupBy(F.col("owner").alias(doc_id)).agg(F.collect_set("line").alias("_dropped_lines")), "dropped-lines")
    # Texts that lose no line are not shuffled.
    whole, suspected = parted(docs, dropped, doc_id)
    joined = whole.withColumn("_dropped_lines", F.lit(None).cast("array<binary>")).unionByName(suspected.join(dropped, doc_id, "left"))

    def start():
        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            rest, n_lines, n_dropped = [], [], []
            for whole, keys in zip(texts_of(batch, text), batch.column("_dropped_lines").to_pylist()):
                lines = whole.encode().split(b"\n")
                known = set(keys or ())
                kept = [line for line in lines if line_key(line, shortest) not in known] if known else lines
                rest.append(b"\n".join(kept).decode() if known else whole)
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            return {text: pa.array(rest, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}

        return compute

    order = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return annotate(joined, f"`{text}` string, n_lines bigint, n_dropped bigint", start).select(*[f"`{c}`" for c in order], "n_lines", "n_dropped")


def line_report(docs: DataFrame) -> DataFrame:
    """Lines of each document before dropping, lines dropped, and a digest of what is left."""
    done = dedup_lines(docs.select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
