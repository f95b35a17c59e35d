"""Byte-level BPE encoding and decoding.

A word's merges are found with a segment tree over its adjacent pairs. Each leaf holds the rank of
the pair that begins there, each inner node the lowest rank below it. The root then tells the
lowest rank of all, and the way down to the left its first place. A merge changes at most three
leaves, so a word of n bytes takes O(n log n) steps, also if it has no space in 100,000 letters.

Words repeat, so each task remembers the ids of words, up to a bounded number of bytes. New words
are encoded many at a time, each with a tree of its own, all held in one array.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import annotate, texts_of

#: Where a byte-level tokenizer cuts texts into words: contractions, then letters, digits and other
#: signs, each with the space before, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of ASCII characters only, for which the standard library is faster.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
NO_PAIR = 1 << 60
#: What the remembered words of a task may take, at about so many bytes for each besides its letters and ids.
REMEMBERED_BYTES = 48 << 20
WORD_OVERHEAD = 200
REMEMBERED_LENGTH = 64
BATCH_CHARS = 1 << 20
FOREST_LEAVES = 1 << 18


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A vocabulary file's merges, applied by this module."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pre, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or not pre.get("use_regex", True) or spec.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.prefix_space = bool(pre.get("add_prefix_space"))
        letters, vocab = byte_letters(), model["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in word) for word, i in vocab.items() if all(c in letters for c in word)}
        self.first = [vocab[c] for c in sorted(letters, key=letters.get)]
        #: By pair of ids: the rank of the merge in the high bits, the id that it makes in the low ones.
        self.merges: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[a], vocab[b]] = rank << ID_BITS | vocab[a + b]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", [])):
            raise ValueError(f"{path} has added tokens that take in what stands beside them")
        self.bytes_of |= {i: s.encode() for s, i in self.special.items()}
        #: The bytes of each id, and none for a last one that stands for unknown ids.
        self.pieces = [self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 2)]
        keys = np.array([a << ID_BITS | b for a, b in self.merges] or [-2], np.int64)
        order = np.argsort(keys)
        self.pairs, self.made = keys[order], np.array([*self.merges.values()] or [NO_PAIR], np.int64)[order]
        self.cut = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self._forget()

    def word(self, data: bytes) -> list[int]:
        """The ids of one word."""
        ids = [self.first[b] for b in data]
        n, merge = len(ids), self.merges.get
        if n < 2:
            return ids
        size = 1 << (n - 2).bit_length()
        tree = [NO_PAIR] * size + [merge(pair, NO_PAIR) for pair in zip(ids, ids[1:])] + [NO_PAIR] * (size - n + 1)
        for node in range(size - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while (lowest := tree[1]) < NO_PAIR:
            node = 1
            while node < size:
                node *= 2
                if tree[node] != lowest:
                    node += 1
            i = node - size
            gone = after[i]
            right, left = after[gone], before[i]
            ids[i], ids[gone] = lowest & ID_MASK, -1
            after[i], before[right] = right, i
            changed = [(i, merge((ids[i], ids[right]), NO_PAIR) if right < n else NO_PAIR)]
            if right < n:
                changed.append((gone, NO_PAIR))
            if left >= 0:
                changed.append((left, merge((ids[left], ids[i]), NO_PAIR)))
            for leaf, value in changed:
                node = size + leaf
                tree[node] = value
                while node > 1:
                    beside = tree[node ^ 1]
                    if beside < value:
                        value = beside
                    node >>= 1
                    tree[node] = value
        return [i for i in ids if i >= 0]

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merges of many pairs of ids; an id of -1 merges with nothing."""
        keys = np.where((left < 0) | (right < 0), -1, left << ID_BITS | right)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.made[at], NO_PAIR)

    def short_words(self, words: list[bytes], size: int) -> list[bytes]:
        """The ids of each of many words of at most ``size`` bytes, a power of two; as :meth:`word` finds them."""
        count, lengths = len(words), np.array([len(w) for w in words])
        data = np.frombuffer(b"".join([w.ljust(size, b"\0") for w in words]), np.uint8).reshape(count, size)
        # One more place, always empty, stands both before the first and after the last id.
        ids = np.full((count, size + 1), -1, np.int64)
        ids[:, :size] = np.where(np.arange(size) < lengths[:, None], np.array(self.first)[data], -1)
        after = np.tile(np.minimum(np.arange(1, size + 2), size), (count, 1))
        before = np.tile(np.arange(-1, size) % (size + 1), (count, 1))
        tree = np.full((count, 2 * size), NO_PAIR, np.int64)
        tree[:, size:] = self._merges_of(ids[:, :-1], ids[:, 1:])
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        row = np.arange(count)
        while len(row := row[tree[row, 1] < NO_PAIR]):
            lowest, node = tree[row, 1], np.ones(len(row), np.int64)
            while node[0] < size:
                node *= 2
                node += tree[row, node] != lowest
            i = node - size
            gone, left = after[row, i], before[row, i]
            right, made = after[row, gone], lowest & ID_MASK
            ids[row, i], ids[row, gone] = made, -1
            after[row, i], before[row, right] = right, i
            tree[row, size + i] = self._merges_of(made, ids[row, right])
            tree[row, size + gone] = NO_PAIR
            first = left == size
            tree[row, size + np.where(first, gone, left)] = np.where(first, NO_PAIR, self._merges_of(ids[row, left], made))
            nodes, rows = size + np.stack([i, gone, np.where(first, gone, left)]), row[None, :]
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        there = ids >= 0
        flat, ends = ids[there].astype(np.int32).tobytes(), (4 * np.cumsum(there.sum(1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _forget(self) -> None:
        self.known.clear()
        self.known_bytes = 0
        self.known |= {s: np.int32(i).tobytes() for s, i in self.special.items()}

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words."""
        by_size: dict[int, list[str]] = {}
        for word in words:
            n = len(word.encode())
            by_size.setdefault(max(2, 1 << (n - 1).bit_length()), []).append(word)
        for size, alike in by_size.items():
            if size > REMEMBERED_LENGTH:
                self.known |= {w: np.array(self.word(w.encode()), np.int32).tobytes() for w in alike}
                continue
            step = FOREST_LEAVES // size
            for k in range(0, len(alike), step):
                some = alike[k : k + step]
                self.known.update(zip(some, self.short_words([w.encode() for w in some], size)))

    def _words(self, text: str) -> list[str]:
        """The words and special tokens of a text."""
        found, cut = [], (ASCII_WORDS if text.isascii() else WORDS).findall
        for part in self.cut.split(text) if self.cut and self.cut.search(text) else (text,):
            if part in self.special:
                found.append(part)
            elif self.prefix_space and part and not part[0].isspace():
                found += cut(" " + part)
            else:
                found += cut(part)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers back to back."""
        found, waiting, size = [], [], 0
        for text in texts:
            waiting.append(self._words(text))
            size += len(text)
            if size >= BATCH_CHARS:
                found += self._ids(waiting)
                waiting, size = [], 0
        return found + self._ids(waiting)

    def _ids(self, texts: list[list[str]]) -> list[bytes]:
        if self.known_bytes > REMEMBERED_BYTES:
            self._forget()
        new = set().union(*texts) - self.known.keys()
        self._learn(new)
        found = [b"".join(map(self.known.__getitem__, words)) for words in texts]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[word]
            else:
                self.known_bytes += WORD_OVERHEAD + 4 * len(word)
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; unknown ids stand for nothing, broken UTF-8 for U+FFFD."""
        inside = np.where((ids >= 0) & (ids < len(self.pieces)), ids, -1)
        return b"".join(map(self.pieces.__getitem__, inside.tolist())).decode("utf-8", "replace")


def encode(docs: DataFrame, tokenizer: str, *, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of each text as an array of integers.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library, readable on
    every executor; special tokens that stand in a text get their ids, none are added. NULL and
    empty texts have no ids. Repeated rows are encoded each; a column named like ``into`` is replaced.
    """

    def start():
        bpe = ByteBpe(tokenizer)

        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            found = bpe.encode(texts_of(batch, text))
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))])
            return {into: pa.ListArray.from_arrays(pa.array(ends), ids)}

        return compute

    return annotate(docs, f"`{into}` array<int>", start)


def decode(encoded: DataFrame, tokenizer: str, *, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add the text that an array of token ids stands for; NULL and empty arrays give the empty text."""

    def start():
        bpe = ByteBpe(tokenizer)

        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            column = batch.column(ids)
            flat, ends = column.values.fill_null(-1).to_numpy(), column.offsets.to_numpy()
            rows = zip(column.is_valid().to_pylist(), ends[:-1], ends[1:])
            return {into: pa.array([bpe.decode(flat[a:b]) if there else "" for there, a, b in rows], pa.string())}

        return compute

    return annotate(encoded, f"`{into}` string", start)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode each document and decode it again; the number of tokens and digests of ids and text."""
    encoded = encode(docs.select("doc_id", "text"), tokenizer).select("doc_id", "ids")
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    told = encoded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), digest.alias("ids_sha256"))
    decoded = decode(told, tokenizer, into="decoded")
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
