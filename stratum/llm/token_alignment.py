"""Align the tokens of two tokenizers: which tokens of one cover the same text as which of the other.

Where a token of both ends at the same byte, a text can be cut for both; the tokens between two such
cuts form a group, and each token of one side in it is linked with each of the other. How many
documents link a pair of ids tells how well the ids fit each other across the corpus.

Documents are handled in blocks, as Arrow tables. A block's ids lie in one flat column each; the running sum
of their lengths gives the place of every token's end, a hash join of both sides' ends the cuts, and a
hash join on the groups the linked pairs. Spark adds up the blocks' counts of pairs. Each block then gets the totals
of its own pairs back, once however many of its documents hold them, so that the commonest pair is
no heavier than others.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import WORDS, byte_letters
from .frames import map_batches, written

#: A block ends with the document that brings it to so many characters.
BLOCK_CHARS = 1 << 21
#: Linked pairs that are made at once.
PAIRS_AT_ONCE = 1 << 21
ALIGNED = "block string, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, links array<bigint>"
REPORT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


class Side:
    """A tokenizer, with the bytes and the decimal form of each id. ``encode`` maps a text to its ids."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes]):
        self.encode, self.pieces = encode, pa.array(pieces, pa.binary())
        self.sizes = pc.binary_length(self.pieces).cast(pa.int64())
        self.names = pa.array([str(i) for i in range(len(pieces))])

    def ids(self, texts: list[str]) -> pa.ListArray:
        found = self.encode(texts)
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]))))

    def spelled(self, ids: pa.ListArray) -> list[bytes]:
        """The joined bytes of each text's tokens."""
        joined = self.pieces.take(ids.values)
        if not len(joined):
            return [b""] * len(ids)
        data, ends = joined.buffers()[2].to_pybytes(), np.frombuffer(joined.buffers()[1], np.int32)[ids.offsets.to_numpy()]
        return [data[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def byte_level_side(path: str) -> Side:
    """A byte-level BPE file of the tokenizers library, whose ids must follow the order of its merges.

    The text gets a space in front. Special tokens in it are plain text.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters, vocab = byte_letters(), model["vocab"]
    merged = ["".join(pair) if isinstance(pair, list) else pair.replace(" ", "") for pair in model["merges"]]
    ranks = {bytes(letters[c] for c in word): vocab[word] for word in (*letters, *merged)}
    order = [vocab[word] for word in merged]
    if order != sorted(set(order)) or max(vocab[c] for c in letters) > min(order, default=1 << 60):
        raise ValueError(f"the ids of {path} don't follow the order of its merges")
    library = tiktoken.Encoding("byte-level", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(vocab.values()) + 1)
    for word, i in ranks.items():
        pieces[i] = word
    return Side(lambda texts: [library.encode_ordinary(" " + t) for t in texts], pieces)


@lru_cache(maxsize=1)
def piece_side(path: str) -> Side:
    """A sentencepiece model, which puts a space in front itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    spelled = lambda i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return Side(lambda texts: model.encode(texts, num_threads=1), [spelled(i) for i in range(model.get_piece_size())])


def _tokens(ids: pa.ListArray, side: Side) -> pa.Table:
    """One row for each token: its document, its id and the place of its end.

    Places run on from text to text. Both sides spell the same texts, so equal places are equal ends.
    """
    return pa.table({"doc": pc.list_parent_indices(ids), "id": ids.values, "end": pc.cumulative_sum(side.sizes.take(ids.values))})


def _counted(ids: pa.Array, group: np.ndarray, name: str) -> pa.Table:
    """How often each id stands in each group."""
    held = pa.table({"group": group, name: ids.cast(pa.int64())}).group_by(["group", name], use_threads=False)
    return held.aggregate([([], "count_all")]).rename_columns(["group", name, f"{name}_times"])


def _linked(left: pa.Table, right: pa.Table, doc_of: np.ndarray) -> pa.Table:
    """The linked pairs of each document, with the number of their links; few more than ``PAIRS_AT_ONCE`` are joined at once."""
    size = np.bincount(right["group"].to_numpy(), minlength=len(doc_of))[left["group"].to_numpy()]
    cuts, found = [0, *(np.flatnonzero(np.diff(np.cumsum(size) // PAIRS_AT_ONCE)) + 1), len(left)], []
    for start, end in zip(cuts, cuts[1:]):
        joined = left.slice(start, end - start).join(right, "group", join_type="inner", use_threads=False)
        pair = pc.bit_wise_or(pc.shift_left(joined["a"], 32), joined["b"])
        links = pc.multiply(joined["a_times"], joined["b_times"])
        found.append(_summed(pa.table({"doc": doc_of[joined["group"].to_numpy()], "pair": pair, "links": links})))
    return (found[0] if len(found) == 1 else _summed(pa.concat_tables(found))).sort_by("doc")


def _summed(links: pa.Table) -> pa.Table:
    return links.group_by(["doc", "pair"], use_threads=False).aggregate([("links", "sum")]).rename_columns(["doc", "pair", "links"])


def _totals(rows: np.ndarray, values: pa.ChunkedArray | np.ndarray, count: int) -> np.ndarray:
    """The sum of the values of each of ``count`` rows."""
    totals = np.zeros(count, np.int64)
    np.add.at(totals, rows, np.asarray(values))
    return totals


def _per_list(ends: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values)


def align_block(texts: list[str], a: Side, b: Side) -> dict[str, pa.Array]:
    """The columns from ``n_a`` on for a block of texts; texts that a side doesn't spell exactly have no tokens."""
    ids_a, ids_b = a.ids(texts), b.ids(texts)
    wanted = [(" " + t).encode() if t else None for t in texts]
    good = pa.array([w is not None and w == x == y for w, x, y in zip(wanted, a.spelled(ids_a), b.spelled(ids_b))])
    ids_a, ids_b = (pc.if_else(good, ids, pa.scalar([], ids.type)) for ids in (ids_a, ids_b))
    left, right = _tokens(ids_a, a), _tokens(ids_b, b)
    cuts = left.select(["doc", "end"]).join(right.select(["end"]), "end", join_type="inner", use_threads=False).sort_by("end")
    ends, doc_of = cuts["end"].to_numpy(), cuts["doc"].to_numpy()
    end_a, end_b = left["end"].to_numpy(), right["end"].to_numpy()

    # What the groups are, told as text for all of them at once.
    groups_a = pc.binary_join(_per_list(np.searchsorted(end_a, ends, "right"), a.names.take(ids_a.values)), ",")
    groups_b = pc.binary_join(_per_list(np.searchsorted(end_b, ends, "right"), b.names.take(ids_b.values)), ",")
    n_groups = np.bincount(doc_of, minlength=len(texts))
    told = pc.binary_join(_per_list(np.cumsum(n_groups), pc.binary_join_element_wise(groups_a, groups_b, "|")), ";")

    linked = _linked(_counted(ids_a.values, np.searchsorted(ends, end_a), "a"), _counted(ids_b.values, np.searchsorted(ends, end_b), "b"), doc_of)
    doc = linked["doc"].to_numpy()
    held = np.cumsum(np.bincount(doc, minlength=len(texts)))
    return {
        "n_a": pc.list_value_length(ids_a).cast(pa.int64()),
        "n_b": pc.list_value_length(ids_b).cast(pa.int64()),
        "n_groups": pa.array(n_groups),
        "n_links": pa.array(_totals(doc, linked["links"], len(texts))),
        "groups_sha256": pa.array([hashlib.sha256(t.as_buffer()).hexdigest() if n else "" for t, n in zip(told, n_groups)], pa.string()),
        "pairs": _per_list(held, linked["pair"].combine_chunks()),
        "links": _per_list(held, linked["links"].combine_chunks()),
    }


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Where blocks of texts start and end."""
    start = size = 0
    for at, text in enumerate(texts, 1):
        size += len(text)
        if size >= BLOCK_CHARS or at == len(texts):
            yield start, at
            start, size = at, 0


def align(docs: DataFrame, byte_level: str, pieces: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of each text; one row for each of ``docs``, repeated rows too, in a written table.

    ``byte_level`` is the path of a byte-level BPE file of the tokenizers library (side A), ``pieces`` that of a
    sentencepiece model (side B); every executor must read both. ``pairs`` has each linked pair once, as
    A's id in the high 32 bits and B's in the low ones, ``links`` how often it is linked. Texts that are NULL, empty or
    not spelled exactly by the tokens have no tokens. ``block`` names the rows that were handled together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        a, b, nth = byte_level_side(byte_level), piece_side(pieces), 0
        for batch in batches:
            keys, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            for start, end in _blocks(texts):
                made = align_block(texts[start:end], a, b)
                block = pa.array([f"{TaskContext.get().partitionId()}-{nth}"] * (end - start))
                nth += 1
                yield pa.RecordBatch.from_pydict({"block": block, "doc_id": keys[start:end], **made})

    return written(map_batches(docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text)), run, ALIGNED), "aligned")


def pairs_by_block(aligned: DataFrame) -> DataFrame:
    """In how many documents of each block a pair is linked: ``block``, ``pair``, ``docs``. Each batch is counted before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column("pairs")
            held = pa.table({"block": batch.column("block").take(pc.list_parent_indices(pairs)), "pair": pc.list_flatten(pairs)})
            counts = held.group_by(["block", "pair"], use_threads=False).aggregate([([], "count_all")])
            yield from counts.rename_columns(["block", "pair", "docs"]).to_batches()

    partial = map_batches(aligned.select("block", "pairs"), run, "block string, pair bigint, docs bigint")
    return partial.groupBy("block", "pair").agg(F.sum("docs").alias("docs"))


def pair_counts(by_block: DataFrame) -> DataFrame:
    """In how many documents each pair is linked, and whether that is the most for its A id (``best``; ties all count)."""
    totals = by_block.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a_id", F.shiftright("pair", 32))
    most = totals.groupBy("a_id").agg(F.max("docs").alias("most"))
    best = (F.col("docs") == F.col("most")).alias("best")
    return totals.join(most, "a_id").select("pair", "a_id", F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id"), "docs", best)


def alignment_report(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Tokens, groups and links of each document, and how common its linked pairs are in the whole corpus."""
    aligned = align(docs.select("doc_id", "text"), byte_level, pieces)
    by_block = written(pairs_by_block(aligned), "pairs")
    known = by_block.select("block", "pair").join(pair_counts(by_block).select("pair", "docs", "best"), "pair")

    def told(block: pa.Table, known: pa.Table) -> pa.Table:
        pairs = block["pairs"].combine_chunks()
        held = pa.table({"doc": pc.list_parent_indices(pairs), "pair": pc.list_flatten(pairs), "links": pc.list_flatten(block["links"].combine_chunks())})
        held = held.join(known.select(["pair", "docs", "best"]), "pair", join_type="inner", use_threads=False)
        total = lambda values: pa.array(_totals(held["doc"].to_numpy(), values, len(block)))
        added = {"n_best": total(pc.if_else(held["best"], held["links"], 0)), "count_sum": total(pc.multiply(held["links"], held["docs"]))}
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        return pa.table({name: added[name] if name in added else block[name] for name in names})

    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(told, REPORT)
