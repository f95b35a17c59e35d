"""Link documents whose sets of word shingles are alike, exactly, and find what is connected.

Equal sets are taken together first. Each other set is cut into parts by ranges of its shingles'
hashes. Two similar sets differ in so few shingles that some of these parts must be equal. So sets
are compared only if they share a number of whole parts, which unlike texts hardly ever do,
however many there are. There are more parts than needed, so each set leaves out
those that are likeliest in other texts: small ones and those of frequent shingles.

Short lists of sets with an equal part yield their pairs.

Within a long list, sets are not compared with each other but with one leader. What a set and the
leader don't share (its difference) tells the rest: two sets differ by what their differences
don't share. So a set's links follow from its leader's. Sets that are linked to the leader are
connected already; the others look for partners in an index over the differences, which are
small among near copies. A group of n near copies thus takes about n comparisons, not n * n.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import annotate, map_batches, texts_of, written
from .key_filter import perhaps_among, without
from .shingles import mix, shingle_sets

COUNTERS = 1 << 22
SEGMENT = 1 << 18
TEXT_CHARS = 1 << 22
MEMBERS = 2000
SHORT_LIST = 8
RANK_BITS = 20


def _in_parts(texts: list[str]):
    """Consecutive texts of up to about ``TEXT_CHARS`` characters together, or one longer text."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > TEXT_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    yield part


def frequency_classes(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """For each of a fixed number of hash buckets, the rough logarithm of its shingles in all texts.

    It only ranks parts of sets: any order gives the same links, and this one leaves few sets in each list.
    """

    def count(batches):
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for part in _in_parts(texts_of(batch, text)):
                np.add.at(counts, np.concatenate(shingle_sets(part, words)) >> np.uint64(42), np.uint32(1))
        for i in range(0, COUNTERS, SEGMENT):
            if counts[i : i + SEGMENT].any():
                yield pa.RecordBatch.from_pydict({"segment": pa.array([i], pa.int32()), "counts": [zlib.compress(counts[i : i + SEGMENT].tobytes(), 1)]})

    def total(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                new = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
                totals[row["segment"]] = totals.get(row["segment"], np.zeros(SEGMENT, np.uint64)) + new
        for i, counts in totals.items():
            classes = (4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"segment": pa.array([i], pa.int32()), "counts": [classes.tobytes()]})

    schema = "segment int, counts binary"
    counted = map_batches(docs.select(text), count, schema).repartition(COUNTERS // SEGMENT, "segment")
    classes = np.zeros(COUNTERS, np.uint8)
    for row in map_batches(counted, total, schema).collect():
        classes[row["segment"] :][:SEGMENT] = np.frombuffer(row["counts"], np.uint8)
    return classes


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def part_keys(found: np.ndarray, sums: np.ndarray, rarity: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Keys of parts of a set, and how many of them it shares at least with any other set that is similar enough.

    ``found`` are its sorted shingles, ``sums`` and ``rarity`` running totals of their mixed hashes and of
    how rare they are, from 0. The number of parts follows the larger set of a pair, in four steps for each doubling.
    """
    keys, least = [np.zeros(0, np.uint64)], 0
    size = len(found)
    while 0 < size <= len(found) * 100 // percent:
        step = 1 << max(0, size.bit_length() - 3)
        most = size // step * step + step - 1
        size = most + 1
        apart = 2 * most * (100 - percent) // (100 + percent)
        if not apart:
            continue  # only equal sets are similar
        # With ``apart`` parts unlike, the first ``apart + shared`` of both sets, in any common order, have ``shared`` in common.
        shared, parts = 1 + apart // 8, apart + 2 + apart // 4
        least = min(least or shared, shared)
        places = np.arange(1, parts + 1, dtype=np.uint64)
        ends = np.append(np.searchsorted(found, places[:-1] * np.uint64(2**64 // parts)), len(found))
        starts = np.append(0, ends[:-1])
        content = mix(sums[ends] - sums[starts] + mix(places + np.uint64(most << 32)))
        rank = (1 << RANK_BITS) - 1 - np.minimum(rarity[ends] - rarity[starts], (1 << RANK_BITS) - 1)
        ranked = (rank.astype(np.uint64) << np.uint64(64 - RANK_BITS)) | (content >> np.uint64(RANK_BITS))
        keys.append(np.partition(ranked, apart + shared - 1)[: apart + shared])
    return np.concatenate(keys), least


def _keyed_sets(docs: DataFrame, text: str, words: int, percent: int, classes: np.ndarray) -> DataFrame:
    """Each document's number of shingles, a digest of its set, the keys of the set's parts and how many similar sets share."""
    kept = docs.sparkSession.sparkContext.broadcast(classes)

    def start():
        rare = int(kept.value.max()) + 1 - kept.value.astype(np.int16)

        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            sizes, digests, keys, least = [], [], [], []
            for part in _in_parts(texts_of(batch, text)):
                for found in shingle_sets(part, words):
                    sums = np.append(np.uint64(0), np.cumsum(mix(found), dtype=np.uint64))
                    rarity = np.append(0, np.cumsum(rare[found >> np.uint64(42)], dtype=np.int64))
                    sizes.append(len(found))
                    digests.append(np.array([sums[-1], np.bitwise_xor.reduce(mix(~found))], np.uint64).tobytes())
                    own, shared = part_keys(found, sums, rarity, percent)
                    keys.append(own)
                    least.append(shared)
            return {"n_shingles": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()), "keys": _lists(keys), "least_shared": pa.array(least, pa.int32())}

        return compute

    return annotate(docs, "n_shingles bigint, digest binary, keys array<bigint>, least_shared int", start)


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets to compare: ``leader``, ``owner`` and whether other members of a long list depend on the pair."""
    entries = sets.select("owner", F.col("n_shingles").alias("n"), F.col("least_shared").alias("least"), F.explode("keys").alias("key"))
    lists = written(entries.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "shared-parts")
    found = written(perhaps_among(entries, lists, "key").join(lists, "key"), "part-lists")
    enough = found.groupBy("owner").agg(F.count(F.lit(1)).alias("shared"), F.min("least").alias("needed")).where("shared >= needed")
    inside = written(found.join(enough.select("owner"), "owner", "left_semi"), "likely-lists")

    # Similar sets without a long list in common share enough short ones.
    short = inside.where(F.col("sets") <= SHORT_LIST)
    one, other = (short.select("key", *[F.col(c).alias(f"{c}_{k}") for c in ("owner", "n", "least")]) for k in "ab")
    near = F.expr(f"least(n_a, n_b) * 100 >= greatest(n_a, n_b) * {percent}")
    pairs = one.join(other, "key").where("owner_a < owner_b").where(near).groupBy("owner_a", "owner_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("shared"), F.min(F.least("least_a", "least_b")).alias("needed")).where("shared >= needed")

    long = inside.where(F.col("sets") > SHORT_LIST)
    leaders = long.groupBy("key").agg(F.min("owner").alias("leader"))
    stars = long.join(leaders, "key").where("owner <> leader").select("leader", "owner", F.lit(True).alias("star"))
    both = stars.unionByName(pairs.select(F.col("owner_a").alias("leader"), F.col("owner_b").alias("owner"), F.lit(False).alias("star")))
    return both.groupBy("leader", "owner").agg(F.max("star").alias("star"))


def _arrays(column: pa.Array) -> list[np.ndarray]:
    ends, flat = column.offsets.to_numpy(), column.values.to_numpy()
    return [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _differences(stars: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """How many shingles each set and its leader don't share, and which if the leader has other members."""
    salts = stars.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).alias("salts"), F.count_if("star").alias("stars"))
    role = F.when(F.col("star") & (F.col("stars") > 1), 2).otherwise(1)
    members = stars.join(salts, "leader").select("leader", "owner", F.pmod(F.xxhash64("owner"), "salts").alias("salt"), role.alias("role"))
    heads = salts.select("leader", F.col("leader").alias("owner"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("salts") - 1)).alias("salt"), F.lit(0).alias("role"))

    def start():
        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            return {"shingles": _lists([s for part in _in_parts(texts_of(batch, "text")) for s in shingle_sets(part, words)])}

        return compute

    # Only texts that take part are read again, and each set is shuffled once for each part it takes.
    parts = members.unionByName(heads).groupBy("owner").agg(F.collect_list(F.struct("leader", "salt", "role")).alias("parts"))
    compared = stars.select("owner").unionByName(stars.select(F.col("leader").alias("owner")))
    sets = annotate(perhaps_among(docs, compared, "owner").join(parts, "owner"), "shingles array<bigint>", start)
    rows = sets.select("owner", F.explode("parts").alias("part"), "shingles").select("part.*", "owner", "shingles")
    rows = rows.repartition("leader", "salt").sortWithinPartitions("leader", "salt", "role")

    def compare(batches):
        leader = np.zeros(0, np.int64)
        for batch in batches:
            roles, found, kept, sizes, apart = batch.column("role").to_numpy(), [], [], [], []
            for i, own in enumerate(_arrays(batch.column("shingles"))):
                if roles[i] == 0:
                    leader = own.copy()
                else:
                    kept.append(i)
                    sizes.append(len(leader))
                    difference = np.setxor1d(leader, own, assume_unique=True)
                    apart.append(len(difference))
                    found.append(difference if roles[i] == 2 else difference[:0])
            if kept:
                told = batch.take(pa.array(kept))
                sizes_own = [len(x) for x in _arrays(told.column("shingles"))]
                yield pa.RecordBatch.from_arrays([told.column("leader"), told.column("owner"), pa.array(sizes_own, pa.int64()), pa.array(sizes, pa.int64()), pa.array(apart, pa.int64()), _lists(found)], names=["leader", "owner", "n", "n_leader", "apart", "difference"])

    return map_batches(rows.select("leader", "owner", "role", "shingles"), compare, "leader bigint, owner bigint, n bigint, n_leader bigint, apart bigint, difference array<bigint>")


def _derived_links(differences: DataFrame, percent: int) -> DataFrame:
    """Links between sets with the same leader, at least one of which is not linked to it."""
    differences = differences.where("size(difference) > 0")
    outer = differences.where("NOT linked")
    blocks = outer.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).alias("blocks"))
    split = differences.join(blocks, "leader")
    asking = split.where("NOT linked").withColumns({"block": F.pmod(F.xxhash64("owner"), "blocks"), "role": F.lit(0)})
    asked = split.withColumns({"block": F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)), "role": F.lit(1)})
    rows = asking.unionByName(asked).repartition("leader", "block").sortWithinPartitions("leader", "block", "role")

    def search(batches):
        group, owners, sizes, parts = None, [], [], []
        index = None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("leader", "block", "role", "owner", "n", "linked")]
            links = []
            for leader, block, role, owner, n, linked, own in zip(*columns, _arrays(batch.column("difference"))):
                if group != (leader, block):
                    group, owners, sizes, parts, index = (leader, block), [], [], [], None
                if role == 0:
                    owners.append(owner)
                    sizes.append(n)
                    parts.append(own.copy())
                    continue
                if index is None:
                    counts = np.array([len(p) for p in parts])
                    flat = np.concatenate(parts)
                    order = np.argsort(flat, kind="stable")
                    index = flat[order], np.repeat(np.arange(len(parts)), counts)[order], counts, np.array(sizes), np.array(owners), np.zeros(len(parts), bool)
                shingles, where, counts, theirs, ids, tied = index
                low, high = np.searchsorted(shingles, own, "left"), np.searchsorted(shingles, own, "right")
                hits = [where[a:b] for a, b in zip(low, high) if a < b]
                if not hits:
                    continue
                common = np.bincount(np.concatenate(hits), minlength=len(ids))
                apart = counts + len(own) - 2 * common
                near = (common > 0) & (apart * (100 + percent) <= (theirs + n) * (100 - percent)) & (ids != owner)
                if linked:  # all of these are connected by the leader: one link to them is enough
                    near &= ~tied
                    tied |= near
                links += [(int(i), owner) for i in ids[near]]
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return map_batches(rows.select("leader", "block", "role", "owner", "n", "linked", "difference"), search, "a bigint, b bigint")


def similar_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents connected by links: the id, ``n_shingles`` and ``component_id``.

    Two documents are linked when the common part of their shingle sets is at least ``percent``
    percent of the union. ``component_id`` is the smallest id that a document reaches, itself
    included. Documents without words are linked with nothing. Ids are whole numbers; rows that share one are one
    document, and rows without an id get no component. NULL text counts as empty.
    """
    classes = frequency_classes(docs, text, words)
    rows = docs.select(F.col(doc_id).cast("bigint").alias("owner"), F.col(text).alias("text"))
    sets = written(_keyed_sets(rows, "text", words, percent, classes).select("owner", "n_shingles", "digest", "keys", "least_shared"), "keyed-sets")

    # One document stands for all with the same set. The first ones are written, so that the copies of a very
    # common text need not meet in the task that counted them.
    filled = sets.where("n_shingles > 0 AND owner IS NOT NULL").select("owner", "digest")
    equal = filled.groupBy("digest").agg(F.min("owner").alias("first"), F.max("owner").alias("last")).where("first < last")
    copies = written(filled.join(written(equal.select("digest", "first"), "first-copies"), "digest").where("owner > first").select("owner", "digest", "first"), "equal-sets")
    single = without(sets.where("n_shingles > 0 AND owner IS NOT NULL"), copies, "owner", "digest")
    stars = written(_candidates(single, percent), "similar-stars")
    linked = F.expr(f"apart * {100 + percent} <= (n + n_leader) * {100 - percent}")
    differences = written(_differences(stars, rows, words).withColumn("linked", linked), "set-differences")
    links = differences.where("linked").select(F.col("leader").alias("a"), F.col("owner").alias("b")).unionByName(_derived_links(differences, percent))
    links = links.unionByName(copies.select(F.col("first").alias("a"), F.col("owner").alias("b")))
    labels = connected_components(links)
    return sets.join(labels, F.col("owner") == F.col("node"), "left").select(F.col("owner").alias(doc_id), "n_shingles", F.coalesce("component", "owner").alias("component_id"))
