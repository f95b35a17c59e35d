"""For each query vector, the k vectors with the largest inner products, exactly.

A product is at most the product of both lengths. So vectors are sorted by length and stored in
blocks, longest first, and each query first meets the longest block. Its k-th best product there
is a bound that later candidates must reach: whole blocks of shorter vectors are never sent to
a query, and within a block the bound, divided by both lengths, is the cosine that a candidate
needs. Where that is high, few candidates go far enough along the query's largest coordinate, in
its direction, and only they are multiplied; where it is low, all that are long enough are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import map_batches, written

BLOCK_ROWS = 1 << 13
QUERY_ROWS = 1 << 9
GROUP_QUERIES = 1 << 13
HIGH_COSINE = 0.8
SLACK = 1 - 1e-9
FOUND = "query_id bigint, vec_id bigint, score bigint"


def quantize(vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 256) -> DataFrame:
    """Ids and whole-number components floor(scale * x): ``id``, ``vector``, ``length``.

    Leaves out rows without an id and vectors that are NULL or hold NULL, NaN or an infinity.
    """
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(embedding, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("bigint"))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull()).where(usable)
    rows = rows.select(F.col(vec_id).cast("bigint").alias("id"), whole.alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    return rows.withColumn("length", F.sqrt(squares))


def _blocks(rows: DataFrame, count: int, size: int, width: int) -> DataFrame:
    """Blocks of at most ``size`` vectors, longest first. Shorter vectors are filled up with zeros."""

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                ids, dense = part.column("id").to_numpy(zero_copy_only=False), np.zeros((part.num_rows, width), np.int64)
                for i, vector in enumerate(part.column("vector")):
                    dense[i, : len(vector)] = vector.values.to_numpy()
                longest = float(part.column("length")[0].as_py())
                yield pa.RecordBatch.from_pydict({"longest": [longest], "ids": [ids.astype(np.int64).tobytes()], "vectors": [dense.tobytes()]})

    # The id's hash splits vectors of equal length, of which there may be many.
    dealt = rows.repartitionByRange(max(1, -(-count // size)), F.desc("length"), F.xxhash64("id"))
    return map_batches(dealt.sortWithinPartitions(F.desc("length")), pack, "longest double, ids binary, vectors binary")


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; in floating point where that is exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def search_block(query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """The k best candidates of a block for each query, if they reach its bound: query, id and score.

    ``vectors`` are sorted by length, longest first. Equal scores go to the smaller id.
    """
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    own = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    with np.errstate(divide="ignore", invalid="ignore"):
        least = np.where((bounds > 0) & (own > 0), bounds / own * SLACK, 0.0)
        cosine = least / lengths[0] if len(lengths) and lengths[0] else np.zeros(len(least))
    enough = np.searchsorted(-lengths, -least, side="right")
    found = []

    def keep(row: int, among: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= bounds[row]) & (ids[among] != query_ids[row])
        among, scores = among[fits], scores[fits]
        if len(scores) > k:
            top = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            among, scores = among[top], scores[top]
        best = np.lexsort((ids[among], -scores))[:k]
        found.append((np.full(len(best), query_ids[row]), ids[among][best], scores[best]))

    steep = (cosine >= HIGH_COSINE) & (enough > 0)
    for row in np.flatnonzero(steep):
        among = np.arange(enough[row])
        focus = int(np.abs(queries[row]).argmax())
        share = queries[row, focus] / own[row]
        need = np.minimum(1.0, least[row] / np.maximum(lengths[among], 1e-300))
        reach = np.sqrt((1 - need**2) * max(0.0, 1 - share**2)) + 1e-7  # rounding near a share of 1 is about 1e-8
        part = vectors[among, focus] * np.sign(share) / np.maximum(lengths[among], 1e-300)
        among = among[part >= need * abs(share) - reach]
        keep(row, among, products(queries[row : row + 1], vectors[among])[0])
    flat = np.flatnonzero(~steep & (enough > 0))
    if len(flat):
        longest = int(enough[flat].max())
        scores = products(queries[flat], vectors[:longest])
        for row, own_scores in zip(flat, scores):
            keep(row, np.arange(enough[row]), own_scores[: enough[row]])
    return [np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), (), ()))]


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of each query with vectors of another id.

    Both tables come from :func:`quantize`. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores rank by smaller id. Queries without candidates have no rows, those with
    fewer than ``k`` have all. Vectors of different widths compare as if filled up with zeros.
    """
    spark = vectors.sparkSession
    count, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    wide = queries.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    width = max(width, wide, 1)
    packed = written(_blocks(vectors, count, BLOCK_ROWS, width), "vector-blocks")
    # One number for each block goes to the driver: with the longest first, blocks are numbered.
    longest = [r[0] for r in packed.select("longest").orderBy(F.desc("longest")).collect()]
    if not longest:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    order = Window.orderBy(F.desc("longest"), "mark")
    numbered = packed.select("longest", F.xxhash64("ids").alias("mark")).distinct()
    numbered = numbered.select((F.row_number().over(order) - 1).cast("bigint").alias("block"), F.col("mark").alias("m"))
    blocks = packed.join(F.broadcast(numbered), F.xxhash64("ids") == F.col("m")).select("block", "ids", "vectors")
    asked_count = max(1, queries.count())
    asked = _blocks(queries, asked_count, QUERY_ROWS, width).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def unpack(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(ids, np.int64), np.frombuffer(data, np.int64).reshape(-1, width)

    def first_bounds(batches):
        for batch in batches:
            for row in batch.to_pylist():
                (query_ids, q), (ids, v) = unpack(row["query_ids"], row["queries"]), unpack(row["ids"], row["vectors"])
                who, _, score = search_block(query_ids, q, np.full(len(q), -(2**62)), ids, v, k)
                bounds = np.full(len(q), -(2**62), np.int64)
                for i, query in enumerate(query_ids):
                    own = score[who == query]
                    if len(own) >= k:
                        bounds[i] = own.min()
                size = np.sqrt((q.astype(np.float64) ** 2).sum(1))
                least = np.where((bounds > 0) & (size > 0), bounds / np.maximum(size, 1e-300) * SLACK, 0.0)
                last = int(np.searchsorted(-np.array(longest), -least.min(), side="right"))
                yield pa.RecordBatch.from_pydict({"query_ids": [row["query_ids"]], "queries": [row["queries"]], "bounds": [bounds.tobytes()], "last": pa.array([max(last, 1)], pa.int64())})

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        made = [np.zeros((3, 0), np.int64)]
        for block in held.to_pylist():
            ids, v = unpack(block["ids"], block["vectors"])
            for row in asking.to_pylist():
                query_ids, q = unpack(row["query_ids"], row["queries"])
                made.append(np.stack(search_block(query_ids, q, np.frombuffer(row["bounds"], np.int64), ids, v, k)))
        return pa.Table.from_arrays([pa.array(x, pa.int64()) for x in np.concatenate(made, axis=1)], names=["query_id", "vec_id", "score"])

    begun = asked.withColumn("block", F.lit(0).cast("bigint")).join(blocks, "block")
    bounded = written(map_batches(begun, first_bounds, "query_ids binary, queries binary, bounds binary, last bigint"), "query-bounds")
    # A block meets its queries in groups of some thousands. Joined to each of them, it would be copied as often.
    groups = -(-asked_count // GROUP_QUERIES)
    sent = bounded.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last") - 1)))
    sent = sent.select("block", F.pmod(F.xxhash64("query_ids"), F.lit(groups)).alias("part"), "query_ids", "queries", "bounds")
    held = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))))
    found = sent.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(vectors: DataFrame, every: int = 50) -> DataFrame:
    """The 5 best matches among all vectors for each one whose id is divisible by ``every``."""
    whole = quantize(vectors)
    return top_products(whole.where(F.col("id") % every == 0), whole)
