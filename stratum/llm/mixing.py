"""Interleave sources so that at every point each has had its share of the data.

Each source's documents are cut into blocks of equal size. Time is a row of slots with one block
each. A source with weight w may start its i-th block from slot (i - 1) / w on and must have it
done by slot i / w; in each slot, the released block with the earliest deadline goes next. On one
lane this meets every deadline (proportionate fairness), so that after any number of slots each
source is less than one block away from its exact share.

Only blocks that exist are planned, one after the other; slots without one are skipped. When a block
of a source is done, what is left over from dividing by its weight is carried to the next, so no error
adds up. Every document finds its slot from the number of its block.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each source's next block may start at slot ``start`` and is due at ``due + rest / part``. A block
#: takes ``whole / part`` slots of its source's time, which is ``step + more / part``.
_SHARES = "transform(listed, s -> greatest(1L, cast(round(s.weight / aggregate(listed, 0D, (a, w) -> a + w.weight) * 4503599627370496D) AS BIGINT)))"
_SOURCES = f"""transform(array({_SHARES}), parts -> transform(array(aggregate(parts, 0L, (a, p) -> a + p)), whole ->
    transform(listed, (s, i) -> named_struct('part', parts[i], 'step', whole div parts[i], 'more', whole % parts[i],
        'start', 0L, 'due', whole div parts[i], 'rest', whole % parts[i], 'left', s.blocks)))[0])[0]"""
#: The earliest slot with a released block, and of the blocks released by then the one due first.
_NEXT = """array_min(transform(a.sources, (s, i) -> if(s.left > 0,
    named_struct('slot', greatest(s.start, a.slot), 'deadline', s.due + if(s.rest > 0, 1L, 0L), 'i', i), NULL)))"""
_DONE = """named_struct('part', s.part, 'step', s.step, 'more', s.more, 'start', s.due,
    'due', s.due + s.step + if(s.rest + s.more >= s.part, 1L, 0L), 'rest', (s.rest + s.more) % s.part, 'left', s.left - 1L)"""
#: Blocks are planned in runs, as adding to an array copies it.
_RUN = f"""aggregate(sequence(1L, least(1000L, blocks - run * 1000L)), named_struct('slot', b.slot, 'sources', b.sources, 'plan', array(named_struct('i', -1, 'nth', -1L, 'slot', -1L))), (a, n) ->
    transform(array({_NEXT}), next -> named_struct('slot', next.slot + 1L, 'sources', transform(a.sources, (s, i) -> if(i = next.i, {_DONE}, s)),
        'plan', a.plan || array(named_struct('i', next.i, 'nth', listed[next.i].blocks - a.sources[next.i].left, 'slot', next.slot))))[0])"""
_PLAN = f"""aggregate(sequence(0L, (blocks - 1L) div 1000L), named_struct('slot', 0L, 'sources', {_SOURCES}, 'plans', array(array(named_struct('i', -1, 'nth', -1L, 'slot', -1L)))), (b, run) ->
    transform(array({_RUN}), a -> named_struct('slot', a.slot, 'sources', a.sources, 'plans', b.plans || array(a.plan)))[0]).plans"""


def plan_slots(sources: DataFrame) -> DataFrame:
    """The slot, from 0, of each block: ``source``, ``nth`` (the block's number in its source, from 0) and ``slot``.

    ``sources`` has one row with ``source``, a positive ``weight`` and the number of ``blocks``, at
    least 1, for each source. What counts is the ratio of the weights. As each choice depends on those before,
    one task makes them all, in about 0.1 ms a block: choose blocks so large that there are at most some millions.
    """
    row = F.struct("source", F.col("weight").cast("double").alias("weight"), F.col("blocks").cast("bigint").alias("blocks"))
    listed = sources.agg(F.sort_array(F.collect_list(row)).alias("listed"), F.sum("blocks").cast("bigint").alias("blocks")).where("blocks > 0")
    runs = listed.selectExpr("listed", f"explode({_PLAN}) AS plan")
    taken = runs.selectExpr("listed.source AS names", "explode(plan) AS p").where("p.i >= 0")
    return taken.selectExpr("names[p.i] AS source", "p.nth", "p.slot")


def mix_sources(
    docs: DataFrame, weights: DataFrame, *, source: str = "source", doc_id: str = "doc_id", size: Column | None = None, block_size: int = 1 << 16
) -> DataFrame:
    """Add ``mix_slot`` and ``mix_order``: sorted by them, sources follow each other by weight.

    ``size`` is what weights and blocks count in (1 for each document if not given). A source's
    documents follow each other in a random order that depends on their ids only, and each belongs
    to the block in which it begins. All rows stay. When a source has no more blocks its slots
    stay empty, and the others keep their ratios. Rows without a source are a source of
    their own; a source without a positive weight comes last, with NULL as its slot. Columns with the names
    of the new ones are replaced.
    """
    # A source may hold most rows, so its order is found in parts: within each of about sqrt(n)
    # groups of documents, then over the groups' totals.
    groups = isqrt(docs.count()) + 1
    order = F.xxhash64(doc_id)
    # Within a struct, NULL equals NULL. So rows meet their slots by plain equality, where the window put them, without another shuffle.
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("mix_slot", "mix_order")]).alias("row"),
        F.struct(F.col(source).alias("name")).alias("source"),
        F.greatest(F.coalesce(size if size is not None else F.lit(1), F.lit(0)), F.lit(0)).cast("bigint").alias("size"),
        order.alias("mix_order"),
        F.pmod(order, F.lit(groups)).alias("part"),
    )
    totals = rows.groupBy("source", "part").agg(F.sum("size").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = totals.select("source", "part", "total", before.alias("offset"))
    within = Window.partitionBy("source", "part").orderBy("mix_order").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    amounts = totals.groupBy(F.col("source.name").alias("s")).agg(F.sum("total").alias("amount"))
    # One block more than full ones: a document of size 0 may begin where the last one ends.
    blocks = (F.floor(F.col("amount") / block_size) + 1).alias("blocks")
    sources = weights.where("weight > 0").join(amounts, F.col("source").eqNullSafe(F.col("s"))).select("source", "weight", blocks)
    # Each group of documents lies in a few blocks that follow each other; only their slots meet its documents.
    plan = plan_slots(sources).withColumnRenamed("source", "planned")
    block = lambda place: F.floor(place / F.lit(block_size))
    crossed = offsets.withColumn("block", F.explode(F.sequence(block(F.col("offset")), block(F.col("offset") + F.col("total")))))
    crossed = crossed.join(plan, F.col("source.name").eqNullSafe(F.col("planned")) & (F.col("block") == F.col("nth")), "left")
    slots = F.sort_array(F.collect_list("slot")).alias("slots")
    groups_slots = crossed.groupBy(F.col("source").alias("s"), F.col("part").alias("p")).agg(F.first("offset").alias("offset"), slots)
    placed = placed.join(groups_slots, (F.col("source") == F.col("s")) & (F.col("part") == F.col("p")))
    slot = F.try_element_at("slots", (block(F.col("before") + F.col("offset")) - block(F.col("offset")) + 1).cast("int"))
    return placed.select("row.*", slot.alias("mix_slot"), "mix_order")


def tempered_weights(docs: DataFrame, *, source: str = "source", size: Column | None = None, power: float = 0.7) -> DataFrame:
    """A weight for each source: its share of the data to a power, which lifts small sources."""
    amount = F.sum(F.coalesce(size if size is not None else F.lit(1), F.lit(0)))
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.greatest(amount, F.lit(1)), F.lit(power)).alias("weight"))


def mixing_report(docs: DataFrame) -> DataFrame:
    """The place of each document when sources are mixed by tempered weights, counted in characters."""
    sized = docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
    return mix_sources(sized, tempered_weights(sized, size=F.col("chars")), size=F.col("chars"))
