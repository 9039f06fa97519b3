"""Order documents so that every stretch of the corpus mixes its sources by target weights.

Each source's documents are packed into blocks, and a period of slots holds n blocks of it. Its k-th block may not start
before slot k * period / n and must end by slot (k + 1) * period / n; of the blocks that may start, the one due first gets each
slot. So after any number of slots every source is less than one block from its share, for as long as no source has ended.

Weights are kept exactly however long the corpus is: n is rounded up, and blocks hold as many documents less. One
period's schedule therefore serves any number of blocks. Of many possible periods the one whose blocks are fullest is taken.

Every document comes exactly once. When a source has ended its slots stay empty, and the others keep their proportions
among themselves.

Defined results: null is a source of its own; sources without a positive weight get a thousandth of the given weights' sum;
without weights, each source gets the square root of its share of documents, which lifts small sources. Repeated rows are
placed each.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from revlens.llm.store import stored

BLOCK = 32  #: documents
WHOLE = 10**12  #: parts that weights are measured in
SHORTEST, LONGEST = 1_000, 30_000  #: full blocks in a period, with few sources; with many, at least one for each on average
TRIED = 2_000_000  #: (source, period) pairs that are compared to choose the period
CHUNK = 1_000  #: slots that are gathered before they are added to the schedule
BUCKET_ROWS = 5_000  #: documents that one task numbers at a time


def target_shares(sizes: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """(source, share) for the sources in sizes (source, n); shares are parts of WHOLE."""
    exact = "decimal(30,15)"  # sums don't depend on the order of rows
    if weights is None:
        weighed = sizes.select("source", F.sqrt("n").cast(exact).alias("weight"))
    else:
        given = F.from_json(F.lit(json.dumps([{"of": s, "weight": float(w)} for s, w in weights.items() if w > 0])), "array<struct<of string, weight double>>")
        table = sizes.sparkSession.range(1).select(F.inline(given))
        rest = F.lit(sum(w for w in weights.values() if w > 0) / 1000 or 1.0)
        weighed = (sizes.join(table, F.col("source").cast("string").eqNullSafe(F.col("of")), "left")
                   .select("source", F.coalesce("weight", rest).cast(exact).alias("weight")))
    total = weighed.agg(F.sum("weight").cast("double").alias("total"))
    share = F.floor(F.round(F.col("weight").cast("double") / F.col("total") * WHOLE, 2)).cast("long")
    return weighed.crossJoin(F.broadcast(total)).select("source", F.greatest(F.lit(1), share).alias("share"))  # one row


def blocks_in_period(shares: DataFrame) -> DataFrame:
    """Add parts, each source's blocks in a period, and full, the number of full blocks whose documents a period holds."""
    def parts(full: Column) -> Column:
        return F.ceil(F.col("share").cast("decimal(20,0)") * full / F.lit(WHOLE)).cast("long")

    count = shares.agg(F.count("*").alias("sources"))
    shortest = F.greatest(F.lit(SHORTEST), F.col("sources"))
    tried = F.sequence(shortest, F.greatest(shortest, F.least(F.lit(LONGEST), shortest + F.floor(F.lit(TRIED) / F.col("sources")))))
    options = shares.crossJoin(F.broadcast(count)).select("share", F.explode(tried).alias("full"))  # one row
    unused = F.round(F.sum(parts(F.col("full"))) / F.col("full") - 1, 6)
    best = options.groupBy("full").agg(unused.alias("unused")).agg(F.min(F.struct("unused", "full"))["full"].alias("full"))
    return shares.crossJoin(F.broadcast(best)).withColumn("parts", parts(F.col("full")))  # one row


def schedule(parts: DataFrame) -> DataFrame:
    """(source, parts, period, turn, slot): the slot within a period of each source's turn-th block, for (source, parts).

    Sources with as many parts have the same releases and deadlines and take turns, so each slot is a choice among the
    different numbers of parts: fewer than the square root of twice the period, however many sources there are.
    """
    alike = parts.groupBy("parts").agg(F.count("*").alias("sources"))
    classes = alike.agg(F.sort_array(F.collect_list(F.struct("parts", "sources"))).alias("classes"), F.sum(F.col("parts") * F.col("sources")).alias("period"))
    period = F.col("period")

    def following(n: Column, sources: Column, done: Column) -> Column:
        """The next block of a class that has had `done` blocks. Structs compare by their first field, the deadline."""
        k = F.floor(done / sources)
        return F.struct(F.ceil((k + 1) * period / n).alias("deadline"), n.alias("parts"), sources.alias("sources"), done.alias("done"),
                        F.when(k < n, F.floor(k * period / n)).otherwise(period).alias("release"))

    def step(state: Column, slot: Column) -> Column:
        first = F.array_min(F.filter(state["next"], lambda b: b["release"] <= slot))
        served = F.struct(state["next"].alias("next"), state["order"].alias("order"))
        return F.aggregate(F.array(first), served, lambda st, c: F.struct(  # so that the choice is made once a slot
            F.transform(st["next"], lambda b: F.when(b["parts"] == c["parts"], following(b["parts"], b["sources"], b["done"] + 1)).otherwise(b)).alias("next"),
            F.concat(st["order"], F.array(F.struct(c["parts"].alias("parts"), c["done"].alias("done")))).alias("order")))

    block = "array<struct<parts:bigint,done:bigint>>"

    def chunk(state: Column, start: Column) -> Column:
        slots = F.sequence(start, F.least(start + CHUNK, period) - 1)
        empty = F.struct(state["next"].alias("next"), F.array().cast(block).alias("order"))
        return F.aggregate(slots, empty, step, lambda s: F.struct(s["next"].alias("next"), F.concat(state["chunks"], F.array(s["order"])).alias("chunks")))

    start = F.struct(F.transform("classes", lambda c: following(c["parts"], c["sources"], F.lit(0).cast("long"))).alias("next"),
                     F.array().cast(f"array<{block}>").alias("chunks"))
    order = F.aggregate(F.sequence(F.lit(0).cast("long"), period - 1, F.lit(CHUNK).cast("long")), start, chunk, lambda s: F.flatten(s["chunks"]))
    slots = (classes.where("period > 0").select("period", F.posexplode(order).alias("slot", "b"))
             .select("period", "slot", F.col("b.parts").alias("_parts"), F.col("b.done").alias("_done")))
    of_class = W.partitionBy("parts")
    members = parts.select("source", "parts", (F.row_number().over(of_class.orderBy("source")) - 1).alias("_member"), F.count("*").over(of_class).alias("_sources"))
    return (slots.join(alike.select(F.col("parts").alias("_parts"), F.col("sources").alias("_among")), "_parts")
            .join(members, (F.col("parts") == F.col("_parts")) & (F.col("_member") == F.col("_done") % F.col("_among")))
            .select("source", "parts", "period", F.floor(F.col("_done") / F.col("_sources")).alias("turn"), "slot"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block: int = BLOCK) -> DataFrame:
    """Add slot (the block's place in the mixed corpus) and place (the document's in its block).

    Documents are numbered within hashed buckets of bounded size, whose first numbers come from the buckets' counts, so a
    source may hold any share of the corpus.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("slot", "place")]
    key = F.xxhash64("doc_id", "source", *(["text"] if "text" in docs.columns else []))
    counted = docs.agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("_buckets"))
    rows = docs.select(*columns).crossJoin(F.broadcast(counted)).withColumn("_key", key)  # one row
    rows = rows.withColumn("_bucket", F.pmod("_key", F.greatest("_buckets", F.lit(1)))).drop("_buckets")
    sizes = rows.groupBy("source", "_bucket").agg(F.count("*").alias("n"))
    # a row per source, used several times below
    shares = stored(blocks_in_period(target_shares(sizes.groupBy("source").agg(F.sum("n").alias("n")), weights)), "shares")
    before = sizes.select(F.col("source").alias("_source"), F.col("_bucket").alias("_b"),
                          (F.sum("n").over(W.partitionBy("source").orderBy("_bucket")) - F.col("n")).alias("_before"))
    # a block holds _docs / _blocks documents, at most `block`
    held = shares.select(F.col("source").alias("_with"), F.col("parts").alias("_parts"),
                         (F.col("share").cast("decimal(13,0)") * F.col("full") * F.lit(block)).cast("decimal(22,0)").alias("_docs"),
                         (F.col("parts").cast("decimal(7,0)") * F.lit(WHOLE)).cast("decimal(20,0)").alias("_blocks"))
    before = before.join(held, F.col("_source").eqNullSafe(F.col("_with")))
    rows = rows.withColumn("_number", F.row_number().over(W.partitionBy("source", "_bucket").orderBy("_key", "doc_id")) - 1)
    rows = rows.join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
    rows = rows.withColumn("_number", (F.col("_number") + F.col("_before")).cast("decimal(15,0)"))
    rows = rows.withColumn("_block", F.expr("(_number * _blocks) div _docs"))
    rows = rows.withColumn("_first", F.expr("(_block * _docs + _blocks - 1) div _blocks"))
    plan = schedule(shares.select("source", "parts")).select(F.col("source").alias("_of"), F.col("period").alias("_period"), F.col("turn").alias("_turn"), F.col("slot").alias("_slot"))
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_block") % F.col("_parts") == F.col("_turn")))
    return rows.select(*columns, (F.floor(F.col("_block") / F.col("_parts")) * F.col("_period") + F.col("_slot")).alias("slot"),
                       (F.col("_number") - F.col("_first")).cast("int").alias("place"))


def in_order(mixed: DataFrame) -> DataFrame:
    """The documents in the mixed order, over as many sorted partitions as the session uses. They keep slot and place,
    as tables read back from several files come in any order."""
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place")
