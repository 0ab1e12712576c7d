"""Interleaving sources to target weights by proportionate-fair scheduling of their blocks."""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

#: Slots after which a schedule repeats, at least; weights are multiples of one slot in it.
PERIOD = 10_000
#: Slots for each source, so that the one it is sure of moves the mix by 1 per cent at most.
SLOTS_EACH = 100
#: Slots up to which a schedule grows for the sake of a small weight alone.
LONGEST = 1_000_000
#: Groups that a source's documents are counted in, so that no task counts a source alone.
GROUPS = 512


def slot_shares(weights: dict[str, float], period: int | None = None) -> dict[str, int]:
    """Slots of each source in a period: in proportion to its weight, one at least, by largest remainder.

    Unless given, the period grows with the number of sources and the smallest weight.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("weights must be positive, for one source at least")
    total = sum(weights.values())
    if period is None:
        period = max(PERIOD, SLOTS_EACH * len(weights), math.ceil(min(total / min(weights.values()), LONGEST)))
    if len(weights) > period:
        raise ValueError(f"{len(weights)} sources do not fit in {period} slots")
    free = period - len(weights)
    exact = {name: weight / total * free for name, weight in weights.items()}
    shares = {name: 1 + int(x) for name, x in exact.items()}
    for name in sorted(exact, key=lambda name: (int(exact[name]) - exact[name], name))[:period - sum(shares.values())]:
        shares[name] += 1
    return shares


def fair_schedule(shares: dict[str, int]) -> dict[str, list[int]]:
    """Slots of each source's blocks in one period.

    Block ``i`` of a source with ``n`` of ``period`` slots is released at
    ``floor(i * period / n)`` and due by ``ceil((i + 1) * period / n)``; each slot
    takes the released block that is due first. So at any slot every source
    has had its share to within less than one block.
    """
    period = sum(shares.values())
    slots: dict[str, list[int]] = {name: [] for name in shares}
    waiting = [(0, -(-period // n), name) for name, n in shares.items()]  # release, deadline, source
    heapq.heapify(waiting)
    ready: list[tuple[int, str]] = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, due, name = heapq.heappop(waiting)
            heapq.heappush(ready, (due, name))
        _, name = heapq.heappop(ready)
        slots[name].append(slot)
        done, n = len(slots[name]), shares[name]
        if done < n:
            heapq.heappush(waiting, (done * period // n, -(-(done + 1) * period // n), name))
    return slots


def tempered_weights(docs: DataFrame, *, source_col: str = "source", text_col: str = "text",
                     power: float = 0.7) -> dict[str, float]:
    """Weight of each source: its share of all characters to a power below 1, which lifts small sources."""
    rows = (docs.groupBy(F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
            .agg(F.sum(F.coalesce(F.length(text_col), F.lit(0))).alias("size")).collect())
    return {row["source"]: max(1, row["size"]) ** power for row in rows}


def mix_sources(docs: DataFrame, weights: dict[str, float], *, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", block_chars: int = 100_000) -> DataFrame:
    """Give every document its place in a stream that mixes sources to ``weights``.

    Each source, in an order drawn by hash, is cut into blocks of
    ``block_chars`` characters; a document belongs to the block it begins in.
    Adds ``mix_block``, the number of that block in its source, ``mix_slot``,
    the block's slot in the stream, and ``mix_offset``, the characters of the
    source before the document. Read in the order of ``mix_slot``,
    ``mix_offset``, ``id_col``, any stretch of the stream holds the sources to
    their weights, each to within one block, until a source has run out; its
    slots then stay empty and the others keep their proportions. No document
    is dropped or repeated.

    A null source counts as the source ``""``; documents of sources without a
    weight get a null slot, as all do if there are no weights. Null and empty texts take no room; repeated rows
    are placed each; an empty table gives no rows.
    """
    shares = slot_shares(weights) if weights else {}
    plan = docs.sparkSession.createDataFrame(
        sorted(fair_schedule(shares).items()),
        T.StructType([T.StructField("mix_source", T.StringType()), T.StructField("mix_slots", T.ArrayType(T.IntegerType()))]))
    draw = F.xxhash64(F.col(id_col), F.lit(17))
    placed = (docs.withColumn("mix_source", F.coalesce(F.col(source_col).cast("string"), F.lit("")))
              .withColumn("mix_draw", draw).withColumn("mix_group", F.pmod("mix_draw", F.lit(GROUPS)))
              .withColumn("mix_size", F.coalesce(F.length(text_col), F.lit(0)).cast("long")))
    # The few sums by group place each group in its source; inside a group, a running sum places the documents.
    by_group = Window.partitionBy("mix_source").orderBy("mix_group")
    groups = (placed.groupBy("mix_source", "mix_group").agg(F.sum("mix_size").alias("mix_total"))
              .withColumn("mix_before", F.sum("mix_total").over(by_group) - F.col("mix_total")).drop("mix_total"))
    inside = Window.partitionBy("mix_source", "mix_group").orderBy("mix_draw", id_col).rowsBetween(Window.unboundedPreceding, 0)
    period = sum(shares.values())  # 0 without weights, where no document gets a slot
    turn = F.size("mix_slots").cast("long")
    return (placed.withColumn("mix_offset", F.sum("mix_size").over(inside) - F.col("mix_size"))
            .join(groups, ["mix_source", "mix_group"])
            .withColumn("mix_offset", F.col("mix_offset") + F.col("mix_before"))
            .withColumn("mix_block", F.floor(F.col("mix_offset") / block_chars))
            .join(F.broadcast(plan), "mix_source", "left")
            .withColumn("mix_slot", F.floor(F.col("mix_block") / turn) * period
                        + F.element_at("mix_slots", (F.col("mix_block") % turn + 1).cast("int")))
            .select(*[F.col(f"`{name}`") for name in docs.columns], "mix_block", "mix_slot", "mix_offset"))
