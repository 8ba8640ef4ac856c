"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Each source is cut into blocks of about equal text.  With target weight ``w`` its ``i``-th
block is released at slot ``floor((i - 1) / w)`` and due at slot ``ceil(i / w)``; the
released block that is due first gets the next slot.  At every point of the mix each source
is then less than one block away from its target.

A long mix repeats one cycle of slots, and only that cycle is worked out; a join places the
blocks of the corpus on it.  Sources too small for a slot in a cycle share one group.  In the
group each of them is spread evenly by the places of its own documents, so that it keeps pace
with the mix as well, in steps of a document.
"""

from __future__ import annotations

import heapq
from collections import Counter
from math import ceil, isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.text import whole
from hourcast.session import materialize, run_dir

#: Slots of a cycle, at most.  A shorter mix is a single cycle.
CYCLE = 100_000
#: Characters in a block.
BLOCK_CHARS = 100_000
#: Natural shares are raised to this power, which lifts small sources.
TEMPERATURE = 0.9
#: Name of the group of small sources, and of rows without a source.
SMALL, NO_SOURCE = "(small)", "(none)"


def cycle_slots(weights: dict[str, int], n_slots: int | None = None) -> list[tuple[str, int]]:
    """For each of ``n_slots`` slots, the source that gets it and which of its blocks (from 0).

    Left out, ``n_slots`` is the sum of the weights, after which the schedule repeats.
    """
    total = sum(weights.values())
    window = lambda s, i: (i * total // weights[s], -(-(i + 1) * total // weights[s]))  # release, deadline
    waiting, ready, slots = [(0, s, 0) for s in sorted(weights)], [], []
    heapq.heapify(waiting)
    for now in range(n_slots or total):
        while waiting and waiting[0][0] <= now:
            _, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, (window(s, i)[1], s, i))
        _, s, i = heapq.heappop(ready)
        slots.append((s, i))
        heapq.heappush(waiting, (window(s, i + 1)[0], s, i + 1))
    return slots


def mix(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``doc`` (the input row), ``group``, ``epoch``, ``slot`` and ``place`` within the slot.

    ``weights`` gives each source its share of the slots; left out, it is the source's size to
    the power ``TEMPERATURE``.  Sources without a weight together weigh 1.
    The mix is as long as the source with the most text for its weight needs for one turn of
    every document.  Sources that are small for their weight repeat until then, in whole
    blocks; ``epoch`` counts the repeats from 0.  Sources too small for a slot in each cycle
    together repeat as often as their weights are worth text.  Empty texts count as one character.
    Equal rows are interchangeable; an empty table gives an empty mix.
    """
    return _mixed(documents, weights, block_chars)[0]


def _schedule(sizes: DataFrame, weights: dict[str, float] | None, block_chars: int) -> tuple[int, list, list]:
    """Slots of the mix, its groups and one cycle of it.

    ``sizes`` has each source ``s`` with its characters ``n``.  A group is (source, turns in the
    mix, turns in a cycle, blocks), a slot of the cycle (source, turn, slot).
    """
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n", F.lit(TEMPERATURE)))
    else:
        given = sizes.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items() if w > 0], "s string, weight double")
        sizes = sizes.join(F.broadcast(given), "s", "left")
    unweighted = F.sum(F.when(F.col("weight").isNull(), F.col("n")))
    whole_mix = sizes.agg(F.sum("n").alias("n"), F.sum("weight").alias("w"), F.max(F.col("n") / F.col("weight")).alias("longest"), unweighted.alias("rest")).first()
    if not whole_mix.n:
        return 1, [(SMALL, 1, 1, 1)], [(SMALL, 0, 0)]
    rest = whole_mix.rest or 0
    weight = (whole_mix.w or 0.0) + (1.0 if rest else 0.0)
    length = weight * max(whole_mix.longest or 0.0, rest) / block_chars
    cycles = max(1, ceil(length / CYCLE))
    n_slots = max(1, ceil(length / cycles - 1e-6))

    # A source with a slot or more in each cycle has turns of its own: as many sources as slots at most.
    own = sizes.where((F.col("weight") * n_slots >= weight * (1 - 1e-9)) & (F.col("s") != SMALL)).select("s", "n", "weight").collect()
    chars, shares = {r.s: r.n for r in own}, {r.s: r.weight for r in own}
    small = whole_mix.n - sum(chars.values())
    worth = max(0.0, weight - sum(shares.values()))
    if small:
        n_slots += 1  # room for the small ones' turn, however little they weigh
        chars[SMALL], shares[SMALL] = small, max(worth, sum(shares.values()) / (n_slots - 1))
    # Whole numbers keep release times and deadlines exact.  Rounded, the last deadline of a
    # first turn may come a slot later.
    total = sum(shares.values())
    exact = {s: max(1, round(w / total * 10**15)) for s, w in shares.items()}
    n_slots = max(n_slots, -(-sum(exact.values()) // min(exact.values())))
    cycle = cycle_slots(exact, n_slots)
    turns = Counter(s for s, _ in cycle)
    if cycles > 1:  # what repeats has whole turns in a cycle for its weights
        cycle = cycle_slots(turns)
    groups = []
    for s in turns:
        n_turns = cycles * turns[s]
        if s == SMALL:  # as many repeats as their weight is worth, spread over all their turns
            repeats = max(1, int(worth / weight * length * block_chars / small))
            blocks = max(1, n_turns // repeats)
        else:
            blocks = min(-(-chars[s] // block_chars), n_turns)
        groups.append((s, n_turns, turns[s], blocks))
    return cycles * n_slots, groups, [(s, k, slot) for slot, (s, k) in enumerate(cycle)]


def _mixed(documents: DataFrame, weights: dict[str, float] | None, block_chars: int) -> tuple[DataFrame, int]:
    """The mix and its number of slots."""
    spark = documents.sparkSession
    chars = F.greatest(F.length(whole(F.col("text"))), F.lit(1)).cast("long")
    source = F.coalesce(F.col("source"), F.lit(NO_SOURCE))
    sizes = documents.groupBy(source.alias("s")).agg(F.sum(chars).alias("n"), F.count("*").alias("rows"))
    sizes = materialize(sizes, f"{run_dir(spark, 'source_mix')}/sizes")
    n_slots, groups, cycle = _schedule(sizes, weights, block_chars)
    per_cycle = len(cycle)

    # Positions within a source: sums over hash ranges first, then inside each range, so that
    # no task sees a whole source.
    ranges = max(1, isqrt(sizes.agg(F.sum("rows")).first()[0] or 0))
    mixed = F.xxhash64("doc.doc_id", "doc.text")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"), source.alias("s"), chars.alias("chars"))
    rows = rows.withColumn("h", mixed).withColumn("range", F.pmod("h", F.lit(ranges)))
    before = Window.partitionBy("s").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("s", "range").agg(F.sum("chars").alias("n")).select(
        "s", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"), F.sum("n").over(Window.partitionBy("s")).alias("size")
    )
    plan = spark.createDataFrame(groups, "group string, n_turns long, w long, n_blocks long")
    named = spark.createDataFrame([(s, s) for s, *_ in groups if s != SMALL], "s string, own string")
    offsets = offsets.join(F.broadcast(named), "s", "left").withColumn("group", F.coalesce("own", F.lit(SMALL))).join(F.broadcast(plan), "group")

    inside = Window.partitionBy("s", "range").orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inner", F.coalesce(F.sum("chars").over(inside), F.lit(0))).join(offsets, ["s", "range"])
    start = F.col("offset") + F.col("inner")
    # Small sources begin at different blocks, or all single documents would come first.
    begin = F.when(F.col("own").isNull(), F.pmod(F.xxhash64("s"), F.col("n_blocks"))).otherwise(0)
    block = (F.floor(start.cast("double") * F.col("n_blocks") / F.col("size")) + begin) % F.col("n_blocks")
    placed = placed.select("doc", "group", start.alias("place"), "n_turns", "w", "n_blocks", block.alias("block"))

    # The blocks of a source take turns again and again until the mix ends.
    last_epoch = F.floor((F.col("n_turns") - 1 - F.col("block")) / F.col("n_blocks"))
    repeated = placed.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), last_epoch)))
    turn = F.col("epoch") * F.col("n_blocks") + F.col("block")
    due = repeated.select("doc", "group", "epoch", "place", F.floor(turn / F.col("w")).alias("cycle_no"), (turn % F.col("w")).alias("k"))
    pattern = spark.createDataFrame(cycle, "group string, k long, at long")
    slot = (F.col("cycle_no") * per_cycle + F.col("at")).alias("slot")
    return due.join(F.broadcast(pattern), ["group", "k"]).select("doc", "group", "epoch", slot, "place"), n_slots


def in_mix_order(documents: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents of a mix with their own columns, stored in the order of the mix.

    Slots hold about the same amount of text, so equal runs of slots make equal partitions.
    """
    mixed, n_slots = _mixed(documents, weights, block_chars)
    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = mixed.repartitionById(n, F.floor(F.col("slot") * n / n_slots).cast("int"))
    return ordered.sortWithinPartitions("slot", "place").select("doc.*")


def with_places(stored: DataFrame) -> DataFrame:
    """``row``, the input row, and its ``place`` from 0 in the order in which a Parquet table was stored.

    Spark reads the files of a table in any order; their names and row numbers keep the order.
    """
    rows = stored.select(F.struct(*[F.col(f"`{c}`") for c in stored.columns]).alias("row"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("n"))
    # One row a file.  A number of more than five digits makes a name longer, so sort by the number.
    number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    before = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.count("*").alias("size")).select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(files), "file").select("row", (F.col("before") + F.col("n")).alias("place"))
