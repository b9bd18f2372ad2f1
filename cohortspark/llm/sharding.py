"""Shards of near-equal size that never split a group of equal texts, by minimax partition.

Texts are ordered by hash, so equal texts are neighbours and form one group. A binary search finds the smallest
capacity for which greedy filling needs no more than the given number of shards. As there may be more
groups than fit into one row, neighbours are first summed into at most ``CELLS`` cells. The search lets shards
end anywhere within a cell of several groups, which can only make the capacity too small. The few cells
in which a shard ends are then divided, and the search is repeated until all ends lie between groups. The
capacity is then the smallest for the groups themselves, and the cuts stay within it, as close to even as
the cells allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import cut_lineage

CELL_BITS = 14
CELLS = 1 << CELL_BITS
FINER_BITS = 10  # a cell in which a shard ends is divided into up to 2 ** FINER_BITS
ROW_BYTES = 8  # what a row costs besides its text


def _greedy(cells: Column, capacity: Column) -> Column:
    """From the given end: (fill of the open shard, cells at which a shard was closed)."""
    def step(state: Column, cell: Column) -> Column:
        fits = state["fill"] + cell["size"] <= capacity
        return F.struct(
            F.when(fits, state["fill"] + cell["size"]).otherwise(cell["size"]).alias("fill"),
            F.when(fits, state["closed"]).otherwise(F.concat(state["closed"], F.array(cell["cell"]))).alias("closed"))

    return F.aggregate(cells, F.struct(F.lit(0).cast("long").alias("fill"), F.array().cast("array<long>").alias("closed")), step)


def _greedy_within(cells: Column, capacity: Column) -> Column:
    """As ``_greedy``, but shards may end within cells that are not ``whole``: (fill, number closed, those cells)."""
    def step(state: Column, cell: Column) -> Column:
        fill = state["fill"] + cell["size"]
        ends = F.ceil(fill / capacity).cast("long") - 1
        within = ~cell["whole"] & ((ends > 1) | (state["fill"] < capacity))
        return F.when(fill <= capacity, F.struct(fill.alias("fill"), state["closed"].alias("closed"), state["within"].alias("within"))).otherwise(F.struct(
            F.when(cell["whole"], cell["size"]).otherwise(fill - ends * capacity).alias("fill"),
            (state["closed"] + F.when(cell["whole"], 1).otherwise(ends)).alias("closed"),
            F.when(within, F.concat(state["within"], F.array(cell["cell"]))).otherwise(state["within"]).alias("within")))

    start = F.struct(F.lit(0).cast("long").alias("fill"), F.lit(0).cast("long").alias("closed"), F.array().cast("array<long>").alias("within"))
    return F.aggregate(cells, start, step)


def smallest_capacity(cells: Column, shards: int) -> Column:
    """The least capacity with which the ordered ``cells`` (cell, size, whole) fit into ``shards`` shards.

    Only cells that are ``whole`` must lie in one shard.
    """
    total = F.aggregate(cells, F.lit(0).cast("long"), lambda a, c: a + c["size"])
    largest = F.array_max(F.transform(cells, lambda c: F.when(c["whole"], c["size"]).otherwise(0)))
    low = F.greatest(largest, F.ceil(total / shards).cast("long"))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("long")
        enough = _greedy_within(cells, middle)["closed"] < shards
        done = state["low"] >= state["high"]
        return (F.when(done, state)
                .when(enough, F.struct(state["low"].alias("low"), middle.alias("high")))
                .otherwise(F.struct((middle + 1).alias("low"), state["high"].alias("high"))))

    # twice the lower bound always suffices, and halving it takes no more than 62 steps
    start = F.struct(low.alias("low"), (2 * low).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(62)), start, halve)["high"]


def _sums(rows: DataFrame, bits: Column) -> DataFrame:
    """(cell, bits, size, whole): hashes that are equal but for their last ``bits`` bits, summed; ``cell`` is the lowest of them."""
    low = F.call_function("shiftleft", F.call_function("shiftright", "hash", "bits"), F.col("bits"))
    return rows.withColumn("bits", bits.cast("int")).groupBy(low.alias("cell"), "bits").agg(
        F.sum("size").alias("size"), (F.min("hash") == F.max("hash")).alias("whole"))


def find_cuts(rows: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The smallest capacity for the groups of equal ``hash`` in ``rows`` (hash, size), and the first hashes of shards 1, 2, ..."""
    cells = cut_lineage(_sums(rows, F.lit(64 - CELL_BITS)))
    while True:
        plan = cells.agg(F.sort_array(F.collect_list(F.struct("cell", "size", "whole"))).alias("cells"), F.sum("size").alias("total"))
        plan = cut_lineage(plan.where("total > 0").withColumn("capacity", smallest_capacity(F.col("cells"), shards)))
        found = plan.select("capacity", _greedy_within(F.col("cells"), F.col("capacity"))["within"].alias("within")).first()
        if not found:
            return 0, []
        if not found.within:
            plan = plan.withColumn("last", _greedy(F.reverse("cells"), F.col("capacity"))["closed"])
            return found.capacity, plan.select(_cuts(F.col("cells"), shards).alias("cuts")).first().cuts
        ends = F.col("cell").isin(found.within)  # fewer than there are shards
        bits = F.lit(None)
        for cell, old in cells.where(ends).select("cell", "bits").collect():
            bits = F.when(F.col("hash").between(cell, cell + (1 << old) - 1), max(0, old - FINER_BITS)).otherwise(bits)
        finer = _sums(rows.withColumn("finer", bits).where("finer IS NOT NULL"), F.col("finer"))
        cells = cut_lineage(cells.where(~ends).unionByName(finer))


def _cuts(cells: Column, shards: int) -> Column:
    """The first cells of shards 1, 2, ...: near even, none over the column ``capacity``.

    The column ``last`` holds, for j = 1, 2, ..., the cell left of the longest tail that fits into j shards. A
    shard may close early only where the rest still fits into the shards that are left.
    """
    capacity = F.col("capacity")
    last = F.col("last")

    def step(state: Column, cell: Column) -> Column:
        left = F.lit(shards - 1) - F.size(state["cuts"])
        full = state["fill"] + cell["size"] > capacity
        even = (state["fill"] + cell["size"] / 2) * (left + 1) > state["rest"]
        safe = F.coalesce(F.get(last, left - 1), F.lit(-1)) < cell["cell"]
        cut = (state["fill"] > 0) & (left > 0) & (full | (even & safe))
        return F.struct(
            F.when(cut, cell["size"]).otherwise(state["fill"] + cell["size"]).alias("fill"),
            F.when(cut, state["rest"] - state["fill"]).otherwise(state["rest"]).alias("rest"),
            F.when(cut, F.concat(state["cuts"], F.array(cell["cell"]))).otherwise(state["cuts"]).alias("cuts"))

    start = F.struct(F.lit(0).cast("long").alias("fill"), F.col("total").alias("rest"), F.array().cast("array<long>").alias("cuts"))
    return F.aggregate(cells, start, step)["cuts"]


def shard_by_size(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row.

    ``size`` is the UTF-8 length of the text plus ``ROW_BYTES``; a null text counts as empty.
    ``slot`` numbers the rows of a shard from 0 without gaps. Equal texts, repeated rows included,
    share a shard, so a group larger than an even share makes its shard larger. With fewer
    different texts than shards some shards stay empty. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col(id_col).cast("long").alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("hash")))
    _, cuts = find_cuts(rows, shards)
    shard = F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda first: first <= F.col("hash"))) if cuts else F.lit(0)
    rows = rows.withColumn("cell", F.shiftright("hash", 64 - CELL_BITS)).withColumn("shard", shard)
    # a cell with many rows, such as copies of one text, is numbered in several parts; there are at most 1.25 * CELLS parts
    cells = cut_lineage(rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n")))
    share = -(-(cells.agg(F.sum("n")).first()[0] or 1) * 4 // CELLS)
    cells = cells.select("cell", F.ceil(F.col("n") / share).alias("parts"))
    rows = rows.join(F.broadcast(cells), "cell").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")))
    counts = rows.groupBy("shard", "cell", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "cell", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("shard", "cell", "part").orderBy("hash", "id")
    numbered = rows.withColumn("row", F.row_number().over(own)).join(F.broadcast(counts), ["shard", "cell", "part"])
    return numbered.select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                           (F.col("before") + F.col("row") - 1).cast("long").alias("slot"))
