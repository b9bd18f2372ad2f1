"""Exact Jaccard self-join of documents on word shingles, with PartEnum signatures.

Two sets whose Jaccard similarity reaches the threshold, and whose sizes lie in one band,
differ in at most k elements. The hash domain is cut into enough first-level parts that one
of them holds at most one difference, and each part into four cells. A set's signatures are
its contents of three of the four cells of each part, so such sets share one signature.

1. ``_attributes``: size and identity of each document's set. Equal sets form one class.
2. ``_supported``: a set that has a partner shares most of its shingles with it. Sets with
   too few shingles that occur elsewhere are left out; this loses no link.
3. ``_signature_links``: sets that share a signature are chained into candidate families.
4. ``_verified``: families are cut into blocks of bounded weight and every pair of blocks is
   compared exactly as matrices. Rows grow with members and blocks, not with pairs.
5. Components of the links, by their smallest document id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.components import connected_components, local_labels
from cohortspark.llm.hashing import mix, set_key, shingle_sets
from cohortspark.session import cut_lineage, num_partitions, ship_package

FLUSH = 1 << 21  # shingles or signatures held before they are sent
PART = 1 << 22  # shingles or signatures that meet in one task, about
BLOCK_SHINGLES, BLOCK_SETS = 250_000, 1024  # weight of one side of an exact comparison
CELLS = 4

Batches = Iterator[pa.RecordBatch]


def ngram_jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             percent: int = 80) -> DataFrame:
    """Near-duplicate class of every document.

    Two documents link when 100 * |A and B| >= percent * |A or B| for their sets of distinct
    five-word shingles (ASCII letters folded; a shorter text is one shingle). Returns per row
    of ``docs``: the id, ``n_shingles``, ``component_id`` (smallest id reachable by links) and
    ``n_links`` (other rows it links to). Null or wordless texts have 0 shingles, no links and
    their own id. Repeated rows are copies like any other. Rows with a null id take part and
    get a component id from their class if it has one. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    attributes = cut_lineage(docs.mapInArrow(_attributes, "doc_id long, key long, n_shingles long"))
    classes = cut_lineage(attributes.where("n_shingles > 0").groupBy("key", "n_shingles")
                          .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    supported = _supported(docs.select("text"), _parts(attributes, F.sum("n_shingles")))
    likely = classes.join(supported, "key").where(F.col("shared") * 100 >= F.col("n_shingles") * percent)
    likely = likely.select("key", "copies", F.col("first_id").alias("id"))
    sets = cut_lineage(docs.join(likely, docs.doc_id.eqNullSafe(likely.id)).select("text", "key", "copies")
                       .mapInArrow(_sets, "key long, copies long, n long, members binary"))
    families = connected_components(_signature_links(sets, percent))
    found = cut_lineage(_verified(sets, families, percent))
    near = connected_components(found.select("u", "v"))
    classes = classes.join(near.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    lowest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = found.groupBy(F.col("u").alias("key")).agg(F.sum("links").alias("links"))
    classes = classes.join(lowest, "component").join(linked, "key", "left").select(
        "key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return attributes.join(classes, "key", "left").select(
        F.col("doc_id").alias(id_col), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, less all but one of each near-duplicate class.

    The row with the smallest id stays, and of repeated rows the first; rows without an id go first.
    Rows without words have no duplicates and all stay. ``docs`` must give the same rows in the same
    order whenever it is read, as files do.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    classes = ngram_jaccard_components(numbered, row, text_col, percent).select(F.col(row).alias("_row"), "component_id")
    names = numbered.select(F.col(row).alias("_row"), F.col(id_col).alias("id"))
    first = (classes.join(names, "_row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "_row")).alias("first")).select(F.col("first._row").alias(row)))
    return numbered.join(first, row).select(*docs.columns)


def _parts(rows: DataFrame, items: Column) -> int:
    """Into how many parts to deal ``items`` (an aggregate of ``rows``), so that a task's memory does not grow with them."""
    return max(num_partitions(rows.sparkSession), ceil((rows.agg(items).first()[0] or 0) / PART))


def _attributes(batches: Batches) -> Batches:
    for batch in batches:
        sets = shingle_sets(batch.column("text"))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "key": pa.array([set_key(s) for s in sets], pa.int64()),
                               "n_shingles": pa.array([len(s) for s in sets], pa.int64())})


def _sets(batches: Batches) -> Batches:
    """The sets of the chosen documents; a row with the same id but another text is dropped."""
    for batch in batches:
        keys = batch.column("key").to_pylist()
        rows = [(k, c, len(s), s.tobytes()) for s, k, c in
                zip(shingle_sets(batch.column("text")), keys, batch.column("copies").to_pylist()) if set_key(s) == k]
        yield _rows(rows, key=pa.int64(), copies=pa.int64(), n=pa.int64(), members=pa.binary())


def _rows(rows: list[tuple], **fields: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, fields.values())], list(fields))


def _supported(texts: DataFrame, parts: int) -> DataFrame:
    """(key, shared): how many shingles of each set occur in more than one set.

    Shingles travel as packed arrays dealt by hash. Each task sends equal sets once. Hashes are
    cut to 32 bits within a part, so ``shared`` can be too high, never too low.
    """
    def send(batches: Batches) -> Batches:
        seen: set[int] = set()
        sets: list[np.ndarray] = []
        keys: list[int] = []

        def flush() -> Batches:
            sizes, values = [len(s) for s in sets], np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), sizes)
            part = (values >> np.uint64(32)) % np.uint64(parts)
            names = np.array(keys, np.int64)
            rows = []
            for p, own in _split(part, parts):
                owners, counts = _runs(owner[own])
                rows.append((p, names[owners].tobytes(), counts.astype(np.uint32).tobytes(),
                             values[own].astype(np.uint32).tobytes()))
            yield _rows(rows, part=pa.int32(), keys=pa.binary(), counts=pa.binary(), values=pa.binary())

        held = 0
        for batch in batches:
            for s in shingle_sets(batch.column("text")):
                if len(s) and (key := set_key(s)) not in seen:
                    seen.add(key)
                    sets.append(s)
                    keys.append(key)
                    held += len(s)
                    if held >= FLUSH:
                        yield from flush()
                        sets, keys, held = [], [], 0
        if sets:
            yield from flush()

    def count(batches: Batches) -> Batches:
        got = [x for b in batches for x in zip(*(b.column(c).to_pylist() for c in ("part", "keys", "counts", "values")))]
        if not got:
            return
        keys = np.concatenate([np.frombuffer(x[1], np.int64) for x in got])
        counts = np.concatenate([np.frombuffer(x[2], np.uint32) for x in got])
        values = np.concatenate([np.frombuffer(x[3], np.uint32).astype(np.uint64) | np.uint64(x[0] << 32) for x in got])
        del got
        order = np.argsort(values)
        values = values[order]
        same = np.concatenate(([False], values[1:] == values[:-1], [False]))
        shared = np.zeros(len(values), np.int64)
        shared[order] = same[1:] | same[:-1]
        total = np.add.reduceat(shared, np.cumsum(counts, dtype=np.int64) - counts)
        keys, total = keys[total > 0], total[total > 0]
        rows = [(p, keys[own].tobytes(), total[own].astype(np.uint32).tobytes())
                for p, own in _split(keys.view(np.uint64) % np.uint64(parts), parts)]
        yield _rows(rows, part=pa.int32(), keys=pa.binary(), counts=pa.binary())

    def add(batches: Batches) -> Batches:
        got = [x for b in batches for x in zip(b.column("keys").to_pylist(), b.column("counts").to_pylist())]
        if got:
            keys, where = np.unique(np.concatenate([np.frombuffer(x[0], np.int64) for x in got]), return_inverse=True)
            total = np.bincount(where, np.concatenate([np.frombuffer(x[1], np.uint32) for x in got]), len(keys))
            yield pa.record_batch({"key": keys, "shared": total.astype(np.int64)})

    sent = texts.mapInArrow(send, "part int, keys binary, counts binary, values binary").repartitionById(parts, "part")
    counted = sent.mapInArrow(count, "part int, keys binary, counts binary").repartitionById(parts, "part")
    return counted.mapInArrow(add, "key long, shared long")


def _split(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of each part that occurs, in order."""
    part = part.astype(np.uint16 if parts < 1 << 16 else np.uint32)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    for p in range(parts):
        own = order[ends[p - 1] if p else 0 : ends[p]]
        if len(own):
            yield p, own


def _runs(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.concatenate(([True], x[1:] != x[:-1])))
    return x[first], np.diff(np.append(first, len(x)))


def size_band(n: int, percent: int) -> tuple[int, int]:
    """The number of the band that holds size n >= 1, and the largest size in it."""
    band, high = 0, 1
    while high < n:
        band, high = band + 1, max(high + 1, (high + 1) * 100 // percent)
    return band, high


def signatures(members: np.ndarray, band: int, high: int, percent: int) -> np.ndarray:
    """PartEnum signatures of one set among sets of at most ``high`` elements.

    Signatures of empty contents would join everything. They are left out wherever the set has
    more well-filled parts than differences can touch, for then a filled one is shared too.
    """
    touched = 2 * (100 - percent) * high // (100 + percent) // 2  # parts that can hold two differences
    parts = touched + 1 + touched // 16
    cell = (members % np.uint64(parts)) * np.uint64(CELLS) + (members >> np.uint64(62))
    content = np.zeros(parts * CELLS, np.uint64)
    np.add.at(content, cell, mix(members))
    filled = np.bincount(cell.astype(np.int64), minlength=parts * CELLS).reshape(parts, CELLS) > 0
    content = content.reshape(parts, CELLS)
    names = mix(np.arange(parts * CELLS, dtype=np.uint64) + np.uint64(band << 40)).reshape(parts, CELLS)
    out = mix(content.sum(1, keepdims=True, dtype=np.uint64) - content + names)
    cells = filled.sum(1)
    if (cells >= 2).sum() > touched:
        return out[(cells[:, None] - filled) > 0]
    return out.ravel()


def _node(keys: np.ndarray, band: np.ndarray | int) -> np.ndarray:
    return mix(keys.view(np.uint64) ^ mix(np.atleast_1d(np.asarray(band, np.uint64)) + np.uint64(77))).view(np.int64)


def _signature_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that chain the sets sharing a signature; nodes are sets within one band."""
    # a set of n shingles has about this many signatures in its two bands
    parts = _parts(sets, F.sum(10.0 * F.col("n") * (100 - percent) / (100 + percent) + 2 * CELLS))

    def send(batches: Batches) -> Batches:
        held, nodes, marks = 0, [], []

        def flush() -> Batches:
            node, mark = np.repeat(nodes, [len(m) for m in marks]), np.concatenate(marks)
            rows = [(p, node[own].tobytes(), mark[own].tobytes()) for p, own in _split(mark % np.uint64(parts), parts)]
            yield _rows(rows, part=pa.int32(), nodes=pa.binary(), marks=pa.binary())

        for batch in batches:
            for key, members in zip(batch.column("key").to_numpy(), batch.column("members").to_pylist()):
                members = np.frombuffer(members, np.uint64)
                band, high = size_band(len(members), percent)
                for b, h in ((band, high), (band + 1, max(high + 1, (high + 1) * 100 // percent))):
                    marks.append(signatures(members, b, h, percent))
                    nodes.append(_node(np.array([key]), b)[0])
                    held += len(marks[-1])
                if held >= FLUSH:
                    yield from flush()
                    held, nodes, marks = 0, [], []
        if marks:
            yield from flush()

    def chain(batches: Batches) -> Batches:
        got = [x for b in batches for x in zip(b.column("nodes").to_pylist(), b.column("marks").to_pylist())]
        if not got:
            return
        nodes = np.concatenate([np.frombuffer(x[0], np.int64) for x in got])
        marks = np.concatenate([np.frombuffer(x[1], np.uint64) for x in got])
        order = np.argsort(marks)
        nodes, marks = nodes[order], marks[order]
        same = np.flatnonzero(marks[1:] == marks[:-1])
        u, v = _forest(nodes[same], nodes[same + 1])
        rows = [(p, u[own].tobytes(), v[own].tobytes()) for p, own in _split(v.view(np.uint64) % np.uint64(parts), parts)]
        yield _rows(rows, part=pa.int32(), u=pa.binary(), v=pa.binary())

    def gather(batches: Batches) -> Batches:
        """A set is chained in every task that one of its signatures went to; here these links meet."""
        got = [x for b in batches for x in zip(b.column("u").to_pylist(), b.column("v").to_pylist())]
        if got:
            u, v = _forest(*(np.concatenate([np.frombuffer(x[k], np.int64) for x in got]) for k in (0, 1)))
            yield pa.record_batch({"u": u, "v": v})

    sent = sets.select("key", "members").mapInArrow(send, "part int, nodes binary, marks binary")
    chained = sent.repartitionById(parts, "part").mapInArrow(chain, "part int, u binary, v binary")
    return chained.repartitionById(parts, "part").mapInArrow(gather, "u long, v long")


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (head, node) that connect what the links (a[i], b[i]) connect, one for each node but the heads."""
    names, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    label = local_labels(place[: len(a)], place[len(a) :], len(names))
    far = np.flatnonzero(label != np.arange(len(names)))
    return names[label[far]], names[far]


def _verified(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Per set and comparison (u, v, links): v is the head of the sets found linked to u there.

    ``links`` counts the documents of other classes that u links to. A pair is compared in the
    higher of its two size bands alone, so it counts once.
    """
    def bands(batches: Batches) -> Batches:
        for batch in batches:
            keys, sizes = batch.column("key").to_numpy(), batch.column("n").to_numpy()
            own = np.array([size_band(int(n), percent)[0] for n in sizes], np.int64)
            for up in (0, 1):
                yield pa.record_batch({"node": _node(keys, own + up), "key": keys, "n": sizes, "lower": np.full(len(keys), up)})

    members = (sets.select("key", "n").distinct().mapInArrow(bands, "node long, key long, n long, lower long")
               .join(families, "node"))
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.sum("n") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_SETS)).cast("int").alias("blocks"))
    cells = (members.join(blocks, "component")
             .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", "component", "lower", F.least("block", "other").alias("a"),
                     F.greatest("block", "other").alias("b"), "block"))
    parts = num_partitions(sets.sparkSession)
    dealt = (cells.join(sets.select("key", "copies", "members"), "key")
             .repartition(parts, "component", "a", "b").sortWithinPartitions("component", "a", "b", "key"))
    return dealt.mapInArrow(_comparer(percent), "u long, v long, links long")


def _comparer(percent: int) -> Callable[[Batches], Batches]:
    def compare(batches: Batches) -> Batches:
        now, rows = None, []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("component", "a", "b", "key", "copies", "lower", "block", "members"))):
                if row[:3] != now:
                    if len(rows) > 1:
                        yield compared(now, rows)
                    now, rows = row[:3], []
                if not rows or rows[-1][0] != row[3]:  # a repeated document comes once
                    rows.append(row[3:])
        if len(rows) > 1:
            yield compared(now, rows)

    def compared(cell: tuple, rows: list[tuple]) -> pa.RecordBatch:
        rows = sorted(rows, key=lambda r: r[3])
        keys, copies, lower, block = (np.array(c, np.int64) for c in list(zip(*rows))[:4])
        sets = [np.frombuffer(r[4], np.uint64) for r in rows]
        half = int((block == cell[1]).sum())
        left, right = slice(0, half), slice(0 if cell[1] == cell[2] else half, len(rows))
        common = overlaps(sets, left, right)
        sizes = np.array([len(s) for s in sets])
        linked = 100 * common >= percent * (sizes[left, None] + sizes[None, right] - common)
        linked &= (keys[left, None] != keys[None, right]) & ((lower[left, None] & lower[None, right]) == 0)
        links = np.zeros(len(rows), np.int64)
        links[left] += linked @ copies[right]
        if cell[1] != cell[2]:
            links[right] += copies[left] @ linked
        i, j = np.nonzero(linked)
        label = local_labels(i, j + right.start, len(rows))
        told = links > 0
        return pa.record_batch({"u": keys[told], "v": keys[label][told], "links": links[told]})

    return compare


def overlaps(sets: list[np.ndarray], left: slice, right: slice, width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of each left set with each right set."""
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keep = np.bincount(place, minlength=len(values))[place] > 1
    column, place = np.unique(place[keep], return_inverse=True)
    owner = owner[keep]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    out = np.zeros((len(range(*left.indices(len(sets)))), len(range(*right.indices(len(sets))))), np.float64)
    for at in range(0, len(column), width):
        own = slice(*np.searchsorted(place, (at, at + width)))
        table = np.zeros((len(sets), min(width, len(column) - at)), np.float32)
        table[owner[own], place[own] - at] = 1
        out += table[left] @ table[right].T
    return out.astype(np.int64)
