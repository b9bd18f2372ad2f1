"""Ranked lexical search over an inverted index, term at a time with limited accumulators.

``build_index`` packs documents into blocks, each with the postings of all its terms. ``search`` takes a
block at a time. A query's terms are added up rarest first, with one accumulator for each document met. Once the terms that are
left cannot lift a new document to the k-th best score, no more accumulators are created; those there
are still get every term, so their scores are exact. The k-th best score carries over from block to
block within a task, and the best of all tasks are merged.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import cut_lineage, ship_package

BLOCK_BYTES = 16 << 20  # text of a block; one longer text is a block of its own
BLOCK_DOCS = 1 << 15
ITEMS = 4096  # queries that are sent to all tasks at once; more take more passes over the index
MERGE_PARTS = 256  # in which the tasks' best documents are merged first
TOP = 50

# letters and digits of ASCII and all bytes above it make terms; A-Z become a-z, all else a space
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

INDEX = "docs binary, sizes binary, n_docs long, n_terms long, terms binary, ends binary, places binary, counts binary"


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_FOLD).split()


def _pack(docs: list[int], texts: list[list[bytes]]) -> dict[str, object]:
    """One row of the index; the postings of term i end at ``ends[i]`` and are sorted by place."""
    number = defaultdict(count().__next__)
    found = [np.fromiter(map(number.__getitem__, t), np.int64, len(t)) for t in texts]
    keys = np.concatenate([np.zeros(0, np.int64), *(t << 32 | place for place, t in enumerate(found))])
    keys, tf = np.unique(keys, return_counts=True)
    sizes = np.array([len(t) for t in texts], np.int64)
    return {"docs": np.array(docs, np.int64).tobytes(), "sizes": sizes.tobytes(), "n_docs": int((sizes > 0).sum()), "n_terms": int(sizes.sum()),
            "terms": b" ".join(number), "ends": np.searchsorted(keys, np.arange(1, len(number) + 1) << 32).astype(np.int32).tobytes(),
            "places": (keys & 0xFFFFFFFF).astype(np.uint16).tobytes(), "counts": tf.astype(np.uint32).tobytes()}


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all texts, kept in the shared checkpoint folder.

    Texts that are null or without a term hold nothing; rows without an id are left out. Repeated
    rows are documents of their own. Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                if ids and (held + len(text) > BLOCK_BYTES or len(ids) == BLOCK_DOCS):
                    yield pa.RecordBatch.from_pylist([_pack(ids, texts)])
                    ids, texts, held = [], [], 0
                ids.append(doc)
                texts.append(terms_of(text))
                held += len(text)
        if ids:
            yield pa.RecordBatch.from_pylist([_pack(ids, texts)])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return cut_lineage(rows.mapInArrow(run, INDEX))


class Block:
    """The documents and postings of one index row."""

    def __init__(self, row: dict) -> None:
        self.docs, self.sizes = np.frombuffer(row["docs"], np.int64), np.frombuffer(row["sizes"], np.int64)
        self.number = {t: n for n, t in enumerate(row["terms"].split(b" "))} if row["terms"] else {}
        self.ends = np.concatenate(([0], np.frombuffer(row["ends"], np.int32)))
        self.places, self.counts = np.frombuffer(row["places"], np.uint16), np.frombuffer(row["counts"], np.uint32)
        self.impacts: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}

    def postings(self, term: int, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Places of a term, what it adds there for a weight of 1, and the most of that."""
        if term not in self.impacts:
            own = slice(self.ends[term], self.ends[term + 1])
            places, tf = self.places[own], self.counts[own].astype(np.int64)
            impact = 1_000_000_000 * tf // (1000 * tf + 20 * norms[places])
            self.impacts[term] = places, impact, int(impact.max())
        return self.impacts[term]


def best_in_block(block: Block, weights: list[tuple[int, bytes]], norms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) with every document that scores at least ``least`` and is among the block's k best.

    ``weights`` holds (weight, term) of a query, rarest first. Documents of equal score are all returned.
    """
    lists = [(w, *block.postings(block.number[t], norms)) for w, t in weights if w and t in block.number]
    left = np.cumsum([0, *(w * most for w, _, _, most in reversed(lists))])[::-1].tolist()  # what terms from here on can add
    scores, own = np.zeros(len(block.docs), np.int64), None
    for n, (weight, places, impact, _) in enumerate(lists):
        if own is None and (left[n] < least or left[n] < scores.max() and k <= len(scores)):
            least = max(least, int(np.partition(scores, -k)[-k])) if k <= len(scores) else least
            if left[n] < least:  # no document without a score can get there any more
                own = np.flatnonzero(scores)
        if own is None:
            scores[places] += weight * impact
        elif 8 * len(own) < len(places):
            at = np.minimum(np.searchsorted(places, own), len(places) - 1)
            hit = places[at] == own
            scores[own[hit]] += weight * impact[at[hit]]
        else:
            scores[places] += np.where(scores[places] > 0, weight * impact, 0)
    if k < len(scores):
        least = max(least, int(np.partition(scores, -k)[-k]))
    found = np.flatnonzero(scores >= max(least, 1))
    return found, scores[found]


def search(index: DataFrame, items: DataFrame, k: int = TOP, item_col: str = "item_id", text_col: str = "text",
           id_col: str = "doc_id") -> DataFrame:
    """(item, rank, id, score): the k best documents of the index for every item, ties by ascending id.

    A term found in df of N documents weighs floor(1000 ln((2N + 2) / (2 df + 1))) and adds, with tf occurrences in a
    document of n terms, weight * (10**9 tf div (1000 tf + 20 m)), m = 50 + 50 n N div all terms (BM25 with k1 = 2, b = 0.5,
    in whole numbers). Each term of an item counts once. Only scores above 0 are listed. Texts of several rows with one item id are
    one item; items without an id, a text or a term get no rows.
    """
    spark = index.sparkSession
    total = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    out = None
    for sent in _item_blocks(items, item_col, text_col):
        df = _document_counts(index, sent)
        weight = {t: math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for t, n in df.items()}
        queries = spark.sparkContext.broadcast([(item, sorted(((weight[t], t) for t in terms if t in df), reverse=True)) for item, terms in sent.value])
        hits = index.mapInArrow(lambda batches, queries=queries: _answers(batches, queries, k, *total), "item long, id long, score long")
        out = hits if out is None else out.union(hits)
    if out is None:
        out = spark.createDataFrame([], "item long, id long, score long")
    for keys in (["item", "part"], ["item"]):
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        out = out.withColumn("part", F.spark_partition_id() % MERGE_PARTS) if "part" in keys else out
        out = out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return out.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _answers(batches: Iterator[pa.RecordBatch], queries: Broadcast, k: int, n_docs: int, n_terms: int) -> Iterator[pa.RecordBatch]:
    best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, _ in queries.value}
    for batch in batches:
        for row in batch.to_pylist():
            block = Block(row)
            norms = 50 + 50 * block.sizes * n_docs // max(n_terms, 1)
            for item, weights in queries.value:
                docs, scores = best[item]
                places, new = best_in_block(block, weights, norms, k, int(scores[k - 1]) if len(scores) >= k else 0)
                if len(new):
                    docs, scores = np.concatenate((docs, block.docs[places])), np.concatenate((scores, new))
                    order = np.lexsort((docs, -scores))[:k]
                    best[item] = docs[order], scores[order]
    for item, (docs, scores) in best.items():
        if len(docs):
            yield pa.record_batch({"item": pa.array(np.full(len(docs), item, np.int64)), "id": pa.array(docs), "score": pa.array(scores)})


def _document_counts(index: DataFrame, sent: Broadcast) -> dict[bytes, int]:
    """In how many documents each term of the sent items occurs; terms that none holds are missing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = {t for _, terms in sent.value for t in terms}, Counter()
        for batch in batches:
            for terms, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sizes = np.diff(np.frombuffer(ends, np.int32), prepend=0)
                seen.update({t: int(n) for t, n in zip(terms.split(b" "), sizes) if t in wanted})
        yield pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["term", "df"])

    counts = index.select("terms", "ends").mapInArrow(run, "term binary, df long").groupBy("term").agg(F.sum("df").alias("df"))
    return {bytes(r.term): r.df for r in counts.collect()}


def _item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[Broadcast]:
    """(item, terms) of all items with a term, in blocks of about ``ITEMS``, each sent to all tasks."""
    rows = items.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).dropna().distinct()
    blocks = -(-rows.count() // ITEMS)
    for n in range(blocks):
        own = defaultdict(set)
        for row in rows.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == n).collect():
            own[row.item].update(terms_of(row.text))
        yield items.sparkSession.sparkContext.broadcast(sorted((item, sorted(terms)) for item, terms in own.items() if terms))
