"""Benchmark items that leaked into documents: BM25 retrieval by passage, then exact overlap.

The benchmark is indexed by its three-word shingles, weighted by BM25 and scaled so that an item
scores 1 against itself. Every passage of every document queries the index with block-max WAND, which
skips items and blocks that cannot reach the threshold. For each item found, question and answer
are then compared with the whole document. Case and the marks of sentences make no difference, signs
of arithmetic do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.hashing import mix, string_buffers, word_hashes
from cohortspark.session import ship_package

GRAM = 3
PASSAGE = 128  # words of a passage; each starts half a passage after the one before
SEGMENT = PASSAGE // 2  # longer items are indexed in parts of this many words, which some passage holds whole
BLOCK = 16  # postings of a block
ITEMS = 20_000  # items of one index, which is sent to all tasks; more items take more passes
K1, B = 1.2, 0.75
PIECE = 1 << 22  # bytes of text searched at a time

MARKS = r"""[.,;:!?"'()\[\]…“”„‘’«»‹›。，、！？：；]"""  # of sentences; they part words and are otherwise ignored

Item = tuple[int, str]


def grams(words: np.ndarray) -> np.ndarray:
    """Hashes of the three-word shingles in order; a shorter text is one shingle, if it has words."""
    if 0 < len(words) < GRAM:
        return mix(words.sum(keepdims=True, dtype=np.uint64) + np.uint64(len(words)))
    n = max(0, len(words) - GRAM + 1)
    return mix(words[:n] + mix(words[1 : n + 1] + mix(words[2 : n + 2])))


def _plain(column: pa.Array) -> pa.Array:
    """The texts in lower case, with spaces in place of the marks of sentences."""
    return pc.replace_substring_regex(pc.utf8_lower(column), MARKS, " ")


def _words(text: str) -> np.ndarray:
    data, bounds = string_buffers(_plain(pa.array([text], pa.string())))
    return word_hashes(data, bounds)[0]


class ItemIndex:
    """Inverted index of the segments of benchmark items, with the highest weight of each block."""

    def __init__(self, items: tuple[Item, ...]) -> None:
        self.items = [item for item, _ in items]
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []  # grams of question and answer
        owners, entries = [], []
        for item, (_, text) in enumerate(items):
            words = _words(text)
            # the answer is what follows the last line end or question mark; else the second half
            head = max(text.rstrip().rfind("\n"), text.rstrip().rfind("?")) + 1
            cut = len(_words(text[:head])) if head and GRAM <= len(_words(text[head:])) else len(words) // 2
            # a part too short for a shingle is judged by the whole item
            parts = [part if len(part) >= GRAM else words for part in (words[:cut], words[cut:])]
            self.parts.append((np.unique(grams(parts[0])), np.unique(grams(parts[1]))))
            for at in range(0, max(1, len(words) - GRAM + 1), SEGMENT - GRAM + 1):
                if len(own := grams(words[at : at + SEGMENT])):
                    owners.append(item)
                    entries.append(np.unique(own, return_counts=True))
        self.owners = owners
        sizes = np.array([c.sum() for _, c in entries])
        place = np.repeat(np.arange(len(entries)), [len(t) for t, _ in entries])
        terms = np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in entries)])
        tf = np.concatenate([np.zeros(0), *(c for _, c in entries)])
        self.terms, term, df = np.unique(terms, return_inverse=True, return_counts=True)
        idf = np.log1p((len(entries) - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[place] / max(1, sizes.mean() if len(sizes) else 1)))
        weight /= np.bincount(place, weight, len(entries))[place]
        order = np.lexsort((place, term))
        ends = np.cumsum(df)
        self.postings = [(place[order[a:b]], weight[order[a:b]]) for a, b in zip(ends - df, ends)]
        self.blocks = [np.maximum.reduceat(w, np.arange(0, len(w), BLOCK)) for _, w in self.postings]
        self.most = np.array([w.max() for _, w in self.postings])
        self.low = np.zeros(1 << 20, bool)  # by low bits: most words of a corpus stop here
        self.low[(self.terms & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def look_up(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` that hold index terms, and these terms."""
        at = np.flatnonzero(self.low[(values & np.uint64((1 << 20) - 1)).astype(np.int64)])
        term = np.searchsorted(self.terms, values[at])
        right = self.terms[np.minimum(term, len(self.terms) - 1)] == values[at] if len(self.terms) else np.zeros(len(at), bool)
        return at[right], term[right]

    def retrieve(self, terms: np.ndarray, least: float) -> set[int]:
        """Places of the items with a segment that scores at least ``least`` for the distinct query terms."""
        end, found = len(self.owners), set()
        lists = [[int(self.postings[t][0][0]), 0, t] for t in terms.tolist()]  # current segment, position, term
        while True:
            lists.sort()
            bound, pivot = 0.0, None
            for k, (segment, _, t) in enumerate(lists):
                bound += self.most[t]
                if segment < end and bound >= least - 1e-9:
                    pivot = segment
                    break
            if pivot is None:
                return found
            while k + 1 < len(lists) and lists[k + 1][0] == pivot:
                k += 1
            for x in lists[: k + 1]:  # bring all lists up to the pivot
                x[1] += int(np.searchsorted(self.postings[x[2]][0][x[1] :], pivot))
                x[0] = int(self.postings[x[2]][0][x[1]]) if x[1] < len(self.postings[x[2]][0]) else end
            here = [x for x in lists[: k + 1] if x[0] < end]
            if sum(self.blocks[t][at // BLOCK] for _, at, t in here) < least - 1e-9:
                # no segment before the first block end, or the next list, can reach the threshold
                last = min(int(self.postings[t][0][min((at // BLOCK + 1) * BLOCK, len(self.postings[t][0])) - 1]) for _, at, t in here) + 1 if here else end
                target = max(pivot + 1, min(last, lists[k + 1][0] if k + 1 < len(lists) else end))
            else:
                if sum(self.postings[t][1][at] for segment, at, t in here if segment == pivot) >= least - 1e-9:
                    found.add(self.owners[pivot])
                target = pivot + 1
            for x in here:
                x[1] += int(np.searchsorted(self.postings[x[2]][0][x[1] :], target))
                x[0] = int(self.postings[x[2]][0][x[1]]) if x[1] < len(self.postings[x[2]][0]) else end


def leaks(column: pa.Array, index: ItemIndex, least: float, overlap: float) -> Iterator[tuple[int, int, float, float]]:
    """(row, item, question overlap, answer overlap) of the items that rows of a string array hold."""
    data, bounds = string_buffers(_plain(column))
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + PIECE, "right")) - 1)
        words, counts = word_hashes(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        firsts = np.cumsum(counts) - counts
        at, terms = index.look_up(grams(words) if len(words) >= GRAM else words[:0])
        owner = np.searchsorted(firsts, at, "right") - 1
        inside = at + GRAM <= firsts[owner] + counts[owner]  # not across two texts
        at, terms, owner = at[inside], terms[inside], owner[inside]
        for k in np.flatnonzero((counts > 0) & (counts < GRAM)).tolist():
            _, short = index.look_up(grams(words[firsts[k] : firsts[k] + counts[k]]))
            at, terms, owner = (np.append(a, b) for a, b in ((at, np.full(len(short), firsts[k])), (terms, short), (owner, np.full(len(short), k))))
        order = np.argsort(owner, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
            if not len(own):
                continue
            k, found = int(owner[own[0]]), set()
            half = (at[own] - firsts[k]) // SEGMENT  # a passage covers two halves
            for start in np.unique(np.concatenate((half, np.maximum(half - 1, 0)))).tolist():
                query = np.unique(terms[own[(half == start) | (half == start + 1)]])
                if index.most[query].sum() >= least - 1e-9:
                    found |= index.retrieve(query, least)
            if found:
                text = np.unique(grams(words[firsts[k] : firsts[k] + counts[k]]))
                for item in sorted(found):
                    shares = [float(np.isin(p, text).mean()) if len(p) else 1.0 for p in index.parts[item]]
                    if min(shares) >= overlap:
                        yield row + k, index.items[item], *shares
        row = end


@lru_cache(maxsize=2)
def _index(items: tuple[Item, ...]) -> ItemIndex:
    return ItemIndex(items)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, overlap: float = 0.5, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, question_overlap, answer_overlap) for every document that holds a benchmark item.

    A document holds an item if one of its passages scores at least ``least`` (1 is the item itself)
    and at least ``overlap`` of the three-word shingles of both question and answer occur in it.
    Documents and items without words match nothing, nor do items without an id. Repeated documents
    are reported each; of items with one id and different texts each is looked for. An empty benchmark gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, item long, question_overlap double, answer_overlap double"
    out = docs.sparkSession.createDataFrame([], schema)
    for sent in _item_blocks(benchmark, item_col, item_text_col):

        def search(batches: Iterator[pa.RecordBatch], sent: Broadcast = sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(leaks(batch.column("text"), _index(sent.value), least, overlap))
                if rows:
                    row, item, question, answer = zip(*rows)
                    yield pa.record_batch({"id": batch.column("id").take(pa.array(row)), "item": pa.array(item, pa.int64()),
                                           "question_overlap": pa.array(question), "answer_overlap": pa.array(answer)})

        out = out.union(docs.mapInArrow(search, schema))
    return out.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, overlap: float = 0.5, text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no item in the sense of ``find_leaks``."""
    place = docs.columns.index(text_col)
    for sent in _item_blocks(benchmark, item_col, item_text_col):

        def clean(batches: Iterator[pa.RecordBatch], sent: Broadcast = sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in leaks(batch.column(place), _index(sent.value), least, overlap)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Broadcast]:
    """The distinct items in blocks of about ``ITEMS``, each sent to all tasks."""
    spark = benchmark.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).dropna().distinct()
    blocks = max(1, -(-items.count() // ITEMS))
    for n in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == n)
        yield spark.sparkContext.broadcast(tuple(sorted((r.item, r.text) for r in own.collect())))
