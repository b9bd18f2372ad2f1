"""Token counts that follow edits: only what an edit touches is encoded again.

The pre-tokens of a text are grouped into leaves, and a binary tree holds the number of characters
and tokens below each node. An edit finds its leaf from the top, splits the text around it into
pre-tokens from a safe boundary on until they fall in step with the old ones, and corrects the sums
on the way up.
"""

from __future__ import annotations

from collections.abc import Iterator
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortspark.session import ship_package

LEAF = 32  # pre-tokens of a new leaf
KNOWN = 1_000_000  # pre-tokens whose counts one task remembers at least; twice as many at most
TEXT_AT_ONCE = 1 << 22  # characters whose new pre-tokens are encoded together
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ASCII_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")  # the same, faster
CONTEXT = 2  # characters after a pre-token that can decide where it ends

Edit = tuple[int, int, str]


def split(text: str) -> list[str]:
    """The pre-tokens of a text."""
    return _pattern(text).findall(text)


def _pattern(text: str) -> re.Pattern | regex.Pattern:
    return ASCII_SPLIT if text.isascii() else SPLIT


class TokenCounter:
    """Counts the tokens of pre-tokens with a byte-level vocabulary, remembering what it has met lately."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # in a text they are ordinary characters
        self.known: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def learn(self, pieces: set[str]) -> None:
        """Make sure that all ``pieces`` are known. Of the others, those not met for longest are forgotten."""
        new = pieces.difference(self.known)
        if not new:
            return
        if len(self.known) + len(new) > KNOWN and len(self.known) > len(pieces):
            self.known, self.older = {}, self.known
            new = pieces
        kept = {piece: self.older[piece] for piece in new if piece in self.older}  # looks up the new ones only
        self.known.update(kept)
        fresh = list(new.difference(kept))
        self.known.update(zip(fresh, (len(e.ids) for e in self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False))))

    def counts(self, pieces: list[str]) -> list[int]:
        try:
            return list(map(self.known.__getitem__, pieces))
        except KeyError:
            self.learn(set(pieces))
            return list(map(self.known.__getitem__, pieces))


def leaves(pieces: list[str], counter: TokenCounter) -> np.ndarray:
    """Characters and tokens of each run of ``LEAF`` pre-tokens."""
    counts = np.array([list(map(len, pieces)), counter.counts(pieces)], np.int64)
    return np.add.reduceat(counts, np.arange(0, len(pieces), LEAF), axis=1).T if pieces else np.zeros((0, 2), np.int64)


class CountTree:
    """Sums of characters and tokens over the leaves of one text; node 1 is the root."""

    def __init__(self, pieces: list[str], counter: TokenCounter) -> None:
        self._build(leaves(pieces, counter))

    def _build(self, leaves: np.ndarray) -> None:
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        if len(leaves):
            self.sums[self.width : self.width + len(leaves)] = leaves
        for level in range(self.width.bit_length() - 1, 0, -1):
            a, b = 1 << (level - 1), 1 << level
            self.sums[a:b] = self.sums[b : 2 * b : 2] + self.sums[b + 1 : 2 * b : 2]

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and where it starts; the last one for the end."""
        node, start = 1, 0
        position = min(position, int(self.sums[1, 0]) - 1)
        while node < self.width:
            node *= 2
            if position >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node, start

    def put(self, node: int, chars: int, tokens: int) -> None:
        change = np.array((chars, tokens)) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, start: int, end: int, new: str, counter: TokenCounter) -> tuple[str, int]:
        """Replace text[start:end] by ``new``; returns the new text and how many characters were encoded again."""
        after = text[:start] + new + text[end:]
        if not self.sums[1, 0] or not after:
            self._build(leaves(split(after), counter))
            return after, len(after)
        # a pre-token may end where it does because of the characters that follow it
        first, begin = self.leaf_at(max(0, start - CONTEXT))
        last, last_start = self.leaf_at(max(start, end - 1))
        bound, shift = last_start + int(self.sums[last, 0]), len(new) - (end - start)
        pieces, at, leaf = [], begin, last
        for m in _pattern(after).finditer(after, begin):
            if at >= end + shift and at == bound + shift:
                break  # in step with an old leaf again
            pieces.append(m[0])
            at = m.end()
            while at > bound + shift and leaf + 1 < 2 * self.width and self.sums[leaf + 1 :, 0].any():
                leaf += 1
                bound += int(self.sums[leaf, 0])
        if len(pieces) > 2 * LEAF:  # a long insertion gets leaves of its own, so that later edits in it stay cheap
            old = self.sums[self.width :]
            new_leaves = np.concatenate((old[: first - self.width], leaves(pieces, counter), old[leaf + 1 - self.width :]))
            self._build(new_leaves[new_leaves[:, 0] > 0])
            return after, at - begin
        self.put(first, at - begin, sum(counter.counts(pieces)))
        for node in range(first + 1, leaf + 1):
            self.put(node, 0, 0)
        return after, at - begin


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_after_edits(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """(id, n_tokens, n_tokens_edited, chars_edited, chars_encoded) of every row.

    ``edits`` is an array of structs (start, end, text) in code points, applied one after another,
    each to the text that the one before left. ``chars_encoded`` tells how many characters the edits
    had encoded again. Null texts are empty; null edits, and null fields of one, change nothing;
    positions outside the text are moved to its ends. ``vocabulary`` is the path of a byte-level JSON file.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            texts, edits, rows = [t or "" for t in batch.column(1).to_pylist()], batch.column(2).to_pylist(), []
            while len(rows) < len(texts):
                first, last, size = len(rows), len(rows), 0
                while last < len(texts) and (last == first or size + len(texts[last]) <= TEXT_AT_ONCE):
                    size += len(texts[last])
                    last += 1
                pieces = [split(text) for text in texts[first:last]]
                counter.learn(set(chain.from_iterable(pieces)))
                rows += [edited(text, own, e or [], counter) for text, own, e in zip(texts[first:last], pieces, edits[first:last])]
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4))],
                                  ["id", "n_tokens", "n_tokens_edited", "chars_edited", "chars_encoded"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(edits_col).alias("edits"))
            .mapInArrow(run, "id long, n_tokens long, n_tokens_edited long, chars_edited long, chars_encoded long")
            .withColumnRenamed("id", id_col))


def edited(text: str, pieces: list[str], edits: list[dict | None], counter: TokenCounter) -> tuple[int, int, int, int]:
    tree = CountTree(pieces, counter)
    before, encoded = tree.tokens, 0
    for e in edits:
        if e and None not in (start := e["start"], end := e["end"], new := e["text"]):
            start = min(max(0, start), len(text))
            text, again = tree.edit(text, start, min(max(start, end), len(text)), new, counter)
            encoded += again
    return before, tree.tokens, len(text), encoded
