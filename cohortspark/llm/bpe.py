"""Byte-pair encoding and decoding of whole texts by speculation and verification.

For every new word the longest vocabulary entries are proposed greedily. A sequence of tokens
is the exact encoding if and only if each adjacent pair is the encoding of its own text, so all
pairs of a batch are checked at once against a table of known pairs. Words with a failing pair,
and they alone, go through exact merging by rank.

The vocabulary is a JSON file of the ``tokenizers`` library with a BPE model whose words end in a
suffix and whose text is NFC-normalised and lower-cased.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import ship_package

KNOWN_WORDS = 500_000  # words remembered by one task; then it starts afresh
PIECE = 1 << 21  # characters encoded at a time


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it is visible, else one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class WordPairEncoder:
    """Encodes and decodes with one vocabulary; remembers words and pairs it has met."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): r for r, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(pattern).findall
        self.letters = dict(enumerate(byte_letters()))
        self.longest = max(len(t.removesuffix(self.suffix)) for t in self.vocab) + 1
        self.reach: dict[str, int] = {}  # length of the longest entry by its first letters
        for token in self.vocab:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))
        self.pairs: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.flat = array("i", self.special.values())  # the ids of all known words
        self.known: dict[str, int] = {t: (k << 32) | 1 for k, t in enumerate(self.special)}  # place and number

    def words(self, text: str) -> list[str]:
        """The normalised words of a text, with special tokens as words of their own."""
        out = []
        for k, part in enumerate(self.split_special(text) if "<" in text else (text,)):
            if k % 2:
                out.append(part)
            elif part.isascii():
                out += self.find_words(part.lower())
            else:  # a capital sigma is always lowered alike, wherever it stands
                out += self.find_words(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def merged(self, symbols: list[str]) -> list[str]:
        """Exact merging: the pair of lowest rank first, from the left."""
        rank, none = self.ranks.get, len(self.ranks)
        ranks = [rank(p, none) for p in zip(symbols, symbols[1:])]
        while ranks and (low := min(ranks)) < none:
            at = ranks.index(low)
            if len(ranks) > 200:  # in a long word all places of this pair at once
                pair, out, k = (symbols[at], symbols[at + 1]), symbols[:at], at
                while k < len(symbols):
                    both = symbols[k] == pair[0] and symbols[k + 1 : k + 2] == [pair[1]]
                    out.append("".join(pair) if both else symbols[k])
                    k += 1 + both
                symbols = out
                ranks = [rank(p, none) for p in zip(symbols, symbols[1:])]
                continue
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((symbols[at - 1], symbols[at]), none)
            if at < len(ranks):
                ranks[at] = rank((symbols[at], symbols[at + 1]), none)
        return symbols

    def _symbols(self, token: str) -> list[str]:
        body = token.removesuffix(self.suffix)
        return [*body[:-1], token[len(body) - 1 :]]

    def _propose(self, word: str) -> list[int]:
        vocab, out, at, n = self.vocab, [], 0, len(word)
        while True:
            if n - at < self.longest and word[at:] + self.suffix in vocab:
                return [*out, vocab[word[at:] + self.suffix]]
            for end in range(min(n - 1, at + self.reach.get(word[at : at + 3], 2)), at, -1):
                if word[at:end] in vocab:
                    out.append(vocab[word[at:end]])
                    at = end
                    break
            else:
                return []  # no entry fits: left to exact merging

    def _fits(self, pair: int) -> bool:
        a, b = self.tokens[pair >> 32], self.tokens[pair & 0xFFFFFFFF]
        return self.merged([*self._symbols(a), *self._symbols(b)]) == [a, b]

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember them."""
        spelled = ["".join(map(self.letters.__getitem__, w.encode())) for w in words]
        proposed = [self._propose(w) for w in spelled]
        sizes = np.array([len(p) for p in proposed])
        flat = np.array([t for p in proposed for t in p], np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique((flat[inner] << 32) | flat[inner + 1], return_inverse=True)
        if len(self.pairs) > 4 * KNOWN_WORDS:
            self.pairs.clear()
        for p in pairs.tolist():
            if p not in self.pairs:
                self.pairs[p] = self._fits(p)
        fits = np.array([self.pairs[p] for p in pairs.tolist()], bool)
        wrong = np.zeros(len(words), bool)
        wrong[owner[inner][~fits[where]]] = True
        for word, text, tokens, bad in zip(words, spelled, proposed, (wrong | (sizes < 2)).tolist()):
            if bad:
                tokens = [self.vocab[s] for s in self.merged([*text[:-1], text[-1] + self.suffix]) if s in self.vocab]
            self.known[word] = (len(self.flat) << 32) | len(tokens)
            self.flat.extend(tokens)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order, and the number of tokens of each text."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words = [self.words(t) for t in texts]
        if new := set().union(*words).difference(self.known):
            self.learn(sorted(new))
        place = np.fromiter((k for ws in words for k in map(self.known.__getitem__, ws)), np.int64, sum(map(len, words)))
        size = place & 0xFFFFFFFF
        ends = np.cumsum(size)
        flat = np.array(self.flat, np.int32)
        ids = flat[np.repeat((place >> 32) - (ends - size), size) + np.arange(size.sum())]
        bounds = np.concatenate(([0], ends))[np.cumsum([0, *map(len, words)])]
        return ids, np.diff(bounds)

    def decode(self, ids: list[int]) -> str:
        """The vocabulary entries of the ids, joined by spaces (the vocabulary has no decoder)."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _coder(definition: str) -> WordPairEncoder:
    """One encoder per Python worker, so that later tasks use the words of earlier ones."""
    return WordPairEncoder(definition)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids array<int>, decoded string) of every row of ``docs``.

    ``vocabulary`` is the path of the JSON file on the machine that calls this; its content is
    sent to the tasks. Null and empty texts have no ids and decode to an empty string. Special
    tokens in a text count as such. Repeated rows stay; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(definition.value)
        for batch in batches:
            names, texts = batch.column(0), batch.column(1)
            at = 0
            while at < len(texts):
                part, held = [], 0
                while at + len(part) < len(texts) and held < PIECE:
                    part.append(texts[at + len(part)].as_py() or "")
                    held += len(part[-1])
                ids, sizes = coder.encode(part)
                ends = np.concatenate(([0], np.cumsum(sizes)))
                listed = ids.tolist()
                yield pa.record_batch({
                    "id": names.slice(at, len(part)),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                    "decoded": pa.array([coder.decode(listed[a:b]) for a, b in zip(ends, ends[1:])], pa.string())})
                at += len(part)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, "id long, ids array<int>, decoded string").withColumnRenamed("id", id_col))


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
