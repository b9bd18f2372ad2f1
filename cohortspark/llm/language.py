"""Language identification by words first, backing off to shorter and shorter character n-grams.

A known word adds its log frequency in each language. An unseen word is judged by its character
n-grams of the greatest length of which any is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import ship_package

LONGEST = 5
KNOWN_WORDS = 500_000  # words whose scores one task remembers
PIECE = 1 << 21  # characters judged at a time
UNDETERMINED = "und"

Model = tuple[tuple[str, ...], tuple[tuple[str, str, int], ...], tuple[tuple[str, str, int], ...]]


def _even_share(sizes: list[int], total: int) -> int:
    """The most that each group may give, so that all together give about ``total``; 1 at least."""
    for k, size in enumerate(sorted(sizes)):
        share = total // (len(sizes) - k)
        if size > share:
            return max(1, share)
        total -= size
    return max(sizes)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", documents: int = 5_000) -> Model:
    """Word and n-gram counts per language from rows that have both a text and a language.

    The model is fitted on about ``documents`` rows, picked by a hash of the text, and keeps all their
    counts. Languages share this number evenly, and what a rare one leaves over goes to the others.
    Without any labelled row the model knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return (), (), ()
    size = F.create_map(*(F.lit(x) for item in sizes.items() for x in item))[F.col("lang")]
    rows = rows.where(F.pmod(F.xxhash64("text"), size) < _even_share(list(sizes.values()), documents))
    words = (rows.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("entry")).where("entry <> ''")
             .groupBy("lang", "entry").agg(F.count(F.lit(1)).alias("n")))
    words = words.persist()
    edged = F.concat(F.lit("<"), F.col("entry"), F.lit(">"))
    grams = words.select("lang", "n", F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST)), lambda size: F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(edged) - size + 1)), lambda at: F.substring(edged, at, size))))).alias("entry"))
    grams = grams.groupBy("lang", "entry").agg(F.sum("n").alias("n"))
    counts = [tuple(sorted((r.lang, r.entry, r.n) for r in t.collect())) for t in (words, grams)]
    words.unpersist()
    return tuple(sorted({r[0] for r in counts[0]})), counts[0], counts[1]


class WordScorer:
    """Log share of each language for a word, from the counts of a model."""

    def __init__(self, model: Model) -> None:
        self.languages, words, grams = model
        (self.words, self.word_shares), (self.grams, self.gram_shares) = self._shares(words), self._shares(grams)
        self.letters = regex.compile(r"\p{L}+").findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.languages)), np.float32)

    def _shares(self, counts: tuple) -> tuple[dict[str, int], np.ndarray]:
        """The row of each entry, and the rows."""
        place = {lang: k for k, lang in enumerate(self.languages)}
        names = {entry: k for k, entry in enumerate(dict.fromkeys(c[1] for c in counts))}
        table = np.full((len(names), len(place)), 0.5)
        for lang, entry, n in counts:
            if lang in place:
                table[names[entry], place[lang]] += n
        table = np.log(table / table.sum(0)) if len(names) else table
        table -= np.logaddexp.reduce(table, axis=1, keepdims=True) if table.size else 0
        return names, table

    def score(self, word: str) -> np.ndarray:
        if (known := self.words.get(word)) is not None:
            return self.word_shares[known]
        for size in range(min(LONGEST, len(word) + 2), 0, -1):
            edged = f"<{word}>" if size > 1 else word  # an edge alone tells nothing
            found = [self.grams[g] for at in range(len(edged) - size + 1) if (g := edged[at : at + size]) in self.grams]
            if found:
                return self.gram_shares[found].mean(axis=0)
        return np.zeros(len(self.languages))

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its share; ties go to the first by name."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words = [self.letters(t.lower()) for t in texts]
        for word in set().union(*words).difference(self.known):
            if len(self.known) == len(self.scores):
                self.scores = np.concatenate((self.scores, np.zeros_like(self.scores)))
            self.scores[len(self.known)] = self.score(word)
            self.known[word] = len(self.known)
        out = []
        for own in words:
            if not own or not self.languages:
                out.append((UNDETERMINED, 0.0))
                continue
            total = self.scores[np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))].sum(0, dtype=np.float64)
            share = np.exp(total - np.logaddexp.reduce(total))
            best = int(np.argmax(share))
            out.append((self.languages[best], min(1.0, float(share[best]))))
        return out


@lru_cache(maxsize=1)
def _scorer(model: Model) -> WordScorer:
    return WordScorer(model)


def predict_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row.

    Null texts and texts without a letter are ``und`` with score 0, as is everything when the model
    knows no language. Repeated rows stay; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(sent.value)
        for batch in batches:
            found, part, held = [], [], 0
            for text in batch.column(1):
                part.append(text.as_py() or "")
                held += len(part[-1])
                if held > PIECE:
                    found += scorer.predict(part)
                    part, held = [], 0
            found += scorer.predict(part) if part else []
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, lang_pred string, score double").withColumnRenamed("id", id_col))
