"""Document quality from pairwise preferences: a Bradley-Terry model over text features.

Every pair of a good and a poor document says that the good one ranks higher. The model learns
weights by logistic loss on the differences of their features, which orders all documents. The
cut between good and poor is the quantile of the ranking at the labelled share of poor documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cohortspark.llm.hashing import mix, string_buffers, word_hashes
from cohortspark.session import cut_lineage, dense_index, ship_package

CUT = 0.3  # the score of a document exactly at the quantile
PARTNERS = 8  # preference pairs for each labelled document
RARE = 1000  # good and poor documents that each group of labelled ones gets at least, if there are as many
PIECE = 1 << 22  # bytes of text measured at a time

# lower-case letters, upper-case letters, digits, white space, line ends, sentence marks, other marks, bytes of other letters
_KIND = np.full(256, 6, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[[9, 11, 12, 13, 32]], _KIND[10] = 0, 1, 2, 3, 4
_KIND[[ord(c) for c in ".,;:?'\"()-"]], _KIND[128:] = 5, 7
KINDS = 8
FEATURES = KINDS + 9


class Ranking(NamedTuple):
    """A fitted model: features are standardised, weighed and compared with the cut."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; ``CUT`` at the cut, higher for better documents."""
        strength = self.strengths(features) - self.cut
        return 1 / (1 + np.exp(-np.clip(strength + np.log(CUT / (1 - CUT)), -500, 500)))


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` numbers for each text, from the whole text; null is an empty text."""
    data, bounds = string_buffers(column)
    out, at = np.zeros((len(column), FEATURES)), 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + PIECE, "right")) - 1)
        out[at:end] = _measured(data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at])
        at = end
    return out


def _measured(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    n, size = len(bounds) - 1, np.diff(bounds)
    kind = np.take(_KIND, data)
    table = np.bincount(np.repeat(np.arange(n) * KINDS, size) + kind, minlength=n * KINDS).reshape(n, KINDS)
    words, counts = word_hashes(data, bounds)
    owner = np.repeat(np.arange(n), counts)
    pairs = mix(words[:-1] + mix(words[1:]))[owner[1:] == owner[:-1]] if len(words) > 1 else words[:0]
    distinct = lambda values, who: np.bincount(who[np.unique(mix(values ^ mix(who.astype(np.uint64) + np.uint64(9))), return_index=True)[1]], minlength=n)
    pair_owner = owner[1:][owner[1:] == owner[:-1]]
    again = np.bincount(pair_owner[(words[1:] == words[:-1])[owner[1:] == owner[:-1]]], minlength=n)
    marks = np.flatnonzero((kind[1:] == 3) & (kind[:-1] == 6))  # words that end in an odd mark
    ends = np.bincount(np.searchsorted(bounds, marks, "right") - 1, minlength=n)[:n]
    some = np.maximum(counts, 1)
    chars = table / np.maximum(size, 1)[:, None]
    return np.column_stack((
        np.sqrt(chars), np.log1p(counts), np.log1p(size / some), np.log1p(table[:, 4]), distinct(words, owner) / some,
        distinct(pairs, pair_owner) / some, again / some, np.sqrt(ends / some), np.log1p(100 * chars[:, 6]), size == 0))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The columns of ``docs``, with the text replaced by its features: far smaller rows to join and shuffle."""
    ship_package(docs.sparkSession)
    others = [name for name in docs.columns if name != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(text_features(batch.column(len(others)))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], rows], names=[*others, "features"])

    schema = StructType([docs.schema[name] for name in others]).add("features", ArrayType(DoubleType()))
    return docs.select(*others, text_col).mapInArrow(run, schema)


def fit_ranking(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", group_rows: int = 20_000) -> Ranking:
    """Learn from every row whose label is 1 (good) or 0 (poor); other rows are left out.

    Rows hold a text, or only the ``features`` that ``measure`` makes of it. They are dealt to groups of
    about ``group_rows``, each with its share of good and poor ones. Every group fits the model to its own
    pairs, and the groups' models are averaged. The cut is the exact quantile over all labelled documents.
    With labels of one kind only there is nothing to compare, and every document scores alike: 0.5 if all
    are good or there are none, else below the cut.
    """
    ship_package(labelled.sparkSession)
    if text_col in labelled.columns:
        labelled = measure(labelled.select(text_col, label_col), text_col)
    measured = cut_lineage(labelled.select(F.col("features").alias("x"), F.col(label_col).cast("int").alias("label"))
                           .where("label in (0, 1)"))
    sizes = {r.label: r["count"] for r in measured.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return Ranking(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 1.0 if 0 in sizes else -1.0)
    n = sum(sizes.values())
    groups = -(-n // group_rows)
    # numbered by label, so that every group gets both kinds; documents of a rare kind go to several groups
    turns = {kind: min(groups, -(-groups * RARE // size)) for kind, size in sizes.items()}
    turn = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 1, turns[1] - 1).otherwise(turns[0] - 1)))
    dealt = dense_index(measured, ["label", "x"]).withColumn("turn", turn)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        x, good = np.array(group.x.tolist(), float), group.label.to_numpy(int) == 1
        order = np.lexsort((good, *x.T))  # whatever order the rows came in
        return pd.DataFrame([[list(part) for part in ranked(x[order], good[order])]], columns=["mean", "scale", "weights"])

    fits = (dealt.groupBy(((F.col("idx") + F.col("turn")) % groups).alias("part"))
            .applyInPandas(fit, "mean array<double>, scale array<double>, weights array<double>").toPandas())
    mean, scale, weights = (np.array(fits[name].tolist()) for name in ("mean", "scale", "weights"))
    common = scale.mean(0)
    ranking = Ranking(mean.mean(0), common, (weights * (common / scale)).mean(0), 0.0)
    return ranking._replace(cut=_quantile(measured, ranking, 1 - sizes[1] / n, n))


def _quantile(measured: DataFrame, ranking: Ranking, share: float, n: int) -> float:
    """The strength that ``share`` of the ``n`` measured documents stay below, between its two neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"strength": ranking.strengths(np.array(batch.column("x").to_pylist(), float).reshape(-1, FEATURES))})

    place = share * (n - 1)
    below = int(place)
    near = dense_index(measured.mapInArrow(run, "strength double"), ["strength"]).where(F.col("idx").between(below, below + 1))
    return float(np.quantile([r.strength for r in near.orderBy("idx").collect()], place - below))


def ranked(x: np.ndarray, good: np.ndarray, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, scale and weights of the model, fitted by Newton steps on the logistic loss of pairs."""
    mean, scale = x.mean(0), x.std(0)
    scale = np.where(scale > 1e-9, scale, 1)
    z = (x - mean) / scale
    rng = np.random.default_rng(5)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    pairs = PARTNERS * len(x)
    difference = z[rng.permutation(np.resize(better, pairs))] - z[rng.permutation(np.resize(worse, pairs))]
    weights = np.zeros(FEATURES)
    for _ in range(30):
        doubt = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
        slope = difference.T @ doubt / pairs - ridge * weights
        curve = (difference * (doubt * (1 - doubt))[:, None]).T @ difference / pairs + ridge * np.eye(FEATURES)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 5 / (1e-9 + np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            break
    return mean, scale, weights


def score_documents(docs: DataFrame, ranking: Ranking, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row; null texts score as empty ones. Other columns are ignored."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch.column(0), "score": ranking.scores(text_features(batch.column(1)))})

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col))


def keep_good(docs: DataFrame, ranking: Ranking, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``CUT``."""
    ship_package(docs.sparkSession)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(ranking.scores(text_features(batch.column(place))) >= CUT))

    return docs.mapInArrow(run, docs.schema)
