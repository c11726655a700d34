"""A quality classifier one can read: a generalised additive model with pairwise interactions.

Every text becomes a few measures.  The model holds one lookup table per measure and
one per chosen pair of measures; a score is the sum of the entries that a text falls
into.  The tables are learned by boosting in cycles: in turn, each measure gets a
shallow tree on what the model still gets wrong, and the tree's steps are added to
the measure's table.  Pairs follow the same way once the single tables stand.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("length", "word length", "capitals", "digits", "exclamations", "symbols", "other marks", "sentence ends", "beyond ASCII", "distinct words", "distinct lines", "compressed size")

# Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 20_000

BINS = 32
PAIR_BINS = 8


def measures(text: str | None) -> list[float]:
    """The measures of a whole text, most of them shares of its bytes; all 0 for an empty one."""
    raw = (text or "").encode(errors="surrogatepass")
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    if not words:
        return [0.0] * len(MEASURES)
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    visible = sum(map(len, words))
    marks = int(count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum())
    symbols, ends = sum(int(count[ord(c)]) for c in "#*$%&|<>"), sum(int(count[ord(c)]) for c in ".?")
    exclaimed = int(count[ord("!")])
    shares = [int(count[65:91].sum()), int(count[48:58].sum()), exclaimed, symbols, marks - symbols - ends - exclaimed, ends, int(count[128:].sum())]
    return [float(np.log1p(visible)), visible / len(words), *(x / visible for x in shares), len(set(words)) / len(words), len(set(lines)) / len(lines), len(zlib.compress(raw, 1)) / len(raw)]


@dataclass(frozen=True)
class AdditiveModel:
    """``tables[i]`` is looked up by the bin of measure i, ``pair_tables[i, j]`` by two coarser bins."""

    intercept: float
    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: np.ndarray
    pair_tables: dict[tuple[int, int], np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of measures."""
        total = np.full(len(values), self.intercept)
        for column, edges, table in zip(values.T, self.edges, self.tables, strict=True):
            total += table[np.searchsorted(edges, column, side="right")]
        for (i, j), table in self.pair_tables.items():
            total += table[np.searchsorted(self.pair_edges[i], values[:, i], side="right"), np.searchsorted(self.pair_edges[j], values[:, j], side="right")]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Cuts between equally filled bins, each halfway between two values that occur."""
    values = np.unique(column)
    at = np.unique(np.searchsorted(values, np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])))
    at = at[at > 0]
    return (values[at - 1] + values[at]) / 2


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + 1.0)


def _cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """The best place to cut a row of bins in two, and what it gains."""
    if len(gradient) < 2:
        return 0, 0.0
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gains = _gain(g, w) + _gain(gradient.sum() - g, weight.sum() - w) - _gain(gradient.sum(), weight.sum())
    best = int(np.argmax(gains))
    return best + 1, float(gains[best])


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The steps of a tree of ``depth`` cuts over one row of bins."""
    at, gain = _cut(gradient, weight) if depth else (0, 0.0)
    if gain <= 1e-9:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + 1.0))
    return np.concatenate([_tree(gradient[:at], weight[:at], depth - 1), _tree(gradient[at:], weight[at:], depth - 1)])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The better of two trees over a grid: one axis is cut first, then the other within each half."""
    best, most = np.zeros_like(gradient), -1.0
    for turn in (False, True):
        g, w = (gradient.T, weight.T) if turn else (gradient, weight)
        at, gain = _cut(g.sum(axis=1), w.sum(axis=1))
        steps = np.empty_like(g)
        for half in (slice(0, at), slice(at, None)):
            if len(g[half]):
                row_g, row_w = g[half].sum(axis=0), w[half].sum(axis=0)
                steps[half] = _tree(row_g, row_w, 1)
                gain += _cut(row_g, row_w)[1]
        if gain > most:
            best, most = (steps.T if turn else steps), gain
    return best, most


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Fits the tables by boosting on the logistic loss; ``pairs`` are chosen by what a first tree gains."""
    n_measures = values.shape[1]
    mean = (labels.sum() + 1) / (len(labels) + 2)
    intercept = float(np.log(mean / (1 - mean)))
    edges, pair_edges = ([_edges(column, n) if len(column) else np.empty(0) for column in values.T] for n in (BINS, PAIR_BINS))
    bins = [np.searchsorted(e, column, side="right") for e, column in zip(edges, values.T, strict=True)]
    coarse = [np.searchsorted(e, column, side="right") for e, column in zip(pair_edges, values.T, strict=True)]
    tables, total = np.zeros((n_measures, BINS + 1)), np.full(len(labels), intercept)

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(place, labels - chance, size), np.bincount(place, chance * (1 - chance), size)

    for _ in range(rounds):
        for i, place in enumerate(bins):
            steps = rate * _tree(*sums(place, BINS + 1))
            tables[i] += steps
            total += steps[place]
    size = PAIR_BINS + 1
    cells = {(i, j): coarse[i] * size + coarse[j] for i, j in combinations(range(n_measures), 2)}

    def grid(place: np.ndarray) -> list[np.ndarray]:
        return [x.reshape(size, size) for x in sums(place, size * size)]

    chosen = sorted(cells, key=lambda pair: -_pair_tree(*grid(cells[pair]))[1])[:pairs]
    pair_tables = {pair: np.zeros((size, size)) for pair in chosen}
    for _ in range(rounds):
        for pair, table in pair_tables.items():
            steps = rate * _pair_tree(*grid(cells[pair]))[0]
            table += steps
            total += steps.ravel()[cells[pair]]
    return AdditiveModel(intercept, edges, pair_edges, tables, pair_tables)


def measured(text: Column) -> Column:
    """The measures of a text column as an array."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(measures)

    return of(F.coalesce(text.cast("string"), F.lit("")))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fits a model on the labelled documents, at most ``most_rows`` of them chosen by a hash of their id.

    Rows without a label, and labels without a document, are left out.  Without any
    labelled document every text scores one half.
    """
    chosen = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # at most most_rows ids are broadcast
    rows = texts.join(F.broadcast(chosen), "doc_id").select("label", measured(F.col("text")).alias("measures")).toPandas()
    return fit(np.array(rows["measures"].tolist(), dtype=float).reshape(-1, len(MEASURES)), rows["label"].to_numpy())


def quality(text: Column, model: AdditiveModel) -> Column:
    """The model's score of a text column, from 0 to 1; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([measures(text) for text in texts]).reshape(-1, len(MEASURES))))

    return score(F.coalesce(text.cast("string"), F.lit("")))


def keep_good(docs: DataFrame, model: AdditiveModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with their columns as they were."""
    return docs.where(quality(F.col(text_col), model) >= least)
