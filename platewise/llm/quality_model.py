"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins, and the strongest pairs of features have one over the
grid of both. Boosting visits the features in turn and adds a shallow tree's steps to the table of
the one visited, so that correlated features share the credit. A document's score is a sum of looked
up values, which a reader can plot and a batch adds up at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .labelled import labelled_rates
from .text_stats import counted, rates

#: Labelled documents the model is fitted on, at most.
SAMPLE_ROWS = 12_000


def _best_cut(g: np.ndarray, h: np.ndarray, least: float) -> int | None:
    """Where to cut a run of bins so that the gradients differ most; None if no cut helps."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = np.where((left_h > least) & (right_h > least), left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1), -np.inf)
    if not len(gain) or gain.max() <= g.sum() ** 2 / (h.sum() + 1) + 1e-9:
        return None
    return int(gain.argmax()) + 1


def shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2, least: float = 2.0) -> np.ndarray:
    """Leaf values, per bin, of a tree of the given depth over ordered bins."""
    cut = _best_cut(g, h, least) if depth else None
    if cut is None:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.concatenate((shallow_tree(g[:cut], h[:cut], depth - 1, least), shallow_tree(g[cut:], h[cut:], depth - 1, least)))


def quadrants(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Values over a grid cut once along each axis where that helps most, and the gain."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    total_g, total_h = cg[-1, -1], ch[-1, -1]
    parts = [(cg, ch), (cg[:, -1:] - cg, ch[:, -1:] - ch), (cg[-1:] - cg, ch[-1:] - ch)]
    parts.append((total_g - sum(p[0] for p in parts), total_h - sum(p[1] for p in parts)))
    gain = sum(a**2 / (b + 1) for a, b in parts)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    upper, lower = (np.arange(n) <= k for n, k in zip(g.shape, (i, j), strict=True))
    out = np.empty(g.shape)
    for (a, b), (u, v) in zip(parts, ((True, True), (True, False), (False, True), (False, False)), strict=True):
        out[np.ix_(upper == u, lower == v)] = a[i, j] / (b[i, j] + 1)
    return out, float(gain[i, j] - total_g**2 / (total_h + 1))


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    start: float = 0.0
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        b = self.bins(x)
        total = self.start + sum(t[b[i]] for i, t in enumerate(self.tables)) + sum(t[b[i], b[j]] for (i, j), t in zip(self.pairs, self.pair_tables, strict=True))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, n_bins: int = 32, rounds: int = 150, pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
        """Fit features first, then the pairs that explain most of what is left. With labels of one
        kind or none, the score is constant."""
        share = (y.sum() + 1) / (len(y) + 2)
        model = cls([np.unique(np.quantile(c, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(y) else np.zeros(0) for c in x.T], [], float(np.log(share / (1 - share))))
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        if not 0 < y.sum() < len(y):
            return model
        b = model.bins(x)
        total = np.full(len(y), model.start)

        def slope() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return y - p, p * (1 - p)

        for _ in range(rounds):
            for i, table in enumerate(model.tables):
                g, h = slope()
                step = rate * shallow_tree(np.bincount(b[i], g, len(table)), np.bincount(b[i], h, len(table)))
                table += step
                total += step[b[i]]

        def grid(i: int, j: int) -> tuple[np.ndarray, float]:
            shape = len(model.tables[i]), len(model.tables[j])
            g, h = slope()
            cell = b[i] * shape[1] + b[j]
            return quadrants(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, h)))

        by_gain = sorted(((grid(i, j)[1], (i, j)) for i, j in combinations(range(len(b)), 2)), reverse=True)
        model.pairs = [p for _, p in by_gain[:pairs]]
        model.pair_tables = [np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in model.pairs]
        for _ in range(rounds // 3):
            for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
                step = rate * grid(i, j)[0]
                table += step
                total += step[b[i], b[j]]
        return model


def score_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for label 1) and ``predicted`` for every document.

    Only statistics of the text count. Null and empty texts are scored like any other, as texts
    without words; repeated rows get equal scores; other columns are not read."""
    model = AdditiveModel.fit(*labelled_rates(documents, labels, "quality", sample_rows))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, counts in counted(batches):
            p = model.score(rates(counts))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(p), pa.array(p >= 0.5).cast(pa.int32())], ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document belongs to the fold kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 1, F.lit(False))


def run_quality_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of ``root``; a third of the labels is held out for testing."""
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out(F.col("doc_id"), 3))
    scored = score_quality(spark.read.parquet(table_path(root, "documents")), labels)
    return scored.select("doc_id", held_out(F.col("doc_id"), 3).alias("held_out"), "score", "predicted")
