"""Quality rules with an isolation forest: drop documents whose statistics stand apart.

Random trees split the statistics of documents labelled good. A document that few splits isolate has
a short mean path and a high anomaly score; the score above which documents go is set from labelled
rows, so that hardly any good one is lost. Two plain rules hold besides: too few words, and too many
words inside repeated phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .labelled import labelled_rates
from .stored import stored
from .text_stats import COUNTS, RATES, counted, rates

#: Labelled documents the forest is fitted on, at most. Its threshold is set from all of them.
SAMPLE_ROWS = 8_000
#: Share of good documents that may go.
LOST = 0.004
STEPS = 10_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Statistics that personal data, links and the length of a sound text leave alone.
FEATURES = [i for i, name in enumerate(RATES) if name in ("symbols", "dup_lines", "repeat_words", "vocabulary", "upper", "pipes", "odd_ends", "stops", "titled")]


def mean_path(n: np.ndarray) -> np.ndarray:
    """Mean depth of an unsuccessful search in a binary tree of ``n`` items."""
    n = np.asarray(n, dtype=float)
    m = np.maximum(n, 2)
    return np.where(n < 2, 0.0, np.where(n == 2, 1.0, 2 * (np.log(m - 1) + np.euler_gamma) - 2 * (m - 1) / m))


@dataclass
class IsolationForest:
    """Trees as complete binary heaps: column ``t`` of each array holds tree ``t``. A node with
    ``feature`` -1 is a leaf, and ``length`` is the path length of rows that end there."""

    feature: np.ndarray
    cut: np.ndarray
    length: np.ndarray
    subsample: int
    threshold: float = 1.0

    @classmethod
    def fit(cls, x: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 128, subsample: int = 256, depth: int = 10, seed: int = 7) -> IsolationForest:
        """Split the box from ``low`` to ``high`` at random, with a subsample of ``x`` in each tree.
        A box that reaches beyond ``x`` has empty parts, which a few splits cut off."""
        rng = np.random.default_rng(seed)
        subsample = min(subsample, len(x))
        nodes = 2 ** (depth + 1) - 1
        forest = cls(np.full((nodes, trees), -1), np.zeros((nodes, trees)), np.zeros((nodes, trees)), subsample)
        varied = np.flatnonzero(high > low)
        for t in range(trees):
            todo = [(0, 0, x[rng.choice(len(x), subsample, replace=False)], low, high)]
            while todo:
                node, level, rows, a, b = todo.pop()
                if level == depth or len(rows) < 2 or not len(varied):
                    forest.length[node, t] = level + mean_path(len(rows))
                    continue
                f = rng.choice(varied)
                cut = rng.uniform(a[f], b[f])
                forest.feature[node, t], forest.cut[node, t] = f, cut
                right, middle = rows[:, f] > cut, np.where(np.arange(len(a)) == f, cut, 0)
                rest = np.arange(len(a)) != f
                todo += [(2 * node + 1, level + 1, rows[~right], a, b * rest + middle), (2 * node + 2, level + 1, rows[right], a * rest + middle, b)]
        return forest

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly of each row between 0 and 1; about 0.5 and less is usual."""
        tree = np.arange(self.feature.shape[1])
        at = np.zeros((len(x), len(tree)), dtype=np.int64)
        for _ in range(int(np.log2(len(self.feature) + 1)) - 1):
            f = self.feature[at, tree]
            below = 2 * at + 1 + (np.take_along_axis(x, np.maximum(f, 0), axis=1) > self.cut[at, tree])
            at = np.where(f < 0, at, below)
        return 2.0 ** -(self.length[at, tree].mean(axis=1) / max(float(mean_path(self.subsample)), 1e-9))


def spread(x: np.ndarray) -> np.ndarray:
    """Shares near zero drawn apart, so that a random cut can fall between none and a few."""
    return np.sqrt(np.maximum(x[:, FEATURES], 0))


def fails_plain_rules(n_words: np.ndarray, repeat_share: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * repeat_share > MAX_REPEAT_PERCENT)


def fit_rules(x: np.ndarray, good: np.ndarray) -> IsolationForest | None:
    """A forest over good rows. Rows that fail a plain rule are left out, as the forest never decides on
    them. Without good rows there is no forest, and only the plain rules hold."""
    judged = ~fails_plain_rules(np.expm1(x[:, RATES.index("log_words")]).round(), x[:, RATES.index("repeat_words")])
    x, good = x[judged], good[judged]
    if not (good == 1).any():
        return None
    every = spread(x)
    return IsolationForest.fit(spread(x[good == 1]), every.min(axis=0), every.max(axis=0))


def _scored(batches: Iterator[pa.RecordBatch], forest: IsolationForest | None) -> Iterator[tuple]:
    """Slices of texts with their counts, anomaly, and failure of a plain rule."""
    for part, c in counted(batches):
        anomaly = forest.score(spread(rates(c))) if forest else np.zeros(part.num_rows)
        yield part, c, anomaly, fails_plain_rules(c["n_words"], c["n_repeat_words"] / np.maximum(c["n_words"], 1))


def _score(documents: DataFrame, labels: DataFrame, sample_rows: int) -> tuple[DataFrame, IsolationForest | None]:
    """Counts, ``anomaly`` and ``base_failed`` of every document, and the forest with its threshold."""
    forest = fit_rules(*labelled_rates(documents, labels, "quality", sample_rows))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, c, anomaly, failed in _scored(batches, forest):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c[k], pa.int64()) for k in COUNTS), pa.array(anomaly), pa.array(failed)],
                ["doc_id", *COUNTS, "anomaly", "base_failed"])

    scored = stored(documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id long, {', '.join(f'{k} long' for k in COUNTS)}, anomaly double, base_failed boolean"), "anomalies")
    if forest:
        forest.threshold = _threshold(scored, labels)
    return scored, forest


def _threshold(scored: DataFrame, labels: DataFrame, lost: float = LOST) -> float:
    """The lowest threshold that loses at most the share ``lost`` of all documents labelled good; if those
    labelled bad leave a gap above it, the middle of the gap. Anomalies are counted in steps of 1 / STEPS."""
    marked = scored.where("NOT base_failed").join(labels.select("doc_id", F.col("quality").alias("label")).where("label IN (0, 1)"), "doc_id")
    counts = marked.groupBy("label", F.ceil(F.col("anomaly") * STEPS).alias("step")).count().orderBy("step").collect()
    good, bad = ([(r.step, r["count"]) for r in counts if r.label == label] for label in (1, 0))
    at = int(np.searchsorted(np.cumsum([n for _, n in good]), (1 - lost) * sum(n for _, n in good)))
    step = good[at][0]
    return ((step + bad[0][0] - 1) / 2 if bad and bad[0][0] > step else step) / STEPS


def judge(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: its counts, ``anomaly`` (0 to 1), ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the rule on short texts. Repeated rows are judged
    alike, each on its own; other columns, whatever their names, are not read."""
    scored, forest = _score(documents, labels, sample_rows)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= (forest.threshold if forest else 1.0)))


def keep_good(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns; no row is moved."""
    _, forest = _score(documents, labels, sample_rows)

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, anomaly, failed in _scored(batches, forest):
            yield part.filter(pa.array(~failed & (anomaly <= (forest.threshold if forest else 1.0))))

    return documents.mapInArrow(filtered, documents.schema)


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of ``root`` by rules calibrated on its labels."""
    return judge(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "labels")))
