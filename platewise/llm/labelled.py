"""A bounded sample of labelled documents with their text statistics, to fit small models on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_stats import RATES, counted, rates


def labelled_rates(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics (:data:`RATES`) and labels (0 or 1) of at most ``rows`` labelled documents.

    The sample takes the documents whose id hashes lowest, so it is spread over the table and the
    same in every run. ``rows`` bounds what reaches the driver. Rows without an id or a label are
    left out; a missing or empty label table gives empty arrays."""
    chosen = (labels.select("doc_id", F.col(label).cast("double").alias("label"))
              .where("doc_id IS NOT NULL AND label IN (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, counts in counted(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"), pa.array(list(rates(counts)), pa.list_(pa.float64()))], ["doc_id", "label", "rates"])

    found = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .mapInArrow(measure, "doc_id long, label double, rates array<double>").orderBy("doc_id", "label", "rates").collect())
    return np.array([r.rates for r in found]).reshape(-1, len(RATES)), np.array([r.label for r in found])
