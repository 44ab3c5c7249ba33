"""Remove passages that other documents, or the same one, already have.

A span is a run of consecutive sentences, as short as the least number of words allows. Each is hashed
and counted over the whole corpus; the first document, by id, keeps a repeated span, and everywhere else
the sentences it covers go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .stored import stored
from .words import Text, mix, slices

SPAN_SENTENCES = 2
#: A single sentence makes a span once it holds this many words.
SPAN_WORDS = 50
#: Spans with fewer words than this recur by chance.
LEAST_WORDS = 12

_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))


def split_sentences(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Index of each sentence's first word, and the row of each sentence. A sentence ends with a word
    in ``.``, ``!`` or ``?``, at a line break and at the end of the text."""
    if not len(text.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lines = np.concatenate(([0], np.cumsum(text.data == 10)))[text.starts]
    new = (text.doc[1:] != text.doc[:-1]) | (lines[1:] != lines[:-1]) | _ENDS[text.data[text.ends[:-1] - 1]]
    first = np.concatenate(([0], np.flatnonzero(new) + 1))
    return first, text.doc[first]


def shortest_spans(n_words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First sentence and end of the shortest span from every sentence on, and of the shortest up to
    every sentence. Together they cover each run of sentences that is long enough for a span."""
    if not len(row):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    total, index = np.concatenate(([0], np.cumsum(n_words))), np.arange(len(row))
    ahead = np.minimum(np.maximum(index + SPAN_SENTENCES, np.searchsorted(total, total[:-1] + LEAST_WORDS)), np.searchsorted(total, total[:-1] + SPAN_WORDS))
    back = np.maximum(np.minimum(index + 1 - SPAN_SENTENCES, np.searchsorted(total, total[1:] - LEAST_WORDS, "right") - 1), np.searchsorted(total, total[1:] - SPAN_WORDS, "right") - 1)
    other = (back >= 0) & (ahead[back] != index + 1)
    start, end = np.concatenate((index, back[other])), np.concatenate((ahead, index[other] + 1))
    inside = (end <= len(row)) & (row[start] == row[np.minimum(end, len(row)) - 1])
    return start[inside], end[inside]


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        text = Text(part.column("text"))
        first, row = split_sentences(text)
        if not len(first):
            continue
        last = np.append(first[1:], len(text.starts))
        words = text.word_hashes()
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words + np.uint64(1)), dtype=np.uint64)))
        sentence = text.hash_spans(text.starts[first], text.ends[last - 1]) + sums[last] - sums[first]
        per_row = np.bincount(row, minlength=text.rows)
        begin = np.cumsum(per_row) - per_row
        start, end = shortest_spans(last - first, row)
        run = np.zeros(len(start), np.uint64)
        for k in range(int((end - start).max(initial=0))):
            more = np.flatnonzero(start + k < end)
            run[more] = mix(run[more] + sentence[start[more] + k])
        yield pa.RecordBatch.from_arrays(
            [pa.array(run.view(np.int64)), part.column("doc_id").take(pa.array(row[start])), pa.array(start - begin[row[start]], pa.int32()), pa.array(end - start, pa.int32())],
            ["span", "doc_id", "at", "sentences"])


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        text = Text(part.column("text"))
        first, row = split_sentences(text)
        per_row = np.bincount(row, minlength=text.rows)
        begin = np.cumsum(per_row) - per_row
        kept, texts, removed = part.column("text"), [], np.zeros(text.rows, np.int64)
        for i, spans in enumerate(part.column("repeats").to_pylist()):
            if not spans:
                texts.append(kept[i].as_py())
                continue
            gone = np.zeros(per_row[i], dtype=bool)
            for span in spans:
                gone[span["at"]:span["at"] + span["sentences"]] = True
            removed[i] = gone.sum()
            # A sentence reaches to the start of the next, white space included.
            edges = np.append(text.starts[first[begin[i]:begin[i] + per_row[i]]], text.bounds[i + 1])
            texts.append((text.data[text.bounds[i]:edges[0]].tobytes() + b"".join(text.data[a:b].tobytes() for a, b, g in zip(edges, edges[1:], gone, strict=False) if not g)).decode())
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string()), pa.array(per_row, pa.int64()), pa.array(removed)], ["doc_id", "text", "n_sentences", "n_removed"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document with its ``text`` rid of repeated spans, ``n_sentences`` before and ``n_removed``.

    A text that holds nothing else becomes empty; null texts stay null. Texts shorter than a span
    are left alone, and so are rows without an id. Rows that repeat an id share what is removed."""
    documents = documents.select("doc_id", "text")
    spans = stored(documents.where("doc_id IS NOT NULL").mapInArrow(_spans, "span long, doc_id long, at int, sentences int"), "spans")
    # Stored, so that the join can split a span that very many documents have.
    repeated = stored(spans.groupBy("span").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first")).where("n > 1").drop("n"), "repeated")
    later = spans.join(repeated, "span").where(F.struct("doc_id", "at") != F.col("first"))
    repeats = later.groupBy("doc_id").agg(F.collect_set(F.struct("at", "sentences")).alias("repeats"))
    return documents.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats").mapInArrow(
        _without_spans, "doc_id long, text string, n_sentences long, n_removed long")


def run_remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The documents of ``root`` without passages that an earlier document has."""
    return remove_repeats(spark.read.parquet(table_path(root, "documents")))
