"""Pack documents into training sequences of equal length and like cost.

Attention within a document costs the square of its length, so two full sequences can differ widely
in work. Documents are taken in descending length, and each goes to the sequence with the lowest
estimated cost that has room for it. A document that fits nowhere is cut, so that sequences are full.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .tokens import word_tokenizer
from .words import slices

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Cost of a token pair within a document, relative to that of a token.
PAIR_COST = 1 / 2048
#: Tokens packed at a time in a task.
BLOCK_TOKENS = 1 << 22


def assign(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token once.

    All sequences have ``size`` tokens but the last few, which split what remains into powers of two,
    so that nothing is padded."""
    full, rest = divmod(int(lengths.sum()), size)
    room = [size] * full + [1 << k for k in reversed(range(size.bit_length())) if rest >> k & 1]
    free, cost = np.array(room, dtype=np.int64), np.zeros(len(room))
    pieces, filled = [], np.zeros(len(room), dtype=np.int64)
    todo = [(-min(n, size), d, 0, int(n)) for d, n in enumerate(lengths.tolist()) if n]
    heapq.heapify(todo)
    while todo:
        piece, d, start, n = heapq.heappop(todo)
        length = -piece
        fits = np.where(free >= length, cost, np.inf)
        s = int(fits.argmin())
        if fits[s] == np.inf:
            s = int(free.argmax())
            length = int(free[s])
        pieces.append((d, start, length, s, int(filled[s])))
        free[s] -= length
        filled[s] += length
        cost[s] += length + PAIR_COST * length * length
        if length < n:
            heapq.heappush(todo, (-min(n - length, size), d, start + length, n - length))
    return pieces


def pack(documents: DataFrame, tokenizer: str, end: int = END_OF_DOCUMENT) -> DataFrame:
    """``doc_id``, ``start``, ``ids`` (unsigned 32-bit, little-endian), ``length``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` for every piece of every document.

    ``tokenizer`` is a file that all executors can open. Each document is followed by the id ``end``;
    an empty or null text is that id alone. Tasks pack what they read, in blocks, so no document is
    moved and sequences differ between partitionings of the input. Equal rows are separate documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        block: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            names, ids, lengths = pa.concat_arrays([b[0] for b in block]), np.concatenate([b[1] for b in block]), np.concatenate([b[2] for b in block])
            block.clear()
            pieces = np.array(assign(lengths), dtype=np.int64).reshape(-1, 5)
            begin = np.cumsum(lengths) - lengths
            for part in np.array_split(pieces, max(1, len(ids) >> 20)):
                d, start, length, s, offset = part.T
                at = begin[d] + start
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(d)), pa.array(start), pa.array([ids[a:a + n].tobytes() for a, n in zip(at.tolist(), length.tolist(), strict=True)], pa.binary()),
                     pa.array(length), pa.array(lengths[d]), pa.array(s + sequence), pa.array(offset)],
                    ["doc_id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"])
            sequence += int(pieces[:, 3].max()) + 1

        for part in slices(batches, "text"):
            ids, lengths = encoder.encode(part.column("text"))
            block.append((part.column("doc_id"), np.insert(ids, np.cumsum(lengths), end).astype("<u4"), lengths + 1))
            if sum(len(b[1]) for b in block) >= BLOCK_TOKENS:
                yield from packed()
        if block:
            yield from packed()

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long")


def run_pack(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents of ``root``; a checksum stands for the ids of each piece."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(table_path(root, "documents")), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
