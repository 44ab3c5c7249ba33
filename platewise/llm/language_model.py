"""Score texts with an n-gram model kept as an Elias-Fano trie.

Level 1 holds the words, level k the successors of every (k-1)-gram. A successor is numbered relative
to its context: by its rank among the words that ever follow the context's last word, which keeps the
numbers small. Context and number make one increasing key, so a level is one monotone sequence. Each
context keeps where its successors begin, which turns their ranks into numbers. Probabilities are smoothed by absolute
discounting, interpolated with the next shorter context, and stored in a byte each.

Spark counts the n-grams and writes each level in segments to the shared folder. Tasks map the segments
they need into memory, so a model may be larger than a task's share of it.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import table_path
from .elias_fano import EliasFano, encode
from .stored import stored
from .words import Text, slices

#: Longest n-gram. Each further level costs another pass over the text.
ORDER = 3
DISCOUNT = 0.75
#: Distinct n-grams a task holds before it passes their counts on.
HELD = 6_000_000
#: A segment of n-grams comes from about so many tokens of the text.
SEGMENT_TOKENS = 1_000_000
#: Tokens looked up together. Each lot visits most segments, whose number grows with the text.
LOOKED_UP = 500_000
#: Rows passed on at a time, so that the buffers between worker and executor stay small.
PASSED_ON = 1 << 18
#: A byte b stands for 10 ** (-b / STEPS), the largest such value not above the exact one; 255 stands for 0.
STEPS = 40

END = np.uint64(1)


def to_byte(share: np.ndarray) -> np.ndarray:
    return np.clip(np.ceil(-np.log10(np.maximum(share, 1e-9)) * STEPS - 1e-9), 0, 255).astype(np.uint8)


_SHARES = np.append(10.0 ** (-np.arange(255) / STEPS), 0.0)


def from_byte(code: np.ndarray) -> np.ndarray:
    return _SHARES[code]


@dataclass
class Segment:
    """One file of a level: keys from ``first`` on, ``n`` of them, the earliest being number ``at``. They follow
    ``parents`` contexts, of which ``begins`` (all or none) keep where their successors begin."""

    name: str
    first: int
    n: int
    at: int
    parents: int = 0
    begins: int = 0


@dataclass
class Model:
    """What tasks need to find the files: segments per level, and the totals of the training text."""

    levels: list[list[Segment]] = field(default_factory=list)
    tokens: int = 0
    vocabulary: int = 0
    folder: str = ""

    def width(self) -> int:
        """Successor numbers are below this: no context has more successors than there are words."""
        return max(self.vocabulary, 1)

    def unseen(self) -> float:
        return 0.5 / (self.tokens + 0.5 * (self.vocabulary + 1))


def text_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text followed by its end, and the row of each."""
    text = Text(column)
    ends = np.cumsum(text.n_words)
    words = (text.word_hashes() >> np.uint64(8)) | np.uint64(2)
    return np.insert(words, ends, END), np.repeat(np.arange(text.rows), text.n_words + 1)


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], np.ndarray, np.ndarray]]:
    """Slices of texts to be looked up together, with their tokens and the row of each."""
    parts: list[pa.RecordBatch] = []
    found: list[tuple[np.ndarray, np.ndarray]] = []
    rows = 0

    def lot() -> tuple[list[pa.RecordBatch], np.ndarray, np.ndarray]:
        return parts, *(np.concatenate(v) for v in zip(*found, strict=True))

    for part in slices(batches, "text"):
        tokens, row = text_tokens(part.column("text"))
        parts.append(part)
        found.append((tokens, row + rows))
        rows += part.num_rows
        if sum(len(t) for t, _ in found) >= LOOKED_UP:
            yield lot()
            parts, found, rows = [], [], 0
    if parts:
        yield lot()


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a sorted array and the sum of their counts."""
    first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), dtype=bool), keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def _located(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{folder}/{name}" if "://" in folder or folder.startswith("file:") else f"file://{folder}/{name}")


def _mapped(folder: str, name: str) -> np.ndarray:
    """A file of the shared folder, mapped into memory; from a remote store by way of an unnamed local file."""
    system, path = _located(folder, name)
    if isinstance(system, fs.LocalFileSystem):
        return np.asarray(np.memmap(path, np.uint64, "r"))
    with tempfile.TemporaryFile() as local, system.open_input_stream(path) as source:
        shutil.copyfileobj(source, local, 1 << 20)
        local.flush()
        return np.asarray(np.memmap(local, np.uint64, "r"))


class Reader:
    """A model's mapped files in one worker."""

    _files: dict[str, tuple] = {}

    def __init__(self, model: Model):
        self.model = model

    def _open(self, segment: Segment) -> tuple:
        """Keys, values of the keys, the weight each context leaves to shorter ones, and where its successors begin."""
        if segment.name not in self._files:
            words = _mapped(self.model.folder, segment.name)
            size, kind = int(words[0]), int(words[1])
            begins = words[2 + size:].view(np.uint32)[:segment.begins]
            rest = words[2 + size + (segment.begins + 1) // 2:].view(np.uint8)
            values = rest[:segment.n * kind].view(np.int64 if kind == 8 else np.uint8)
            self._files[segment.name] = (EliasFano(words[2:2 + size]), values, rest[segment.n * kind:segment.n * kind + segment.parents], begins)
        return self._files[segment.name]

    def rank(self, level: int, keys: np.ndarray, relative: bool = False) -> tuple[np.ndarray, ...]:
        """Number, presence, value, and the context's remaining weight, for each key of a level; with
        ``relative`` also its number among the context's successors. A key that occurs several times is
        looked up once."""
        order = np.argsort(keys)
        keys = keys[order]
        new = np.ones(len(keys), dtype=bool)
        np.not_equal(keys[1:], keys[:-1], out=new[1:])
        at = np.empty(len(order), np.int64)
        at[order] = np.cumsum(new) - 1
        return tuple(v[at] for v in self.rank_sorted(level, keys[new], relative))

    def rank_sorted(self, level: int, keys: np.ndarray, relative: bool = False) -> tuple[np.ndarray, ...]:
        """The same for keys that are distinct and in order."""
        segments = self.model.levels[level]
        number, found, value, rest = np.zeros(len(keys), np.int64), np.zeros(len(keys), dtype=bool), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.uint8)
        among = np.zeros(len(keys) if relative else 0, np.int64)
        cuts = np.searchsorted(keys, np.array([s.first for s in segments], np.uint64))
        cuts = np.concatenate(([0], cuts[1:], [len(keys)])) if segments else []
        for segment, a, b in zip(segments, cuts, cuts[1:], strict=False):
            if a == b:
                continue
            index, values, left, *begins = self._open(segment)
            r, found[a:b] = index.rank(keys[a:b])
            number[a:b] = r + segment.at
            if segment.n:
                value[a:b] = np.where(found[a:b], values[np.minimum(r, segment.n - 1)], 0)
            if level:
                width = self.model.width()
                context = (keys[a:b] // np.uint64(width)).astype(np.int64) - segment.first // width
                inside = (context >= 0) & (context < segment.parents)
                context = np.clip(context, 0, max(segment.parents - 1, 0))
                rest[a:b] = np.where(inside, left[context], 0)
                if relative:
                    among[a:b] = np.where(found[a:b], r - begins[0][context], 0)
        return (number, found, value, rest, among) if relative else (number, found, value, rest)

    def nodes(self, tokens: np.ndarray, row: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Per level: which tokens have a context there, their key, whether the n-gram that is one word
        shorter exists, and then presence, value and the remaining weight of the context. For a level that
        has yet to be written, the first three alone."""
        unique, inverse = np.unique(tokens, return_inverse=True)
        number, found, value, _ = (v[inverse] for v in self.rank_sorted(0, unique))
        everywhere = np.ones(len(tokens), dtype=bool)
        yield everywhere, tokens, everywhere, found, value, np.zeros(len(tokens), np.uint8)
        same = np.concatenate(([False], row[1:] == row[:-1]))
        context, relative = number, number
        width = np.uint64(self.model.width())
        for level in range(1, order):
            # The context ends right before the token. A token that never followed the context's last
            # words has no number there, but the context leaves it the weight of all unseen ones.
            begins, shorter = np.roll(context, 1).astype(np.uint64) * width, found
            has_context = same & np.roll(found, 1)
            key = begins + np.where(shorter, relative, 0).astype(np.uint64)
            if level >= len(self.model.levels):
                yield has_context, key, shorter, None, None, None
                return
            at = np.flatnonzero(has_context)
            number, found, value, rest, relative = (np.zeros(len(tokens), t) for t in (np.int64, bool, np.int64, np.uint8, np.int64))
            if level + 1 < order:
                # The next level numbers a token by its place among the successors of the context's last part.
                number[at], found[at], value[at], rest[at], relative[at] = self.rank(level, key[at], relative=True)
            else:
                number[at], found[at], value[at], rest[at] = self.rank(level, key[at])
            found &= shorter
            yield has_context, key, shorter, found, value, rest
            context = number

    def probabilities(self, tokens: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: whether it is known, its share of all tokens, and its probability after the
        tokens before it in its row. Over all known tokens and one unknown the probabilities add up to 1,
        less what rounding to bytes takes away."""
        model = self.model
        for level, (has_context, _, _, found, value, rest) in enumerate(self.nodes(tokens, row, max(len(model.levels), 1))):
            if not level:
                known = found
                base = p = np.where(found, (value + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)), model.unseen())
            else:
                p = np.where(has_context, np.where(found, from_byte(value), 0) + from_byte(rest) * p, p)
        return known, base, p


def _counted(documents: DataFrame, model: Model, level: int) -> DataFrame:
    """Keys of a level with how often the training texts have them; a key may have several rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merge() -> None:
            keys, n = (np.concatenate(v) for v in zip(*held, strict=True))
            held.clear()
            # Each lot is in order already, and a stable sort merges such runs.
            order = np.argsort(keys, kind="stable")
            keys, n = keys[order], n[order]
            del order
            held.append(_summed(keys, n))

        def rows() -> Iterator[pa.RecordBatch]:
            keys, n = held.pop()
            for a in range(0, len(keys), PASSED_ON):
                yield pa.RecordBatch.from_arrays([pa.array(v[a:a + PASSED_ON]) for v in (keys.view(np.int64), n)], ["key", "n"])

        for _, tokens, row in _lots(batches):
            if level:
                for has_context, keys, shorter, *_ in Reader(model).nodes(tokens, row, level + 1):
                    pass
                tokens = keys[has_context & shorter]
            keys, n = np.unique(tokens, return_counts=True)
            held.append((keys, n.astype(np.int64)))
            if sum(len(k) for k, _ in held) > HELD:
                merge()
                if len(held[0][0]) > HELD // 2:
                    yield from rows()
        if held:
            merge()
            yield from rows()

    return documents.select("text").mapInArrow(count, "key long, n long")


def _ranges(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys and their counts from sorted rows, ``step`` possible keys at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return _summed(*(np.concatenate(v) for v in zip(*held, strict=True)))

    for batch in batches:
        keys, n = batch.column("key").to_numpy().view(np.uint64), batch.column("n").to_numpy()
        part = keys // np.uint64(step)
        cuts = np.concatenate(([0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(keys)]))
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if held and held[0][0][0] // np.uint64(step) != part[a]:
                yield merged()
                held.clear()
            held.append((keys[a:b], n[a:b]))
    if held:
        yield merged()


def _write_level(counts: DataFrame, model: Model, level: int, longest: bool) -> None:
    """Write the keys and values of one level in segments. The ``longest`` n-grams are no context, so nothing
    is numbered by their place among successors."""
    width, folder = model.width(), model.folder
    if level:
        # Contexts are numbered in the order of hashes, so equal ranges of them hold about equal shares.
        ranges = model.tokens // SEGMENT_TOKENS + 1
        step = (sum(s.n for s in model.levels[-1]) // ranges + 1) * width
        dealt = counts.repartition(ranges, F.expr(f"key div {step}"))
    else:
        step = 1 << 63
        dealt = counts.repartitionByRange("key")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _ranges(batches, step):
            begins = np.zeros(0, np.uint32)
            if level:
                context = (keys // np.uint64(width)).astype(np.int64)
                parent, inverse = np.unique(context, return_inverse=True)
                total = np.bincount(inverse, n)
                share = to_byte(np.maximum(n - DISCOUNT, 0) / total[inverse])
                left = np.zeros(int(context[-1] - context[0]) + 1, np.uint8)
                left[parent - parent[0]] = to_byte(np.maximum(1 - np.bincount(inverse, from_byte(share), len(parent)), 1e-6))
                if not longest:
                    begins = np.searchsorted(context, np.arange(context[0], context[-1] + 1)).astype(np.uint32)
                first, values = int(context[0]) * width, share.tobytes() + left.tobytes()
            else:
                first, left, values = int(keys[0]), np.zeros(0), n.astype(np.int64).tobytes()
            code = encode(keys)
            name = f"level{level}-{uuid.uuid4().hex}"
            system, path = _located(folder, name)
            system.create_dir(path.rsplit("/", 1)[0])
            with system.open_output_stream(path) as out:
                out.write(np.array([len(code), 1 if level else 8], np.uint64).tobytes() + code.tobytes() + begins.tobytes() + bytes(len(begins) % 2 * 4) + values + bytes(-len(values) % 8))
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (name, first, len(keys), len(left), len(begins))], ["name", "first", "n", "parents", "begins"])

    parts = dealt.sortWithinPartitions("key").mapInArrow(write, "name string, first long, n long, parents long, begins long").collect()
    at, segments = 0, []
    for row in sorted(parts, key=lambda r: r["first"]):
        segments.append(Segment(row["name"], row["first"], row["n"], at, row["parents"], row["begins"]))
        at += row["n"]
    model.levels.append(segments)


def fit(documents: DataFrame, order: int = ORDER) -> Model:
    """Count the n-grams of all texts, up to ``order`` words long, and write the trie.

    Null and empty texts consist of their end; repeated rows count each time. Without rows the model knows
    no word."""
    model = Model(folder=run_folder(documents.sparkSession, "language_model"))
    for level in range(order):
        counts = _counted(documents, model, level)
        if not level:
            counts = stored(counts.groupBy("key").agg(F.sum("n").alias("n")), "words")
            total = counts.agg(F.count("*"), F.sum("n")).first()
            model.vocabulary, model.tokens = total[0], total[1] or 0
        _write_level(counts, model, level, level + 1 == order)
    return model


def score_texts(documents: DataFrame, model: Model, *keep: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` (words alone) and ``score``, log10
    probabilities of every text, its end included.

    Null and empty texts consist of their end. Repeated rows score alike. A model without training
    text gives every token the probability of an unseen word."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for parts, tokens, row in _lots(batches):
            known, base, p = reader.probabilities(tokens, row)
            total = lambda v: np.bincount(row, v, sum(part.num_rows for part in parts))
            yield pa.RecordBatch.from_arrays(
                [*(pa.concat_arrays([part.column(c) for part in parts]) for c in ("doc_id", *keep)), pa.array(total(None).astype(np.int64)), pa.array(total(known).astype(np.int64)), pa.array(total(np.log10(base))), pa.array(total(np.log10(p)))],
                ["doc_id", *keep, "n_tokens", "n_known", "base_score", "score"])

    kept = "".join(f", {c} {documents.schema[c].dataType.simpleString()}" for c in keep)
    return documents.select("doc_id", *keep, "text").mapInArrow(score, f"doc_id long{kept}, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, on which the model is tested."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def run_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents of ``root`` by a model of those not held out."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    model = fit(documents.where(~F.col("held_out")))
    return score_texts(documents, model, "held_out").withColumn("train_tokens", F.lit(model.tokens).cast("long"))
