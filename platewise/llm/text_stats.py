"""Per-document statistics of words, lines and characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .words import Text, counts_in_row, mix, ngrams, slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE = ("n_chars_all", "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks", "n_pipes", "n_stops", "n_word_ends_odd", "n_long_words", "n_titled")

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGITS = np.isin(np.arange(256), np.arange(48, 58))
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?=_{}[]\\/~^@+", np.uint8))
_STOPS = np.isin(np.arange(256), np.frombuffer(b".,;:", np.uint8))
_USUAL_END = np.isin(np.arange(256), np.concatenate((np.arange(48, 58), np.arange(65, 91), np.arange(97, 123), np.arange(128, 256), np.frombuffer(b".,;:!?)'\"", np.uint8))))


def count_text(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in :data:`COUNTS` and :data:`MORE` for each row of a text column.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text;
    ``n_repeat_words`` counts words inside three-word windows that the text holds at least twice.
    Empty and null texts have zeros."""
    text = Text(column)
    data, rows = text.data, text.rows
    starts_char = (data & 0xC0) != 0x80
    words = text.word_hashes(fold=False)

    windows, first = ngrams(words, text.doc, 3)
    repeated = first[counts_in_row(windows, text.doc[first]) > 1]
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[repeated + k] = True

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((text.bounds[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), text.bounds[1:][text.row_of(line_starts)]) if len(line_starts) else line_starts
    line_ends = line_ends - ((line_ends > line_starts) & (data[np.maximum(line_ends - 1, 0)] == 10)) if len(line_starts) else line_ends
    with_word = np.searchsorted(text.starts, line_ends) > np.searchsorted(text.starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_row = text.row_of(line_starts)
    lines = text.hash_spans(line_starts, line_ends, fold=False)
    distinct = np.unique(lines + mix(line_row.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    n_lines = np.bincount(line_row, minlength=rows)

    distinct_words = np.unique(words + mix(text.doc.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    per_word = lambda flags: np.bincount(text.doc[flags], minlength=rows)
    return {
        "n_words": text.n_words,
        "word_chars": text.per_row(text.in_word & starts_char),
        "n_symbols": text.per_row(_SYMBOLS[data]),
        "n_dup_lines": n_lines - np.bincount(line_row[distinct], minlength=rows),
        "n_repeat_words": per_word(covered),
        "n_chars_all": text.per_row(starts_char),
        "n_lines": n_lines,
        "n_distinct_words": np.bincount(text.doc[distinct_words], minlength=rows),
        "n_upper": text.per_row(_UPPER[data]),
        "n_digits": text.per_row(_DIGITS[data]),
        "n_marks": text.per_row(_MARKS[data]),
        "n_pipes": text.per_row(data == 124),
        "n_stops": text.per_row(_STOPS[data]),
        "n_word_ends_odd": per_word(~_USUAL_END[data[text.ends - 1]]),
        "n_long_words": per_word(text.ends - text.starts > 20),
        "n_titled": per_word(_UPPER[data[text.starts]]),
    }


#: What :func:`rates` returns, in its order. ``vocabulary`` is the logarithm of the distinct words over
#: that of all words, which a long text does not lower.
RATES = ("log_words", "word_length", "symbols", "dup_lines", "repeat_words", "vocabulary", "upper", "digits", "marks", "pipes", "stops", "odd_ends", "long_words", "titled", "words_per_line")


def rates(c: dict[str, np.ndarray]) -> np.ndarray:
    """A row of :data:`RATES` for each document; zeros where a text has no word."""
    words, chars, lines = (np.maximum(c[k], 1).astype(float) for k in ("n_words", "n_chars_all", "n_lines"))
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines,
        c["n_repeat_words"] / words, np.log1p(c["n_distinct_words"]) / np.log1p(words), c["n_upper"] / chars, c["n_digits"] / chars,
        c["n_marks"] / words, c["n_pipes"] / words, c["n_stops"] / words, c["n_word_ends_odd"] / words,
        c["n_long_words"] / words, c["n_titled"] / words, np.log1p(words / lines),
    ])


def counted(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray]]]:
    """Slices of the batches with the counts of their texts."""
    for part in slices(batches, column):
        yield part, count_text(part.column(column))
