"""Token ids of whole columns, for tokenizers that split at white space and drop it."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from .words import Text

#: Words whose ids a worker remembers before it starts anew.
REMEMBERED = 900_000
END_MARKS = ".,;:!?"


class WordTokenizer:
    """Encodes each distinct word once and puts texts together from the results.

    Texts repeat their words, and byte-pair merges never cross white space in such a vocabulary, so
    this gives the ids of ``Tokenizer.encode`` in a fraction of its time."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = self._mapped_letters()
        self.forget()

    def _mapped_letters(self) -> dict[int, str] | None:
        """What each Latin-1 letter becomes before merging, if words of such letters are kept whole and a
        mark after one is a piece of its own. Such words, most by far, then need neither normalizer nor
        splitter."""
        letters = [c for c in map(chr, range(256)) if c.isalpha()]
        pieces = lambda text: [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]
        mapped = {ord(c): "".join(pieces(c)) for c in letters}
        word = "".join(letters)
        whole = word.translate(mapped)
        return mapped if all(pieces(word + mark) == [whole, *mark] for mark in ("", *END_MARKS)) else None

    def forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        if self.letters is None:
            return self._encode_any(words)
        marks, known = {mark: self._piece(mark) for mark in END_MARKS}, {}
        out: list[list[int]] = []
        others = []
        for word in words:
            mark = marks.get(word[-1])
            letters = word if mark is None else word[:-1]
            if letters.isalpha() and (letters.isascii() or max(letters) <= "ÿ"):
                letters = letters.lower()
                ids = known.get(letters)
                if ids is None:
                    ids = known[letters] = self._piece(letters if letters.isascii() else letters.translate(self.letters))
                out.append(ids if mark is None else ids + mark)
            else:
                others.append(len(out))
                out.append([])
        for i, ids in zip(others, self._encode_any([words[i] for i in others]), strict=True):
            out[i] = ids
        return out

    def _piece(self, piece: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(piece)]

    def _encode_any(self, words: list[str]) -> list[list[int]]:
        if not words:
            return []
        joined = self.tokenizer.normalizer.normalize_str(" ".join(words))
        lengths = np.array([len(w) for w in joined.split(" ")])
        if len(lengths) != len(words) or any(s in w for w in words for s in self.special if "<" in w):
            return [self.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        out: list[list[int]] = [[] for _ in words]
        ends = np.cumsum(lengths + 1)
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(joined)
        pieces: dict[str, list[int]] = {}
        owner = np.searchsorted(ends, [at for _, (at, _) in found], side="right").tolist()
        for (piece, _), i in zip(found, owner, strict=True):
            if piece not in pieces:
                pieces[piece] = self._piece(piece)
            out[i] += pieces[piece]
        return out

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, one after the other, and their number per row."""
        text = Text(column)
        hashes, first, inverse = np.unique(text.word_hashes(fold=False), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, hashes)
        place = np.full(len(hashes), -1)
        old = np.flatnonzero(at < len(self.known))
        old = old[self.known[at[old]] == hashes[old]]
        place[old] = self.place[at[old]]
        new = np.flatnonzero(place < 0)
        if len(new):
            data = text.data.tobytes()
            word = first[new]
            encoded = self._encode_words([data[a:b].decode() for a, b in zip(text.starts[word].tolist(), text.ends[word].tolist(), strict=True)])
            place[new] = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(new))
            self.known, self.place = np.insert(self.known, at[new], hashes[new]), np.insert(self.place, at[new], place[new])
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32)))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))))
        place = place[inverse]
        lengths = self.ends[place + 1] - self.ends[place]
        before = np.cumsum(lengths) - lengths
        ids = self.ids[np.repeat(self.ends[place] - before, lengths) + np.arange(lengths.sum())]
        return ids, np.bincount(text.doc, lengths, minlength=text.rows).astype(np.int64)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker and file, kept between tasks."""
    return WordTokenizer(path)
