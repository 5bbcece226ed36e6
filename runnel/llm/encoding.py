"""Token ids of whole Arrow columns with a public tokenizer.

A tokenizer never joins what stands before and after a space, so a text's ids
are those of its pieces: words with the space before them.  Most pieces repeat,
so each is encoded once and looked up afterwards.  Texts where white space
stands together are encoded as they are.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from runnel.llm.words import blocks, text_buffer

#: Pieces remembered by a task; all are forgotten when there are more.
REMEMBERED = 300_000
_CUT = "\x00"
_TOGETHER = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]{2}|\x{00}"
_MARKS = frozenset(".,;:!?")
_PROBES = tuple(a + w + b for a in ("", " ", "\n") for w in ("a", "the", "Hello", "WORLD", "tionthre", "Été", "ñandúß", "Ça") for b in ("", ".", ",", "!"))
#: How byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: b for b in _PRINTED} | {b: 256 + k for k, b in enumerate(sorted({*range(256)} - {*_PRINTED}))}


class Encoder:
    """Encodes columns; one for each tokenizer file and process, see :func:`encoder`."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._spelling = None
        self._forget()
        for spelling in (self._kept, self._lowered):
            self._spelling = spelling
            if all(self._known_ids(p) == self._ids(p) for p in _PROBES):
                return
            self._forget()
        self._spelling = None

    @staticmethod
    def _kept(word: str) -> str:
        return word if word.isascii() and word[0] != " " else word.encode().decode("latin-1").translate(_BYTE_LETTERS)

    @staticmethod
    def _lowered(word: str) -> str:
        word = word.lstrip(" ").lower()
        return word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _known_ids(self, piece: str) -> list[int]:
        n = self._number(piece)
        return self.store[self.ends[n] : self.ends[n + 1]].tolist()

    def _new_ids(self, piece: str) -> list[int]:
        """Ids of a piece.  The tokenizer cuts between letters and the marks and line
        breaks around them, and hands its model each word of letters on its own."""
        if self._spelling and len(piece) > 1:
            if piece[-1] in _MARKS and piece[-2].isalpha():
                return self._known_ids(piece[:-1]) + self._known_ids(piece[-1])
            if piece[0] == "\n" and piece[1].isalpha():
                return self._known_ids("\n") + self._known_ids(piece[1:])
            word = piece[1:] if piece[0] == " " else piece
            if word.isalpha() and (word.isascii() or max(word) < "\u0130"):
                return [t.id for t in self.tokenizer.model.tokenize(self._spelling(piece))]
        return self._ids(piece)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.store, self.ends = array("I"), array("q", [0])

    def _number(self, piece: str) -> int:
        """Where the piece's ids are kept."""
        n = self.known.get(piece)
        if n is None:
            self.store.extend(self._new_ids(piece))
            n = self.known[piece] = len(self.known)
            self.ends.append(len(self.store))
        return n

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids begin; null texts have none."""
        if len(self.known) > REMEMBERED:
            self._forget()
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        whole = pc.match_substring_regex(texts, _TOGETHER)
        cut = pc.replace_substring(pc.replace_substring(texts, " ", _CUT + " "), "\n", _CUT + "\n")
        pieces = pc.if_else(whole, pa.scalar([], pa.large_list(pa.large_string())), pc.split_pattern(cut, _CUT).cast(pa.large_list(pa.large_string())))
        words = pieces.flatten().dictionary_encode()
        number = np.array([self._number(p) for p in words.dictionary.to_numpy(zero_copy_only=False)], dtype=np.int64)[np.asarray(words.indices)] if len(words) else np.zeros(0, np.int64)
        ends = np.array(self.ends)
        size = ends[number + 1] - ends[number]
        total = np.append(0, np.cumsum(size))
        ids = np.array(self.store, dtype=np.uint32)[np.repeat(ends[number] - total[:-1], size) + np.arange(total[-1])]
        begins = total[np.append(0, np.cumsum(np.asarray(pc.list_value_length(pieces))))]
        odd = np.flatnonzero(np.asarray(whole))
        if len(odd):
            parts = np.split(ids, begins[1:-1])
            for k in odd:
                parts[k] = np.array(self._ids(texts[k].as_py()), dtype=np.uint32)
            ids, begins = np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
        return ids, begins


@lru_cache(2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encoded_blocks(batches, path: str, end: int, column: str = "text"):
    """For each block of rows: the rows, all their ids with ``end`` after each text, and where texts begin."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        for a, b in blocks(offsets):
            part = batch.slice(a, b - a)
            ids, begins = encoder(path).encode(part.column(column))
            rank = np.arange(len(begins))
            closed = np.full(len(ids) + b - a, end, dtype=np.uint32)
            closed[np.arange(len(ids)) + np.repeat(rank[:-1], np.diff(begins))] = ids
            yield part, closed, begins + rank
