"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut twice, after a number of whole units: characters, words or lines.
Prefix, suffix and middle are then written behind marks, with the middle last, so
a model that reads from left to right sees both sides before it.

Where the cuts are is found with a wavelet matrix (Claude, Navarro and Ordóñez,
"The Wavelet Matrix", 2015) over the classes of a text's characters.  Ranks of the
classes that close a unit add up to the units before a position, and bisection on
that sum finds the cut.

A null text counts as empty.  Texts that are empty or hold a mark stay as they
are, and so does a share of the others.  Rows are independent: repeated rows give
the same result each, and a null key is drawn for like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE_END, SPACE, OTHER, IN_WORD, WORD_END = range(5)
#: The classes whose characters close a unit.
UNITS = {"character": (LINE_END, SPACE, OTHER, IN_WORD, WORD_END), "word": (WORD_END,), "line": (LINE_END,)}
#: Of 100 texts, how many are rearranged, and how many of those have their suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Characters looked at together, about.
_TOGETHER = 1 << 20


@lru_cache(maxsize=1)
def _class_table() -> np.ndarray:
    every = map(chr, range(0x110000))
    return np.array([LINE_END if c == "\n" else IN_WORD if c.isalnum() else SPACE if c.isspace() else OTHER for c in every], np.uint8)


def character_classes(text: str, ends: np.ndarray) -> np.ndarray:
    """The class of each character of texts that stand end to end in ``text``."""
    classes = _class_table()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    inside = classes == IN_WORD
    follows = np.append(inside[1:], False)
    follows[ends[ends > 0] - 1] = False
    classes[inside & ~follows] = WORD_END
    return classes


class WaveletMatrix:
    """Counts of each symbol before any position, from one row of bits per bit
    of a symbol, with the ones counted up to every 64th."""

    def __init__(self, symbols: np.ndarray, bits: int = 3):
        self.rows = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.rows.append((bit, words, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(words[at >> 6] & below)

    def rank(self, symbol: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands from ``first`` up to ``end``, for many ranges."""
        for bit, words, before, zeros in self.rows:
            a, b = self._ones(words, before, first), self._ones(words, before, end)
            first, end = (zeros + a, zeros + b) if symbol >> bit & 1 else (first - a, end - b)
        return end - first


def _units_in(matrix: WaveletMatrix, closing: Sequence[int], first: np.ndarray, end: np.ndarray) -> np.ndarray:
    return sum(matrix.rank(symbol, first, end) for symbol in closing)


def _cut(matrix: WaveletMatrix, closing: Sequence[int], first: np.ndarray, end: np.ndarray, units: np.ndarray) -> np.ndarray:
    """The first position before which ``units`` units of each text are closed."""
    low, high = first, end
    while (low < high).any():
        half = (low + high) // 2
        enough = _units_in(matrix, closing, first, half) >= units
        low, high = np.where(enough, low, np.minimum(half + 1, high)), np.where(enough, half, high)
    return low


def find_cuts(texts: list[str], draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the characters before its first and second cut.
    A draw of two numbers sets after how many units these are."""
    ends = np.cumsum([len(t) for t in texts])
    first = np.concatenate([[0], ends[:-1]])
    matrix = WaveletMatrix(character_classes("".join(texts), ends))
    units = _units_in(matrix, UNITS[unit], first, ends)
    after = np.sort(draws % (units[:, None] + 1), axis=1)
    one, two = (_cut(matrix, UNITS[unit], first, ends, after[:, k]) - first for k in (0, 1))
    return units, one, two


def _slices(texts: list[str]) -> Iterator[slice]:
    begin = size = 0
    for k, text in enumerate(texts, 1):
        size += len(text)
        if size >= _TOGETHER or k == len(texts):
            yield slice(begin, k)
            begin, size = k, 0


def rearrange(docs: DataFrame, key: Column, text: str = "text", unit: str = "character", seed: str = "1") -> DataFrame:
    """``id, n_units, form, prefix_chars, middle_chars, output`` for each row.

    ``form`` is ``plain``, ``psm`` (prefix, suffix, middle) or ``spm`` (suffix
    first); the sizes of the parts are null if it is plain.  What is drawn for a
    row follows from ``seed`` and ``key`` alone."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(hashed, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)])
    rows = docs.select(key.alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), draws.alias("draws"))

    def build(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            drawn = batch.column("draws").flatten().to_numpy().reshape(-1, 4)
            for part in _slices(texts):
                some, draw = texts[part], drawn[part]
                units, one, two = find_cuts(some, draw[:, :2], unit)
                stay = (draw[:, 2] % 100 >= REARRANGED) | [not t or PREFIX in t or SUFFIX in t or MIDDLE in t for t in some]
                form = np.where(stay, "plain", np.where(draw[:, 3] % 100 < SUFFIX_FIRST, "spm", "psm"))
                output = []
                for t, f, a, b in zip(some, form, one.tolist(), two.tolist()):
                    sides = {"plain": t, "psm": f"{PREFIX}{t[:a]}{SUFFIX}{t[b:]}", "spm": f"{SUFFIX}{t[b:]}{PREFIX}{t[:a]}"}[f]
                    output.append(sides if f == "plain" else f"{sides}{MIDDLE}{t[a:b]}")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[part], pa.array(units), pa.array(form.tolist()), pa.array(one, mask=stay), pa.array(two - one, mask=stay), pa.array(output, pa.string())],
                    ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(build, f"id {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` was given.  No mark can begin within another
    one or in a text that was cut, so the first of each is the one written."""
    psm = F.regexp_replace(output, f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)$", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)$", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def rearranged_documents(spark: SparkSession, base: str) -> DataFrame:
    """How each document is rearranged, with hashes of the result and of the text
    restored from it."""
    found = rearrange(read_table(spark, base, "documents"), F.col("doc_id"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
