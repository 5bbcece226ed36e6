"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table (Eppstein, Goodrich, Uyeda and
Varghese, "What's the Difference? Efficient Set Reconciliation without Prior
Context", 2011).  The digest of each paragraph goes to one cell in each of three
tables; a cell keeps how many it got, their digests xored and their checks xored.
Subtracting the cells of two versions leaves only what differs.  A cell with one
digest left gives it away; taken off its other two cells, it bares the next, until
all are empty.  Sketches have room for half of the paragraphs to differ.  If some
cells stay full, those versions alone are tried again with a sketch twice as large.

Sketches are subtracted and peeled where the rows are, those of many rows at a time, so
comparing versions moves nothing.  Only fingerprints take a shuffle of the digests by row.

Paragraphs end at line breaks and at spaces behind a sign, as where a sentence or
clause ends, so that edits within a long one show.  One that is repeated counts once.  Null and empty texts have
none, and are alike to each other.  Repeated rows are each compared on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.storage import store

PARAGRAPH_END = r"\n+|(?<=[^\p{L}\p{N}\s,;:]) +"
TABLES = 3
#: Cells of a fingerprint, and of the smallest sketch to compare by, in each table.
WIDTH = 8
#: About as many digests are sketched and peeled at once.
AT_ONCE = 1 << 17
_ROW = "_row"


def paragraph_digests(text: Column) -> Column:
    """The digests of the distinct paragraphs of ``text``."""
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
    return F.array_distinct(F.transform(paragraphs, lambda p: F.xxhash64(p)))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(-1))


def _cell(digest: Column, table: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(table)), F.col("width")) + F.lit(table) * F.col("width")


def _put(digests: DataFrame, by: Sequence[str]) -> DataFrame:
    """The cells of each group of ``by``: ``place, n, digest, check``."""
    places = F.explode(F.array(*[_cell(F.col("digest"), k) for k in range(TABLES)]))
    return _merged(digests.select(*by, places.alias("place"), "n", "digest", _check(F.col("digest")).alias("check")), [*by, "place"])


def _merged(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    return cells.groupBy(*by).agg(F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))


def _versions(names: Sequence[str]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(v).alias("version"), F.col(v).alias("digests")) for v in names]))


def fingerprints(rows: DataFrame, versions: Sequence[str]) -> DataFrame:
    """``fingerprint_<version>`` of each row's arrays of digests: its cells that are
    not empty, each as ``place:count:digests:checks``."""
    each = rows.select(_ROW, *versions).repartition(_ROW).select(_ROW, _versions(versions).alias("e"))
    digests = each.select(_ROW, "e.version", F.lit(WIDTH).alias("width"), F.explode("e.digests").alias("digest"), F.lit(1).alias("n"))
    cell = F.struct("place", F.concat_ws(":", "place", "n", F.hex("digest"), F.hex("check")).alias("cell"))
    lists = [F.sort_array(F.collect_list(F.when(F.col("version") == v, cell))) for v in versions]
    texts = [F.array_join(F.transform(x, lambda c: c["cell"]), " ").alias(f"fingerprint_{v}") for x, v in zip(lists, versions)]
    return _put(digests, [_ROW, "version", "width"]).groupBy(_ROW).agg(*texts)


def _mixed(digests: np.ndarray, seed: int) -> np.ndarray:
    """Hashes of ``digests`` (the last steps of Steele, Lea and Flood's SplitMix)."""
    x = digests + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _peeled(pair: np.ndarray, digests: np.ndarray, signs: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Subtract and peel the sketches of many pairs of versions at once.  ``pair`` tells
    to which one each digest belongs, ``signs`` from which version it is.  Returns the
    differences as pair, digest and sign, and the pairs with cells that stay full."""
    begins = np.cumsum(TABLES * widths) - TABLES * widths
    owner = np.repeat(np.arange(len(widths)), TABLES * widths)

    def places(pair: np.ndarray, digests: np.ndarray) -> np.ndarray:
        width = widths[pair]
        return np.stack([begins[pair] + k * width + (_mixed(digests, k) % width.astype(np.uint64)).astype(np.int64) for k in range(TABLES)])

    n, digest, check = np.zeros(len(owner), np.int64), np.zeros(len(owner), np.uint64), np.zeros(len(owner), np.uint64)
    alone, found = np.zeros(len(owner), bool), []

    def put(at: np.ndarray, digests: np.ndarray, signs: np.ndarray) -> None:
        checks = _mixed(digests, TABLES)
        for cells in at:
            np.add.at(n, cells, signs)
            np.bitwise_xor.at(digest, cells, digests)
            np.bitwise_xor.at(check, cells, checks)

    put(places(pair, digests), digests, signs)
    near = np.arange(len(owner))
    while len(near):
        near = near[np.abs(n[near]) == 1]
        near = np.unique(near[check[near] == _mixed(digest[near], TABLES)])
        at = places(owner[near], digest[near])
        # a digest that is alone in several tables is taken from the first of them
        alone[near] = True
        first = at[np.argmax(alone[at], axis=0), np.arange(len(near))] == near
        alone[near] = False
        near, at = near[first], at[:, first]
        found.append((owner[near], digest[near], n[near]))
        put(at, found[-1][1], -found[-1][2])
        near = at.ravel()
    full = np.unique(owner[(n != 0) | (digest != 0) | (check != 0)])
    return *(np.concatenate(x) for x in zip(*found)), full


def _compared(old: Sequence[np.ndarray], new: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The differences of pairs of versions, as :func:`_peeled` returns them."""
    sizes = np.array([[len(x) for x in old], [len(x) for x in new]], np.int64)
    pair = np.concatenate([np.repeat(np.arange(len(old)), s) for s in sizes])
    digests = np.concatenate([*old, *new]).astype(np.int64).view(np.uint64)
    signs = np.repeat([1, -1], sizes.sum(axis=1))
    widths = np.maximum(WIDTH, -(-sizes.sum(axis=0) // 3))
    done = []
    while True:
        *found, full = _peeled(pair, digests, signs, widths)
        whole = ~np.isin(found[0], full)
        done.append([x[whole] for x in found])
        if not len(full):
            return tuple(np.concatenate(x) for x in zip(*done))
        again = np.isin(pair, full)
        pair, digests, signs = pair[again], digests[again], signs[again]
        widths = np.where(np.isin(np.arange(len(widths)), full), 2 * widths, 0)


def _differences(text: str, version: str, digests: bool) -> Column:
    """A struct of ``apart``, how many digests only one of two arrays has, and with
    ``digests`` of those that ``version`` has ``removed`` and ``added``."""

    def differ(old: pd.Series, new: pd.Series) -> pd.DataFrame:
        # some rows at a time, as a few long texts can have as many digests as thousands of others
        part = np.cumsum([len(a) + len(b) for a, b in zip(old, new)]) // AT_ONCE
        found = []
        for rows in np.split(np.arange(len(old)), np.flatnonzero(np.diff(part)) + 1):
            pair, digest, sign = _compared(old.iloc[rows].tolist(), new.iloc[rows].tolist())
            out = {"apart": np.bincount(pair, minlength=len(rows))}
            for name, s in (("removed", 1), ("added", -1)) if digests else ():
                order = np.argsort(pair[sign == s], kind="stable")
                ends = np.cumsum(np.bincount(pair[sign == s], minlength=len(rows)))
                out[name] = pd.Series(np.split(digest[sign == s][order].view(np.int64), ends[:-1]), dtype=object)
            found.append(pd.DataFrame(out))
        return pd.concat(found, ignore_index=True)

    return F.pandas_udf(differ, "apart long" + ", removed array<long>, added array<long>" * digests)(text, version)


def compare(docs: DataFrame, text: str, versions: Sequence[str], digests: bool = True) -> DataFrame:
    """``docs`` without its text columns, with the fingerprint of each and the likeness
    ``near_<version>`` of each of ``versions`` to ``text``: the share of paragraphs that
    both have.  With ``digests`` also the arrays ``removed_<version>`` and
    ``added_<version>`` of digests by which it differs from ``text``."""
    texts = [text, *versions]
    others = [c for c in docs.columns if c not in texts]
    rows = docs.select(F.struct(*others).alias("_kept"), *[paragraph_digests(F.col(c)).alias(c) for c in texts])
    rows = store(rows.withColumn(_ROW, F.monotonically_increasing_id()))
    changes = [_differences(text, v, digests).alias(f"_d_{v}") for v in versions]
    out = rows.select(_ROW, "_kept", *[F.size(c).alias(f"_n_{c}") for c in texts], *changes).join(fingerprints(rows, texts), _ROW, "left")
    result = [F.coalesce(f"fingerprint_{c}", F.lit("")).alias(f"fingerprint_{c}") for c in texts]
    for v in versions:
        both, apart = F.col(f"_n_{text}") + F.col(f"_n_{v}"), F.col(f"_d_{v}.apart")
        result.append(F.when(both == 0, F.lit(1.0)).otherwise((both - apart) / (both + apart)).alias(f"near_{v}"))
        result += [F.col(f"_d_{v}.{c}").alias(f"{c}_{v}") for c in ("removed", "added") if digests]
    return out.select("_kept.*", *result)
