"""Benchmark decontamination with a distributed positional inverted index.

The index is cut by document: each row holds the postings of one block of
documents - its distinct words, sorted, and for each word the positions at
which it stands.  Blocks are built where the documents are read, so no posting
is shuffled and a frequent word never meets in one task.

A search turns every benchmark item into windows of consecutive words.  In each
block a window starts from the postings of its rarest word, moved back by the
word's place in the window, and is intersected with the postings of its other
words from rare to frequent.  What is left are the places where the phrase
stands.  With ``slop`` above 0 every word may stand up to that many places from
its own: a proximity match.

Words are runs of digits, ASCII letters and characters beyond ASCII, with A-Z
in lower case.  Null and empty texts have no words, match nothing and are
reported with zeros.  Repeated rows are judged one by one.  An item of fewer
words than a window is one window; an item without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runnel.llm.words import ALPHANUMERIC, blocks, text_buffer, word_hashes
from runnel.sources.tables import read_table, scratch_path

WINDOW = 13
#: Benchmark text that is held in memory at once; larger benchmarks take several passes.
GROUP_BYTES = 4 << 20
_CANDIDATES = 1 << 20
RUNS = "array<struct<first: bigint, end: bigint>>"


class Postings:
    """Positions of each word in one block of documents.  One position is left
    free between documents, so no phrase reaches from one into the next."""

    def __init__(self, terms: np.ndarray, firsts: np.ndarray, places: np.ndarray, counts: np.ndarray):
        self.terms, self.firsts, self.places, self.counts = terms, firsts, places, counts

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Postings:
        hashes, counts = word_hashes(data, offsets, ALPHANUMERIC)
        places = np.arange(len(hashes)) + np.repeat(np.arange(len(offsets) - 1), np.diff(counts))
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        firsts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)])
        return cls(ranked[firsts], np.append(firsts, len(ranked)).astype(np.int32), places[order].astype(np.int32), counts)

    def find(self, phrases: Phrases, slop: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of arrays: numbers of windows and the positions where they start."""
        if not len(self.terms) or not len(phrases.windows):
            return
        at = np.minimum(np.searchsorted(self.terms, phrases.terms), len(self.terms) - 1)
        size = np.where(self.terms[at] == phrases.terms, np.diff(self.firsts)[at], 0)
        used = phrases.windows >= 0
        spread = np.where(used, size[phrases.windows], np.iinfo(np.int32).max)
        alive = np.flatnonzero(spread.min(axis=1) > 0)
        rare_first = np.argsort(spread[alive], axis=1, kind="stable")
        keys = (np.repeat(np.arange(len(self.terms)), np.diff(self.firsts)) << 32) + self.places
        total = np.cumsum(np.take_along_axis(spread[alive], rare_first[:, :1], axis=1)[:, 0].astype(np.int64))
        a = 0
        while a < len(alive):
            b = max(a + 1, int(np.searchsorted(total, (total[a - 1] if a else 0) + _CANDIDATES, "right")))
            window, start = self._anchored(phrases.windows, alive[a:b], rare_first[a:b, 0], at, size, slop)
            order = rare_first[a:b][np.searchsorted(alive[a:b], window)]
            for k in range(0 if slop else 1, order.shape[1]):
                if not len(window):
                    break
                place = order[:, k]
                term = phrases.windows[window, place]
                wanted = (at[term] << 32) + start + place
                near = np.searchsorted(keys, wanted - slop)
                hit = (keys[np.minimum(near, len(keys) - 1)] <= wanted + slop) & (near < len(keys)) | (term < 0)
                window, start, order = window[hit], start[hit], order[hit]
            if len(window):
                yield window, start
            a = b

    def _anchored(self, windows, alive, place, at, size, slop):
        term = windows[alive, place]
        n = size[term]
        which = np.repeat(np.arange(len(alive)), n)
        within = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        start = self.places[self.firsts[at[term]][which] + within].astype(np.int64) - place[which]
        window = alive[which]
        if slop:
            start = (start[:, None] + np.arange(-slop, slop + 1)).ravel()
            window = np.repeat(window, 2 * slop + 1)
        return window[start >= 0], start[start >= 0]


class Phrases:
    """Windows of benchmark items: a row of word numbers each, -1 past a short item's end."""

    def __init__(self, items: list[str], texts: pa.Array, window: int):
        hashes, counts = word_hashes(*text_buffer(texts), ALPHANUMERIC)
        self.terms, words = np.unique(hashes, return_inverse=True)
        size = np.diff(counts)
        n = np.where(size > 0, np.maximum(size - window + 1, 1), 0)
        owner = np.repeat(np.arange(len(items)), n)
        first = counts[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        spots = first[:, None] + np.arange(window)
        inside = spots < counts[1:][owner][:, None]
        self.windows = np.where(inside, words[np.minimum(spots, max(len(words) - 1, 0))], -1) if len(words) else np.zeros((0, window), int)
        self.lengths = inside.sum(axis=1)
        self.owner, self.items = owner, items

    def match(self, postings: Postings, slop: int = 0) -> tuple[pa.Array, pa.Array]:
        """For each document of a block: runs of hit words, and the items found."""
        counts = postings.counts
        docs = len(counts) - 1
        starts_at = counts[:-1] + np.arange(docs)
        edges = np.zeros(int(counts[-1]) + docs + 1 + 2 * slop + self.windows.shape[1], dtype=np.int32)
        pairs = []
        for window, start in postings.find(self, slop):
            np.add.at(edges, start, 1)
            np.add.at(edges, start + self.lengths[window], -1)
            doc = np.searchsorted(starts_at, start, "right") - 1
            pairs.append(np.unique(doc * len(self.items) + self.owner[window]))
        covered = np.concatenate([[0], (np.cumsum(edges) > 0).astype(np.int8), [0]])
        opens, closes = np.flatnonzero(np.diff(covered) == 1), np.flatnonzero(np.diff(covered) == -1)
        doc = np.searchsorted(starts_at, opens, "right") - 1
        runs = pa.StructArray.from_arrays(
            [pa.array(opens - starts_at[doc], pa.int64()), pa.array(closes - starts_at[doc], pa.int64())], ["first", "end"]
        ) if docs else pa.array([], pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        pair = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        found = pa.array([self.items[i] for i in pair % max(len(self.items), 1)], pa.string())
        ends = np.arange(docs + 1)
        return (
            pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, ends), pa.int32()), runs),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(pair // max(len(self.items), 1), ends), pa.int32()), found),
        )


def _phrase_groups(benchmark: DataFrame, item: str, text: str, window: int) -> Iterator[Phrases]:
    """The benchmark in groups of about ``GROUP_BYTES``, one at a time."""
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("i"), F.col(text).alias("t"))
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    for g in range(groups):
        part = items.filter(F.pmod(F.xxhash64("i", "t"), F.lit(groups)) == g).toArrow().combine_chunks()
        texts = part.column("t")
        yield Phrases(part.column("i").to_pylist(), pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string()), window)


def index_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The positional index of ``docs``: one row for each block of documents,
    with its number, the ids, the words before each document and the postings."""
    kind = docs.schema[doc_id].dataType

    def build(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for a, b in blocks(offsets):
                p = Postings.of(data, offsets[a : b + 1])
                binary = [pa.array([x.tobytes()], pa.binary()) for x in (p.terms, p.firsts, p.places, p.counts)]
                ids = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), batch.column(0).slice(a, b - a))
                yield pa.RecordBatch.from_arrays([ids, *binary], ["ids", "terms", "firsts", "places", "counts"])

    schema = f"ids array<{kind.simpleString()}>, terms binary, firsts binary, places binary, counts binary"
    return docs.select(doc_id, text).mapInArrow(build, schema).withColumn("block", F.monotonically_increasing_id())


def search_index(
    index: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """One row per indexed document: ``id, n_words, hits`` (runs of hit words,
    end exclusive) and ``items`` (benchmark items with a window in it)."""
    spark = index.sparkSession
    kind = index.schema["ids"].dataType.elementType.simpleString()
    found = None
    for phrases in _phrase_groups(benchmark, item, text, window):
        shared = spark.sparkContext.broadcast(phrases)

        def search(batches, shared=shared):
            for batch in batches:
                for k in range(batch.num_rows):
                    row = {c: batch.column(c)[k] for c in batch.schema.names}
                    arrays = [np.frombuffer(row[c].as_buffer(), t) for c, t in (("terms", np.uint64), ("firsts", np.int32), ("places", np.int32), ("counts", np.int64))]
                    postings = Postings(*arrays)
                    hits, items = shared.value.match(postings, slop)
                    n = len(postings.counts) - 1
                    columns = [row["ids"].values, pa.array(np.diff(postings.counts)), hits, items, pa.array(np.full(n, row["block"].as_py())), pa.array(np.arange(n))]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "hits", "items", "block", "place"])

        schema = f"id {kind}, n_words long, hits {RUNS}, items array<string>, block long, place long"
        part = index.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    if found is not part:
        found = found.groupBy("block", "place").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items")
        )
    return found.select("id", "n_words", "hits", "items")


def _hit_words(hits: str) -> Column:
    """Words covered by runs that may overlap."""
    return F.expr(
        f"aggregate(array_sort({hits}), named_struct('n', 0L, 'end', 0L), (a, x) -> "
        "named_struct('n', a.n + greatest(0L, x.end - greatest(x.first, a.end)), 'end', greatest(a.end, x.end)), a -> a.n)"
    )


def _contaminated() -> Column:
    """Hit words make up a twentieth of the document or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination(docs: DataFrame, benchmark: DataFrame, index_path: str) -> DataFrame:
    """Store the index of ``docs`` at ``index_path`` and judge each document:
    ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    index_documents(docs).write.parquet(index_path)
    found = search_index(docs.sparkSession.read.parquet(index_path), benchmark)
    hit = found.select("id", "n_words", _hit_words("hits").alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"))
    return hit.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        _contaminated().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones.  Each block of documents is
    indexed and searched where it is read, so texts are not shuffled."""
    state = docs.select(
        F.struct("*").alias("doc"), F.lit(0).cast("long").alias("n_words"), F.expr(f"cast(array() as {RUNS})").alias("hits")
    )
    for phrases in _phrase_groups(benchmark, "item_id", "text", WINDOW):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)

        def mark(batches, shared=shared):
            for batch in batches:
                data, offsets = text_buffer(pc.struct_field(batch.column("doc"), text))
                for a, b in blocks(offsets):
                    postings = Postings.of(data, offsets[a : b + 1])
                    words = pa.array(np.diff(postings.counts))
                    part = batch.slice(a, b - a)
                    columns = [part.column("doc"), words, part.column("hits"), shared.value.match(postings)[0]]
                    yield pa.RecordBatch.from_arrays(columns, ["doc", "n_words", "hits", "found"])

        state = state.mapInArrow(mark, StructType(list(state.schema)).add("found", state.schema["hits"].dataType)).select(
            "doc", "n_words", F.concat("hits", "found").alias("hits")
        )
    judged = state.withColumn("n_hit", _hit_words("hits"))
    return judged.filter(~_contaminated()).select("doc.*")


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Which documents repeat benchmark items, and how much of them."""
    return contamination(
        read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), scratch_path(spark, "word-index")
    )
