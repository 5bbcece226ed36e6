"""Near-duplicate documents from weighted minwise sketches.

Sketches follow Christiani, "DartMinHash: Fast Sketching for Weighted Sets"
(2020).  A document is a weighted set of shingles of five words.  Hashed darts
fall on every shingle at random times and weights; a dart counts if it falls
below the shingle's weight.  Each dart belongs to one of the sketch's
coordinates, which keeps its earliest dart.  Darts depend on the shingle alone,
so two documents share a coordinate with the probability of their weighted
Jaccard similarity.

Documents whose coordinates agree on a whole band are candidates.  Within a
bucket of candidates everything is first compared with one leader; only what is
still in different groups afterwards is compared pair by pair.  There, odd sketches
(Mitzenmacher, Pagh and Pham, 2014) tell in how many shingles two texts differ, and
only pairs that can be near-duplicates go on.  So a group of thousands of copies
costs a few comparisons each.  A pair at the least similarity is missed with a chance of about one in ten thousand; more similar ones
hardly ever.  Every link is checked on the texts themselves.

Words are runs of digits, ASCII letters and characters beyond ASCII in lower
case.  A text of one to four words is one shingle.  Texts without words are
linked only if they are equal; null counts as empty.  Rows without an id are
kept and linked with nothing.  Rows that share an id are one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.components import connected_components
from runnel.llm.words import ALPHANUMERIC, blocks, mix, text_buffer, word_hashes
from runnel.llm.storage import store
from runnel.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
COORDINATES = BANDS * ROWS
#: Bits of an odd sketch; it takes in at most as many shingles, a sample of those of longer texts.
BITS = 1024
#: Leaders are the smallest ids after these bits are flipped, one order a round.
_ORDERS = (0, 0x2AAAAAAAAAAAAAAA)
#: What pairs are compared by before their texts are: ``odder`` takes half the shingles that ``odd`` does.
_DRAWN = {"size": "long", "level": "long", "surplus": "double", "odd": "array<long>", "odder": "array<long>"}
_MASK32 = np.uint64(0xFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(2**64 - 1)


def shingles(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: owners, hashes and times they occur."""
    size = np.diff(counts)
    n = np.where(size > 0, np.maximum(size - SHINGLE + 1, 1), 0)
    owner = np.repeat(np.arange(len(size)), n)
    first = counts[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    value = np.zeros(len(owner), dtype=np.uint64)
    for k in range(SHINGLE):
        there = first + k < counts[1:][owner]
        value = value * _STEP + np.where(there, hashes[np.minimum(first + k, len(hashes) - 1)], np.uint64(k)) if len(hashes) else value
    value = mix(value)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (value[1:] != value[:-1]))[: len(owner)]
    at = np.flatnonzero(new)
    return owner[at], value[at], np.diff(np.append(at, len(owner)))


def weights(times: np.ndarray) -> np.ndarray:
    """A shingle that repeats counts more, but a repeated line does not drown the rest."""
    return 1.0 + np.log(times)


def sketches(owner: np.ndarray, value: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The earliest dart of each coordinate for each text; texts without shingles keep ``_EMPTY``."""
    out = np.full((texts, COORDINATES), _EMPTY, dtype=np.uint64)
    total = np.bincount(owner, weight, texts)
    horizon = (COORDINATES * (np.log(COORDINATES) + 2)) / np.maximum(total, 1e-9)
    left = total > 0
    while left.any():
        mine = left[owner]
        _throw(out, owner[mine], value[mine], weight[mine], horizon)
        left &= (out == _EMPTY).any(axis=1)
        horizon = np.where(left, horizon * 2, horizon)
    return out


def _throw(out: np.ndarray, owner: np.ndarray, value: np.ndarray, weight: np.ndarray, horizon: np.ndarray) -> None:
    """Throw all darts up to each text's horizon.  Weight is cut into the
    regions [0, 1), [1, 2), [2, 4), ...; darts fall on a region at its width's rate."""
    low, width, region = 0.0, 1.0, 0
    while len(owner):
        seed = mix(value + np.array([region], np.uint64) * _STEP)
        time = np.zeros(len(owner))
        who, bound, limit = owner, weight, horizon[owner]
        while len(who):
            seed = mix(seed + _STEP)
            time = time - np.log(((seed >> np.uint64(40)).astype(np.float64) + 0.5) / 2**24) / width
            alive = time < limit
            who, seed, time, bound, limit = who[alive], seed[alive], time[alive], bound[alive], limit[alive]
            dart = mix(seed ^ _STEP)
            falls = low + width * (dart >> np.uint64(40)).astype(np.float64) / 2**24 < bound
            slot = who[falls] * COORDINATES + ((dart[falls] >> np.uint64(8)) & _MASK32).astype(np.int64) % COORDINATES
            moment = time[falls].astype(np.float32).view(np.uint32).astype(np.uint64)
            np.minimum.at(out.reshape(-1), slot, (moment << np.uint64(32)) | (seed[falls] & _MASK32))
        low, width, region = low + width, max(1.0, low + width), region + 1
        more = weight > low
        owner, value, weight = owner[more], value[more], weight[more]


def _bands(sketch: np.ndarray) -> np.ndarray:
    """One bucket number for each band of each text."""
    parts = sketch.reshape(len(sketch), BANDS, ROWS)
    bucket = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(sketch), 1), np.uint64)
    for k in range(ROWS):
        bucket = mix(bucket * _STEP + parts[:, :, k])
    return bucket.view(np.int64)


def _odd_sketches(owner: np.ndarray, value: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Bits that tell of which shingle numbers a text has an odd count.  One in
    ``2 ** level`` shingles is taken, the same ones in every text."""
    spread = mix(value ^ _STEP)
    taken = (spread >> np.uint64(10)) & ((np.uint64(1) << level[owner]) - np.uint64(1)) == 0
    place, bit = (owner * BITS + (spread % np.uint64(BITS)).astype(np.int64))[taken], np.uint64(1)
    out = np.zeros(len(level) * BITS // 64, np.uint64)
    np.bitwise_xor.at(out, place // 64, bit << (place % 64).astype(np.uint64))
    return out.reshape(len(level), -1)


def _may_be_similar() -> Column:
    """Whether texts ``a`` and ``b`` can be near-duplicates, by their odd sketches.

    Similar sets differ in at most a ninth of their joint size.  Weights of repeated
    shingles can make up for as many more as the smaller surplus.  Sketches differ in
    no more bits than shingles; for samples, four standard deviations are allowed."""
    share = (1 - SIMILARITY) / (1 + SIMILARITY)
    surplus = F.least("surplus_a", "surplus_b")
    most = (F.col("size_a") + F.col("size_b") + surplus) * share + surplus
    level = F.greatest("level_a", "level_b")
    rate = F.pow(F.lit(0.5), level)
    allowed = most * rate + 4 * F.sqrt(most * rate * (1 - rate))
    a, b = (F.when(F.col(f"level_{s}") == level, F.col(f"odd_{s}")).otherwise(F.col(f"odder_{s}")) for s in "ab")
    unlike = sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(BITS // 64)), F.lit(0))
    fits = F.abs(F.col("size_a") - F.col("size_b")) <= most
    return fits & ((F.abs(F.col("level_a") - F.col("level_b")) > 1) | (unlike <= allowed + 1e-6))


def _lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix as a column of lists."""
    ends = np.arange(len(rows) + 1) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel().view(np.int64)))


def _sketch_batches(batches):
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        for a, b in blocks(offsets):
            hashes, counts = word_hashes(data, offsets[a : b + 1], ALPHANUMERIC)
            owner, value, times = shingles(hashes, counts)
            weight = weights(times)
            sketch = sketches(owner, value, weight, b - a)
            words = np.diff(counts)
            place = np.arange(len(hashes)) - np.repeat(counts[:-1], words)
            content = [np.zeros(b - a, np.uint64) for _ in range(2)]
            for salt, out in enumerate(content):
                np.add.at(out, np.repeat(np.arange(b - a), words), mix(hashes + mix(place.astype(np.uint64) * np.uint64(2) + np.uint64(salt))))
                for k in np.flatnonzero(words == 0):  # equal bytes only
                    raw = data[offsets[a + k] : offsets[a + k + 1]].astype(np.uint64)
                    out[k] = np.sum(mix(raw * _STEP + np.arange(len(raw), dtype=np.uint64) + np.uint64(salt)), dtype=np.uint64)
            sized = np.where(words > 0, BANDS, 0)
            bands = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(sized)), pa.int32()), pa.array(_bands(sketch)[words > 0].ravel(), pa.int64())
            )
            size = np.bincount(owner, minlength=b - a)
            level = np.ceil(np.log2(np.maximum(size / BITS, 1))).astype(np.uint64)
            odd, odder = (_lists(_odd_sketches(owner, value, level + np.uint64(k))) for k in (0, 1))
            surplus = np.bincount(owner, weight - 1, b - a)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(a, b - a),
                    *(pa.array(x.view(np.int64)) for x in content),
                    bands,
                    *(pa.array(x) for x in (size, level.view(np.int64), surplus)),
                    odd,
                    odder,
                ],
                ["id", "c1", "c2", "bands", *_DRAWN],
            )


def _similar_batches(batches):
    """Pairs of ids whose texts are similar: by weighted shingles or by plain ones."""
    for batch in batches:
        sides = []
        both = pa.chunked_array([batch.column("text_a"), batch.column("text_b")]).combine_chunks()
        data, offsets = text_buffer(both)
        n = batch.num_rows
        for k in range(0, n, 200):
            m = min(n, k + 200)
            sides = []
            for side in (0, n):
                hashes, counts = word_hashes(data, offsets[side + k : side + m + 1], ALPHANUMERIC)
                owner, value, times = shingles(hashes, counts)
                at = np.searchsorted(owner, np.arange(m - k + 1))
                sides.append((value, weights(times), at))
            (va, wa, at_a), (vb, wb, at_b) = sides
            keep = [_similar(va[p:q], wa[p:q], vb[r:s], wb[r:s]) for p, q, r, s in zip(at_a, at_a[1:], at_b, at_b[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(c).slice(k, m - k) for c in ("a", "b")], ["a", "b"]).filter(pa.array(keep))


def _similar(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> bool:
    common, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    low = np.minimum(wa[i], wb[j]).sum()
    return low >= SIMILARITY * (wa.sum() + wb.sum() - low) or len(common) >= SIMILARITY * (len(a) + len(b) - len(common))


def _similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    side = lambda c: texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(_similar_batches, "a long, b long")


def duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, class_id`` for each row of ``docs``; the class is named by its
    smallest id.  Classes are the connected components of all links."""
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.lower(text).alias("text"))
    columns = ", ".join(f"{name} {kind}" for name, kind in _DRAWN.items())
    drawn = store(rows.mapInArrow(_sketch_batches, f"id long, c1 long, c2 long, bands array<long>, {columns}"))
    copies = store(drawn.filter("id is not null").groupBy("c1", "c2").agg(F.min("id").alias("node")))
    member = drawn.select("id", "c1", "c2").join(copies, ["c1", "c2"], "left").select("id", "node")
    filed = drawn.join(copies, (drawn.id == copies.node) & (drawn.c1 == copies.c1) & (drawn.c2 == copies.c2), "left_semi").select(
        F.col("id").alias("node"), F.explode("bands").alias("bucket")
    )
    shared = store(filed.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most").select("bucket"))
    filed = store(filed.join(shared, "bucket"))
    texts = store(rows.join(filed.select(F.col("node").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"]))
    links = None
    groups = None
    for flipped in (*_ORDERS, None):
        now = filed.withColumn("own", F.col("node")) if groups is None else (
            filed.join(groups, "node", "left").withColumn("own", F.coalesce("component", "node")).drop("component")
        )
        now = store(now)
        split = store(now.groupBy("bucket").agg(F.min("own").alias("x"), F.max("own").alias("y"), F.min(F.col("node").bitwiseXOR(F.lit(flipped or 0))).alias("lead")).filter("x < y"))
        if split.isEmpty():  # every bucket lies within one class
            break
        if flipped is None:
            sketched = drawn.select(F.col("id").alias("node"), "bands", *_DRAWN).dropDuplicates(["node"])
            left = store(now.join(split.select("bucket"), "bucket").join(sketched, "node"))
            a, b = (left.select("bucket", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "own", "bands", *_DRAWN))) for s in "ab")
            first = F.expr("bucket = array_min(array_intersect(bands_a, bands_b))")  # of the buckets that both are in
            pairs = a.join(b, "bucket").filter(F.expr("node_a < node_b and own_a <> own_b") & _may_be_similar() & first)
            pairs = pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        else:
            lead = F.col("lead").bitwiseXOR(F.lit(flipped))
            pairs = now.join(split, "bucket").select(F.least("node", lead).alias("a"), F.greatest("node", lead).alias("b")).filter("a < b")
        found = _similar_pairs(pairs.distinct(), texts)
        links = store(found if links is None else found.unionByName(links))
        groups = store(connected_components(links))
    if groups is None:
        groups = copies.select("node", F.col("node").alias("component")).limit(0)
    classes = member.join(groups, "node", "left").select(F.col("id"), F.coalesce("component", "node", "id").alias("class_id"))
    return classes.withColumnRenamed("id", "doc_id")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: that with the smallest id.
    Rows that share an id stay or go together."""
    gone = store(duplicate_classes(docs).filter("doc_id <> class_id").select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates of each document and whether it is the one to keep."""
    classes = duplicate_classes(read_table(spark, base, "documents"))
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
