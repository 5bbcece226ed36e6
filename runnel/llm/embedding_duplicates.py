"""Near-duplicate embeddings by a subspace range join.

Vectors of unit length are rotated and cut into blocks of a few coordinates.  If
two are close, their squared distances in all blocks add up to a small sum, so in
one block at least they differ by no more than the block's share of it.  Each
block is joined on its own: its first coordinate is cut into cells as wide as
that share allows, and a vector meets those of its own cell and of the next.
What is close in a block is checked by the cosine of the whole vectors, in double
precision; a pair belongs to the first block in which it is close, so it counts
once.

A cell with many vectors is cut into chunks.  A task holds one chunk and reads
past it all that may link to it, so memory stays bounded and no cell meets in one
task.  Pairs are counted and joined to groups where they are found and are never
written out.

Vectors with equal values are one vector with several copies.  Null or zero
vectors, vectors with null or infinite components and rows without a label are
linked with nothing.  Vectors of different lengths are not compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.components import connected_components
from runnel.llm.storage import store
from runnel.sources.tables import read_table

COSINE = 0.93
BLOCK = 16
CHUNK = 4096
_SLICE = 1024
_PAIRS = 1 << 17


def rotate(units: np.ndarray) -> np.ndarray:
    """A fixed rotation: random signs and Hadamard transforms, twice.  Every
    operation is on single elements, so a vector gives the same result anywhere."""
    size = max(BLOCK, 1 << (units.shape[1] - 1).bit_length())
    out = np.zeros((len(units), size), dtype=np.float64)
    out[:, : units.shape[1]] = units
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (2, size))
    for sign in signs:
        out = out * sign
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            step *= 2
        out = out / np.sqrt(size)
    return out


def _share(size: int, cosine: float) -> float:
    """The squared distance that linked vectors have at most in one of the blocks."""
    return (2 - 2 * cosine + 1e-6) / (size // BLOCK)


def _units(raw: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(raw), np.float64).reshape(len(raw), -1)
    return vectors / np.sqrt(np.einsum("nd,nd->n", vectors, vectors))[:, None]


def _vector_batches(batches):
    """Rows with usable vectors, as bytes."""
    for batch in batches:
        keep, raw = [], []
        for k, vector in enumerate(batch.column("vector")):
            if vector.is_valid and len(vector) and not vector.values.null_count:
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(values).all() and values.any():
                    keep.append(k)
                    raw.append((values / np.abs(values).max()).tobytes())
        rows = batch.select(["id", "label"]).take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(raw, pa.binary())], ["id", "label", "vector"])


def _links(block: int, share: float, homes: dict, others: dict, same: bool):
    """Pairs (home, other) that link and are first found in this block."""
    a, b = homes["turned"][:, block], others["turned"][:, block]
    near = np.einsum("nd,nd->n", a, a)[:, None] + np.einsum("nd,nd->n", b, b) - 2 * (a @ b.T) <= share + 1e-9
    i, j = np.nonzero(np.triu(near, 1) if same else near)
    found = []
    for k in range(0, len(i), _PAIRS):
        p, q = i[k : k + _PAIRS], j[k : k + _PAIRS]
        linked = np.einsum("nd,nd->n", homes["unit"][p], others["unit"][q]) >= homes["cosine"]
        p, q = p[linked], q[linked]
        apart = ((homes["turned"][p, : block + 1] - others["turned"][q, : block + 1]) ** 2).sum(axis=2)
        first = (apart[:, -1] <= share) & (apart[:, :-1] > share).all(axis=1)
        found.append((p[first], q[first]))
    return (np.concatenate(x) for x in zip(*found)) if found else (i, j)


def _grouped(homes: dict, others: dict, i: np.ndarray, j: np.ndarray, same: bool) -> pa.RecordBatch:
    """For each vector in a pair: how many it links with here, and its group's smallest id."""
    n, m = len(homes["id"]), 0 if same else len(others["id"])
    ids = homes["id"] if same else np.concatenate([homes["id"], others["id"]])
    j = j if same else j + n
    copies = homes["copies"] if same else np.concatenate([homes["copies"], others["copies"]])
    count = np.bincount(i, copies[j], n + m) + np.bincount(j, copies[i], n + m)
    root = ids.copy()
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, low[i])
        if (low == root).all():
            break
        root = low
    used = count > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[used]), pa.array(root[used]), pa.array(count[used].astype(np.int64))], ["a", "b", "n"])


def _join_batches(cosine: float):
    def side(rows: list) -> dict:
        unit = _units([r[2] for r in rows])
        turned = rotate(unit)
        return {"id": np.array([r[0] for r in rows]), "copies": np.array([r[1] for r in rows], float), "unit": unit, "turned": turned.reshape(len(rows), -1, BLOCK), "cosine": cosine}

    def join(batches):
        group, homes, ready, waiting = None, [], None, []

        def settle():
            """Compare the chunk's own vectors once all are there."""
            nonlocal ready
            if ready is None and homes:
                ready = side(homes)
                share = _share(ready["turned"].shape[1] * BLOCK, cosine)
                for k in range(0, len(homes), _SLICE):  # rows of the upper triangle at a time
                    part = {c: v[k : k + _SLICE] if c != "cosine" else v for c, v in ready.items()}
                    yield from _emit(part, part, share, True)
                    rest = {c: v[k + _SLICE :] if c != "cosine" else v for c, v in ready.items()}
                    if len(rest["id"]):
                        yield from _emit(part, rest, share, False)

        def _emit(x, y, share, same):
            i, j = _links(group[1], share, x, y, same)
            if len(i):
                yield _grouped(x, y, i, j, same)

        def meet():
            nonlocal waiting
            yield from settle()
            if waiting and ready is not None:
                guests = side(waiting)
                yield from _emit(ready, guests, _share(guests["turned"].shape[1] * BLOCK, cosine), False)
            waiting = []

        for batch in batches:
            for tile, block, guest, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if group != (tile, block):
                    yield from meet()
                    group, homes, ready = (tile, block), [], None
                if guest:
                    waiting.append(row)
                    if len(waiting) == _SLICE:
                        yield from meet()
                else:
                    homes.append(row)
        yield from meet()

    return join


def _cell_batches(cosine: float):
    """The cell of each vector in each block."""

    def cells(batches):
        for batch in batches:
            sizes = np.array([len(v.as_buffer()) for v in batch.column("vector")])
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                turned = rotate(_units([v.as_py() for v in rows.column("vector")]))
                width = np.sqrt(_share(turned.shape[1], cosine)) * 1.001
                cell = np.floor(turned[:, ::BLOCK] / width).astype(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(cell) + 1) * cell.shape[1], pa.int32()), pa.array(cell.ravel()))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "cells"])

    return cells


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id`` for each row of ``vectors``."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector"))
    usable = rows.filter("label is not null and id is not null").mapInArrow(_vector_batches, "id long, label string, vector binary")
    usable = store(usable.withColumn("key", F.sha2("vector", 256)))
    copies = store(usable.groupBy("label", "key").agg(F.min("id").alias("node"), F.count("id").alias("copies")))
    nodes = usable.join(copies.withColumnRenamed("node", "id"), ["label", "key", "id"]).dropDuplicates(["label", "key", "id"])
    celled = nodes.select("id", "copies", "label", "vector").mapInArrow(_cell_batches(cosine), "id long, copies long, label string, vector binary, cells array<long>")
    celled = store(celled.select("id", "copies", "vector", F.octet_length("vector").alias("size"), "label", F.posexplode("cells").alias("block", "cell")))
    place = ["label", "size", "block", "cell"]
    large = store(celled.groupBy(place).count().filter(F.col("count") > CHUNK).select(*place, F.ceil(F.col("count") / CHUNK).alias("chunks")))
    sides = celled.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("cell", F.col("cell") - F.col("side"))
    chunks = F.coalesce("chunks", F.lit(1))
    own = F.pmod(F.xxhash64("id"), chunks)
    # its own chunk and, as a guest, those before it; in the cell before, as a guest, all chunks
    last = F.when(F.col("side") == 0, own).otherwise(chunks - 1)
    met = sides.join(large, place, "left").withColumn("own", F.when(F.col("side") == 0, own)).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
    tiles = met.select(F.xxhash64(*place, "chunk").alias("tile"), "block", (~F.col("own").eqNullSafe(F.col("chunk"))).alias("guest"), "id", "copies", "vector")
    found = tiles.repartition("tile").sortWithinPartitions("tile", "block", "guest").mapInArrow(_join_batches(cosine), "a long, b long, n long")
    found = store(found)
    links = store(found.groupBy("a").agg(F.sum("n").alias("links")).withColumnRenamed("a", "node"))
    groups = store(connected_components(found.select("a", "b")))
    member = store(copies.join(links, "node", "left").join(groups, "node", "left"))
    known = usable.select("id", "label", "key").join(member, ["label", "key"]).select(
        F.col("id").alias("vec_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    unusable = rows.join(usable.select("id").distinct(), "id", "left_anti").select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.unionByName(unusable)


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of all vectors, and whether each is the one to keep of its group."""
    found = linked_vectors(read_table(spark, base, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
